-- Wafer feature table over die_results, as plain SQL: one row per
-- (lot_id, wafer_id, device). Percentiles are nearest-rank.
WITH placed AS (
  SELECT *,
         max(die_x) OVER (PARTITION BY lot_id, wafer_id) AS max_x,
         max(die_y) OVER (PARTITION BY lot_id, wafer_id) AS max_y
  FROM die_results
), flagged AS (
  SELECT lot_id, wafer_id, device, die_x, die_y, bin, test_time_ms, test_timestamp,
         bin = 1 AS ok,
         (die_x < 2 OR die_x > max_x - 2 OR die_y < 2 OR die_y > max_y - 2) AS edge,
         die_x <= max_x / 2 AS low_x,
         die_y <= max_y / 2 AS low_y,
         CAST(parametric_tests['IDDQ'] AS DOUBLE) AS v_IDDQ,
         CAST(parametric_tests['VTH'] AS DOUBLE) AS v_VTH,
         CAST(parametric_tests['FREQ'] AS DOUBLE) AS v_FREQ,
         CAST(parametric_tests['VCCMIN'] AS DOUBLE) AS v_VCCMIN,
         CAST(parametric_tests['LEAKAGE'] AS DOUBLE) AS v_LEAKAGE,
         CAST(parametric_tests['TEMP'] AS DOUBLE) AS v_TEMP
  FROM placed
), bins AS (
  SELECT lot_id, wafer_id, device,
         list(struct_pack(bin := bin, bin_count := n) ORDER BY bin) AS bin_distribution
  FROM (SELECT lot_id, wafer_id, device, bin, count(*) AS n FROM flagged GROUP BY ALL)
  GROUP BY ALL
), agg AS (
  SELECT lot_id, wafer_id, device,
         count(*) AS total_die,
         count(DISTINCT die_x) AS wafer_width,
         count(DISTINCT die_y) AS wafer_height,
         count(*) FILTER (WHERE ok) AS passed_die,
         count(*) FILTER (WHERE NOT ok) AS failed_die,
         avg(test_time_ms) AS avg_test_time_ms,
         max(test_timestamp) AS last_test_timestamp,
         count(*) FILTER (WHERE edge AND ok) AS edge_passed,
         count(*) FILTER (WHERE edge) AS edge_total,
         count(*) FILTER (WHERE NOT edge AND ok) AS center_passed,
         count(*) FILTER (WHERE NOT edge) AS center_total,
         count(*) FILTER (WHERE low_x AND low_y AND ok) AS q1_passed,
         count(*) FILTER (WHERE low_x AND low_y) AS q1_total,
         count(*) FILTER (WHERE NOT low_x AND low_y AND ok) AS q2_passed,
         count(*) FILTER (WHERE NOT low_x AND low_y) AS q2_total,
         count(*) FILTER (WHERE low_x AND NOT low_y AND ok) AS q3_passed,
         count(*) FILTER (WHERE low_x AND NOT low_y) AS q3_total,
         count(*) FILTER (WHERE NOT low_x AND NOT low_y AND ok) AS q4_passed,
         count(*) FILTER (WHERE NOT low_x AND NOT low_y) AS q4_total,
         avg(v_IDDQ) AS parametric_mean_IDDQ,
         avg(v_VTH) AS parametric_mean_VTH,
         avg(v_FREQ) AS parametric_mean_FREQ,
         avg(v_VCCMIN) AS parametric_mean_VCCMIN,
         avg(v_LEAKAGE) AS parametric_mean_LEAKAGE,
         avg(v_TEMP) AS parametric_mean_TEMP,
         stddev_samp(v_IDDQ) AS parametric_std_IDDQ,
         stddev_samp(v_VTH) AS parametric_std_VTH,
         stddev_samp(v_FREQ) AS parametric_std_FREQ,
         stddev_samp(v_VCCMIN) AS parametric_std_VCCMIN,
         stddev_samp(v_LEAKAGE) AS parametric_std_LEAKAGE,
         stddev_samp(v_TEMP) AS parametric_std_TEMP,
         min(v_IDDQ) AS parametric_min_IDDQ,
         min(v_VTH) AS parametric_min_VTH,
         min(v_FREQ) AS parametric_min_FREQ,
         min(v_VCCMIN) AS parametric_min_VCCMIN,
         min(v_LEAKAGE) AS parametric_min_LEAKAGE,
         min(v_TEMP) AS parametric_min_TEMP,
         max(v_IDDQ) AS parametric_max_IDDQ,
         max(v_VTH) AS parametric_max_VTH,
         max(v_FREQ) AS parametric_max_FREQ,
         max(v_VCCMIN) AS parametric_max_VCCMIN,
         max(v_LEAKAGE) AS parametric_max_LEAKAGE,
         max(v_TEMP) AS parametric_max_TEMP,
         list_sort(list(v_IDDQ) FILTER (WHERE v_IDDQ IS NOT NULL)) AS s_IDDQ,
         list_sort(list(v_VTH) FILTER (WHERE v_VTH IS NOT NULL)) AS s_VTH,
         list_sort(list(v_FREQ) FILTER (WHERE v_FREQ IS NOT NULL)) AS s_FREQ,
         list_sort(list(v_VCCMIN) FILTER (WHERE v_VCCMIN IS NOT NULL)) AS s_VCCMIN,
         list_sort(list(v_LEAKAGE) FILTER (WHERE v_LEAKAGE IS NOT NULL)) AS s_LEAKAGE,
         list_sort(list(v_TEMP) FILTER (WHERE v_TEMP IS NOT NULL)) AS s_TEMP
  FROM flagged
  GROUP BY lot_id, wafer_id, device
)
SELECT a.lot_id, a.wafer_id, a.device,
       total_die, wafer_width, wafer_height, passed_die, failed_die,
       passed_die / total_die AS wafer_yield,
       avg_test_time_ms, last_test_timestamp,
       b.bin_distribution,
       edge_passed, edge_total,
       CASE WHEN edge_total > 0 THEN edge_passed / edge_total END AS edge_die_yield,
       CASE WHEN center_total > 0 THEN center_passed / center_total END AS center_die_yield,
       parametric_mean_IDDQ, parametric_mean_VTH, parametric_mean_FREQ, parametric_mean_VCCMIN, parametric_mean_LEAKAGE, parametric_mean_TEMP, parametric_std_IDDQ, parametric_std_VTH, parametric_std_FREQ, parametric_std_VCCMIN, parametric_std_LEAKAGE, parametric_std_TEMP, parametric_min_IDDQ, parametric_min_VTH, parametric_min_FREQ, parametric_min_VCCMIN, parametric_min_LEAKAGE, parametric_min_TEMP, parametric_max_IDDQ, parametric_max_VTH, parametric_max_FREQ, parametric_max_VCCMIN, parametric_max_LEAKAGE, parametric_max_TEMP,
       CASE WHEN len(s_IDDQ) > 0 THEN s_IDDQ[greatest(1, (len(s_IDDQ) * 5 + 99) // 100)] END AS parametric_p5_IDDQ,
       CASE WHEN len(s_VTH) > 0 THEN s_VTH[greatest(1, (len(s_VTH) * 5 + 99) // 100)] END AS parametric_p5_VTH,
       CASE WHEN len(s_FREQ) > 0 THEN s_FREQ[greatest(1, (len(s_FREQ) * 5 + 99) // 100)] END AS parametric_p5_FREQ,
       CASE WHEN len(s_VCCMIN) > 0 THEN s_VCCMIN[greatest(1, (len(s_VCCMIN) * 5 + 99) // 100)] END AS parametric_p5_VCCMIN,
       CASE WHEN len(s_LEAKAGE) > 0 THEN s_LEAKAGE[greatest(1, (len(s_LEAKAGE) * 5 + 99) // 100)] END AS parametric_p5_LEAKAGE,
       CASE WHEN len(s_TEMP) > 0 THEN s_TEMP[greatest(1, (len(s_TEMP) * 5 + 99) // 100)] END AS parametric_p5_TEMP,
       CASE WHEN len(s_IDDQ) > 0 THEN s_IDDQ[greatest(1, (len(s_IDDQ) * 95 + 99) // 100)] END AS parametric_p95_IDDQ,
       CASE WHEN len(s_VTH) > 0 THEN s_VTH[greatest(1, (len(s_VTH) * 95 + 99) // 100)] END AS parametric_p95_VTH,
       CASE WHEN len(s_FREQ) > 0 THEN s_FREQ[greatest(1, (len(s_FREQ) * 95 + 99) // 100)] END AS parametric_p95_FREQ,
       CASE WHEN len(s_VCCMIN) > 0 THEN s_VCCMIN[greatest(1, (len(s_VCCMIN) * 95 + 99) // 100)] END AS parametric_p95_VCCMIN,
       CASE WHEN len(s_LEAKAGE) > 0 THEN s_LEAKAGE[greatest(1, (len(s_LEAKAGE) * 95 + 99) // 100)] END AS parametric_p95_LEAKAGE,
       CASE WHEN len(s_TEMP) > 0 THEN s_TEMP[greatest(1, (len(s_TEMP) * 95 + 99) // 100)] END AS parametric_p95_TEMP,
       CASE WHEN q1_total > 0 THEN q1_passed / q1_total END AS quadrant_q1_yield,
       CASE WHEN q2_total > 0 THEN q2_passed / q2_total END AS quadrant_q2_yield,
       CASE WHEN q3_total > 0 THEN q3_passed / q3_total END AS quadrant_q3_yield,
       CASE WHEN q4_total > 0 THEN q4_passed / q4_total END AS quadrant_q4_yield,
       year(CAST(timezone('UTC', last_test_timestamp) AS DATE)) AS year,
       month(CAST(timezone('UTC', last_test_timestamp) AS DATE)) AS month,
       day(CAST(timezone('UTC', last_test_timestamp) AS DATE)) AS day
FROM agg a JOIN bins b USING (lot_id, wafer_id, device)
