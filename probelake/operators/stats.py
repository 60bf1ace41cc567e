"""Parametric test statistics in long form: one value per die and test.

Measurements live in a map, so every statistic starts from
:func:`test_values`, which explodes the map into ``(test_name, value)`` rows.
Groups such as ``(test, device, date)`` grow with the data, so nothing here
collects a group: moments are partial aggregates, exact percentiles use
:func:`probelake.functions.quantiles.exact_quantiles`, and per-value checks join
the (small) group statistics back to the values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probelake.functions.quantiles import exact_quantiles
from probelake.functions.timeparts import utc_date, utc_timestamp
from probelake.sources.schemas import CORE_TESTS

DAILY_KEY = ("test_name", "device", "test_date")
DIE_ID = ("stdf_filename", "lot_id", "wafer_id", "device", "die_x", "die_y", "test_timestamp")
OUTLIER_SIGMAS = 5.0


def test_values(die: DataFrame, extra=()) -> DataFrame:
    """One row per non-NULL map entry: ``test_name``, ``value`` (double), device, UTC test date."""
    return (
        die.select(
            "device",
            utc_date("test_timestamp").alias("test_date"),
            *extra,
            F.explode("parametric_tests").alias("test_name", "value"),
        )
        .where(F.col("value").isNotNull())
        .withColumn("value", F.col("value").cast("double"))
    )


def daily_moments(values: DataFrame) -> DataFrame:
    """Per ``(test_name, device, test_date)``: sample size, mean and sample std."""
    return values.groupBy(*DAILY_KEY).agg(
        F.count(F.lit(1)).alias("sample_size"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
    )


def _is_outlier(sigmas: float = OUTLIER_SIGMAS):
    return (F.col("std") > 0) & (F.abs(F.col("value") - F.col("mean")) > sigmas * F.col("std"))


def parametric_stats(die: DataFrame, sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """Daily moments, nearest-rank p5/p95 and the count of values beyond ``sigmas`` std per test and device.

    Two passes over the exploded values: the first aggregates moments and the
    percentile sketch, the second counts outliers and settles the percentiles.
    """
    result = exact_quantiles(
        test_values(die),
        DAILY_KEY,
        "value",
        {"p5": 0.05, "p95": 0.95},
        group_aggs={"mean": F.avg("_v"), "std": F.stddev_samp("_v")},
        value_counts={
            "outlier_count": lambda v: (F.col("std") > 0) & (F.abs(v - F.col("mean")) > sigmas * F.col("std"))
        },
    )
    return result.select(
        *DAILY_KEY,
        F.col("n").cast("long").alias("sample_size"),
        "mean",
        "std",
        "p5",
        "p95",
        F.coalesce(F.col("outlier_count"), F.lit(0)).cast("long").alias("outlier_count"),
    )


def outlier_values(die: DataFrame, sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """Every map entry beyond ``sigmas`` std of its test, device and date group, with its |z|."""
    values = test_values(die, extra=[c for c in DIE_ID if c != "device"])
    moments = daily_moments(values)
    return (
        values.join(moments, list(DAILY_KEY))
        .where(_is_outlier(sigmas))
        .withColumn("abs_z", F.abs(F.col("value") - F.col("mean")) / F.col("std"))
    )


def die_outlier_flags(die: DataFrame, sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """Die with at least one outlying measurement: the outlying tests (ascending) and the largest |z|."""
    return (
        outlier_values(die, sigmas)
        .groupBy(*DIE_ID)
        .agg(
            F.array_sort(F.collect_set("test_name")).alias("outlier_tests"),
            F.max("abs_z").alias("max_abs_z"),
        )
        .select(
            "stdf_filename", "lot_id", "wafer_id", "device", "die_x", "die_y", "test_timestamp",
            "outlier_tests", "max_abs_z",
        )
    )


def baseline_drift(die: DataFrame, baseline_days: int = 14, sigmas: float = 3.0) -> DataFrame:
    """Daily means compared with the means of the preceding ``baseline_days`` days that have data."""
    daily = daily_moments(test_values(die)).select(*DAILY_KEY, "mean")
    day_number = F.unix_date("test_date")
    w = (
        Window.partitionBy("test_name", "device")
        .orderBy(day_number)
        .rangeBetween(-baseline_days, -1)
    )
    out = daily.select(
        *DAILY_KEY,
        "mean",
        F.count("mean").over(w).cast("int").alias("baseline_days"),
        F.avg("mean").over(w).alias("baseline_mean"),
        F.stddev_samp("mean").over(w).alias("baseline_std"),
    )
    drifted = F.col("baseline_std").isNotNull() & (
        F.abs(F.col("mean") - F.col("baseline_mean")) > sigmas * F.col("baseline_std")
    )
    return out.withColumn("drifted", F.coalesce(drifted, F.lit(False)))


def kl_drift(
    die: DataFrame,
    baseline=("2026-02-02", "2026-04-03"),
    current=("2026-05-19", "2026-06-02"),
    tests=CORE_TESTS,
    bins: int = 10,
    alert_above: float = 0.3,
) -> DataFrame:
    """KL divergence of each core test's current distribution from its baseline, per device.

    Bins split the baseline range into ``bins`` equal parts; counts get add-one
    smoothing. Only the two periods are read: the bounds are pushed to the scan.
    """
    b0, b1 = utc_timestamp(baseline[0]), utc_timestamp(baseline[1])
    c0, c1 = utc_timestamp(current[0]), utc_timestamp(current[1])
    ts = F.col("test_timestamp")
    in_base = (ts >= b0) & (ts < b1)
    in_cur = (ts >= c0) & (ts < c1)
    values = (
        die.where(in_base | in_cur)
        .select(
            "device",
            F.when(in_base, F.lit("b")).otherwise(F.lit("c")).alias("period"),
            F.explode(F.map_filter("parametric_tests", lambda k, v: k.isin(list(tests)))).alias("test_name", "value"),
        )
        .where(F.col("value").isNotNull())
        .withColumn("value", F.col("value").cast("double"))
    )
    span = (
        values.where(F.col("period") == "b")
        .groupBy("device", "test_name")
        .agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    )
    raw_bin = F.floor(bins * (F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo"))) + 1
    binned = values.join(span, ["device", "test_name"]).withColumn(
        "bin",
        F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(F.lit(bins), F.greatest(F.lit(1), raw_bin))).cast("int"),
    )
    counts = binned.groupBy("device", "test_name", "period", "bin").agg(F.count(F.lit(1)).alias("n"))
    per_test = counts.groupBy("device", "test_name").agg(
        F.map_from_entries(F.collect_list(F.struct(F.concat(F.col("period"), F.col("bin").cast("string")), F.col("n")))).alias("m")
    )

    def count_of(period, i):
        return F.coalesce(F.col("m")[F.concat(F.lit(period), i.cast("string"))], F.lit(0))

    grid = F.sequence(F.lit(1), F.lit(bins))
    n_b = F.aggregate(grid, F.lit(0).cast("long"), lambda acc, i: acc + count_of("b", i))
    n_c = F.aggregate(grid, F.lit(0).cast("long"), lambda acc, i: acc + count_of("c", i))
    staged = per_test.select("device", "test_name", "m", n_b.alias("baseline_n"), n_c.alias("current_n"))
    kl = F.aggregate(
        grid,
        F.lit(0.0),
        lambda acc, i: acc
        + ((count_of("b", i) + 1) / (F.col("baseline_n") + bins))
        * F.log(
            ((count_of("b", i) + 1) / (F.col("baseline_n") + bins))
            / ((count_of("c", i) + 1) / (F.col("current_n") + bins))
        ),
    )
    return staged.select(
        "device",
        "test_name",
        F.col("baseline_n").cast("long"),
        F.col("current_n").cast("long"),
        kl.alias("kl"),
    ).withColumn("alert", F.col("kl") > alert_above)


def quality_history(die: DataFrame, tests=CORE_TESTS, sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """Per UTC test date: rows, % of missing core measurements, and outlying map entries."""
    core = F.array(*[F.lit(t) for t in tests])
    present = F.size(F.filter(core, lambda t: F.col("parametric_tests")[t].isNotNull()))
    missing = F.when(F.col("parametric_tests").isNull(), F.lit(len(tests))).otherwise(len(tests) - present)
    daily = (
        die.select(utc_date("test_timestamp").alias("test_date"), missing.alias("missing"))
        .groupBy("test_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("missing").alias("missing"))
    )
    values = test_values(die)
    outliers = (
        values.join(daily_moments(values), list(DAILY_KEY))
        .where(_is_outlier(sigmas))
        .groupBy("test_date")
        .agg(F.count(F.lit(1)).alias("outlier_count"))
    )
    return daily.join(outliers, "test_date", "left").select(
        "test_date",
        F.col("rows").cast("long"),
        (100.0 * F.col("missing") / (len(tests) * F.col("rows"))).alias("missing_pct"),
        F.coalesce(F.col("outlier_count"), F.lit(0)).cast("long").alias("outlier_count"),
    )


def approx_test_quantiles(die: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact counts and approximate median, p95 and p99 per device and test.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot device is
    summarised map-side; its rank error is at most ``n / accuracy``.
    """
    values = test_values(die)
    return values.groupBy("device", "test_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy).alias("q"),
    ).select(
        "device",
        "test_name",
        F.col("n").cast("long"),
        F.col("q")[0].alias("q50"),
        F.col("q")[1].alias("q95"),
        F.col("q")[2].alias("q99"),
    )


_VALUES_SQL = """
  SELECT device, CAST(timezone('UTC', test_timestamp) AS DATE) AS test_date,
         unnest(map_keys(parametric_tests)) AS test_name,
         CAST(unnest(map_values(parametric_tests)) AS DOUBLE) AS value
  FROM die_results
"""

PARAMETRIC_STATS_SQL = f"""
WITH v AS (SELECT * FROM ({_VALUES_SQL}) WHERE value IS NOT NULL),
m AS (
  SELECT test_name, device, test_date, count(*) AS sample_size, avg(value) AS mean,
         stddev_samp(value) AS std, list_sort(list(value)) AS s
  FROM v GROUP BY ALL
)
SELECT m.test_name, m.device, m.test_date, sample_size, mean, std,
       s[greatest(1, (sample_size * 5 + 99) // 100)] AS p5,
       s[greatest(1, (sample_size * 95 + 99) // 100)] AS p95,
       (SELECT count(*) FROM v WHERE v.test_name = m.test_name AND v.device = m.device
          AND v.test_date = m.test_date AND m.std > 0 AND abs(v.value - m.mean) > 5 * m.std) AS outlier_count
FROM m
"""

BASELINE_DRIFT_SQL = f"""
WITH v AS (SELECT * FROM ({_VALUES_SQL}) WHERE value IS NOT NULL),
d AS (SELECT test_name, device, test_date, avg(value) AS mean FROM v GROUP BY ALL),
b AS (
  SELECT test_name, device, test_date, mean,
         CAST(count(mean) OVER w AS INTEGER) AS baseline_days,
         avg(mean) OVER w AS baseline_mean,
         stddev_samp(mean) OVER w AS baseline_std
  FROM d
  WINDOW w AS (PARTITION BY test_name, device ORDER BY test_date
               RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING)
)
SELECT *, coalesce(baseline_std IS NOT NULL AND abs(mean - baseline_mean) > 3 * baseline_std, false) AS drifted
FROM b
"""

QUALITY_HISTORY_SQL = f"""
WITH r AS (
  SELECT CAST(timezone('UTC', test_timestamp) AS DATE) AS test_date,
         CASE WHEN parametric_tests IS NULL THEN 6 ELSE
           6 - ((parametric_tests['IDDQ'] IS NOT NULL)::INT + (parametric_tests['VTH'] IS NOT NULL)::INT
              + (parametric_tests['FREQ'] IS NOT NULL)::INT + (parametric_tests['VCCMIN'] IS NOT NULL)::INT
              + (parametric_tests['LEAKAGE'] IS NOT NULL)::INT + (parametric_tests['TEMP'] IS NOT NULL)::INT) END AS missing
  FROM die_results
), d AS (SELECT test_date, count(*) AS rows, sum(missing) AS missing FROM r GROUP BY ALL),
v AS (SELECT * FROM ({_VALUES_SQL}) WHERE value IS NOT NULL),
m AS (SELECT test_name, device, test_date, avg(value) AS mean, stddev_samp(value) AS std FROM v GROUP BY ALL),
o AS (
  SELECT v.test_date, count(*) AS n FROM v JOIN m USING (test_name, device, test_date)
  WHERE m.std > 0 AND abs(v.value - m.mean) > 5 * m.std GROUP BY ALL
)
SELECT d.test_date, rows, 100.0 * missing / (6 * rows) AS missing_pct, coalesce(o.n, 0) AS outlier_count
FROM d LEFT JOIN o USING (test_date)
"""

DIE_OUTLIER_FLAGS_SQL = """
WITH v AS (
  SELECT stdf_filename, lot_id, wafer_id, device, die_x, die_y, test_timestamp,
         CAST(timezone('UTC', test_timestamp) AS DATE) AS test_date,
         unnest(map_keys(parametric_tests)) AS test_name,
         CAST(unnest(map_values(parametric_tests)) AS DOUBLE) AS value
  FROM die_results
), m AS (
  SELECT test_name, device, test_date, avg(value) AS mean, stddev_samp(value) AS std
  FROM v WHERE value IS NOT NULL GROUP BY ALL
)
SELECT stdf_filename, lot_id, wafer_id, device, die_x, die_y, test_timestamp,
       list_sort(list(DISTINCT test_name)) AS outlier_tests,
       max(abs(value - mean) / std) AS max_abs_z
FROM v JOIN m USING (test_name, device, test_date)
WHERE value IS NOT NULL AND std > 0 AND abs(value - mean) > 5 * std
GROUP BY stdf_filename, lot_id, wafer_id, device, die_x, die_y, test_timestamp
"""

KL_DRIFT_SQL = """
WITH v AS (
  SELECT device,
         CASE WHEN test_timestamp < TIMESTAMPTZ '2026-04-03 00:00:00+00' THEN 'b' ELSE 'c' END AS period,
         unnest(map_keys(parametric_tests)) AS test_name,
         CAST(unnest(map_values(parametric_tests)) AS DOUBLE) AS value
  FROM die_results
  WHERE (test_timestamp >= TIMESTAMPTZ '2026-02-02 00:00:00+00' AND test_timestamp < TIMESTAMPTZ '2026-04-03 00:00:00+00')
     OR (test_timestamp >= TIMESTAMPTZ '2026-05-19 00:00:00+00' AND test_timestamp < TIMESTAMPTZ '2026-06-02 00:00:00+00')
), f AS (
  SELECT * FROM v WHERE value IS NOT NULL AND test_name IN ('IDDQ', 'VTH', 'FREQ', 'VCCMIN', 'LEAKAGE', 'TEMP')
), s AS (
  SELECT device, test_name, min(value) AS lo, max(value) AS hi FROM f WHERE period = 'b' GROUP BY ALL
), b AS (
  SELECT f.device, f.test_name, period,
         CASE WHEN hi = lo THEN 1 ELSE least(10, greatest(1, floor(10 * (value - lo) / (hi - lo)) + 1)) END AS bin
  FROM f JOIN s USING (device, test_name)
), g AS (
  SELECT device, test_name, count(*) FILTER (WHERE period = 'b') AS nb, count(*) FILTER (WHERE period = 'c') AS nc
  FROM b GROUP BY ALL
), grid AS (SELECT device, test_name, nb, nc, unnest(range(1, 11)) AS bin FROM g),
c AS (
  SELECT grid.device, grid.test_name, grid.bin, nb, nc,
         count(*) FILTER (WHERE b.period = 'b') AS cb, count(*) FILTER (WHERE b.period = 'c') AS cc
  FROM grid LEFT JOIN b ON grid.device = b.device AND grid.test_name = b.test_name AND grid.bin = b.bin
  GROUP BY ALL
)
SELECT device, test_name, any_value(nb) AS baseline_n, any_value(nc) AS current_n,
       sum(((cb + 1) / (nb + 10)) * ln(((cb + 1) / (nb + 10)) / ((cc + 1) / (nc + 10)))) AS kl,
       sum(((cb + 1) / (nb + 10)) * ln(((cb + 1) / (nb + 10)) / ((cc + 1) / (nc + 10)))) > 0.3 AS alert
FROM c GROUP BY device, test_name
"""
