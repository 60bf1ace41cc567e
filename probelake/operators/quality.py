"""Data-quality checks: the training gate, the die data contract, wafer
quarantine and what-if test limits."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.sources.schemas import WAFER_KEY

GATE_COLUMNS = ("wafer_yield", "edge_die_yield", "parametric_mean_IDDQ", "parametric_std_VTH")
OPTIONAL_DIE_COLUMNS = ("test_program", "soft_bin", "site_num", "test_time_ms", "parametric_tests")


def quality_gate(
    wafers: DataFrame, min_rows: int = 100, max_null_share: float = 0.1, columns=GATE_COLUMNS
) -> DataFrame:
    """Every gate check as a row: the row count, then the NULL count of each key column.

    All checks come from one aggregate. A NULL share passes when it is at most
    ``max_null_share`` (compared in exact fractions, so exactly 10% passes); NaN
    is a value, not a NULL.
    """
    share = Fraction(str(max_null_share))
    stats = wafers.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns],
    )
    checks = [
        F.struct(
            F.lit("row_count").alias("check_name"),
            F.col("rows").cast("long").alias("observed"),
            F.lit(float(min_rows)).alias("threshold"),
            (F.col("rows") >= min_rows).alias("passed"),
        )
    ]
    for c in columns:
        nulls = F.col(f"null_{c}")
        checks.append(
            F.struct(
                F.lit(f"null_{c}").alias("check_name"),
                nulls.cast("long").alias("observed"),
                F.lit(float(max_null_share)).alias("threshold"),
                (nulls * share.denominator <= F.col("rows") * share.numerator).alias("passed"),
            )
        )
    every = F.array(*checks)
    return stats.select(
        F.explode(every).alias("c"), F.forall(every, lambda x: x["passed"]).alias("gate_passed")
    ).select("c.*", "gate_passed")


def _tagged(kind: str, items: Column) -> Column:
    return F.transform(items, lambda i: F.struct(F.lit(kind).alias("kind"), i.alias("item")))


def with_schema_violations(die: DataFrame, devices: DataFrame) -> DataFrame:
    """Add ``_violations``: what a row breaks of its device's schema, as an array of kind and item."""
    req = devices.select("device", F.col("required_tests").alias("_req"), F.lit(True).alias("_known"))
    keys = F.map_keys("parametric_tests")
    has_map = F.col("parametric_tests").isNotNull()
    tests = F.concat(
        F.when(has_map, _tagged("missing_test", F.array_except("_req", keys))).otherwise(F.array()),
        F.when(has_map, _tagged("unexpected_test", F.array_except(keys, "_req"))).otherwise(F.array()),
    )
    unknown = F.array(F.struct(F.lit("unknown_device").alias("kind"), F.lit("").alias("item")))
    found = F.when(F.col("_known").isNull(), unknown).otherwise(tests)
    return die.join(req, "device", "left").withColumn("_violations", found).drop("_req", "_known")


def contract_check(die: DataFrame, devices: DataFrame, optional=OPTIONAL_DIE_COLUMNS) -> DataFrame:
    """Violations of the die contract per device, kind and item, with their row counts.

    Kinds: ``unknown_device`` (device not listed); for listed devices and rows
    with a map, ``missing_test`` (a required test absent as an exact map key)
    and ``unexpected_test`` (a map key that is not required); for every row,
    ``null_value`` (an optional column that is NULL), since that check needs no
    device facts.
    """
    rows = with_schema_violations(die, devices)
    nulls = F.array_compact(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in optional])
    )
    every = F.concat("_violations", _tagged("null_value", nulls))
    violations = rows.select("device", F.explode(every).alias("v"))
    return violations.groupBy("device", "v.kind", "v.item").agg(F.count(F.lit(1)).alias("violations"))


def quarantine_rows(die: DataFrame, devices: DataFrame) -> DataFrame:
    """Per wafer: counts, yield and the reasons it is rejected, if any; ``clean`` when none."""
    wafers = die.groupBy(*WAFER_KEY).agg(
        F.count(F.lit(1)).alias("total_die"),
        F.count_distinct("die_x", "die_y").alias("distinct_die"),
        F.avg((F.col("bin") == 1).cast("double")).alias("wafer_yield"),
    )
    joined = wafers.join(devices.select("device", "gross_die"), "device", "left")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("gross_die").isNull(), F.lit("unknown_device")),
            F.when((F.col("wafer_yield") < 0) | (F.col("wafer_yield") > 1), F.lit("yield_out_of_range")),
            F.when(F.col("total_die") > F.col("distinct_die"), F.lit("repeated_die")),
            F.when(F.col("distinct_die") != F.col("gross_die"), F.lit("die_count_mismatch")),
        )
    )
    return joined.select(
        *WAFER_KEY,
        F.col("total_die").cast("long"),
        F.col("distinct_die").cast("long"),
        "wafer_yield",
        reasons.alias("reasons"),
        (F.size(reasons) == 0).alias("clean"),
    )


def limit_sweep(die: DataFrame, limits: DataFrame) -> DataFrame:
    """Share of measured die inside each candidate limit set, per device and test.

    Repeated limit rows count once; a ``(device, limit_set, test_name)`` names
    one set of bounds.

    Values are exploded from the measurement map and joined to the (small)
    limit table on ``(device, test_name)``; both counts are partial aggregates,
    so a device with most of the rows is combined before the shuffle.
    """
    sets = limits.select("device", "limit_set", "test_name", "low_limit", "high_limit").distinct()
    values = die.select("device", F.explode("parametric_tests").alias("test_name", "value")).where(
        F.col("value").isNotNull()
    )
    v = F.col("value").cast("double")
    inside = (F.col("low_limit").isNull() | (v >= F.col("low_limit"))) & (
        F.col("high_limit").isNull() | (v <= F.col("high_limit"))
    )
    counted = (
        values.join(sets, ["device", "test_name"])
        .groupBy("device", "limit_set", "test_name")
        .agg(F.count(F.lit(1)).alias("measured"), F.count_if(inside).alias("within"))
    )
    out = sets.join(counted, ["device", "limit_set", "test_name"], "left")
    measured = F.coalesce(F.col("measured"), F.lit(0)).cast("long")
    within = F.coalesce(F.col("within"), F.lit(0)).cast("long")
    return out.select(
        "device",
        "limit_set",
        "test_name",
        measured.alias("measured"),
        within.alias("within"),
        F.try_divide(within.cast("double"), measured.cast("double")).alias("within_share"),
    )


QUALITY_GATE_SQL = """
WITH s AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE wafer_yield IS NULL) AS n1,
         count(*) FILTER (WHERE edge_die_yield IS NULL) AS n2,
         count(*) FILTER (WHERE parametric_mean_IDDQ IS NULL) AS n3,
         count(*) FILTER (WHERE parametric_std_VTH IS NULL) AS n4
  FROM wafer_features
), c AS (
  SELECT 'row_count' AS check_name, rows AS observed, 100.0 AS threshold, rows >= 100 AS passed FROM s
  UNION ALL SELECT 'null_wafer_yield', n1, 0.1, n1 * 10 <= rows FROM s
  UNION ALL SELECT 'null_edge_die_yield', n2, 0.1, n2 * 10 <= rows FROM s
  UNION ALL SELECT 'null_parametric_mean_IDDQ', n3, 0.1, n3 * 10 <= rows FROM s
  UNION ALL SELECT 'null_parametric_std_VTH', n4, 0.1, n4 * 10 <= rows FROM s
)
SELECT check_name, observed, CAST(threshold AS DOUBLE) AS threshold, passed,
       bool_and(passed) OVER () AS gate_passed
FROM c
"""

CONTRACT_CHECK_SQL = """
WITH r AS (
  SELECT die_results.*, d.required_tests AS req, d.device IS NOT NULL AS known
  FROM die_results LEFT JOIN devices d USING (device)
), v AS (
  SELECT device, 'unknown_device' AS kind, '' AS item FROM r WHERE NOT known
  UNION ALL
  SELECT device, 'missing_test', unnest(list_filter(req, lambda t: NOT list_contains(map_keys(parametric_tests), t)))
  FROM r WHERE known AND parametric_tests IS NOT NULL
  UNION ALL
  SELECT device, 'unexpected_test', unnest(list_filter(map_keys(parametric_tests), lambda t: NOT list_contains(req, t)))
  FROM r WHERE known AND parametric_tests IS NOT NULL
  UNION ALL SELECT device, 'null_value', 'test_program' FROM r WHERE test_program IS NULL
  UNION ALL SELECT device, 'null_value', 'soft_bin' FROM r WHERE soft_bin IS NULL
  UNION ALL SELECT device, 'null_value', 'site_num' FROM r WHERE site_num IS NULL
  UNION ALL SELECT device, 'null_value', 'test_time_ms' FROM r WHERE test_time_ms IS NULL
  UNION ALL SELECT device, 'null_value', 'parametric_tests' FROM r WHERE parametric_tests IS NULL
)
SELECT device, kind, item, count(*) AS violations FROM v GROUP BY ALL
"""

QUARANTINE_ROWS_SQL = """
WITH w AS (
  SELECT lot_id, wafer_id, device, count(*) AS total_die,
         count(DISTINCT (die_x, die_y)) AS distinct_die,
         avg(CASE WHEN bin = 1 THEN 1.0 ELSE 0.0 END) AS wafer_yield
  FROM die_results GROUP BY ALL
), j AS (
  SELECT w.*, d.gross_die FROM w LEFT JOIN devices d USING (device)
), r AS (
  SELECT *, list_filter([
      CASE WHEN gross_die IS NULL THEN 'unknown_device' END,
      CASE WHEN wafer_yield < 0 OR wafer_yield > 1 THEN 'yield_out_of_range' END,
      CASE WHEN total_die > distinct_die THEN 'repeated_die' END,
      CASE WHEN distinct_die <> gross_die THEN 'die_count_mismatch' END], lambda x: x IS NOT NULL) AS reasons
  FROM j
)
SELECT lot_id, wafer_id, device, total_die, distinct_die, CAST(wafer_yield AS DOUBLE) AS wafer_yield,
       reasons, len(reasons) = 0 AS clean
FROM r
"""

LIMIT_SWEEP_SQL = """
WITH s AS (
  SELECT DISTINCT device, limit_set, test_name, low_limit, high_limit FROM test_limits
), v AS (
  SELECT device, unnest(map_keys(parametric_tests)) AS test_name,
         unnest(map_values(parametric_tests)) AS value
  FROM die_results
), c AS (
  SELECT s.device, s.limit_set, s.test_name, s.low_limit, s.high_limit,
         count(v.value) AS measured,
         count(v.value) FILTER (WHERE (s.low_limit IS NULL OR v.value >= s.low_limit)
                                  AND (s.high_limit IS NULL OR v.value <= s.high_limit)) AS within
  FROM s LEFT JOIN v ON s.device = v.device AND s.test_name = v.test_name
  GROUP BY ALL
)
SELECT device, limit_set, test_name, measured, within,
       CASE WHEN measured > 0 THEN within / measured END AS within_share
FROM c
"""
