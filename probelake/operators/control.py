"""Control charts over lots: is a week's yield within what earlier lots led to expect?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelake.operators.serving import week_start

#: Yields this close to a limit count as inside it.
TOLERANCE = 1e-9


def _merged(weeks: Column) -> Column:
    """Number, mean and squared deviations of all lots behind an array of weekly ``(n, mean, m2)``.

    Moments are merged pairwise, which keeps equal yields at exactly no deviation.
    """
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("m2"))

    def add(all_: Column, week: Column) -> Column:
        n = all_["n"] + week["n"]
        step = week["mean"] - all_["mean"]
        return F.struct(
            n.alias("n"),
            (all_["mean"] + step * week["n"] / n).alias("mean"),
            (all_["m2"] + week["m2"] + step * step * all_["n"] * week["n"] / n).alias("m2"),
        )

    return F.aggregate(weeks, start, add)


def lot_yield_trend(lots: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Per device and week (by completion, Mondays in UTC): the lots' mean yield and the limits that earlier weeks set.

    The limits lie ``sigmas`` sample standard deviations around the mean of every
    lot of earlier weeks, and need two of them. Only one row per week is carried
    from week to week, so a chart costs no more for a device with many lots.
    """
    dated = lots.select("device", "lot_id", "lot_avg_yield", week_start("lot_completion_time").alias("week_start"))
    weekly = dated.groupBy("device", "week_start").agg(
        F.count(F.lit(1)).alias("lots"),
        F.avg("lot_avg_yield").alias("mean_lot_yield"),
        F.struct(
            F.count("lot_avg_yield").alias("n"),
            F.coalesce(F.avg("lot_avg_yield"), F.lit(0.0)).alias("mean"),
            F.coalesce(F.var_pop("lot_avg_yield") * F.count("lot_avg_yield"), F.lit(0.0)).alias("m2"),
        ).alias("_week"),
    )
    earlier = Window.partitionBy("device").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    base = _merged(F.filter(F.collect_list("_week").over(earlier), lambda w: w["n"] > 0))
    known = weekly.withColumn("_base", base)
    center = F.when(F.col("_base.n") > 0, F.col("_base.mean"))
    spread = F.when(F.col("_base.n") > 1, sigmas * F.sqrt(F.col("_base.m2") / (F.col("_base.n") - 1)))
    limits = known.select(
        "device",
        "week_start",
        "lots",
        "mean_lot_yield",
        F.col("_base.n").alias("baseline_lots"),
        center.alias("center_line"),
        (center - spread).alias("lower_limit"),
        (center + spread).alias("upper_limit"),
    )
    outside = (F.col("lot_avg_yield") < F.col("lower_limit") - TOLERANCE) | (F.col("lot_avg_yield") > F.col("upper_limit") + TOLERANCE)
    keys = ["device", "week_start"]
    flagged = dated.join(limits.select(*keys, "lower_limit", "upper_limit"), keys).where(outside)
    named = flagged.groupBy(*keys).agg(F.array_sort(F.collect_list("lot_id")).alias("out_of_control"))
    return limits.join(named, keys, "left").withColumn(
        "out_of_control", F.coalesce("out_of_control", F.array().cast("array<string>"))
    )


LOT_YIELD_TREND_SQL = """
WITH lots AS (
  SELECT device, lot_id, avg(wafer_yield) AS y, CAST(date_trunc('week', max(last_test_timestamp)) AS DATE) AS week_start
  FROM wafer_features GROUP BY device, lot_id
), weeks AS (
  SELECT device, week_start, count(*) AS lots, avg(y) AS mean_lot_yield FROM lots GROUP BY ALL
), limits AS (
  SELECT w.device, w.week_start, w.lots, w.mean_lot_yield, count(e.y) AS baseline_lots, avg(e.y) AS center_line,
         avg(e.y) - 3 * stddev_samp(e.y) AS lower_limit, avg(e.y) + 3 * stddev_samp(e.y) AS upper_limit
  FROM weeks w LEFT JOIN lots e ON e.device = w.device AND e.week_start < w.week_start
  GROUP BY ALL
)
SELECT *, coalesce((
    SELECT list(lot_id ORDER BY lot_id) FROM lots
    WHERE lots.device = l.device AND lots.week_start = l.week_start
      AND (y < lower_limit - 1e-9 OR y > upper_limit + 1e-9)), []) AS out_of_control
FROM limits l
"""


def retest_recovery(die: DataFrame) -> DataFrame:
    """Per lot and device: how many die passed only when probed again, and how many failed only then.

    A die's first row is its earliest test, its last the one that
    :func:`probelake.operators.upkeep.dedupe_die` keeps. Both come from one partial
    aggregate per die, so repeated loads shrink before the shuffle.
    """
    order = ["test_timestamp", "ingestion_timestamp", "stdf_filename"]
    passes = F.col("bin") == 1
    rows = die.groupBy("lot_id", "wafer_id", "die_x", "die_y").agg(
        F.min_by(passes, F.struct(*order)).alias("_first"),
        F.max_by(F.struct(passes.alias("passes"), "device"), F.struct(*order)).alias("_last"),
        (F.min("test_timestamp") != F.max("test_timestamp")).alias("_retested"),
    )
    last = F.col("_last.passes")
    counts = rows.groupBy("lot_id", F.col("_last.device").alias("device")).agg(
        F.count(F.lit(1)).alias("total_die"),
        F.count_if("_retested").alias("retested_die"),
        F.count_if(~F.col("_first") & last).alias("recovered_die"),
        F.count_if(F.col("_first") & ~last).alias("lost_die"),
        F.count_if("_first").alias("_passed_first"),
        F.count_if(last).alias("_passed_last"),
    )
    return counts.select(
        "lot_id", "device", "total_die", "retested_die", "recovered_die", "lost_die",
        (F.col("_passed_first") / F.col("total_die")).alias("first_pass_yield"),
        (F.col("_passed_last") / F.col("total_die")).alias("final_yield"),
    )


RETEST_RECOVERY_SQL = """
WITH ranked AS (
  SELECT lot_id, device, bin = 1 AS ok, (lot_id, wafer_id, die_x, die_y) AS die, test_timestamp,
         row_number() OVER (PARTITION BY lot_id, wafer_id, die_x, die_y
                            ORDER BY test_timestamp, ingestion_timestamp, stdf_filename) AS up,
         row_number() OVER (PARTITION BY lot_id, wafer_id, die_x, die_y
                            ORDER BY test_timestamp DESC, ingestion_timestamp DESC, stdf_filename DESC) AS down
  FROM die_results
), die AS (
  SELECT max(lot_id) AS lot_id, max(device) FILTER (down = 1) AS device, count(DISTINCT test_timestamp) > 1 AS again,
         bool_or(ok) FILTER (up = 1) AS first, bool_or(ok) FILTER (down = 1) AS last
  FROM ranked GROUP BY die
)
SELECT lot_id, device, count(*) AS total_die, count(*) FILTER (again) AS retested_die,
       count(*) FILTER (NOT first AND last) AS recovered_die, count(*) FILTER (first AND NOT last) AS lost_die,
       count(*) FILTER (first) / count(*) AS first_pass_yield, count(*) FILTER (last) / count(*) AS final_yield
FROM die GROUP BY lot_id, device
"""
