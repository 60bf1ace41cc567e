"""Wafer and lot features from die rows.

:func:`wafer_features` computes the whole wafer table in one aggregate after one
window: the window adds each wafer's extent (``max_x``, ``max_y`` over
``(lot_id, wafer_id)``), and the aggregate on ``(lot_id, wafer_id, device)``
reuses the window's hash partitioning, so the plan has a single shuffle. Bin
histograms and percentiles come from arrays collected per wafer; a wafer holds at
most its grid of die times the number of probe passes, so these arrays are
bounded by the physical wafer, not by the size of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelake.functions.quantiles import nearest_rank
from probelake.functions.timeparts import date_parts
from probelake.sources.schemas import CORE_TESTS, WAFER_FEATURES, WAFER_KEY

EDGE_WIDTH = 2
PASS_BIN = 1


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def with_wafer_extent(die: DataFrame, extra_keys=()) -> DataFrame:
    """Add ``max_x`` and ``max_y``, taken over all rows of ``(lot_id, wafer_id)``.

    The extent deliberately ignores ``device``: a wafer id names one physical
    wafer whatever device string its rows carry.
    """
    w = Window.partitionBy("lot_id", "wafer_id", *extra_keys)
    return die.withColumns({"max_x": F.max("die_x").over(w), "max_y": F.max("die_y").over(w)})


def zone_flags(edge_width: int = EDGE_WIDTH) -> dict[str, Column]:
    """Edge and quadrant membership of a die, given ``max_x`` and ``max_y``.

    A die is on the edge within ``edge_width`` of the low side or of the wafer's
    extent. Quadrants split at half the extent; a die on a midline goes low.
    """
    x, y = F.col("die_x"), F.col("die_y")
    low_x = x <= F.col("max_x") / 2
    low_y = y <= F.col("max_y") / 2
    edge = (
        (x < edge_width)
        | (x > F.col("max_x") - edge_width)
        | (y < edge_width)
        | (y > F.col("max_y") - edge_width)
    )
    return {
        "_edge": edge,
        "_q1": low_x & low_y,
        "_q2": ~low_x & low_y,
        "_q3": low_x & ~low_y,
        "_q4": ~low_x & ~low_y,
    }


def _bin_histogram(bins: Column) -> Column:
    """``array<struct<bin, bin_count>>`` of the bins in an array, ascending by bin."""
    return F.transform(
        F.array_sort(F.array_distinct(bins)),
        lambda b: F.struct(
            b.alias("bin"), F.size(F.filter(bins, lambda x: x == b)).cast("long").alias("bin_count")
        ),
    )


def wafer_features(die: DataFrame, tests=CORE_TESTS, edge_width: int = EDGE_WIDTH, extra_keys=()) -> DataFrame:
    """One row per ``(lot_id, wafer_id, device)`` with yield, bins, zones and test statistics.

    Every row counts, repeats and re-probes included. Test values are read under
    their exact map key; absent and NULL values are skipped. ``extra_keys``
    computes the table separately per value of those columns (for example per
    snapshot of a history); they are returned first.
    """
    extra_keys = list(extra_keys)
    passed = F.col("bin") == PASS_BIN
    flags = zone_flags(edge_width)
    # The wanted values leave the measurement map before the shuffle, so that it does not carry whole maps.
    slim = die.select(
        *extra_keys,
        *WAFER_KEY,
        "die_x",
        "die_y",
        "bin",
        "test_time_ms",
        "test_timestamp",
        *[F.col("parametric_tests")[t].cast("double").alias(f"_t_{t}") for t in tests],
    )
    staged = with_wafer_extent(slim, extra_keys).select("*", passed.alias("_pass"), *[expr.alias(name) for name, expr in flags.items()])
    p = F.col("_pass")
    aggs = [
        F.count(F.lit(1)).alias("total_die"),
        F.size(F.collect_set("die_x")).cast("long").alias("wafer_width"),
        F.size(F.collect_set("die_y")).cast("long").alias("wafer_height"),
        _count_if(p).alias("passed_die"),
        _count_if(~p).alias("failed_die"),
        F.avg("test_time_ms").alias("avg_test_time_ms"),
        F.max("test_timestamp").alias("last_test_timestamp"),
        F.collect_list("bin").alias("_bins"),
        _count_if(F.col("_edge") & p).alias("edge_passed"),
        _count_if(F.col("_edge")).alias("edge_total"),
        _count_if(~F.col("_edge") & p).alias("_center_passed"),
        _count_if(~F.col("_edge")).alias("_center_total"),
    ]
    for q in range(1, 5):
        aggs += [
            _count_if(F.col(f"_q{q}") & p).alias(f"_q{q}_passed"),
            _count_if(F.col(f"_q{q}")).alias(f"_q{q}_total"),
        ]
    for t in tests:
        v = F.col(f"_t_{t}")
        aggs += [
            F.avg(v).alias(f"parametric_mean_{t}"),
            F.stddev_samp(v).alias(f"parametric_std_{t}"),
            F.min(v).alias(f"parametric_min_{t}"),
            F.max(v).alias(f"parametric_max_{t}"),
            F.array_sort(F.collect_list(v)).alias(f"_sorted_{t}"),
        ]
    grouped = staged.groupBy(*extra_keys, *WAFER_KEY).agg(*aggs)

    out = {
        "wafer_yield": _ratio(F.col("passed_die"), F.col("total_die")),
        "bin_distribution": _bin_histogram(F.col("_bins")),
        "edge_die_yield": _ratio(F.col("edge_passed"), F.col("edge_total")),
        "center_die_yield": _ratio(F.col("_center_passed"), F.col("_center_total")),
        "feature_timestamp": F.current_timestamp(),
        **date_parts("last_test_timestamp"),
    }
    for t in tests:
        out[f"parametric_p5_{t}"] = nearest_rank(F.col(f"_sorted_{t}"), 0.05)
        out[f"parametric_p95_{t}"] = nearest_rank(F.col(f"_sorted_{t}"), 0.95)
    for q in range(1, 5):
        out[f"quadrant_q{q}_yield"] = _ratio(F.col(f"_q{q}_passed"), F.col(f"_q{q}_total"))
    result = grouped.withColumns(out)
    if tuple(tests) == CORE_TESTS:
        return result.select(
            *extra_keys, *[F.col(f.name).cast(f.dataType).alias(f.name) for f in WAFER_FEATURES.fields]
        )
    keep = [c for c in result.columns if not c.startswith("_")]
    return result.select(*keep)


def lot_features(wafers: DataFrame) -> DataFrame:
    """One row per ``(lot_id, device)`` rolled up from wafer features.

    Lot yield is the unweighted mean of wafer yields. All aggregates are
    partial-aggregation friendly, so a lot with a very large share of the wafers
    is combined map-side before the shuffle.
    """
    grouped = wafers.groupBy("lot_id", "device").agg(
        F.count(F.lit(1)).alias("total_wafers"),
        F.avg("wafer_yield").alias("lot_avg_yield"),
        F.stddev_samp("wafer_yield").alias("lot_yield_std"),
        F.min("wafer_yield").alias("lot_min_yield"),
        F.max("wafer_yield").alias("lot_max_yield"),
        F.avg("edge_die_yield").alias("lot_avg_edge_yield"),
        F.avg("center_die_yield").alias("lot_avg_center_yield"),
        F.sum("total_die").cast("long").alias("lot_total_die"),
        F.sum("passed_die").cast("long").alias("lot_passed_die"),
        F.max("last_test_timestamp").alias("lot_completion_time"),
    )
    return grouped.withColumns(
        {"feature_timestamp": F.current_timestamp(), **date_parts("lot_completion_time")}
    )


LOT_FEATURES_SQL = """
SELECT lot_id, device, count(*) AS total_wafers, avg(wafer_yield) AS lot_avg_yield, stddev_samp(wafer_yield) AS lot_yield_std,
       min(wafer_yield) AS lot_min_yield, max(wafer_yield) AS lot_max_yield, avg(edge_die_yield) AS lot_avg_edge_yield,
       avg(center_die_yield) AS lot_avg_center_yield, sum(total_die) AS lot_total_die, sum(passed_die) AS lot_passed_die,
       max(last_test_timestamp) AS lot_completion_time, year(timezone('UTC', max(last_test_timestamp))) AS year,
       month(timezone('UTC', max(last_test_timestamp))) AS month, day(timezone('UTC', max(last_test_timestamp))) AS day
FROM wafer_features GROUP BY lot_id, device
"""
