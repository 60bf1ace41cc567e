"""Composite views and evaluations built from several tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.functions.timeparts import utc_date
from probelake.operators import alerting, spatial, stats
from probelake.operators import features as feat
from probelake.plans.features import die_table
from probelake.sources import tables
from probelake.sources.schemas import CORE_TESTS, WAFER_KEY


def unified_wafer_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wafer features with their spatial pattern and the day's statistics of the core tests.

    Patterns join on the wafer key; test statistics join on the device and the
    UTC date of the wafer's last test, pivoted to one mean and std column per
    core test (the pivot values are listed, so no extra job discovers them).
    """
    die = die_table(spark, data_dir)
    wafers = feat.wafer_features(die)
    patterns = spatial.spatial_pattern(die).select(*WAFER_KEY, "pattern_type", "pattern_confidence")
    daily = (
        stats.daily_moments(stats.test_values(die))
        .where(F.col("test_name").isin(list(CORE_TESTS)))
        .groupBy("device", "test_date")
        .pivot("test_name", list(CORE_TESTS))
        .agg(F.first("mean").alias("day_mean"), F.first("std").alias("day_std"))
    )
    return (
        wafers.join(patterns, list(WAFER_KEY), "left")
        .withColumn("test_date", utc_date("last_test_timestamp"))
        .join(daily, ["device", "test_date"], "left")
    )


def alert_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending and firing episodes of every platform alert rule."""
    return alerting.alert_evaluation(
        tables.read_table(spark, data_dir, "metric_samples"), tables.read_table(spark, data_dir, "served_predictions")
    )
