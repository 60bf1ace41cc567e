"""Jobs over scraped metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probelake.operators import series
from probelake.sources import tables


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "metric_samples")


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Increase, rate and instant rate of every counter sample over 5 minutes."""
    return series.counter_rate(_samples(spark, data_dir))


def resource_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU, memory and disk use per host and minute."""
    return series.resource_utilization(_samples(spark, data_dir))


def service_down_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service-down episodes that reach their alert."""
    return series.service_down_alerts(_samples(spark, data_dir))


def quality_failure_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed share of quality checks over the past hour, per stack and minute."""
    return series.quality_failure_ratio(_samples(spark, data_dir))
