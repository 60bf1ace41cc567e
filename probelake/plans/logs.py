"""Jobs searching the service logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probelake.operators import logs
from probelake.sources import tables


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.parse_records(tables.read_table(spark, data_dir, "service_logs"))


def recent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error records of the last 24 hours of the log."""
    return logs.recent_errors(_records(spark, data_dir))


def lot_request_trace(spark: SparkSession, data_dir: str, lot: str = "QMON001") -> DataFrame:
    """Scoring-service records mentioning one lot."""
    return logs.lot_request_trace(_records(spark, data_dir), lot)


def slow_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-job records that took longer than 10 seconds."""
    return logs.slow_jobs(_records(spark, data_dir))


def errors_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error record counts per user."""
    return logs.errors_by_user(_records(spark, data_dir))
