"""Feature jobs: die table to wafer table to lot table, written partitioned."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from probelake.operators import control, training
from probelake.operators import features as feat
from probelake.sources import tables
from probelake.sources.schemas import MANAGED_TABLES

log = logging.getLogger("probelake")

FEATURE_PARTITIONS = MANAGED_TABLES["wafer_features"][1]


def die_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "die_results")


def wafer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wafer feature table computed from the die table, without storing it."""
    return feat.wafer_features(die_table(spark, data_dir))


def write_wafer_features(
    spark: SparkSession, die: DataFrame, out_path: str, fmt: str = "parquet"
) -> tuple[int, int]:
    """Replace the wafer feature table at ``out_path``; return (die rows read, wafer rows written)."""
    die_rows = die.count()
    log.info("read %d die rows", die_rows)
    written = tables.write_partitioned(
        feat.wafer_features(die), out_path, FEATURE_PARTITIONS, mode="overwrite", fmt=fmt,
        label="wafer rows",
    )
    return die_rows, written


def read_wafer_features(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the wafer table back; files with more columns than the contract are accepted."""
    return tables.read_managed(spark, path, "wafer_features", fmt=fmt)


def wafer_features_build(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build and store the wafer feature table from ``data_dir``'s die table, then read it back."""
    out = out_path or tables.fresh_location(spark, "wafer_features")
    write_wafer_features(spark, die_table(spark, data_dir), out)
    return read_wafer_features(spark, out)


def lot_features_build(
    spark: SparkSession,
    data_dir: str,
    wafer_path: str | None = None,
    out_path: str | None = None,
) -> DataFrame:
    """Roll the stored wafer table up to lots and store the lot table.

    Without ``wafer_path`` the wafer table is built first from ``data_dir``.
    """
    if wafer_path is None:
        wafer_path = tables.fresh_location(spark, "wafer_features")
        write_wafer_features(spark, die_table(spark, data_dir), wafer_path)
    lots = feat.lot_features(read_wafer_features(spark, wafer_path))
    out = out_path or tables.fresh_location(spark, "lot_features")
    tables.write_partitioned(lots, out, FEATURE_PARTITIONS, mode="overwrite", label="lot rows")
    return tables.read_managed(spark, out, "lot_features")


def incremental_features(
    spark: SparkSession, die: DataFrame, existing: DataFrame, day: str, out_path: str | None = None
) -> DataFrame:
    """Refresh the wafer table for one ingestion day and store the merged table at a new location.

    Wafers that received rows on ``day`` (UTC) are recomputed from all their
    rows ingested up to the end of that day; all other rows of ``existing`` are
    kept. A recomputed wafer may move to another date partition.
    """
    from probelake.functions.timeparts import shift_days, utc_timestamp
    from probelake.operators.upkeep import merge_by_key
    from pyspark.sql import functions as F

    start = utc_timestamp(day)
    end = shift_days(start, 1)
    ingested = F.col("ingestion_timestamp")
    touched = die.where((ingested >= start) & (ingested < end)).select("lot_id", "wafer_id").distinct()
    rows = die.where(ingested < end).join(touched, ["lot_id", "wafer_id"], "left_semi")
    merged = merge_by_key(existing, feat.wafer_features(rows))
    out = out_path or tables.fresh_location(spark, "wafer_features_refreshed")
    tables.write_partitioned(merged, out, FEATURE_PARTITIONS, mode="overwrite", label="wafer rows")
    return read_wafer_features(spark, out)


def append_wafer_features(spark: SparkSession, wafers: DataFrame, path: str) -> DataFrame:
    """Append wafers to the feature table at ``path``, whose files may lack newer feature columns, and read it back.

    Wafers stored before a feature existed have NULL there.
    """
    tables.append_wider(wafers, path, FEATURE_PARTITIONS, label="wafer rows")
    return read_wafer_features(spark, path)


def time_based_split(spark: SparkSession, data_dir: str, year_start: str = "2026-02-02", month_days: int = 10) -> DataFrame:
    """Wafers split by test time: the year's first nine months train, two validate, the last tests."""
    return training.split_by_period(wafer_table(spark, data_dir), year_start, month_days)


def lot_yield_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly lot yield per device with control limits from all earlier lots."""
    return control.lot_yield_trend(feat.lot_features(wafer_table(spark, data_dir)))


def features_as_of(history: DataFrame, as_of: str) -> DataFrame:
    """The wafer table as it stood at ``as_of`` from an append-only history tagged with ``version_ts``."""
    from probelake.operators.upkeep import latest_versions

    return latest_versions(history, as_of).select(*MANAGED_TABLES["wafer_features"][0].fieldNames())
