"""Jobs over the die table and the wafer features computed from it.

Each job takes the session and the folder holding the source tables and returns
its result as a DataFrame; jobs that store tables write under the shared folder
named by ``spark.checkpoint.dir`` and return what they stored, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.operators import features as feat
from probelake.operators import control, quality, reports, similarity, spatial, upkeep
from probelake.plans.features import FEATURE_PARTITIONS, die_table, wafer_table, write_wafer_features
from probelake.sources import tables
from probelake.sources.schemas import DIE_RESULTS

log = logging.getLogger("probelake")


def device_yield_summary(spark: SparkSession, data_dir: str, year=None, month=None) -> DataFrame:
    """Wafer yield per device, optionally for one UTC year and month."""
    return reports.device_yield_summary(wafer_table(spark, data_dir), year, month)


def daily_device_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yield trend per device and day."""
    return reports.daily_device_yield(wafer_table(spark, data_dir))


def lot_bin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin counts and shares per lot."""
    return reports.lot_bin_counts(die_table(spark, data_dir))


def yield_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wafer yields per device in twenty 5% buckets."""
    return reports.yield_histogram(wafer_table(spark, data_dir))


def worst_wafers(spark: SparkSession, data_dir: str, device="DX7100", first_day="2026-03-01",
                 last_day="2026-03-31", k=100) -> DataFrame:
    """The lowest-yield wafers of one device in a date range."""
    return reports.worst_wafers(wafer_table(spark, data_dir), device, first_day, last_day, k)


def permitted_rows(spark: SparkSession, data_dir: str, as_of="2026-06-02T00:00:00Z") -> DataFrame:
    """Wafer rows visible to each user through active device grants."""
    grants = tables.read_table(spark, data_dir, "access_grants")
    return reports.permitted_rows(wafer_table(spark, data_dir), grants, as_of)


def table_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n die rows in a stable order."""
    return reports.table_preview(die_table(spark, data_dir), n)


def majority_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common bin and bin histogram per wafer."""
    return spatial.majority_bin(die_table(spark, data_dir))


def similar_wafers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five wafers of the same device whose failure maps are most like each wafer's own."""
    return similarity.similar_wafers(spatial.wafer_map_vector(die_table(spark, data_dir)))


def wafer_map_vector(spark: SparkSession, data_dir: str, grid: int = 8) -> DataFrame:
    """Coarse fail-rate map per wafer."""
    return spatial.wafer_map_vector(die_table(spark, data_dir), grid)


def radial_zone_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer-ring and central-zone yield per wafer."""
    devices = tables.read_table(spark, data_dir, "devices")
    return spatial.radial_zone_yield(die_table(spark, data_dir), devices)


def spatial_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure-pattern label and confidence per wafer."""
    return spatial.spatial_pattern(die_table(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str, min_rows=100, max_null_share=0.1) -> DataFrame:
    """Every pre-training check of the wafer feature table."""
    return quality.quality_gate(wafer_table(spark, data_dir), min_rows, max_null_share)


def contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the die data contract per device."""
    devices = tables.read_table(spark, data_dir, "devices")
    return quality.contract_check(die_table(spark, data_dir), devices)


def quarantine_rows(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Wafers split into clean rows and rejects with reasons, each stored apart."""
    devices = tables.read_table(spark, data_dir, "devices")
    out = out_path or tables.fresh_location(spark, "quarantine")
    verdicts = quality.quarantine_rows(die_table(spark, data_dir), devices)
    verdicts.write.mode("overwrite").partitionBy("clean").parquet(out)
    log.info("quarantine: clean wafers in %s/clean=true, rejects in %s/clean=false", out, out)
    return spark.read.schema(verdicts.schema).parquet(out).select(*verdicts.columns)


def limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of measured die within each candidate limit set."""
    limits = tables.read_table(spark, data_dir, "test_limits")
    return quality.limit_sweep(die_table(spark, data_dir), limits)


def dedupe_die(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per physical die, the latest test."""
    return upkeep.dedupe_die(die_table(spark, data_dir))


def retest_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-pass against final yield per lot."""
    return control.retest_recovery(die_table(spark, data_dir))


def purge_rows(
    spark: SparkSession,
    data_dir: str,
    lots=("QMON001",),
    as_of="2026-06-02",
    retention_days=90,
    out_root: str | None = None,
    table_name: str = "probelake_raw_die",
) -> DataFrame:
    """Remove named lots and expired rows from the die table, and the lots from the feature tables.

    The purged tables are written to a new location and the catalog table
    ``table_name`` is pointed at the purged die table, which is how readers
    switch to it; the returned rows are read through that name.
    """
    root = out_root or tables.fresh_location(spark, "purged")
    die = die_table(spark, data_dir)
    kept = upkeep.with_test_date_parts(upkeep.purge_rows(die, lots, as_of, retention_days))
    tables.write_partitioned(kept, f"{root}/raw_die", FEATURE_PARTITIONS, mode="overwrite", label="die rows")

    wafer_path = f"{root}/wafer_features_source"
    write_wafer_features(spark, die, wafer_path)
    wafers = tables.read_managed(spark, wafer_path, "wafer_features")
    tables.write_partitioned(
        upkeep.purge_lots(wafers, lots), f"{root}/wafer_features", FEATURE_PARTITIONS, mode="overwrite",
        label="wafer rows",
    )
    lots_table = feat.lot_features(wafers)
    tables.write_partitioned(
        upkeep.purge_lots(lots_table, lots), f"{root}/lot_features", FEATURE_PARTITIONS, mode="overwrite",
        label="lot rows",
    )
    tables.switch_table(spark, table_name, f"{root}/raw_die", _raw_die_schema(), FEATURE_PARTITIONS)
    return spark.table(table_name).select(*DIE_RESULTS.fieldNames())


def _raw_die_schema():
    from probelake.sources.schemas import RAW_DIE

    return RAW_DIE


def cluster_rewrite(
    spark: SparkSession, data_dir: str, out_path: str | None = None, table_name: str = "probelake_raw_die_clustered"
) -> DataFrame:
    """Rewrite the die table clustered by device and lot into a new location and point ``table_name`` at it."""
    die = die_table(spark, data_dir)
    before = len(die.inputFiles())
    out = out_path or tables.fresh_location(spark, "die_clustered")
    laid_out = upkeep.clustered(upkeep.with_test_date_parts(die))
    laid_out.write.mode("overwrite").partitionBy(*FEATURE_PARTITIONS).parquet(out)
    tables.switch_table(spark, table_name, out, _raw_die_schema(), FEATURE_PARTITIONS)
    stored = spark.table(table_name)
    log.info("cluster_rewrite: %d files before, %d after", before, len(stored.inputFiles()))
    return stored.select(*DIE_RESULTS.fieldNames())


def backfill_die_load(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Append decoded die rows to the die table with contract types, partitioned by test date and device."""
    out = out_path or tables.fresh_location(spark, "raw_die")
    rows = upkeep.with_test_date_parts(die_table(spark, data_dir))
    tables.write_partitioned(rows, out, FEATURE_PARTITIONS, mode="append", label="die rows")
    return tables.read_managed(spark, out, "raw_die")


def create_feature_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Create the four managed tables empty and check the die table against the raw contract.

    Returns one row per table: its location, partition columns, column count and
    NOT NULL columns, plus how many rows of the source die table would violate
    the raw table's NOT NULL columns.
    """
    out = root or tables.fresh_location(spark, "tables")
    listing = tables.create_tables(spark, out)
    die = die_table(spark, data_dir)
    required = [f.name for f in DIE_RESULTS.fields if f.name in _required_raw()]
    bad = die.agg(F.count_if(F.greatest(*[F.col(c).isNull() for c in required])).alias("n")).first()["n"]
    return listing.withColumn(
        "source_rows_violating", F.when(F.col("table_name") == "raw_die", F.lit(int(bad))).cast("long")
    )


def _required_raw():
    from probelake.sources.schemas import RAW_DIE

    return {f.name for f in RAW_DIE.fields if not f.nullable}
