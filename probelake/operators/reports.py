"""Yield reports over wafer features and die rows.

All of these are grouped aggregates or filters; none needs Python on executors.
Small reference tables (grants, devices) are joined with plain equi-joins:
adaptive execution turns them into broadcast joins once it has measured their
size, and splits a skewed partition otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probelake.functions.timeparts import shift_days, utc_date, utc_timestamp

DIE_ORDER = ("lot_id", "wafer_id", "die_x", "die_y", "test_timestamp", "stdf_filename", "ingestion_timestamp")


def device_yield_summary(wafers: DataFrame, year: int | None = None, month: int | None = None) -> DataFrame:
    """Per device: wafer count and mean, min and max wafer yield, optionally for one UTC year/month."""
    day = utc_date("last_test_timestamp")
    if year is not None:
        wafers = wafers.where(F.year(day) == year)
    if month is not None:
        wafers = wafers.where(F.month(day) == month)
    return wafers.groupBy("device").agg(
        F.count(F.lit(1)).alias("wafers"),
        F.avg("wafer_yield").alias("avg_yield"),
        F.min("wafer_yield").alias("min_yield"),
        F.max("wafer_yield").alias("max_yield"),
    )


def daily_device_yield(wafers: DataFrame) -> DataFrame:
    """Per device and UTC day: wafers, unweighted mean wafer yield and pooled die yield."""
    return (
        wafers.withColumn("day", utc_date("last_test_timestamp"))
        .groupBy("device", "day")
        .agg(
            F.count(F.lit(1)).alias("wafers"),
            F.avg("wafer_yield").alias("mean_wafer_yield"),
            F.try_divide(F.sum("passed_die").cast("double"), F.sum("total_die").cast("double")).alias("die_yield"),
        )
    )


def lot_bin_counts(die: DataFrame) -> DataFrame:
    """Per lot, device and bin: die rows and their share of the lot's rows."""
    counts = die.groupBy("lot_id", "device", "bin").agg(F.count(F.lit(1)).alias("die_count"))
    lot_rows = F.sum("die_count").over(Window.partitionBy("lot_id", "device"))
    return counts.withColumn("share", F.col("die_count") / lot_rows)


def yield_histogram(wafers: DataFrame, buckets: int = 20) -> DataFrame:
    """Wafers per device in equal-width yield buckets, all buckets listed.

    The bucket comes from the integer counts behind the yield, so a yield such as
    0.35 lands in its bucket exactly; a yield of 1 joins the top bucket.
    """
    bucket = F.least(
        F.lit(buckets).cast("long"),
        F.expr(f"(passed_die * {buckets}) div total_die") + 1,
    )
    counts = wafers.groupBy("device", bucket.cast("int").alias("bucket")).agg(F.count(F.lit(1)).alias("wafers"))
    grid = (
        wafers.select("device")
        .distinct()
        .select("device", F.explode(F.sequence(F.lit(1), F.lit(buckets))).alias("bucket"))
    )
    return grid.join(counts, ["device", "bucket"], "left").select(
        "device",
        "bucket",
        ((F.col("bucket") - 1) / float(buckets)).alias("bucket_low"),
        F.coalesce(F.col("wafers"), F.lit(0).cast("long")).alias("wafers"),
    )


def worst_wafers(
    wafers: DataFrame,
    device: str = "DX7100",
    first_day: str = "2026-03-01",
    last_day: str = "2026-03-31",
    k: int = 100,
) -> DataFrame:
    """The ``k`` lowest-yield wafers of a device tested in a UTC date range, ranked.

    The range is applied as timestamp bounds so it can prune storage; the
    top-k runs as a distributed take-ordered, and only the ``k`` winners are ranked.
    """
    lo = utc_timestamp(first_day)
    hi = shift_days(utc_timestamp(last_day), 1)
    order = [F.col("wafer_yield").asc(), F.col("lot_id").asc(), F.col("wafer_id").asc()]
    top = (
        wafers.where(
            (F.col("device") == device)
            & (F.col("last_test_timestamp") >= lo)
            & (F.col("last_test_timestamp") < hi)
        )
        .select("lot_id", "wafer_id", "device", "wafer_yield", "total_die", "last_test_timestamp")
        .orderBy(*order)
        .limit(k)
    )
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def permitted_rows(wafers: DataFrame, grants: DataFrame, as_of: str = "2026-06-02T00:00:00Z") -> DataFrame:
    """Wafer rows each user may see through an active grant on the wafer's device."""
    active = (
        grants.where(F.col("revoked_at").isNull() | (F.col("revoked_at") > utc_timestamp(as_of)))
        .select("user_id", "device")
        .distinct()
    )
    return active.join(wafers.select("lot_id", "wafer_id", "device", "wafer_yield"), "device").select(
        "user_id", "lot_id", "wafer_id", "device", "wafer_yield"
    )


def table_preview(die: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` die rows in a stable order (distributed take-ordered)."""
    return die.orderBy(*[F.col(c).asc() for c in DIE_ORDER]).limit(n)


DEVICE_YIELD_SUMMARY_SQL = """
SELECT device, count(*) AS wafers, avg(wafer_yield) AS avg_yield,
       min(wafer_yield) AS min_yield, max(wafer_yield) AS max_yield
FROM wafer_features
GROUP BY device
"""

DAILY_DEVICE_YIELD_SQL = """
SELECT device, CAST(timezone('UTC', last_test_timestamp) AS DATE) AS day, count(*) AS wafers,
       avg(wafer_yield) AS mean_wafer_yield,
       sum(passed_die) / sum(total_die) AS die_yield
FROM wafer_features
GROUP BY ALL
"""

LOT_BIN_COUNTS_SQL = """
SELECT lot_id, device, bin, count(*) AS die_count,
       count(*) / sum(count(*)) OVER (PARTITION BY lot_id, device) AS share
FROM die_results
GROUP BY lot_id, device, bin
"""

YIELD_HISTOGRAM_SQL = """
WITH b AS (
  SELECT device, CAST(least(20, floor(passed_die * 20 / total_die) + 1) AS INTEGER) AS bucket
  FROM wafer_features
), g AS (
  SELECT device, CAST(unnest(range(1, 21)) AS INTEGER) AS bucket FROM (SELECT DISTINCT device FROM b)
)
SELECT g.device, g.bucket, (g.bucket - 1) / 20 AS bucket_low, count(b.bucket) AS wafers
FROM g LEFT JOIN b ON g.device = b.device AND g.bucket = b.bucket
GROUP BY g.device, g.bucket
"""

WORST_WAFERS_SQL = """
SELECT lot_id, wafer_id, device, wafer_yield, total_die, last_test_timestamp,
       CAST(row_number() OVER (ORDER BY wafer_yield, lot_id, wafer_id) AS INTEGER) AS rank
FROM wafer_features
WHERE device = 'DX7100'
  AND CAST(timezone('UTC', last_test_timestamp) AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
QUALIFY rank <= 100
"""

PERMITTED_ROWS_SQL = """
WITH g AS (
  SELECT DISTINCT user_id, device FROM access_grants
  WHERE revoked_at IS NULL OR revoked_at > TIMESTAMPTZ '2026-06-02 00:00:00+00'
)
SELECT g.user_id, w.lot_id, w.wafer_id, w.device, w.wafer_yield
FROM g JOIN wafer_features w ON g.device = w.device
"""

TABLE_PREVIEW_SQL = """
SELECT * FROM die_results
ORDER BY lot_id, wafer_id, die_x, die_y, test_timestamp, stdf_filename, ingestion_timestamp
LIMIT 20
"""
