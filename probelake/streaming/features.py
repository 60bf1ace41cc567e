"""The wafer feature table, kept current while die results stream in.

Edge and quadrant features depend on the whole wafer, and percentiles on all of its
values, so a wafer that receives die is computed anew from all its rows. Both the
stored die and the feature table are partitioned by a hash of the wafer: a
micro-batch reads and replaces only the partitions that its wafers fall into, and a
wafer whose latest test moves to another day keeps its place, so its old row is gone.

Each micro-batch writes its die to a folder named by its id and replaces whole
feature partitions. A batch that is repeated after a failure therefore ends in the
same tables.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelake.operators.features import wafer_features
from probelake.sources import tables
from probelake.sources.schemas import DIE_RESULTS, WAFER_FEATURES
from probelake.streaming.sources import run_available, table_stream

WAFER = ["lot_id", "wafer_id"]
_BUCKET = T.StructField("bucket", T.IntegerType())
STORED_DIE = T.StructType([*DIE_RESULTS.fields, T.StructField("batch", T.LongType()), _BUCKET])
STORED_FEATURES = T.StructType([*WAFER_FEATURES.fields, _BUCKET])
#: Partitions of both tables. A batch should touch few of them: take some times the wafers that arrive per batch.
BUCKETS = 256


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(*WAFER), F.lit(buckets)).cast("int").alias("bucket")


def _stored(spark: SparkSession, path: str, schema, buckets: list[int]) -> DataFrame | None:
    """Rows of the table at ``path`` in ``buckets``; None before its first batch."""
    try:
        return spark.read.schema(schema).parquet(path).where(F.col("bucket").isin(buckets))
    except AnalysisException:
        return None


def refresh_features(batch: DataFrame, batch_id: int, root: str, buckets: int = BUCKETS) -> None:
    """Store the die of one micro-batch and bring the features of their wafers up to date."""
    spark = batch.sparkSession
    batch.withColumn("bucket", _bucket(buckets)).hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(
        f"{root}/die/batch={batch_id}"
    )
    touched = spark.read.schema(T.StructType([*DIE_RESULTS.fields, _BUCKET])).parquet(f"{root}/die/batch={batch_id}")
    touched = touched.select("bucket", *WAFER).distinct()
    changed = sorted(r["bucket"] for r in touched.select("bucket").distinct().collect())
    if not changed:
        return
    die = _stored(spark, f"{root}/die", STORED_DIE, changed)
    rows = die.where(F.col("batch") <= batch_id).join(touched.select(*WAFER), WAFER, "left_semi")
    current = wafer_features(rows)
    before = _stored(spark, f"{root}/features", STORED_FEATURES, changed)
    if before is not None:
        kept = before.join(touched.select(*WAFER), WAFER, "left_anti").select(*WAFER_FEATURES.fieldNames())
        current = current.unionByName(kept)
    # The partitions to be replaced are read here, so their new rows are finished elsewhere first.
    finished = tables.fresh_location(spark, "refreshed_features")
    current.withColumn("bucket", _bucket(buckets)).write.parquet(finished)
    (
        spark.read.parquet(finished)
        .hint("rebalance", "bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(f"{root}/features")
    )


def wafer_features_streaming(
    spark: SparkSession, data_dir: str, root: str | None = None, buckets: int = BUCKETS, files_per_batch: int | None = None
) -> DataFrame:
    """Take in the die that arrived since the last run and return the feature table as it then stands.

    ``root`` keeps the tables and the stream's place between runs; ``buckets`` must stay the same for one root.
    """
    root = root or tables.fresh_location(spark, "streamed_features")
    query = (
        table_stream(spark, data_dir, "die_results", files_per_batch)
        .writeStream.foreachBatch(lambda batch, batch_id: refresh_features(batch, batch_id, root, buckets))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return spark.read.schema(STORED_FEATURES).parquet(f"{root}/features").select(*WAFER_FEATURES.fieldNames())
