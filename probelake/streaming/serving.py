"""Streaming jobs over the prediction log and the scoring requests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.functions.timeparts import utc_floor
from probelake.operators import scoring as scoring_ops
from probelake.operators import serving as serving_ops
from probelake.sources import tables
from probelake.streaming.settling import settle_days
from probelake.streaming.sources import SETTLED_FILES, run_available, table_stream


def hourly_counts_stream(stream: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Hourly distinct predictions per model and status, final once the watermark passes the hour.

    Repeats of a prediction id are dropped within the watermark, also across
    micro-batches; the counts are emitted in append mode, so each hour once.
    """
    unique = stream.withWatermark("prediction_timestamp", delay).dropDuplicatesWithinWatermark(["prediction_id"])
    return (
        unique.groupBy(F.window("prediction_timestamp", "1 hour").alias("w"), "model_name", "status")
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(F.col("w.start").alias("window_start"), "model_name", "status", "requests")
    )


def stream_prediction_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the hourly counts over the log stream; hours still open at the end, or with late rows, are counted in batch."""
    root = root or tables.fresh_location(spark, "stream_prediction_counts")
    q = (
        hourly_counts_stream(table_stream(spark, data_dir, "served_predictions"))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .option("path", f"{root}/counts")
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    emitted = spark.read.schema("window_start timestamp, model_name string, status string, requests bigint").parquet(
        f"{root}/counts"
    )
    logged = tables.read_table(spark, data_dir, "served_predictions")

    def settle(on_days: Callable[[str], Column]) -> DataFrame:
        return settle_hours(emitted.where(on_days("window_start")), logged.where(on_days("prediction_timestamp")))

    arrivals = table_stream(spark, data_dir, "served_predictions", SETTLED_FILES)
    return settle_days(arrivals, "prediction_timestamp", settle, "window_start", root)


def settle_hours(emitted: DataFrame, log: DataFrame) -> DataFrame:
    """Emitted counts of the hours that they fully account for; recounted ones for open hours and those with late rows."""
    hour = utc_floor("prediction_timestamp", 3600).alias("window_start")
    in_log = log.groupBy(hour).agg(F.count_distinct("prediction_id").alias("_logged"))
    counted = emitted.groupBy("window_start").agg(F.sum("requests").alias("_logged"))
    settled = counted.join(in_log, ["window_start", "_logged"], "left_semi").select("window_start")
    rest = log.withColumn("window_start", hour).join(settled, "window_start", "left_anti").drop("window_start")
    return emitted.join(settled, "window_start", "left_semi").unionByName(serving_ops.prediction_counts(rest))


def score_request_stream(spark: SparkSession, data_dir: str, models_root: str, root: str | None = None) -> DataFrame:
    """Validate, route and score requests as they stream in; return every stored result row.

    The models saved under ``models_root`` are loaded once before the stream starts. Each micro-batch is
    written to its own folder named by batch id, replacing it if the batch is
    replayed after a failure, so a restart neither loses nor repeats rows.
    """
    from probelake.plans.scoring import load_router

    root = root or tables.fresh_location(spark, "score_stream")
    route = load_router(spark, data_dir, models_root)
    catalog = tables.read_table(spark, data_dir, "model_catalog")
    out = f"{root}/results"

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        validated = scoring_ops.validate_requests(batch, catalog).persist()
        scored = route(scoring_ops.explode_vectors(validated))
        rejected = validated.where(F.col("status") != scoring_ops.VALID).select(
            "request_id",
            F.lit(None).cast("int").alias("position"),
            "model_key",
            "model_name",
            F.lit(None).cast("int").alias("model_version"),
            "status",
            F.lit(None).cast("double").alias("prediction"),
        )
        scored.unionByName(rejected).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        validated.unpersist()

    q = (
        table_stream(spark, data_dir, "scoring_requests")
        .writeStream.foreachBatch(score_batch)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    schema = (
        "request_id string, position int, model_key string, model_name string, model_version int, "
        "status string, prediction double"
    )
    return spark.read.schema(schema).parquet(out)
