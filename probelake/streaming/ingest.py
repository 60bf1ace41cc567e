"""Streaming ingestion of tester messages into the die table.

Two queries share the topic, each with its own checkpoint: one appends decoded
die rows to a folder partitioned by ``year, month, day, device`` (the file sink
commits each micro-batch exactly once), the other writes undecodable messages,
raw value included, to a dead-letter folder. Redeliveries are dropped with
streaming de-duplication on the key and a hash of the value; that state holds
one small entry per distinct message, not per die.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.functions.timeparts import date_parts
from probelake.sources import messages, tables
from probelake.sources.schemas import DECODED_DIE
from probelake.streaming.sources import message_stream, run_available

DIE_PARTITIONS = ("year", "month", "day", "device")


def decode_for_table(docs: DataFrame) -> DataFrame:
    """Die rows of decodable messages in the stored die-table types, stamped with processing time."""
    rows = messages.die_rows(docs.where(messages.failure_reason().isNull()), measurement_type="float")
    stamped = rows.withColumn("ingestion_timestamp", F.current_timestamp())
    stamped = stamped.withColumns(date_parts("ingestion_timestamp"))
    return stamped.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in DECODED_DIE.fields])


def start_ingest(
    stream: DataFrame,
    die_path: str,
    dead_path: str,
    checkpoint_root: str,
    available_now: bool = True,
    redelivery_window: str | None = None,
):
    """Start the die and dead-letter queries on a message stream; returns both query handles.

    Redeliveries are recognised by key and value hash. By default every
    message ever seen is remembered (one small state entry per file); with
    ``redelivery_window`` (for example ``"7 days"`` of broker time) the state is
    bounded by a watermark and older entries are dropped.
    """
    hashed = stream.withColumn("_h", F.sha2(F.col("value"), 256))
    if redelivery_window:
        unique = hashed.withWatermark("timestamp", redelivery_window).dropDuplicatesWithinWatermark(["key", "_h"])
    else:
        unique = hashed.dropDuplicates(["key", "_h"])
    unique = unique.drop("_h")
    die = decode_for_table(messages.with_document(unique))
    dead = messages.dead_letters(stream, keep_value=True)

    def trigger(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")

    q_die = trigger(
        die.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(*DIE_PARTITIONS)
        .option("checkpointLocation", f"{checkpoint_root}/die")
        .option("path", die_path)
    ).start()
    q_dead = trigger(
        dead.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{checkpoint_root}/dead")
        .option("path", dead_path)
    ).start()
    return q_die, q_dead


def stream_ingest_messages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the tester topic as a stream until caught up; return the die rows stored."""
    root = root or tables.fresh_location(spark, "stream_ingest")
    queries = start_ingest(
        message_stream(spark, data_dir), f"{root}/die", f"{root}/dead", f"{root}/_checkpoints"
    )
    for q in queries:
        run_available(q)
    return spark.read.schema(DECODED_DIE).parquet(f"{root}/die").select(*DECODED_DIE.fieldNames())


def ingest_messages_batch(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The same die rows and dead letters as the stream, written by one batch job."""
    root = root or tables.fresh_location(spark, "batch_ingest")
    topic = tables.read_table(spark, data_dir, "tester_messages")
    die = decode_for_table(messages.with_document(messages.distinct_messages(topic)))
    tables.write_partitioned(die, f"{root}/die", DIE_PARTITIONS, mode="append", label="die rows")
    messages.dead_letters(topic, keep_value=True).write.mode("append").parquet(f"{root}/dead")
    return spark.read.schema(DECODED_DIE).parquet(f"{root}/die").select(*DECODED_DIE.fieldNames())
