"""Batch ingestion jobs over the tester message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probelake.sources import messages, tables


def assemble_die(spark: SparkSession, data_dir: str) -> DataFrame:
    """Die rows decoded from every tester message, redeliveries counted once."""
    return messages.assemble_die(tables.read_table(spark, data_dir, "tester_messages"))


def dead_letter_messages(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Every undecodable message with its reason; the raw values are kept in the stored dead letters."""
    out = out_path or tables.fresh_location(spark, "dead_letters")
    letters = messages.dead_letters(tables.read_table(spark, data_dir, "tester_messages"), keep_value=True)
    letters.write.mode("overwrite").parquet(out)
    stored = spark.read.schema(letters.schema).parquet(out)
    return stored.drop("value")


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tester file followed from the tester through the topic to its die rows."""
    return messages.file_lineage(tables.read_table(spark, data_dir, "tester_messages"))
