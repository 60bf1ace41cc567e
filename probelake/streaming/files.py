"""Tester files landing in a folder, each picked up once.

The binary-file source lists the folder on every trigger and remembers, in its
checkpoint, which files it has already read, so each new file is processed once
across runs. Each file's content is checked the same way messages are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.sources import messages, tables
from probelake.streaming.sources import run_available

BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"
OUTPUT = "file_name string, n_bytes bigint, decodes boolean, part_records bigint"


def describe_files(files: DataFrame) -> DataFrame:
    """Per file: name, size, whether it decodes, and its part records when it does."""
    staged = files.select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("length").alias("n_bytes"),
        F.col("content").alias("value"),
    )
    docs = messages.with_document(staged)
    ok = messages.failure_reason().isNull()
    return docs.select(
        "file_name",
        F.col("n_bytes").cast("long"),
        ok.alias("decodes"),
        F.when(ok, F.size(F.coalesce(F.col("_doc.parts"), F.array()))).cast("long").alias("part_records"),
    )


def ingest_folder(spark: SparkSession, folder: str, out_root: str, glob: str = "*") -> DataFrame:
    """Process every file in ``folder`` not seen in earlier runs; return all results so far."""
    stream = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE)
        .option("pathGlobFilter", glob)
        .load(folder)
    )
    q = (
        describe_files(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{out_root}/_checkpoint")
        .option("path", f"{out_root}/files")
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    return spark.read.schema(OUTPUT).parquet(f"{out_root}/files")


def tester_file_ingest(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Pick up the tester files in ``folder`` once each and report what each held."""
    return ingest_folder(spark, folder, out_root or tables.fresh_location(spark, "file_ingest"))
