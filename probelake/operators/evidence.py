"""What was known about a wafer when a prediction was served for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probelake.functions.timeparts import utc_date
from probelake.operators.features import wafer_features
from probelake.operators.training import FEATURES
from probelake.sources.schemas import WAFER_KEY

WAFER = ["lot_id", "wafer_id"]
_DAY_MICROS = 86_400_000_000


def known_versions(asked: DataFrame, die: DataFrame) -> DataFrame:
    """Per wafer and day of ``asked`` (wafer, day): the day on which the features then known were refreshed.

    Features are refreshed at midnight (UTC) and change only for wafers that die
    came in for the day before. Wafers unknown at the time are left out.
    """
    refreshed = die.select(*WAFER, (F.unix_date(utc_date("ingestion_timestamp")) + 1).alias("day")).distinct()
    days = (
        refreshed.withColumns({"version": F.col("day"), "_asked": F.lit(False)})
        .unionByName(asked.select(*WAFER, "day").withColumns({"version": F.lit(None).cast("int"), "_asked": F.lit(True)}))
        .groupBy(*WAFER, "day")
        .agg(F.max("version").alias("version"), F.max("_asked").alias("_asked"))
    )
    so_far = Window.partitionBy(*WAFER).orderBy("day")
    return days.withColumn("version", F.max("version").over(so_far)).where("_asked and version is not null").drop("_asked")


def prediction_evidence(log: DataFrame, die: DataFrame) -> DataFrame:
    """Per prediction: the wafer's features as known that day, the files behind them, and how far the logged inputs differ.

    Only versions that some prediction saw are computed, each from the wafer's
    die up to then, so die that came later change nothing. A prediction without a
    known wafer has no features. Where several devices share a wafer, the first by name counts.
    """
    served = log.dropDuplicates(["prediction_id"]).select(
        "prediction_id", *WAFER, "input_features", F.unix_date(utc_date("prediction_timestamp")).alias("day")
    )
    versions = known_versions(served.where("lot_id is not null and wafer_id is not null and day is not null"), die)
    needed = versions.select(*WAFER, "version").distinct()
    until = F.timestamp_micros(F.col("version").cast("long") * _DAY_MICROS)
    rows = die.join(needed, WAFER).where(F.col("ingestion_timestamp") < until)
    # One row per file and wafer: a file counts from its first die on, so its die need not be joined for it.
    loaded = die.groupBy(*WAFER_KEY, "stdf_filename").agg(F.min("ingestion_timestamp").alias("ingestion_timestamp"))
    files = (
        loaded.join(needed, WAFER)
        .where(F.col("ingestion_timestamp") < until)
        .groupBy("version", *WAFER_KEY)
        .agg(F.array_sort(F.collect_set("stdf_filename")).alias("source_files"))
    )
    wafers = wafer_features(rows, extra_keys=["version"]).select(
        "version", *WAFER_KEY, F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features")
    )
    first = F.min(F.struct("device", "features", "source_files"))
    known = wafers.join(files, ["version", *WAFER_KEY]).groupBy(*WAFER, "version").agg(first.alias("_known"))
    found = served.join(versions, [*WAFER, "day"], "left").join(known, [*WAFER, "version"], "left")
    gaps = F.array(*[F.col("input_features")[name] - F.col("_known.features")[i] for i, name in enumerate(FEATURES)])
    is_known = F.col("_known").isNotNull()
    return found.select(
        "prediction_id",
        is_known.alias("known"),
        "_known.device",
        "_known.features",
        F.when(is_known, gaps).alias("gaps"),
        F.coalesce("_known.source_files", F.array().cast("array<string>")).alias("source_files"),
    )
