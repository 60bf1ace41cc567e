"""Settling what a watermark leaves open, one calendar day at a time.

A watermark bounds the state of a stream, but the stream then drops rows that arrive
behind it and holds back what is still open when a run ends. Both are mended from the
stored source. A second query reads the same arrivals and computes anew only the days
that they fall on, however long the history is. It commits a micro-batch after its days
have been replaced, so a run that breaks off settles them again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.functions.timeparts import utc_date
from probelake.streaming.sources import run_available

_DAY_MICROS = 86_400_000_000


def on_days(time: str, days: list[int | None]) -> Column:
    """Whether a timestamp lies on one of ``days`` (days since the epoch in UTC, None: no time).

    Neighbouring days become one range of timestamps, which scans can skip files by.
    """
    known = sorted(d for d in days if d is not None)
    firsts = [d for i, d in enumerate(known) if i == 0 or known[i - 1] != d - 1]
    lasts = [d for i, d in enumerate(known) if i == len(known) - 1 or known[i + 1] != d + 1]
    found = F.col(time).isNull() if None in days else F.lit(False)
    for first, last in zip(firsts, lasts):
        since, until = (F.timestamp_micros(F.lit(d * _DAY_MICROS)) for d in (first, last + 1))
        found = found | ((F.col(time) >= since) & (F.col(time) < until))
    return found


def settle_days(
    arrivals: DataFrame, time: str, settle: Callable[[Callable[[str], Column]], DataFrame], result_time: str, root: str
) -> DataFrame:
    """Replace the days of the stream ``arrivals`` in the table under ``root`` and return the whole table.

    ``settle`` gets a function that turns the name of a time column into the condition
    "on one of these days", and returns all result rows of those days.
    """
    path = f"{root}/settled"
    fields = settle(lambda _: F.lit(False)).schema

    def replace(batch: DataFrame, batch_id: int) -> None:
        days = [r["day"] for r in batch.select(F.unix_date(utc_date(time)).alias("day")).distinct().collect()]
        if days:
            rows = settle(lambda name: on_days(name, days)).withColumn("_day", F.unix_date(utc_date(result_time)))
            replaced = rows.hint("rebalance", "_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            replaced.partitionBy("_day").parquet(path)

    query = arrivals.writeStream.foreachBatch(replace).option("checkpointLocation", f"{root}/_checkpoints/settled")
    run_available(query.trigger(availableNow=True).start())
    return arrivals.sparkSession.read.schema(fields).parquet(path).select(*fields.fieldNames())
