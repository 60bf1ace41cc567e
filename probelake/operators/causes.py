"""Root causes: how unusual a lot's failures are, and which tests set its failing die apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probelake.operators.features import PASS_BIN

LOT = ("lot_id", "device")


def bin_shares(die: DataFrame) -> DataFrame:
    """Per lot, device and bin: its share of the lot's die, and its share over the device's other lots together.

    All totals are sums over the counts per lot and bin, so die rows are counted once.
    """
    counts = die.groupBy(*LOT, "bin").agg(F.count(F.lit(1)).alias("_n"))
    lots = counts.groupBy(*LOT).agg(F.sum("_n").alias("_lot"))
    bins = counts.groupBy("device", "bin").agg(F.sum("_n").alias("_bin"))
    devices = counts.groupBy("device").agg(F.sum("_n").alias("_device"))
    return counts.join(lots, list(LOT)).join(bins, ["device", "bin"]).join(devices, "device").select(
        *LOT,
        "bin",
        (F.col("_n") / F.col("_lot")).alias("bin_share"),
        F.try_divide(F.col("_bin") - F.col("_n"), F.col("_device") - F.col("_lot")).alias("usual_share"),
    )


def failure_causes(die: DataFrame) -> DataFrame:
    """Per lot, device, failing bin and test: how far the bin's die lie from the passing ones.

    ``shift`` is the difference of their means in standard deviations of the
    passing die, so that tests of any unit compare; ``rank`` orders a bin's tests
    by it. Tests that do not vary among the passing die of a lot are left out.
    """
    values = die.select(*LOT, "bin", F.explode("parametric_tests").alias("test_name", "value")).where(
        F.col("value").isNotNull() & ~F.isnan("value")
    )
    stats = values.groupBy(*LOT, "test_name", "bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("_mean"),
        F.when(F.min("value") < F.max("value"), F.stddev_samp("value")).alias("_std"),
    )
    passing = F.col("bin") == PASS_BIN
    test = Window.partitionBy(*LOT, "test_name")  # one row per bin
    good_mean, good_std = (F.max(F.when(passing, F.col(c))).over(test) for c in ("_mean", "_std"))
    shifts = stats.withColumn("shift", (F.col("_mean") - good_mean) / good_std).where(~passing & F.col("shift").isNotNull())
    order = Window.partitionBy(*LOT, "bin").orderBy(F.abs("shift").desc(), "test_name")
    return (
        shifts.withColumn("rank", F.row_number().over(order))
        .join(bin_shares(die), [*LOT, "bin"])
        .select(*LOT, "bin", "bin_share", "usual_share", "test_name", "n", "shift", "rank")
    )


FAILURE_CAUSES_SQL = """
WITH v AS (
  SELECT lot_id, device, bin, unnest(map_keys(parametric_tests)) AS test_name,
         CAST(unnest(map_values(parametric_tests)) AS DOUBLE) AS value
  FROM die_results
), ok AS (SELECT * FROM v WHERE value IS NOT NULL AND NOT isnan(value)),
good AS (
  SELECT lot_id, device, test_name, avg(value) AS mean, stddev_samp(value) AS std
  FROM ok WHERE bin = 1 GROUP BY ALL HAVING min(value) < max(value)
), bad AS (
  SELECT lot_id, device, bin, test_name, count(*) AS n, avg(value) AS mean FROM ok WHERE bin <> 1 GROUP BY ALL
), shares AS (
  SELECT a.lot_id, a.device, a.bin,
         (SELECT avg((bin = a.bin)::INT) FROM die_results d WHERE d.lot_id = a.lot_id AND d.device = a.device) AS bin_share,
         (SELECT avg((bin = a.bin)::INT) FROM die_results d WHERE d.lot_id <> a.lot_id AND d.device = a.device) AS usual_share
  FROM (SELECT DISTINCT lot_id, device, bin FROM die_results) a
), s AS (
  SELECT bad.*, (bad.mean - good.mean) / good.std AS shift FROM bad JOIN good USING (lot_id, device, test_name)
)
SELECT lot_id, device, bin, bin_share, usual_share, test_name, n, shift,
       CAST(row_number() OVER (PARTITION BY lot_id, device, bin ORDER BY abs(shift) DESC, test_name) AS INTEGER) AS rank
FROM s JOIN shares USING (lot_id, device, bin)
"""
