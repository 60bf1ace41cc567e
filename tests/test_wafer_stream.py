"""The streamed feature table against the one built in one go."""

from pyspark.sql import functions as F

from row_checks import assert_same_frames
from probelake.operators.features import wafer_features
from probelake.sources import tables
from probelake.streaming import features


def add_files(die, folder, parts, salt):
    """Deal rows to ``parts`` files of the die table in ``folder``, whatever their wafer or time."""
    for i in range(parts):
        part = die.where(F.pmod(F.xxhash64(F.lit(salt), "stdf_filename", "die_x", "die_y"), F.lit(parts)) == i)
        part.coalesce(1).write.mode("append").parquet(tables.table_path(folder, "die_results"))


def test_features_follow_files_in_any_order_and_after_a_restart(spark, data_dir):
    folder, root = (tables.fresh_location(spark, n) for n in ("test_arrivals", "test_streamed"))
    die = tables.read_table(spark, data_dir, "die_results").where("lot_id < 'L' or die_x % 2 = 0")
    newest = F.col("test_timestamp") >= F.lit("2026-04-01").cast("timestamp")
    add_files(die.where(newest), folder, 2, 1)
    first = features.wafer_features_streaming(spark, folder, root, buckets=4, files_per_batch=1)
    assert_same_frames(first, wafer_features(die.where(newest)), exclude=("feature_timestamp",))
    # Older die come later and widen wafers that are stored already.
    add_files(die.where(~newest), folder, 2, 2)
    second = features.wafer_features_streaming(spark, folder, root, buckets=4, files_per_batch=1)
    assert_same_frames(second, wafer_features(die), exclude=("feature_timestamp",))


def test_a_repeated_batch_changes_nothing(spark, data_dir):
    root = tables.fresh_location(spark, "test_repeated")
    die = tables.read_table(spark, data_dir, "die_results")
    for batch_id, rows in ((0, die.where("die_y < 9")), (1, die.where("die_y >= 9")), (1, die.where("die_y >= 9"))):
        features.refresh_features(rows, batch_id, root, buckets=3)
    stored = spark.read.schema(features.STORED_FEATURES).parquet(f"{root}/features").drop("bucket")
    assert_same_frames(stored, wafer_features(die), exclude=("feature_timestamp",))
