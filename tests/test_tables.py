from probelake.sources import tables
from probelake.plans import reports


def test_append_counts_only_new_rows(spark):
    # Made-up rows in two partitions.
    df = spark.createDataFrame([(i, "A" if i % 2 else "B") for i in range(5)], "v int, device string")
    path = tables.fresh_location(spark, "append_test")
    assert tables.write_partitioned(df, path, ["device"]) == 5
    assert tables.write_partitioned(df, path, ["device"]) == 5
    assert spark.read.parquet(path).count() == 10


def test_backfill_twice_doubles(spark, tiny_dir):
    out = tables.fresh_location(spark, "backfill_twice")
    first = reports.backfill_die_load(spark, tiny_dir, out_path=out).count()
    second = reports.backfill_die_load(spark, tiny_dir, out_path=out).count()
    assert second == 2 * first == 2 * tables.read_table(spark, tiny_dir, "die_results").count()


def test_created_tables_are_empty_with_partitions(spark, tiny_dir):
    rows = {r.table_name: r for r in reports.create_feature_tables(spark, tiny_dir).collect()}
    assert set(rows) == {"raw_die", "wafer_features", "lot_features", "model_predictions"}
    assert rows["model_predictions"].partition_columns == ["year", "month", "day", "model_name"]
    for r in rows.values():
        table = spark.table(r.catalog_name)
        assert table.count() == 0 and len(table.columns) == r.n_columns


def test_rows_with_new_columns_join_a_stored_table(spark, tmp_path):
    import pytest

    # Made-up rows: the later ones have one column more and one less, in another order.
    path = str(tmp_path / "merged")
    tables.write_partitioned(spark.createDataFrame([("a", 1, 0.5)], "device string, n int, old double"), path, ["device"], mode="overwrite")
    later = spark.createDataFrame([("x", 2, "b"), ("y", 3, "a")], "new string, n int, device string")
    assert tables.append_wider(later, path, ["device"]) == 2
    rows = {r.n: r for r in tables.read_merged(spark, path).collect()}
    assert [(r.device, r.old, r.new) for _, r in sorted(rows.items())] == [("a", 0.5, None), ("b", None, "x"), ("a", None, "y")]
    assert spark.read.schema("n int, old double, device string").parquet(path).count() == 3
    with pytest.raises(ValueError, match="other types"):
        tables.append_wider(spark.createDataFrame([("a", "one")], "device string, n string"), path, ["device"])
    assert tables.read_merged(spark, path).count() == 3
