"""Scheduled runs: jobs that chain several steps and store what each of them leaves behind."""

from __future__ import annotations

import logging
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.functions.timeparts import date_parts, shift_days, utc_date, utc_timestamp
from probelake.operators import features as feat
from probelake.operators import quality, registry, series, spatial, stats, training
from probelake.operators.saved_models import load_model
from probelake.plans.features import die_table, read_wafer_features, write_wafer_features
from probelake.sources import tables
from probelake.sources.schemas import WAFER_KEY
from probelake.streaming.ingest import ingest_messages_batch

log = logging.getLogger("probelake")

WAFER = ["lot_id", "wafer_id"]


def _latest_day(die: DataFrame, column: str) -> date | None:
    """The UTC date of the latest time in ``column``; None for an empty table."""
    latest = die.agg(F.unix_micros(F.max(column))).first()[0]
    return None if latest is None else datetime.fromtimestamp(latest // 1_000_000, timezone.utc).date()


def _on(column: str, day: date, days: int = 1, before: int = 0):
    """Whether a time lies in the ``days`` from ``day`` on, or in the ``before`` days ahead of it."""
    start = utc_timestamp(day.isoformat())
    return (F.col(column) >= shift_days(start, -before)) & (F.col(column) < shift_days(start, days))


def data_quality_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Check the newest test day before models train on it: ingestion lag, volume, missing values, schema and drift.

    Every run appends its checks to ``history`` under ``root`` and stores the
    day's rows that break their device's schema, with what they break, under
    ``quarantine``. All checks are reported, whatever the others found; the run
    passes if they all do. An empty die table fails on its missing wafers.
    """
    root = root or tables.fresh_location(spark, "data_quality")
    die = die_table(spark, data_dir)
    day = _latest_day(die, "test_timestamp") or date(1970, 1, 1)
    today = die.where(_on("test_timestamp", day))
    judged = quality.with_schema_violations(today, tables.read_table(spark, data_dir, "devices"))
    quarantine = f"{root}/quarantine/test_date={day}"
    rejected = judged.where(F.size("_violations") > 0).withColumnRenamed("_violations", "violations")
    rejected.write.mode("overwrite").parquet(quarantine)
    drift = stats.baseline_drift(die.where(_on("test_timestamp", day, before=14))).where(F.col("test_date") == F.lit(day))
    lag = series.latest_values(tables.read_table(spark, data_dir, "metric_samples"), "consumer_lag")
    value = F.col("observed")
    checks = [
        ("consumer_lag", lag.agg(F.max("value").alias("observed")), 1000.0, value <= 1000),
        ("wafers", today.select(*WAFER).distinct().agg(F.count(F.lit(1)).alias("observed")), 1000.0, value >= 1000),
        ("missing_values", stats.quality_history(today).agg(F.max("missing_pct").alias("observed")), 10.0, value <= 10),
        ("schema_violations", spark.read.schema(rejected.schema).parquet(quarantine).agg(F.count(F.lit(1)).alias("observed")), 0.0, value <= 0),
        ("drifted_tests", drift.agg(F.count_if("drifted").alias("observed")), 0.0, value <= 0),
    ]
    found = None
    for name, measured, threshold, passed in checks:
        row = measured.select(
            F.lit(name).alias("check_name"), value.cast("double").alias("observed"), F.lit(threshold).alias("threshold"),
            F.coalesce(passed, F.lit(False)).alias("passed"),
        )
        found = row if found is None else found.unionByName(row)
    results = found.collect()  # one row per check
    all_passed = all(r["passed"] for r in results)
    if not all_passed:
        log.warning("data quality of %s: failed %s", day, ", ".join(r["check_name"] for r in results if not r["passed"]))
    report = spark.createDataFrame([(*r, all_passed) for r in results], f"{_ddl(found)}, run_passed boolean").coalesce(1)
    report.select(F.lit(day).alias("test_date"), F.current_timestamp().alias("checked_at"), "*").write.mode("append").parquet(f"{root}/history")
    return report


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


def tester_to_prediction(
    spark: SparkSession, data_dir: str, model_path: str, root: str | None = None,
    model_name: str = "wafer_pass", model_version: str = "1",
) -> DataFrame:
    """Take raw tester files all the way to logged predictions of the forest saved at ``model_path``.

    Under ``root`` the run stores the decoded ``die``, the messages that do not
    decode with their reason (``dead``), the ``wafer_features`` and the
    ``model_predictions`` with their inputs. Nothing is trained.
    """
    root = root or tables.fresh_location(spark, "tester_to_prediction")
    model = load_model(spark, model_path, training.FEATURES)
    die = ingest_messages_batch(spark, data_dir, root)
    write_wafer_features(spark, die, f"{root}/wafer_features")
    wafers = read_wafer_features(spark, f"{root}/wafer_features")
    inputs = wafers.select(*WAFER_KEY, "total_die", "wafer_yield", training.feature_array(model.features).alias("features"))
    passes = (F.col("probability") > 0.5).cast("int")
    scored = training.predict(model.fitted, inputs).withColumn("prediction", passes)
    logged = scored.select(
        F.sha2(F.to_json(F.array(*WAFER_KEY, F.lit(model_name), F.lit(model_version))), 256).alias("prediction_id"),
        F.lit(None).cast("string").alias("request_id"),
        F.lit(None).cast("int").alias("position"),
        F.lit(model_name).alias("model_name"),
        F.lit(model_version).alias("model_version"),
        *WAFER,
        F.map_from_arrays(F.array(*[F.lit(c) for c in model.features]), "features").alias("input_features"),
        F.col("prediction").cast("double").alias("prediction"),
        F.greatest(F.col("probability"), 1 - F.col("probability")).alias("confidence"),
        F.current_timestamp().alias("prediction_timestamp"),
        F.lit(None).cast("double").alias("latency_ms"),
    ).withColumns(date_parts("prediction_timestamp"))
    partitions = ["year", "month", "day", "model_name"]
    tables.write_partitioned(logged, f"{root}/model_predictions", partitions, label="prediction rows")
    files = die.groupBy(*WAFER_KEY).agg(F.count_distinct("stdf_filename").alias("files"))
    return scored.join(files, list(WAFER_KEY)).select(*WAFER_KEY, "files", "total_die", "wafer_yield", "probability", "prediction")


def daily_feature_run(spark: SparkSession, die: DataFrame, stored: dict[str, DataFrame], root: str | None = None) -> DataFrame:
    """Bring the stored feature tables up to date with the die ingested on the newest day of ``die``.

    ``stored`` holds wafer_features, lot_features, parametric_stats and
    wafer_maps as they stood before; the new versions are written under ``root``
    by the same names, so readers can go on with the old ones and a second run
    changes nothing. Only wafers, lots and test days that the day's die belong to are
    computed anew, from all their die; all other rows are carried over.
    """
    root = root or tables.fresh_location(spark, "daily_features")
    day = _latest_day(die, "ingestion_timestamp")
    if day is None:
        raise ValueError("the die table is empty, so there is no day to take in")
    arrived = die.where(_on("ingestion_timestamp", day))
    wafers = arrived.select(*WAFER).distinct()
    of_wafers = die.join(wafers, WAFER, "left_semi")
    summary = []

    def replace(name: str, current: DataFrame, scope: DataFrame, keys: DataFrame) -> DataFrame:
        before = stored[name]
        kept = before.join(scope, scope.columns, "left_anti")
        path = f"{root}/{name}"
        kept.unionByName(current.select(*before.columns)).write.parquet(path)
        after = spark.read.schema(before.schema).parquet(path)
        summary.append((name, before.count(), keys.distinct().count(), after.count()))
        return after

    features = replace("wafer_features", feat.wafer_features(of_wafers), wafers, arrived.select(*WAFER_KEY))
    lots = arrived.select("lot_id").distinct()
    replace("lot_features", feat.lot_features(features.join(lots, "lot_id", "left_semi")), lots, arrived.select("lot_id", "device"))
    tested = arrived.select("device", utc_date("test_timestamp").alias("test_date")).distinct()
    of_days = die.withColumn("test_date", utc_date("test_timestamp")).join(tested, ["device", "test_date"], "left_semi").drop("test_date")
    replace("parametric_stats", stats.parametric_stats(of_days), tested, stats.test_values(arrived).select(*stats.DAILY_KEY))
    replace("wafer_maps", spatial.wafer_map_vector(of_wafers), wafers, arrived.select(*WAFER_KEY))
    return spark.createDataFrame(summary, "table_name string, rows_before bigint, rows_touched bigint, rows_after bigint")


def reproduce_champions(spark: SparkSession, data_dir: str, root: str | None = None, tolerance: float = 0.02) -> DataFrame:
    """Rebuild the training data of every Production champion as known at the time, train again, and compare the accuracy.

    Each rebuilt training set is kept under ``root`` by its model's name. A model is
    reproduced if both accuracies exist and differ by at most ``tolerance``.
    Champions whose run names no device are left out.
    """
    root = root or tables.fresh_location(spark, "reproduced")
    runs = tables.read_table(spark, data_dir, "training_runs")
    champions = registry.champion_lookup(tables.read_table(spark, data_dir, "model_versions"), runs)

    def setting(name: str, default: int):
        return F.coalesce(F.col("params")[name].try_cast("double"), F.lit(default)).cast("int").alias(name)

    audited = champions.join(runs.drop("model_name"), F.col("champion_run_id") == F.col("run_id")).where("device is not null")
    audited = audited.select(
        "model_name", F.col("champion_version").alias("version"), "run_id", "device", "data_as_of",
        F.col("metrics")["test_accuracy"].alias("recorded"),
        setting("random_state", 42), setting("n_estimators", 100), setting("max_depth", 10),
    )
    rows = []
    for run in audited.collect():  # one row per registered model
        wafers, accuracy = 0, None
        if run["data_as_of"]:
            as_of = run["data_as_of"].isoformat()
            known = die_table(spark, data_dir).where(F.col("ingestion_timestamp") < utc_timestamp(as_of))
            path = f"{root}/{run['model_name']}"
            wafers = tables.write_partitioned(
                training.extract_from_die(known, run["device"], as_of), path, ["year", "month", "day"], mode="overwrite", label="extract rows"
            )
            accuracy = _test_accuracy(training.training_matrix(read_wafer_features(spark, path)), run) if wafers else None
        both = accuracy is not None and run["recorded"] is not None
        same = both and abs(accuracy - run["recorded"]) <= tolerance + 1e-12
        rows.append((run["model_name"], run["version"], run["run_id"], run["data_as_of"], wafers, run["recorded"], accuracy, same))
    return spark.createDataFrame(
        rows,
        "model_name string, version int, run_id string, data_as_of date, wafers bigint, "
        "recorded_accuracy double, reproduced_accuracy double, reproduced boolean",
    )


def _test_accuracy(matrix: DataFrame, run) -> float | None:
    """Share of test wafers predicted right by a forest with the run's settings; None without train or test wafers."""
    split = training.stratified_split(matrix, seed=run["random_state"]).select(*WAFER_KEY, "split")
    dealt = matrix.join(split, list(WAFER_KEY)).persist()
    train, test = (dealt.where(F.col("split") == part) for part in ("train", "test"))
    accuracy = None
    if not train.isEmpty() and not test.isEmpty():
        forest = training.fit_forest(train, numTrees=run["n_estimators"], maxDepth=run["max_depth"], seed=run["random_state"])
        accuracy = training.binary_metrics(training.predict(forest, test)).first()["accuracy"]
    dealt.unpersist()
    return accuracy
