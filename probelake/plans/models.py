"""Training, evaluation and registry jobs."""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.operators import anomaly, quality, registry, serving, spatial, training
from probelake.operators import features as feat
from probelake.operators.saved_models import SavedModel, load_model, save_model
from probelake.plans.features import die_table, wafer_table, write_wafer_features
from probelake.sources import tables
from probelake.sources.schemas import WAFER_KEY

log = logging.getLogger("probelake")

PASS_MODEL = "wafer_pass_dx7100"
DEVICE = "DX7100"
AS_OF = "2026-06-02"


def training_extract(spark: SparkSession, data_dir: str, device=DEVICE, as_of=AS_OF, days=90,
                     out_path: str | None = None) -> DataFrame:
    """Freeze the last ``days`` of a device's wafer features (None: all devices') and read the frozen copy back."""
    out = out_path or tables.fresh_location(spark, "training_extract")
    extract = training.extract_from_die(die_table(spark, data_dir), device, as_of, days)
    rows = tables.write_partitioned(extract, out, ["year", "month", "day"], mode="overwrite", label="extract rows")
    log.info("training extract: %d rows", rows)
    return tables.read_managed(spark, out, "wafer_features")


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 11-feature matrix and pass label of the training extract."""
    return training.training_matrix(training_extract(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 train/test assignment of the training matrix, keeping label shares."""
    return training.stratified_split(training_matrix(spark, data_dir))


def _fit_pass_forest(matrix: DataFrame, split: DataFrame) -> PipelineModel:
    """Fit the pass forest on the train rows, of which there must be some."""
    train = matrix.join(split.where(F.col("split") == "train").select(*WAFER_KEY), list(WAFER_KEY), "left_semi")
    if train.isEmpty():
        raise ValueError("the split has no training rows; widen the devices or days of the training extract")
    return training.fit_forest(train)


def save_pass_forest(spark: SparkSession, data_dir: str, path: str, device: str | None = None, as_of=AS_OF, days=120) -> None:
    """Fit the wafer-pass forest as the weekly retraining does and save it at ``path``.

    It learns from the wafers of ``device`` (all devices by default) tested in the ``days`` before ``as_of``.
    """
    matrix = training.training_matrix(training_extract(spark, data_dir, device, as_of, days)).persist()
    model = _fit_pass_forest(matrix, training.stratified_split(matrix))
    matrix.unpersist()
    save_model(spark, SavedModel("class", list(training.FEATURES), model), path)


def retrain_and_promote(spark: SparkSession, data_dir: str, device=DEVICE, as_of=AS_OF,
                        model_name=PASS_MODEL, root: str | None = None) -> DataFrame:
    """Gate, extract, train, evaluate, register and (maybe) promote the wafer-pass forest.

    Stores the model with its feature order, appends a run row and a version
    row, and writes the new version table beside the old one. Returns one row
    with sizes, metrics, the champion's accuracy and the decision.
    """
    root = root or tables.fresh_location(spark, "retrain")
    wafers_path = f"{root}/wafer_features"
    write_wafer_features(spark, die_table(spark, data_dir), wafers_path)
    wafers = tables.read_managed(spark, wafers_path, "wafer_features")
    versions = tables.read_table(spark, data_dir, "model_versions")
    runs = tables.read_table(spark, data_dir, "training_runs")
    champ = registry.champion_lookup(versions, runs).where(F.col("model_name") == model_name)
    champ_acc = champ.select("champion_accuracy").first()
    champion_accuracy = float(champ_acc[0]) if champ_acc else 0.0

    schema = (
        "device string, train_rows bigint, test_rows bigint, train_accuracy double, test_accuracy double, "
        "train_f1 double, test_f1 double, champion_accuracy double, decision string"
    )
    gate = quality.quality_gate(wafers)
    if not gate.select("gate_passed").first()[0]:
        log.warning("quality gate failed; retraining stopped")
        return spark.createDataFrame([(device, None, None, None, None, None, None, champion_accuracy, "GATE_FAILED")], schema)

    extract_path = f"{root}/extract"
    extract = training.training_extract(wafers, device, as_of)
    tables.write_partitioned(extract, extract_path, ["year", "month", "day"], mode="overwrite", label="extract rows")
    frozen = tables.read_managed(spark, extract_path, "wafer_features")
    extract_gate = quality.quality_gate(frozen, min_rows=1)
    if not extract_gate.select("gate_passed").first()[0]:
        log.warning("training extract failed the gate; retraining stopped")
        return spark.createDataFrame([(device, None, None, None, None, None, None, champion_accuracy, "GATE_FAILED")], schema)

    matrix = training.training_matrix(frozen).persist()
    split = training.stratified_split(matrix).persist()
    model = _fit_pass_forest(matrix, split)
    save_model(spark, SavedModel("class", list(training.FEATURES), model), f"{root}/model")

    scored = training.predict(model, matrix.join(split, list(WAFER_KEY) + ["label"]))
    metrics = {
        s: training.binary_metrics(scored.where(F.col("split") == s)).first() for s in ("train", "test")
    }
    test_acc = metrics["test"]["accuracy"]
    run_id = uuid.uuid4().hex
    now = datetime.now(timezone.utc)
    run_row = spark.createDataFrame(
        [
            (
                run_id, "wafer_pass", model_name, device, now, now, "FINISHED",
                {"model_type": "RandomForestClassifier", "n_estimators": "100", "max_depth": "10",
                 "random_state": "42", "label_threshold": str(training.PASS_THRESHOLD)},
                {k: v for k, v in {
                    "train_accuracy": metrics["train"]["accuracy"], "test_accuracy": test_acc,
                    "train_f1": metrics["train"]["f1"], "test_f1": metrics["test"]["f1"]}.items() if v is not None},
                metrics["train"]["rows"], metrics["test"]["rows"], datetime.fromisoformat(as_of).date(),
            )
        ],
        tables.read_table(spark, data_dir, "training_runs").schema,
    )
    all_runs = runs.unionByName(run_row)
    run_row.write.mode("append").parquet(f"{root}/training_runs")
    next_version = (versions.where(F.col("model_name") == model_name).agg(F.max("version")).first()[0] or 0) + 1
    version_row = spark.createDataFrame(
        [(model_name, next_version, run_id, "None", now, now)], versions.schema
    )
    all_versions = versions.unionByName(version_row)
    decision = registry.decide(
        spark.createDataFrame([(model_name, run_id, float(test_acc or 0.0))],
                              "model_name string, challenger_run_id string, challenger_accuracy double"),
        all_versions,
        all_runs,
    )
    new_versions = registry.stage_transition(all_versions, decision)
    new_versions.write.mode("overwrite").parquet(f"{root}/model_versions")
    chosen = decision.first()
    split.unpersist()
    matrix.unpersist()
    return spark.createDataFrame(
        [
            (
                device, metrics["train"]["rows"], metrics["test"]["rows"], metrics["train"]["accuracy"], test_acc,
                metrics["train"]["f1"], metrics["test"]["f1"], chosen["champion_accuracy"], chosen["decision"],
            )
        ],
        schema,
    )


def feature_importance(spark: SparkSession, model_path: str) -> DataFrame:
    """Importances of the 11 features of the forest saved at ``model_path``, ranked."""
    model = load_model(spark, model_path)
    return training.feature_importance(model.fitted, spark, model.features)


def score_wafer_table(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Score every wafer of the feature table with the forest saved at ``model_path``; nothing is trained."""
    model = load_model(spark, model_path, training.FEATURES)
    wafers = training.training_matrix(wafer_table(spark, data_dir), model.features)
    return training.predict(model.fitted, wafers).select(
        *WAFER_KEY, "label", "probability", (F.col("probability") > 0.5).cast("int").alias("prediction")
    )


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/15/15 wafer split stratified by device and majority bin."""
    die = die_table(spark, data_dir)
    wafers = spatial.majority_bin(die).select(*WAFER_KEY, "majority_bin")
    return training.three_way_split(wafers).select(*WAFER_KEY, "majority_bin", "split")


def yield_regression(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Least-squares coefficients of wafer yield on the other features, plus R squared; the model is saved."""
    model, terms = training.yield_regression(wafer_table(spark, data_dir))
    model.write().overwrite().save(out_path or tables.fresh_location(spark, "yield_regression"))
    return terms


def bin_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority-bin forest trained on the train split, with its predictions for the test split."""
    die = die_table(spark, data_dir)
    wafers = feat.wafer_features(die)
    bins = spatial.majority_bin(die).select(*WAFER_KEY, "majority_bin")
    labelled = wafers.join(bins, list(WAFER_KEY)).select(
        *WAFER_KEY, "majority_bin", training.feature_array().alias("features")
    )
    # Stored once: the split, the training and the predictions all read these wafers.
    path = tables.fresh_location(spark, "labelled_wafers")
    labelled.write.parquet(path)
    split = training.three_way_split(spark.read.schema(labelled.schema).parquet(path))
    classes = [r[0] for r in split.select("majority_bin").distinct().orderBy("majority_bin").collect()]
    index = {b: i for i, b in enumerate(classes)}
    mapping = F.create_map(*[x for b, i in index.items() for x in (F.lit(b), F.lit(float(i)))])
    train = split.where(F.col("split") == "train").withColumn("label", mapping[F.col("majority_bin")])
    if train.isEmpty():
        raise ValueError("the split has no training rows; the table holds too few wafers")
    model = training.fit_forest(train, num_classes=max(2, len(classes)))
    test = split.where(F.col("split") == "test")
    back = F.create_map(*[x for b, i in index.items() for x in (F.lit(float(i)), F.lit(b))])
    scored = model.transform(test.withColumn("fv", training.array_to_vector("features")))
    return scored.select(
        *WAFER_KEY,
        F.col("majority_bin").cast("int").alias("label"),
        back[F.col("prediction")].cast("int").alias("predicted"),
    )


def champion_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current champion version and accuracy per model."""
    return registry.champion_lookup(
        tables.read_table(spark, data_dir, "model_versions"), tables.read_table(spark, data_dir, "training_runs")
    )


def promotion_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion decision per model for its newest finished run."""
    return registry.promotion_decision(
        tables.read_table(spark, data_dir, "model_versions"), tables.read_table(spark, data_dir, "training_runs")
    )


def stage_transition(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The version table after applying promotion decisions, written beside the previous one."""
    versions = tables.read_table(spark, data_dir, "model_versions")
    runs = tables.read_table(spark, data_dir, "training_runs")
    result = registry.stage_transition(versions, registry.promotion_decision(versions, runs))
    out = out_path or tables.fresh_location(spark, "model_versions")
    result.write.mode("overwrite").parquet(out)
    return spark.read.schema(result.schema).parquet(out)


def model_rollback(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Return the previous champion to Production wherever live accuracy has dropped, in a new version table.

    The table that was valid before is left as it is; each model that was rolled back is logged.
    """
    versions = tables.read_table(spark, data_dir, "model_versions").dropDuplicates(["model_name", "version"])
    trend = serving.accuracy_trend(tables.read_table(spark, data_dir, "served_predictions"), wafer_table(spark, data_dir))
    result = registry.roll_back(versions, trend)
    out = out_path or tables.fresh_location(spark, "model_versions")
    result.write.parquet(out)
    stored = spark.read.schema(result.schema).parquet(out)
    changed = stored.where("changed").select("model_name").distinct()
    for row in stored.where("stage = 'Production'").join(changed, "model_name", "left_semi").collect():
        log.warning("%s rolled back to version %d", row["model_name"], row["version"])
    return stored


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished runs of depth 8 to 12 ranked by test F1 per experiment."""
    return registry.run_leaderboard(tables.read_table(spark, data_dir, "training_runs"))


def lineage_audit(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Each served prediction traced to its training run; exported as CSV and JSON lines."""
    trace = registry.lineage_audit(
        tables.read_table(spark, data_dir, "served_predictions"),
        tables.read_table(spark, data_dir, "model_versions"),
        tables.read_table(spark, data_dir, "training_runs"),
    )
    root = out_root or tables.fresh_location(spark, "lineage")
    trace.write.mode("overwrite").option("header", True).csv(f"{root}/csv")
    trace.write.mode("overwrite").json(f"{root}/json")
    stored = spark.read.schema(trace.schema).json(f"{root}/json")
    shares = stored.groupBy("model_name").agg(F.avg(F.col("traceable").cast("double")).alias("traceable_share"))
    for row in shares.collect():
        log.info("lineage: %s traceable share %.3f", row["model_name"], row["traceable_share"])
    return stored


LOT_ANOMALY_FEATURES = (
    "lot_avg_yield", "lot_yield_std", "lot_min_yield", "lot_max_yield", "lot_avg_edge_yield",
    "lot_avg_center_yield", "total_wafers", "lot_total_die",
)


def lot_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest anomaly score per lot."""
    lots = feat.lot_features(wafer_table(spark, data_dir))
    return anomaly.isolation_scores(lots, ["lot_id", "device"], LOT_ANOMALY_FEATURES)
