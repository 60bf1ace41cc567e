"""Scoring jobs: validation, batch scoring with the retrained forest, routing
to Production models, and the prediction audit table.

Scoring loads saved models and never trains: the wafer-pass forest that the
weekly retraining saves, and the models of the catalog, which
:func:`fit_catalog_models` fits and saves ahead of time.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.operators import anomaly, scoring, spatial, training
from probelake.operators import features as feat
from probelake.operators.saved_models import SavedModel, load_model, save_model
from probelake.plans.features import die_table
from probelake.sources import tables
from probelake.sources.schemas import MANAGED_TABLES, WAFER_KEY

log = logging.getLogger("probelake")

PASS_KEY = "wafer_pass"


def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.validate_requests(
        tables.read_table(spark, data_dir, "scoring_requests"), tables.read_table(spark, data_dir, "model_catalog")
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation status and vector count of every scoring request."""
    return _validated(spark, data_dir).select("request_id", "model_key", "n_vectors", "status")


def ab_traffic_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split valid scoring requests 90/10 between the Production champion and the Staging challenger of their model."""
    return scoring.split_traffic(_validated(spark, data_dir), tables.read_table(spark, data_dir, "model_versions"))


def batch_score(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Score every valid wafer-pass vector with the forest saved at ``model_path``, one row per vector."""
    model = load_model(spark, model_path, training.FEATURES)
    vectors = scoring.explode_vectors(_validated(spark, data_dir)).where(F.col("model_key") == PASS_KEY)
    scored = model.score(vectors.select("request_id", "position", "features"))
    return scored.select("request_id", F.col("position").cast("int"), "probability", "prediction")


def fit_catalog_models(spark: SparkSession, data_dir: str, root: str) -> None:
    """Fit every model that the catalog names on the feature tables and save each under its name in ``root``.

    What a model learns follows from its output kind: whether a wafer or lot
    passes, its majority bin, its yield, or how unusual it is.
    """
    die = die_table(spark, data_dir)
    wafers = feat.wafer_features(die)
    bins = spatial.majority_bin(die).select(*WAFER_KEY, "majority_bin")
    lots = feat.lot_features(wafers).persist()
    wafers = wafers.join(bins, list(WAFER_KEY)).persist()
    catalog = tables.read_table(spark, data_dir, "model_catalog")
    for entry in catalog.select("model_name", "output_kind", "feature_names").distinct().collect():
        model = _fit_catalog_model(entry["output_kind"], list(entry["feature_names"]), wafers, lots)
        save_model(spark, model, f"{root}/{entry['model_name']}")
    wafers.unpersist()
    lots.unpersist()


def _fit_catalog_model(kind: str, names: list[str], wafers: DataFrame, lots: DataFrame) -> SavedModel:
    on_wafers = set(names) <= set(MANAGED_TABLES["wafer_features"][0].fieldNames())
    source, target = (wafers, "wafer_yield") if on_wafers else (lots, "lot_avg_yield")
    features = training.feature_array(names).alias("features")
    if kind == "score":
        keyed = source.select(*names, F.monotonically_increasing_id().cast("string").alias("_k"))
        trees, sample_size = anomaly.fit_isolation_forest(keyed, ["_k"], names, trees=100)
        return SavedModel(kind, names, trees, sample_size=sample_size)
    if kind == "class":
        train = source.select(features, (F.col(target) > training.PASS_THRESHOLD).cast("int").alias("label"))
        return SavedModel(kind, names, training.fit_forest(train, numTrees=30))
    if kind == "multiclass" and on_wafers:
        classes = [r[0] for r in source.select("majority_bin").distinct().orderBy("majority_bin").collect()]
        index = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("majority_bin")) - 1
        forest = training.fit_forest(source.select(features, index.alias("label")), num_classes=max(2, len(classes)), numTrees=30)
        return SavedModel(kind, names, forest, classes=classes)
    regression = LinearRegression(featuresCol="fv", labelCol="_y", regParam=0.0, solver="normal")
    data = source.select(array_to_vector(features).alias("fv"), F.col(target).alias("_y"))
    return SavedModel("value", names, Pipeline(stages=[regression]).fit(data))


ROUTED_COLUMNS = ["request_id", "position", "model_key", "model_name", "model_version", "output_kind",
                  "feature_names", "metadata", "features"]


def load_router(spark: SparkSession, data_dir: str, models_root: str):
    """Load every catalog model saved under ``models_root`` once; return a function scoring exploded request vectors.

    The returned function takes rows of :func:`probelake.operators.scoring.explode_vectors`
    and gives one row per vector with the routed model version, a status and the prediction.
    """
    catalog = tables.read_table(spark, data_dir, "model_catalog")
    production = scoring.production_versions(tables.read_table(spark, data_dir, "model_versions"))
    named = catalog.select("model_name", "feature_names").distinct().collect()
    models = {r["model_name"]: load_model(spark, f"{models_root}/{r['model_name']}", r["feature_names"]) for r in named}

    def route(vectors: DataFrame, with_confidence: bool = False) -> DataFrame:
        # Stored once, so that the requests are not read and checked again for every model.
        path = tables.fresh_location(spark, "routed_vectors")
        joined = vectors.join(production, "model_name", "left").select(*ROUTED_COLUMNS)
        joined.write.parquet(path)
        routed = spark.read.schema(joined.schema).parquet(path)
        parts = [
            routed.where(F.col("model_version").isNull()).select(
                *ROUTED_COLUMNS, F.lit("no_production_model").alias("status"),
                F.lit(None).cast("double").alias("prediction"), F.lit(None).cast("double").alias("confidence"),
            )
        ]
        for name, model in models.items():
            rows = routed.where((F.col("model_name") == name) & F.col("model_version").isNotNull())
            scored = model.score(rows)
            parts.append(
                scored.select(*ROUTED_COLUMNS, F.lit("scored").alias("status"),
                              F.col("prediction").cast("double"), "confidence")
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        keep = ["request_id", F.col("position").cast("int").alias("position"), "model_key", "model_name",
                F.col("model_version").cast("int").alias("model_version"), "status", "prediction"]
        if with_confidence:
            keep += ["output_kind", "feature_names", "metadata", "features", "confidence"]
        return out.select(*keep)

    return route


def route_and_score(spark: SparkSession, data_dir: str, models_root: str, with_confidence: bool = False) -> DataFrame:
    """Score each valid vector with the Production version of the model its key names, as saved under ``models_root``."""
    route = load_router(spark, data_dir, models_root)
    return route(scoring.explode_vectors(_validated(spark, data_dir)), with_confidence)


def prediction_log_append(spark: SparkSession, data_dir: str, models_root: str, out_path: str | None = None) -> DataFrame:
    """Append every scored vector to the partitioned prediction audit table and read the table back."""
    out = out_path or tables.fresh_location(spark, "model_predictions")
    rows = scoring.prediction_log_rows(route_and_score(spark, data_dir, models_root, with_confidence=True))
    from probelake.functions.timeparts import date_parts

    staged = rows.withColumns(date_parts("prediction_timestamp"))
    tables.write_partitioned(staged, out, ["year", "month", "day", "model_name"], mode="append",
                             label="prediction rows")
    return tables.read_managed(spark, out, "model_predictions")
