"""Model registry tables: champions, promotion decisions, stage changes, run
rankings and prediction lineage. All are joins and grouped reductions over the
run and version tables, decided for every model at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_GAIN = 0.03


def champion_lookup(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Per model: the highest Production version, its run and that run's test accuracy (0 if unknown)."""
    best = versions.groupBy("model_name").agg(
        F.max(F.when(F.col("stage") == "Production", F.struct("version", "run_id"))).alias("c")
    )
    acc = runs.select("run_id", F.col("metrics")["test_accuracy"].alias("_acc"))
    return (
        best.select("model_name", F.col("c.version").alias("champion_version"), F.col("c.run_id").alias("champion_run_id"))
        .join(acc, F.col("champion_run_id") == acc.run_id, "left")
        .select(
            "model_name",
            "champion_version",
            "champion_run_id",
            F.coalesce(F.col("_acc"), F.lit(0.0)).alias("champion_accuracy"),
        )
    )


def latest_finished_runs(runs: DataFrame) -> DataFrame:
    """Per model: the FINISHED run with the latest end (ties: greatest run id) and its test accuracy.

    A finished run without an end time ranks below every run that has one.
    """
    pick = runs.where(F.col("status") == "FINISHED").groupBy("model_name").agg(
        F.max(F.struct("ended_at", "run_id", F.col("metrics")["test_accuracy"].alias("acc"))).alias("r")
    )
    return pick.select(
        "model_name",
        F.col("r.run_id").alias("challenger_run_id"),
        F.coalesce(F.col("r.acc"), F.lit(0.0)).alias("challenger_accuracy"),
    )


def decide(challengers: DataFrame, versions: DataFrame, runs: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Promotion decision for each challenger against its model's champion.

    First that applies: ``VERSION_NOT_FOUND``, ``PROMOTED_FIRST`` (no Production
    version), ``PROMOTED_NO_CHAMPION`` (champion accuracy 0), ``PROMOTED`` (relative
    gain at least ``min_gain``), ``CHAMPION_RETAINED``.
    """
    version_of = versions.groupBy("model_name", "run_id").agg(F.max("version").alias("challenger_version"))
    champs = champion_lookup(versions, runs)
    joined = (
        challengers.join(
            version_of,
            (challengers.model_name == version_of.model_name) & (challengers.challenger_run_id == version_of.run_id),
            "left",
        )
        .drop(version_of.model_name)
        .drop("run_id")
        .join(champs.drop("champion_run_id"), "model_name", "left")
        .withColumn("champion_accuracy", F.coalesce(F.col("champion_accuracy"), F.lit(0.0)))
    )
    gain = F.when(
        F.col("champion_accuracy") != 0,
        (F.col("challenger_accuracy") - F.col("champion_accuracy")) / F.col("champion_accuracy"),
    )
    decision = (
        F.when(F.col("challenger_version").isNull(), F.lit("VERSION_NOT_FOUND"))
        .when(F.col("champion_version").isNull(), F.lit("PROMOTED_FIRST"))
        .when(F.col("champion_accuracy") == 0, F.lit("PROMOTED_NO_CHAMPION"))
        .when(F.col("gain") >= min_gain, F.lit("PROMOTED"))
        .otherwise(F.lit("CHAMPION_RETAINED"))
    )
    return joined.withColumn("gain", gain).withColumn("decision", decision).select(
        "model_name",
        "challenger_run_id",
        "challenger_version",
        "challenger_accuracy",
        "champion_version",
        "champion_accuracy",
        "gain",
        "decision",
    )


def promotion_decision(versions: DataFrame, runs: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Decide for every model whether its newest finished run replaces the champion."""
    return decide(latest_finished_runs(runs), versions, runs, min_gain)


def stage_transition(versions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply promotions: the winning version becomes Production, other Production versions Archived."""
    winners = decisions.where(F.col("decision").startswith("PROMOTED")).select(
        "model_name", F.col("challenger_version").alias("_winner")
    )
    joined = versions.join(winners, "model_name", "left")
    promoted = F.col("_winner").isNotNull()
    stage = (
        F.when(promoted & (F.col("version") == F.col("_winner")), F.lit("Production"))
        .when(promoted & (F.col("stage") == "Production"), F.lit("Archived"))
        .otherwise(F.col("stage"))
    )
    return joined.select(
        "model_name", "version", "run_id", stage.alias("new_stage"), F.col("stage").alias("_old")
    ).select(
        "model_name",
        "version",
        "run_id",
        F.col("new_stage").alias("stage"),
        (F.col("new_stage") != F.col("_old")).alias("changed"),
    )


def roll_back(versions: DataFrame, trend: DataFrame) -> DataFrame:
    """The version table after the previous champion of every model to be rolled back has returned to Production.

    A model is rolled back if its latest week in ``trend`` says so. Its champion is
    its highest Production version, the previous one the highest below that which is
    or was in Production; without either, the model stays as it is.
    """
    latest = trend.groupBy("model_name").agg(F.max_by("action", "week_start").alias("_action"))
    champions = (
        versions.where("stage = 'Production'")
        .join(latest.where("_action = 'rollback'"), "model_name", "left_semi")
        .groupBy("model_name")
        .agg(F.max("version").alias("_champion"))
    )
    served = versions.where("stage in ('Production', 'Archived')").join(champions, "model_name").where("version < _champion")
    previous = served.groupBy("model_name").agg(F.max("version").alias("_previous"))
    stage = (
        F.when(F.col("version") == F.col("_previous"), F.lit("Production"))
        .when(F.col("_previous").isNotNull() & (F.col("stage") == "Production"), F.lit("Archived"))
        .otherwise(F.col("stage"))
    )
    return versions.join(previous, "model_name", "left").select(
        "model_name", "version", "run_id", stage.alias("stage"), (~stage.eqNullSafe(F.col("stage"))).alias("changed")
    )


def run_leaderboard(runs: DataFrame, min_depth: int = 8, max_depth: int = 12) -> DataFrame:
    """Finished runs with a numeric ``max_depth`` in range, dense-ranked by test F1 within each experiment."""
    depth = F.col("params")["max_depth"].try_cast("double")
    trees = F.col("params")["n_estimators"].try_cast("double")
    f1 = F.col("metrics")["test_f1"]
    kept = runs.where(
        (F.col("status") == "FINISHED") & f1.isNotNull() & depth.isNotNull() & depth.between(min_depth, max_depth)
    )
    w = Window.partitionBy("experiment").orderBy(F.col("test_f1").desc())
    return kept.select(
        "experiment",
        "run_id",
        "model_name",
        depth.cast("int").alias("max_depth"),
        trees.cast("int").alias("n_estimators"),
        f1.alias("test_f1"),
    ).withColumn("rank", F.dense_rank().over(w))


def version_number(text) -> F.Column:
    """A version text read as an integer: digits only, else NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("int"))


def lineage_audit(predictions: DataFrame, versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Each distinct prediction traced to its model version's run and data date."""
    preds = predictions.select("prediction_id", "model_name", "model_version").dropDuplicates(["prediction_id"])
    vers = versions.select("model_name", F.col("version").alias("model_version_n"), "run_id").dropDuplicates(
        ["model_name", "model_version_n"]
    )
    traced = (
        preds.withColumn("model_version_n", version_number("model_version"))
        .join(vers, ["model_name", "model_version_n"], "left")
        .join(runs.select("run_id", "data_as_of"), "run_id", "left")
    )
    return traced.select(
        "prediction_id",
        "model_name",
        F.col("model_version_n").alias("model_version"),
        "run_id",
        "data_as_of",
        F.col("data_as_of").isNotNull().alias("traceable"),
    )


CHAMPION_LOOKUP_SQL = """
WITH c AS (
  SELECT model_name, max(version) FILTER (WHERE stage = 'Production') AS champion_version FROM model_versions GROUP BY ALL
), r AS (
  SELECT DISTINCT c.model_name, c.champion_version, v.run_id AS champion_run_id
  FROM c LEFT JOIN model_versions v ON v.model_name = c.model_name AND v.version = c.champion_version
)
SELECT r.model_name, r.champion_version, r.champion_run_id,
       coalesce(t.metrics['test_accuracy'], 0.0) AS champion_accuracy
FROM r LEFT JOIN training_runs t ON t.run_id = r.champion_run_id
"""

PROMOTION_DECISION_SQL = """
WITH ch AS (
  SELECT model_name,
         arg_max(run_id, (coalesce(ended_at, TIMESTAMPTZ '0001-01-01 00:00:00+00'), run_id)) AS challenger_run_id,
         coalesce(arg_max(metrics['test_accuracy'],
                          (coalesce(ended_at, TIMESTAMPTZ '0001-01-01 00:00:00+00'), run_id)), 0.0) AS challenger_accuracy
  FROM training_runs WHERE status = 'FINISHED' GROUP BY ALL
), cv AS (
  SELECT ch.*, (SELECT max(version) FROM model_versions v
                WHERE v.model_name = ch.model_name AND v.run_id = ch.challenger_run_id) AS challenger_version
  FROM ch
), c AS (
  SELECT model_name, max(version) FILTER (WHERE stage = 'Production') AS champion_version FROM model_versions GROUP BY ALL
), cr AS (
  SELECT DISTINCT c.model_name, c.champion_version, v.run_id AS champion_run_id
  FROM c LEFT JOIN model_versions v ON v.model_name = c.model_name AND v.version = c.champion_version
), champ AS (
  SELECT cr.model_name, cr.champion_version, coalesce(t.metrics['test_accuracy'], 0.0) AS champion_accuracy
  FROM cr LEFT JOIN training_runs t ON t.run_id = cr.champion_run_id
), j AS (
  SELECT cv.model_name, challenger_run_id, challenger_version, challenger_accuracy,
         champ.champion_version, coalesce(champ.champion_accuracy, 0.0) AS champion_accuracy
  FROM cv LEFT JOIN champ USING (model_name)
)
SELECT *, CASE WHEN champion_accuracy <> 0 THEN (challenger_accuracy - champion_accuracy) / champion_accuracy END AS gain,
       CASE WHEN challenger_version IS NULL THEN 'VERSION_NOT_FOUND'
            WHEN champion_version IS NULL THEN 'PROMOTED_FIRST'
            WHEN champion_accuracy = 0 THEN 'PROMOTED_NO_CHAMPION'
            WHEN (challenger_accuracy - champion_accuracy) / champion_accuracy >= 0.03 THEN 'PROMOTED'
            ELSE 'CHAMPION_RETAINED' END AS decision
FROM j
"""

STAGE_TRANSITION_SQL = f"""
WITH d AS ({PROMOTION_DECISION_SQL}),
w AS (SELECT model_name, challenger_version AS winner FROM d WHERE decision LIKE 'PROMOTED%'),
v AS (SELECT DISTINCT model_name, version, run_id, stage FROM model_versions),
n AS (
  SELECT v.model_name, v.version, v.run_id, v.stage AS old,
         CASE WHEN w.winner IS NOT NULL AND v.version = w.winner THEN 'Production'
              WHEN w.winner IS NOT NULL AND v.stage = 'Production' THEN 'Archived'
              ELSE v.stage END AS stage
  FROM v LEFT JOIN w USING (model_name)
)
SELECT model_name, version, run_id, stage, stage <> old AS changed FROM n
"""

RUN_LEADERBOARD_SQL = """
WITH k AS (
  SELECT experiment, run_id, model_name,
         CAST(TRY_CAST(params['max_depth'] AS DOUBLE) AS INTEGER) AS max_depth,
         CAST(TRY_CAST(params['n_estimators'] AS DOUBLE) AS INTEGER) AS n_estimators,
         metrics['test_f1'] AS test_f1
  FROM training_runs
  WHERE status = 'FINISHED' AND metrics['test_f1'] IS NOT NULL
    AND TRY_CAST(params['max_depth'] AS DOUBLE) BETWEEN 8 AND 12
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY experiment ORDER BY test_f1 DESC) AS INTEGER) AS rank FROM k
"""

LINEAGE_AUDIT_SQL = """
WITH p AS (SELECT DISTINCT prediction_id, model_name, model_version FROM served_predictions),
q AS (
  SELECT prediction_id, model_name,
         CASE WHEN regexp_full_match(model_version, '[0-9]+') THEN TRY_CAST(model_version AS INTEGER) END AS model_version
  FROM p
), v AS (SELECT DISTINCT model_name, version, run_id FROM model_versions)
SELECT q.prediction_id, q.model_name, q.model_version, v.run_id, t.data_as_of, t.data_as_of IS NOT NULL AS traceable
FROM q LEFT JOIN v ON v.model_name = q.model_name AND v.version = q.model_version
LEFT JOIN training_runs t ON t.run_id = v.run_id
"""
