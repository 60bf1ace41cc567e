import os

import pytest
from pyspark.sql import functions as F

from row_checks import assert_same_frames, assert_same_rows
from probelake.operators import registry, training
from probelake.plans import models as jobs

CASES = [
    (jobs.champion_lookup, registry.CHAMPION_LOOKUP_SQL),
    (jobs.promotion_decision, registry.PROMOTION_DECISION_SQL),
    (jobs.stage_transition, registry.STAGE_TRANSITION_SQL),
    (jobs.run_leaderboard, registry.RUN_LEADERBOARD_SQL),
    (jobs.lineage_audit, registry.LINEAGE_AUDIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_registry_matches_sql(spark, job, sql, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, d), sql, d)


def test_promotion_boundary(spark):
    # Made-up registry: one champion at 0.80 and challengers at 0.83, 0.82 and 0.824.
    versions = spark.createDataFrame(
        [("m", 1, "r0", "Production"), ("m", 2, "r1", "None")],
        "model_name string, version int, run_id string, stage string",
    )
    runs = spark.createDataFrame([("r0", {"test_accuracy": 0.80})], "run_id string, metrics map<string,double>")
    for acc, expected in ((0.83, "PROMOTED"), (0.82, "CHAMPION_RETAINED"), (0.824, "CHAMPION_RETAINED")):
        ch = spark.createDataFrame([("m", "r1", acc)], "model_name string, challenger_run_id string, challenger_accuracy double")
        assert registry.decide(ch, versions, runs).first()["decision"] == expected


def test_stratified_split_counts(spark):
    # Made-up matrix: 37 positives and 64 negatives.
    rows = [(f"L{i}", f"W{i}", "D", [0.0], 1 if i < 37 else 0) for i in range(101)]
    m = spark.createDataFrame(rows, "lot_id string, wafer_id string, device string, features array<double>, label int")
    s = training.stratified_split(m)
    counts = {(r.label, r.split): r["count"] for r in s.groupBy("label", "split").count().collect()}
    test = counts.get((1, "test"), 0) + counts.get((0, "test"), 0)
    assert test == 21  # ceil(0.2 * 101)
    assert counts[(1, "test")] in (7, 8) and counts[(0, "test")] in (12, 13)
    again = training.stratified_split(m.repartition(7).orderBy(F.rand(1)))
    assert sorted(map(tuple, s.collect())) == sorted(map(tuple, again.collect()))


def test_three_way_split_counts(spark):
    # Made-up strata of 40 and 7 wafers.
    rows = [(f"L{i}", f"W{i}", "D", 1 if i < 40 else 2) for i in range(47)]
    w = spark.createDataFrame(rows, "lot_id string, wafer_id string, device string, majority_bin int")
    s = training.three_way_split(w)
    c = {(r.majority_bin, r.split): r["count"] for r in s.groupBy("majority_bin", "split").count().collect()}
    assert c[(1, "validation")] == 6 and c[(1, "test")] == 6 and c[(1, "train")] == 28
    assert c.get((2, "validation"), 0) in (1, 2) and c.get((2, "test"), 0) in (1, 2)


def test_binary_metrics(spark):
    # Made-up labels and predictions: tp=2, fp=1, fn=1, tn=1.
    df = spark.createDataFrame([(1, 1.0), (1, 1.0), (0, 1.0), (1, 0.0), (0, 0.0)], "label int, prediction double")
    m = training.binary_metrics(df).first()
    assert m["rows"] == 5 and m["accuracy"] == pytest.approx(0.6) and m["f1"] == pytest.approx(4 / 6)


def test_retrain_runs(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    row = jobs.retrain_and_promote(spark, d).first()
    assert row["decision"] in {"GATE_FAILED", "PROMOTED", "PROMOTED_FIRST", "PROMOTED_NO_CHAMPION", "CHAMPION_RETAINED", "VERSION_NOT_FOUND"}


def test_feature_importance_ranks(spark, data_dir, tmp_path):
    jobs.save_pass_forest(spark, data_dir, str(tmp_path / "forest"))
    imp = jobs.feature_importance(spark, str(tmp_path / "forest")).collect()
    assert len(imp) == 11 and abs(sum(r.importance for r in imp) - 1) < 1e-9
    assert sorted(r["rank"] for r in imp) == list(range(1, 12))


def test_yield_regression_terms(spark, data_dir):
    terms = {r.term: r.coefficient for r in jobs.yield_regression(spark, data_dir).collect()}
    assert set(terms) == {"intercept", "r2", *training.REGRESSORS}


def test_lot_anomalies_in_range(spark, data_dir):
    scores = jobs.lot_anomalies(spark, data_dir).collect()
    assert scores and all(0 < r.anomaly_score <= 1 for r in scores)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extract_from_die_equals_filtered_table(spark, folder):
    from probelake.operators import features as feat
    from probelake.sources import tables

    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    die = tables.read_table(spark, d, "die_results")
    for device, as_of in (("DX7100", "2026-06-02"), ("MC3300", "2026-05-20")):
        fast = training.extract_from_die(die, device, as_of)
        full = training.training_extract(feat.wafer_features(die), device, as_of)
        assert_same_frames(fast, full, exclude=("feature_timestamp",))


def test_time_split_by_month(spark):
    from datetime import datetime

    # Made-up wafers tested in March, October and December.
    w = spark.createDataFrame(
        [("L", "W1", "D", datetime(2026, 3, 5)), ("L", "W2", "D", datetime(2026, 10, 1)), ("L", "W3", "D", datetime(2026, 12, 31, 23))],
        "lot_id string, wafer_id string, device string, last_test_timestamp timestamp",
    )
    got = {r.wafer_id: r.split for r in training.time_split(w).collect()}
    assert got == {"W1": "train", "W2": "validation", "W3": "test"}


def test_union_wider_keeps_both_column_sets(spark):
    from probelake.sources.tables import union_wider

    # Made-up narrow and wide rows.
    narrow = spark.createDataFrame([("L", 0.9)], "lot_id string, wafer_yield double")
    wide = spark.createDataFrame([("M", 0.8, 3)], "lot_id string, wafer_yield double, extra int")
    rows = {r.lot_id: r.asDict() for r in union_wider(narrow, wide).collect()}
    assert rows["L"]["extra"] is None and rows["M"]["extra"] == 3


def test_the_previous_champion_returns(spark):
    from datetime import date

    # Made-up models: A drops and has a former champion, B recovered, C drops without one, D has two Production versions.
    versions = spark.createDataFrame(
        [("A", 1, "Archived"), ("A", 2, "None"), ("A", 3, "Production"), ("A", 4, "Archived"), ("B", 1, "Archived"), ("B", 2, "Production"),
         ("C", 1, "None"), ("C", 2, "Production"), ("D", 1, "Archived"), ("D", 2, "Production"), ("D", 3, "Production"), ("E", 1, "Production")],
        "model_name string, version int, stage string",
    ).withColumn("run_id", F.lit("r"))
    trend = spark.createDataFrame(
        [(m, date(2026, 3, day), action) for m, day, action in
         [("A", 2, "none"), ("A", 9, "rollback"), ("B", 2, "rollback"), ("B", 9, "none"), ("C", 9, "rollback"), ("D", 9, "rollback")]],
        "model_name string, week_start date, action string",
    )
    rows = registry.roll_back(versions, trend).collect()
    assert len(rows) == 12
    assert {(r.model_name, r.version) for r in rows if r.stage == "Production"} == {("A", 1), ("B", 2), ("C", 2), ("D", 2), ("E", 1)}
    assert {(r.model_name, r.version) for r in rows if r.changed} == {("A", 1), ("A", 3), ("D", 3)}
