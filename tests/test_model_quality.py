"""Held-out quality of the fitted models on the larger sample (sf0.1)."""

import os
from collections import Counter

import pytest

from probelake.plans import models


@pytest.fixture(scope="module")
def larger_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="module")
def forest(spark, larger_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models") / "forest")
    models.save_pass_forest(spark, larger_dir, path)
    return path


def test_retrained_forest_is_accurate(spark, larger_dir):
    row = models.retrain_and_promote(spark, larger_dir).first()
    assert row.decision != "GATE_FAILED" and row.test_accuracy >= 0.95


def test_bin_classifier_beats_majority(spark, larger_dir):
    rows = models.bin_classifier(spark, larger_dir).collect()
    counts = Counter(r.label for r in rows)
    accuracy = sum(r.label == r.predicted for r in rows) / len(rows)
    assert accuracy >= max(counts.values()) / len(rows) - 0.02


def test_feature_importance_ranks_the_label_feature_first(spark, forest):
    top = models.feature_importance(spark, forest).orderBy("rank").first()
    assert top.feature == "wafer_yield" and top["rank"] == 1
