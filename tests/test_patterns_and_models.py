"""Planted patterns and brute-force checks for jobs without reference SQL."""

import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from probelake.operators import spatial, training

DIE_COLS = "lot_id string, wafer_id string, device string, die_x int, die_y int, bin int, test_timestamp timestamp"


def _wafer(spark, name, fails):
    # Made-up 20 x 20 wafer; `fails(x, y)` decides which die fail.
    rows = [
        ("L", name, "D", x, y, 3 if fails(x, y) else 1, datetime(2026, 1, 1))
        for x in range(20)
        for y in range(20)
    ]
    return spark.createDataFrame(rows, DIE_COLS)


def test_planted_patterns_are_found(spark):
    rnd = random.Random(7)
    cases = {
        "edge": lambda x, y: ((x - 9.5) ** 2 + (y - 9.5) ** 2) ** 0.5 > 9.0,
        "center": lambda x, y: ((x - 9.5) ** 2 + (y - 9.5) ** 2) ** 0.5 < 3.0,
        "quadrant": lambda x, y: x >= 10 and y < 10,
        "scratch": lambda x, y: x == y,
        "scratch_row": lambda x, y: y == 5 and 2 <= x <= 17,
        "random": lambda x, y: rnd.random() < 0.05,
    }
    df = None
    for name, rule in cases.items():
        w = _wafer(spark, name, rule)
        df = w if df is None else df.unionByName(w)
    got = {r.wafer_id: (r.pattern_type, r.pattern_confidence) for r in spatial.spatial_pattern(df).collect()}
    for name in cases:
        assert got[name][0] == name.split("_")[0], (name, got[name])
        assert 0.0 <= got[name][1] <= 1.0


def test_yield_regression_equals_least_squares(spark, data_dir):
    from probelake.plans.features import wafer_table

    wafers = wafer_table(spark, data_dir)
    _, terms = training.yield_regression(wafers)
    got = {r.term: r.coefficient for r in terms.collect()}
    rows = wafers.select(*[F.coalesce(F.col(c), F.lit(0.0)) for c in training.REGRESSORS], "wafer_yield").collect()
    x = np.array([[1.0] + [float(v) for v in r[:-1]] for r in rows])
    y = np.array([float(r[-1]) for r in rows])
    fitted = x @ np.linalg.lstsq(x, y, rcond=None)[0]
    r2 = 1 - ((y - fitted) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert got["r2"] == pytest.approx(r2, abs=1e-6)
    pred = np.array([got["intercept"] + sum(got[n] * row[i + 1] for i, n in enumerate(training.REGRESSORS)) for row in x])
    assert np.allclose(pred, fitted, atol=1e-6)
