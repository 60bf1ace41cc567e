"""Correlations with many tests per die, and communities of tests."""

import itertools
import math
import os

import numpy as np
import pytest

from row_checks import assert_same_rows
from probelake.operators import correlation
from probelake.plans import correlation as jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_correlations_match_sql(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(jobs.test_correlations(spark, d), correlation.TEST_CORRELATIONS_SQL, d)


def test_a_thousand_tests_per_die(spark):
    # Made-up die: 1,000 tests, of which the first 20 follow each other, one never varies and one is missing at times.
    rng = np.random.default_rng(2)
    values = rng.normal(100, 1, (60, 1000)).astype("float32")
    values[:, :20] = values[:, :1] + 0.01 * rng.normal(size=(60, 20))
    values[:, 20] = 0.1
    rows = [("L", {f"t{j:04}": None if j == 21 and i % 3 == 0 else float(v) for j, v in enumerate(row)}) for i, row in enumerate(values)]
    die = spark.createDataFrame(rows, "lot_id string, parametric_tests map<string,float>").repartition(4)
    pairs = {(r.test_a, r.test_b): r for r in correlation.pair_statistics(die, "lot_id").where("test_a < 't0025'").collect()}
    assert len(pairs) == sum(1000 - i for i in range(25))
    assert pairs["t0020", "t0500"].r is None and pairs["t0021", "t0500"].n == 40
    for a, b in [(0, 1), (3, 999), (24, 500)]:
        assert pairs[f"t{a:04}", f"t{b:04}"].r == pytest.approx(np.corrcoef(values[:, a].astype(float), values[:, b].astype(float))[0, 1], rel=1e-9)
    assert correlation.test_correlations(die).count() == 100


def modularity(weights, group):
    total = weights.sum() / 2
    inside = sum(weights[i, j] for i, j in itertools.combinations(range(len(weights)), 2) if group[i] == group[j])
    degrees = [sum(weights[i].sum() for i in range(len(weights)) if group[i] == g) for g in set(group)]
    return inside / total - sum((d / (2 * total)) ** 2 for d in degrees)


@pytest.mark.parametrize("seed", range(8))
def test_no_move_or_merge_improves_the_communities(seed):
    rng = np.random.default_rng(seed)
    weights = np.triu(rng.random((12, 12)) ** 3 * (rng.random((12, 12)) < 0.5), 1)
    weights += weights.T
    group, found = correlation.communities(weights)
    group = group.tolist()
    assert found == pytest.approx(modularity(weights, group), abs=1e-12)
    others = [group[:i] + [g] + group[i + 1 :] for i in range(12) for g in {*group, 99}]
    others += [[a if g == b else g for g in group] for a, b in itertools.permutations(set(group), 2)]
    assert max(modularity(weights, g) for g in others) <= found + 1e-9


def test_communities_of_the_sample_and_of_tests_without_edges(spark, data_dir):
    rows = jobs.test_communities(spark, data_dir).collect()
    assert len({(r.device, r.test_name) for r in rows}) == len(rows) > 0
    for r in rows:
        members = [o.test_name for o in rows if (o.device, o.community) == (r.device, r.community)]
        assert (r.community, r.community_size) == (min(members), len(members))
    # Made-up die: too few for any correlation.
    die = spark.createDataFrame([("D", {"a": 1.0, "b": math.nan, "c": 2.0}), ("D", {"a": 2.0, "c": 3.0})], "device string, parametric_tests map<string,float>")
    assert sorted(tuple(r) for r in correlation.test_communities(die).collect()) == [("D", "a", "a", 1, None), ("D", "c", "c", 1, None)]
