"""Similar wafers against the cosines of all pairs."""

import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from probelake.operators import similarity, spatial
from probelake.plans.features import die_table


def check(maps, found, k):
    """Every wafer has its k nearest others of the device, with their true similarity, whichever of equals they are."""
    vectors = {(r.device, r.lot_id, r.wafer_id): np.array([x or 0.0 for x in r.fail_map]) for r in maps}
    vectors = {w: v / np.linalg.norm(v) for w, v in vectors.items() if v.any()}
    by_wafer = {}
    for r in found:
        by_wafer.setdefault((r.device, r.lot_id, r.wafer_id), []).append(r)
    for wafer, own in vectors.items():
        others = {w: float(own @ v) for w, v in vectors.items() if w[0] == wafer[0] and w != wafer}
        rows = sorted(by_wafer.pop(wafer, []), key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, min(k, len(others)) + 1))
        best = sorted(others.values(), reverse=True)
        names = [(r.device, r.similar_lot_id, r.similar_wafer_id) for r in rows]
        assert len(set(names)) == len(names)
        for r, name, want in zip(rows, names, best):
            assert r.similarity == pytest.approx(others[name], abs=1e-9) == pytest.approx(want, abs=1e-9)
    assert not by_wafer


def test_wafers_of_the_sample(spark):
    maps = spatial.wafer_map_vector(die_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")))
    check(maps.collect(), similarity.similar_wafers(maps).collect(), 5)


def test_small_blocks_equal_maps_and_lone_wafers(spark):
    # Made-up maps: four patterns with noise, one map shared by twelve wafers, an empty map and a device of one wafer.
    rng = np.random.default_rng(3)
    patterns = rng.random((4, 12)) ** 6
    rows = [("A", f"L{i % 7}", str(i), (patterns[i % 4] + 0.02 * rng.random(12)).tolist()) for i in range(300)]
    rows += [("A", "same", str(i), patterns[0].tolist()) for i in range(12)]
    rows += [("A", "empty", "0", [0.0] * 11 + [None]), ("B", "lone", "1", [1.0] * 12)]
    maps = spark.createDataFrame(rows, "device string, lot_id string, wafer_id string, fail_map array<double>")
    check(maps.collect(), similarity.similar_wafers(maps, k=3, pivots=9, block=20).collect(), 3)


def test_comparing_full_blocks_takes_little_memory():
    rng = np.random.default_rng(4)
    units = rng.random((similarity.BLOCK, 8))
    units /= np.linalg.norm(units, axis=1)[:, None]
    maps = pd.DataFrame({"id": np.arange(len(units)), "unit": list(units)})
    tracemalloc.start()
    found = similarity.nearest(maps, maps, 5)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 5 * len(maps) and most < 60e6  # all similarities at once take 128 MB
