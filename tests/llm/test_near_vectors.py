"""Links and components against all cosines."""

import numpy as np

from probelake.llm.near_vectors import near_vectors


def test_links_equal_all_cosines(spark):
    #: Made-up vectors: random ones, some with copies at cosines around and above 0.9, and equal ones.
    rng = np.random.default_rng(4)
    base = rng.normal(size=(400, 64))
    noise = rng.normal(size=(300, 64)) * rng.uniform(0.02, 0.5, size=(300, 1))
    vectors = np.vstack([base, base[:300] + noise, np.repeat(base[:1] * 2, 30, axis=0)]).astype(np.float32).astype(np.float64)
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [1.0, None], [1.0, 2.0], [2.0, 4.0], [float("inf")] + [1.0] * 63]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(10_000 + i, v, 1) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, copies int")).collect()}
    assert len(got) == len(rows)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    np.fill_diagonal(near, False)
    links = np.array([got[i].n_links for i in range(len(vectors))])
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.95 * near.sum()
    assert {i: got[10_000 + i].n_links for i in range(len(odd))} == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: 1, 6: 1, 7: 0}
    assert got[10_006].component_id == 10_005 and got[700].component_id == 0 and not got[700].kept


def test_large_tables_find_as_many_links(spark):
    #: Made-up vectors: pairs at a cosine just above 0.9.
    rng = np.random.default_rng(5)
    base, other = rng.normal(size=(2, 1000, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    other -= (other * base).sum(axis=1, keepdims=True) * base
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    vectors = np.vstack([base, 0.901 * base + np.sqrt(1 - 0.901**2) * other])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    for room in (1_000_000, 10_000_000):
        assert near_vectors(rows, room=room).where("n_links > 0").count() >= 0.95 * len(vectors)


def test_an_empty_table_links_nothing(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
