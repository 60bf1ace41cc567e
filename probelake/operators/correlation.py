"""Relations between parametric tests: per-lot correlations, clusters of
strongly related tests, and hop counts from failing tests.

Correlations of all pairs of tests are sums over die. Tasks build them as products of
blocks of die, one small matrix per lot or device, so neither a thousand tests per
die nor a lot with a large share of the rows makes the shuffle grow.

The graph steps iterate joins over the small edge list until nothing changes;
lineage is cut every few rounds with ``checkpoint()`` in the session's shared
checkpoint folder.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probelake.sources import tables

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHECKPOINT_EVERY = 4
#: Die that are multiplied at once, pairs that a task holds sums for, and rows per batch that it passes on.
BLOCK_ROWS = 2000
HELD_PAIRS = 4_000_000
ROWS_OUT = 100_000
#: Moves and merges that raise the modularity by less are rounding.
LEAST_GAIN = 1e-12


class _Sums:
    """Sums over the rows of one group for every pair of tests, around a fixed centre per test."""

    def __init__(self):
        self.names: dict[str, int] = {}
        self.centres = np.zeros(0)
        # Rows that have both tests, and over these the sums of a, a * a and a * b.
        self.rows, self.first, self.squares, self.products = (np.zeros((0, 0)) for _ in range(4))

    def add(self, row: np.ndarray, name: np.ndarray, value: np.ndarray) -> None:
        """Add rows given as entries (row, name, value)."""
        for n in np.unique(name):
            if n not in self.names:
                self.names[n] = len(self.names)
                # A value of the test itself, so that a test that never varies has sums of exactly zero.
                self.centres = np.append(self.centres, value[name == n][0])
        grown = len(self.names) - len(self.rows)
        if grown:
            self.rows, self.first, self.squares, self.products = (
                np.pad(m, (0, grown)) for m in (self.rows, self.first, self.squares, self.products)
            )
        column = np.array([self.names[n] for n in name])
        row = np.unique(row, return_inverse=True)[1]
        present = np.zeros((row.max() + 1, len(self.names)))
        present[row, column] = 1.0
        values = np.zeros_like(present)
        values[row, column] = value - self.centres[column]
        self.rows += present.T @ present
        self.first += values.T @ present
        self.squares += (values * values).T @ present
        self.products += values.T @ values

    def moments(self) -> dict[str, np.ndarray]:
        """Per pair (a test with itself included): rows, both means, both squared deviations and the co-deviation."""
        names = np.array(list(self.names), dtype=object)
        order = np.argsort([n.encode() for n in names])
        i, j = np.triu_indices(len(names))
        a, b = order[i], order[j]
        n = self.rows[a, b]
        a, b, n = a[n > 0], b[n > 0], n[n > 0]
        sum_a, sum_b = self.first[a, b], self.first[b, a]
        return {
            "test_a": names[a],
            "test_b": names[b],
            "n": n,
            "mean_a": self.centres[a] + sum_a / n,
            "mean_b": self.centres[b] + sum_b / n,
            "dev_a": self.squares[a, b] - sum_a * sum_a / n,
            "dev_b": self.squares[b, a] - sum_b * sum_b / n,
            "codev": self.products[a, b] - sum_a * sum_b / n,
        }


def pair_statistics(die: DataFrame, group: str) -> DataFrame:
    """Per value of ``group`` and pair of tests (``test_a <= test_b`` by code point): ``n`` die with both values and their Pearson ``r``.

    NULL and NaN values are skipped; ``r`` is NULL with fewer than two rows or a
    test that does not vary. Every task multiplies whole blocks of die and passes on
    one row per group and pair, so the shuffle does not grow with the die.
    """
    spark_type = f"{group} string, test_a string, test_b string, n double, mean_a double, mean_b double, dev_a double, dev_b double, codev double"

    def out(sums: dict[str, _Sums]) -> Iterator[pa.RecordBatch]:
        for key, own in sums.items():
            columns = own.moments()
            for at in range(0, len(columns["n"]), ROWS_OUT):
                part = {name: column[at : at + ROWS_OUT] for name, column in columns.items()}
                yield pa.RecordBatch.from_pydict({group: pa.array([key] * len(part["n"]), pa.string()), **part})
        sums.clear()

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, _Sums] = defaultdict(_Sums)
        for whole in batches:
            for batch in (whole.slice(at, BLOCK_ROWS) for at in range(0, len(whole), BLOCK_ROWS)):
                tests = batch.column("_tests")
                sizes = pc.fill_null(pc.list_value_length(tests.cast(pa.list_(tests.type.value_type))), 0).to_numpy(zero_copy_only=False)
                entries = tests.flatten()
                value = pc.fill_null(entries.field("value"), np.nan).to_numpy(zero_copy_only=False).astype(float)
                known = ~np.isnan(value)
                row = np.repeat(np.arange(len(batch)), sizes)[known]
                name = np.array(entries.field("key").to_pylist(), dtype=object)[known]
                value = value[known]
                keys = np.array(batch.column(group).to_pylist(), dtype=object)[row]
                for key in set(keys.tolist()):
                    own = keys == key
                    sums[key].add(row[own], name[own], value[own])
                if sum(len(s.names) ** 2 for s in sums.values()) > HELD_PAIRS:
                    yield from out(sums)
        yield from out(sums)

    parts = die.select(group, F.map_entries("parametric_tests").alias("_tests")).mapInArrow(summed, spark_type)
    # Merged around one of the means, which keeps the deviations of even parts at zero.
    pair = [group, "test_a", "test_b"]
    near = Window.partitionBy(*pair)
    parts = parts.withColumns({"_a": F.col("mean_a") - F.min("mean_a").over(near), "_b": F.col("mean_b") - F.min("mean_b").over(near)})
    n, a, b = F.col("n"), F.col("_a"), F.col("_b")
    merged = parts.groupBy(*pair).agg(
        F.sum(n).alias("n"),
        (F.sum(F.col("dev_a") + n * a * a) - F.sum(n * a) * F.sum(n * a) / F.sum(n)).alias("_aa"),
        (F.sum(F.col("dev_b") + n * b * b) - F.sum(n * b) * F.sum(n * b) / F.sum(n)).alias("_bb"),
        (F.sum(F.col("codev") + n * a * b) - F.sum(n * a) * F.sum(n * b) / F.sum(n)).alias("_ab"),
    )
    varies = (n > 1) & (F.col("_aa") > 0) & (F.col("_bb") > 0)
    return merged.select(*pair, n.cast("long").alias("n"), F.when(varies, F.col("_ab") / F.sqrt("_aa") / F.sqrt("_bb")).alias("r"))


def test_correlations(die: DataFrame, min_abs_r: float = 0.7, top: int = 100, min_rows: int = 3) -> DataFrame:
    """Per lot, the ``top`` test pairs with |Pearson r| above ``min_abs_r``, ranked by |r|."""
    kept = pair_statistics(die, "lot_id").where((F.col("test_a") != F.col("test_b")) & (F.col("n") >= min_rows) & (F.abs("r") > min_abs_r))
    w = Window.partitionBy("lot_id").orderBy(F.abs(F.col("r")).desc(), F.col("test_a"), F.col("test_b"))
    ranked = kept.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("lot_id", "test_a", "test_b", "n", "r", "rank")


def communities(weights: np.ndarray) -> tuple[np.ndarray, float | None]:
    """Group the nodes of a weighted graph so that its modularity is at a peak; return each node's group and the modularity.

    Nodes move to the group that gains most, then the two groups that gain most are
    merged, until neither helps. ``weights`` is symmetric with a zero diagonal;
    without any weight every node stands alone and there is no modularity.
    """
    group = np.arange(len(weights))
    total = weights.sum() / 2
    if total == 0:
        return group, None
    degree = weights.sum(axis=1)
    while True:
        moved = True
        while moved:
            moved = False
            for i in range(len(weights)):
                to = np.bincount(group, weights=weights[i], minlength=len(weights))
                held = np.bincount(group, weights=degree, minlength=len(weights))
                held[group[i]] -= degree[i]
                # An unused number stands for a new group of its own, which neither gains nor loses.
                gain = to / total - degree[i] * held / (2 * total * total)
                best = int(gain.argmax())
                if gain[best] - gain[group[i]] > LEAST_GAIN:
                    group[i], moved = best, True
        member = np.eye(len(weights))[group]
        between = member.T @ weights @ member
        held = member.T @ degree
        gain = between / total - np.outer(held, held) / (2 * total * total)
        gain[np.tril_indices(len(gain))] = -np.inf
        a, b = np.unravel_index(gain.argmax(), gain.shape)
        if gain[a, b] <= LEAST_GAIN:
            inside = np.trace(between) / 2
            return group, float(inside / total - ((held / (2 * total)) ** 2).sum())
        group[group == b] = a


def test_communities(die: DataFrame, min_rows: int = 3) -> DataFrame:
    """Per device, its tests in communities that vary together, found by modularity over the weights |r|.

    Only the pairs of a device's tests meet in one task, whatever the number of its
    die; a test program holds thousands of tests at most.
    """
    weighed = pair_statistics(die, "device").select(
        "device", "test_a", "test_b", F.when((F.col("test_a") != F.col("test_b")) & (F.col("n") >= min_rows), F.abs("r")).alias("weight")
    )

    def find(pairs: pd.DataFrame) -> pd.DataFrame:
        names = sorted(set(pairs["test_a"]) | set(pairs["test_b"]))
        at = {name: i for i, name in enumerate(names)}
        weights = np.zeros((len(names), len(names)))
        edges = pairs[pairs["weight"].notna()]
        a, b = edges["test_a"].map(at).to_numpy(dtype=int), edges["test_b"].map(at).to_numpy(dtype=int)
        weights[a, b] = weights[b, a] = edges["weight"]
        group, modularity = communities(weights)
        least = {g: names[i] for i, g in reversed(list(enumerate(group.tolist())))}
        sizes = np.bincount(group)
        return pd.DataFrame(
            {
                "device": pairs["device"].iloc[0],
                "test_name": names,
                "community": [least[g] for g in group.tolist()],
                "community_size": sizes[group],
                "modularity": pd.Series([modularity] * len(names), dtype="float64"),
            }
        )

    return weighed.groupBy("device").applyInPandas(
        find, "device string, test_name string, community string, community_size long, modularity double"
    )


def _edges(pairs: DataFrame) -> DataFrame:
    """Undirected edge list in both directions, one row per distinct ``(src, dst)``."""
    e = pairs.select("test_a", "test_b").distinct()
    return e.select(F.col("test_a").alias("src"), F.col("test_b").alias("dst")).unionByName(
        e.select(F.col("test_b").alias("src"), F.col("test_a").alias("dst"))
    ).distinct()


def _cut(df: DataFrame, step: int) -> DataFrame:
    if step % CHECKPOINT_EVERY == 0:
        tables.shared_root(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def test_clusters(pairs: DataFrame) -> DataFrame:
    """Connected components of the correlation graph, labelled by their smallest test name."""
    edges = _edges(pairs).persist()
    labels = edges.select(F.col("src").alias("test_name")).distinct().withColumn("cluster_id", F.col("test_name"))
    step = 0
    while True:
        step += 1
        offers = edges.join(labels.withColumnRenamed("test_name", "src"), "src").select(
            F.col("dst").alias("test_name"), F.col("cluster_id").alias("offer")
        )
        best = offers.groupBy("test_name").agg(F.min("offer").alias("offer"))
        updated = labels.join(best, "test_name", "left").select(
            "test_name", F.least("cluster_id", F.coalesce("offer", "cluster_id")).alias("cluster_id")
        )
        updated = _cut(updated.persist(), step)
        previous = labels.select("test_name", F.col("cluster_id").alias("previous_id"))
        changed = updated.join(previous, "test_name").where(F.col("cluster_id") != F.col("previous_id")).count()
        labels.unpersist()
        labels = updated
        if changed == 0:
            break
    edges.unpersist()
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("test_name", "cluster_id", "cluster_size")


def failing_tests(die: DataFrame, limits: DataFrame, limit_set: str = "PROD") -> DataFrame:
    """Tests with a ``limit_set`` limit that at least one die of the same device violates."""
    sets = (
        limits.where(F.col("limit_set") == limit_set)
        .select("device", "test_name", "low_limit", "high_limit")
        .distinct()
    )
    values = die.select("device", F.explode("parametric_tests").alias("test_name", "value")).where(
        F.col("value").isNotNull()
    )
    v = F.col("value").cast("double")
    outside = (F.col("low_limit").isNotNull() & (v < F.col("low_limit"))) | (
        F.col("high_limit").isNotNull() & (v > F.col("high_limit"))
    )
    return values.join(sets, ["device", "test_name"]).where(outside).select("test_name").distinct()


def failure_paths(pairs: DataFrame, sources: DataFrame) -> DataFrame:
    """Least hop count from any failing test to every reachable test, with the nearest source.

    A breadth-first search over the edge list: each round joins the frontier to
    its neighbours and drops tests already reached (``left_anti``).
    """
    edges = _edges(pairs).persist()
    reached = sources.select(
        "test_name", F.lit(0).alias("hops"), F.col("test_name").alias("nearest_source")
    ).persist()
    frontier = reached
    hops = 0
    while True:
        hops += 1
        nxt = (
            frontier.withColumnRenamed("test_name", "src")
            .join(edges, "src")
            .groupBy(F.col("dst").alias("test_name"))
            .agg(F.min("nearest_source").alias("nearest_source"))
            .join(reached.select("test_name"), "test_name", "left_anti")
            .select("test_name", F.lit(hops).alias("hops"), "nearest_source")
        )
        nxt = _cut(nxt.persist(), hops)
        if nxt.count() == 0:
            break
        reached = reached.unionByName(nxt).persist()
        frontier = nxt
    edges.unpersist()
    return reached


TEST_CORRELATIONS_SQL = """
WITH e AS (
  SELECT lot_id, unnest(map_keys(parametric_tests)) AS k, unnest(map_values(parametric_tests)) AS v, rowid AS rid
  FROM (SELECT *, row_number() OVER () AS rowid FROM die_results)
), p AS (
  SELECT a.lot_id, a.k AS test_a, b.k AS test_b, CAST(a.v AS DOUBLE) AS x, CAST(b.v AS DOUBLE) AS y
  FROM e a JOIN e b ON a.rid = b.rid AND a.k < b.k
  WHERE a.v IS NOT NULL AND b.v IS NOT NULL
), s AS (
  SELECT lot_id, test_a, test_b, count(*) AS n, covar_samp(x, y) AS c, stddev_samp(x) AS sx, stddev_samp(y) AS sy
  FROM p GROUP BY ALL
), r AS (
  SELECT lot_id, test_a, test_b, n, c / (sx * sy) AS r FROM s WHERE n >= 3 AND sx > 0 AND sy > 0
)
SELECT lot_id, test_a, test_b, n, r,
       CAST(row_number() OVER (PARTITION BY lot_id ORDER BY abs(r) DESC, test_a, test_b) AS INTEGER) AS rank
FROM r WHERE abs(r) > 0.7
QUALIFY rank <= 100
"""
