"""Wafers with similar failure maps, found without comparing every pair.

The maps of a device are dealt to the pivots nearest to them, a bounded sample of the
maps themselves. Angles between maps obey the triangle inequality, so the distances
to the pivots bound those between maps: a map's k-th neighbour lies within an angle
known from the pivots alone, and only cells that reach into that angle are searched.
The result is exact; what the maps' spread decides is how many cells are searched.

Equal maps are one entry, so a map that thousands of wafers share costs no more than
another.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probelake.functions.sampling import uniform_key
from probelake.sources import tables

#: Pivots of one device at most. Together with the number of devices this bounds what every task is sent.
PIVOTS = 400
#: Maps, and searching maps, that one task compares at a time.
BLOCK = 4000
#: Maps whose distances a task holds at a time.
SLICE = 250
_SLACK = 1e-7  # rounding of angles


def _angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b.T, -1.0, 1.0))


def _slices(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    return (rows.iloc[i : i + SLICE] for i in range(0, len(rows), SLICE))


def nearest(asking: pd.DataFrame, held: pd.DataFrame, k: int) -> pd.DataFrame:
    """For every map of ``asking`` (id, unit) the ``k`` most similar ones of ``held``, itself left out: id, other, similarity."""
    if asking.empty or held.empty:
        return pd.DataFrame({"id": [], "other": [], "similarity": []})
    others, units = held["id"].to_numpy(), np.stack(held["unit"].to_numpy()).T
    n = min(k, len(others))
    found = []
    for part in _slices(asking):
        ids = part["id"].to_numpy()
        similar = np.stack(part["unit"].to_numpy()) @ units
        similar[ids[:, None] == others] = -np.inf
        best = np.argpartition(-similar, n - 1, axis=1)[:, :n]
        values = np.take_along_axis(similar, best, axis=1).ravel()
        rows = pd.DataFrame({"id": np.repeat(ids, n), "other": others[best.ravel()], "similarity": values})
        found.append(rows[np.isfinite(values)])
    return pd.concat(found)


def _pivots(maps: DataFrame, limit: int) -> dict[str, np.ndarray]:
    """About the square root of a device's maps, ``limit`` at most, drawn by a hash; one at least."""
    draw = maps.withColumn("_u", uniform_key(5, F.col("id").cast("string")))
    counts = draw.groupBy("device").agg(F.count(F.lit(1)).alias("_n"), F.min("_u").alias("_least"))
    share = F.least(F.sqrt("_n"), F.lit(0.8 * limit)) / F.col("_n")
    drawn = draw.join(counts, "device").where((F.col("_u") < share) | (F.col("_u") == F.col("_least")))
    found = defaultdict(list)
    for row in drawn.select("device", "unit").collect():
        found[row["device"]].append(row["unit"])
    return {device: np.array(units) for device, units in found.items()}


def _neighbours(maps: DataFrame, k: int, pivots_limit: int, block: int) -> DataFrame:
    """For every map (device, id, unit) its ``k`` nearest others: id, other, similarity."""
    spark = maps.sparkSession
    pivots = spark.sparkContext.broadcast(_pivots(maps, pivots_limit))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for device, own in batch.groupby("device"):
                angles = _angles(np.stack(own["unit"].to_numpy()), pivots.value[device])
                cell = angles.argmin(axis=1)
                yield own.assign(cell=cell, angle=angles[np.arange(len(own)), cell])

    path = tables.fresh_location(spark, "map_cells")
    maps.mapInPandas(deal, "device string, id long, unit array<double>, cell int, angle double").write.parquet(path)
    dealt = spark.read.schema("device string, id long, unit array<double>, cell int, angle double").parquet(path)

    # Of every cell: its reach, how many parts it is searched in, and the angles of its k + 1 innermost maps.
    inner = Window.partitionBy("device", "cell").orderBy("angle", "id")
    innermost = dealt.select("device", "cell", "angle", "id").withColumn("_i", F.row_number().over(inner)).where(F.col("_i") <= k + 1)
    innermost = innermost.groupBy("device", "cell").agg(F.array_sort(F.collect_list("angle")).alias("inner"))
    sizes = dealt.groupBy("device", "cell").agg(F.max("angle").alias("reach"), F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts"))
    cells = defaultdict(list)
    for row in sizes.join(innermost, ["device", "cell"]).collect():
        cells[row["device"]].append((row["cell"], row["reach"], row["parts"], row["inner"]))
    known = spark.sparkContext.broadcast(dict(cells))

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # A map may search hundreds of cells, and goes to each with its vector.
            for device, own in ((d, part) for d, rows in batch.groupby("device") for part in _slices(rows)):
                cell, reach, parts, inner = zip(*known.value[device])
                angles = _angles(np.stack(own["unit"].to_numpy()), pivots.value[device][list(cell)])
                # No map is further from its k-th neighbour than by way of a pivot; the map itself is one of the k + 1.
                ways = np.concatenate([angles[:, [i]] + np.array(x) for i, x in enumerate(inner)], axis=1)
                enough = np.sort(ways, axis=1)[:, min(k, ways.shape[1] - 1)]
                row, at = np.nonzero(angles - np.array(reach) <= enough[:, None] + _SLACK)
                each = np.array(parts)[at]
                part = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
                row, at = np.repeat(row, each), np.repeat(at, each)
                yield own.iloc[row][["device", "id", "unit"]].assign(cell=np.array(cell)[at], part=part)

    searches = dealt.mapInPandas(visits, "device string, id long, unit array<double>, cell int, part int")
    # A part that many maps search is searched by several tasks.
    place = ["device", "cell", "part"]
    stored = tables.fresh_location(spark, "map_searches")
    searches.write.parquet(stored)
    searches = spark.read.schema("device string, id long, unit array<double>, cell int, part int").parquet(stored)
    tasks = searches.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_tasks"))
    searches = searches.join(tasks, place).withColumn("task", F.pmod(F.xxhash64("id"), F.col("_tasks")).cast("int"))
    members = (
        dealt.join(sizes.select("device", "cell", "parts"), ["device", "cell"])
        .withColumn("part", F.pmod(F.xxhash64(F.lit(1), "id"), F.col("parts")).cast("int"))
        .join(tasks, place)
        .withColumn("task", F.explode(F.sequence(F.lit(0), F.col("_tasks") - 1)))
    )
    place.append("task")

    def search(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        return nearest(asking, held, k)

    found = (
        searches.select(*place, "id", "unit")
        .groupBy(*place)
        .cogroup(members.select(*place, "id", "unit").groupBy(*place))
        .applyInPandas(search, "id long, other long, similarity double")
    )
    best = Window.partitionBy("id").orderBy(F.col("similarity").desc(), "other")
    return found.withColumn("_i", F.row_number().over(best)).where(F.col("_i") <= k).drop("_i")


def similar_wafers(maps: DataFrame, k: int = 5, pivots: int = PIVOTS, block: int = BLOCK) -> DataFrame:
    """For every wafer of ``maps`` (lot_id, wafer_id, device, fail_map) the ``k`` wafers of its device with the most similar map.

    Similarity is the cosine between fail maps, missing cells read as 0. Wafers
    without any failure have no direction and take no part.
    """
    spark = maps.sparkSession
    vector = F.transform("fail_map", lambda x: F.coalesce(x.cast("double"), F.lit(0.0)))
    norm = F.sqrt(F.aggregate("_v", F.lit(0.0), lambda total, x: total + x * x))
    units = maps.select("lot_id", "wafer_id", "device", vector.alias("_v")).withColumn("_norm", norm).where("_norm > 0")
    units = units.select("lot_id", "wafer_id", "device", F.transform("_v", lambda x: x / F.col("_norm")).alias("unit"))
    path = tables.fresh_location(spark, "fail_maps")
    units.write.parquet(path)
    wafers = spark.read.schema(units.schema).parquet(path)

    # Of the wafers that share a map, k + 1 are enough for all of them to find k others.
    named = F.struct("lot_id", "wafer_id").alias("wafer")
    order = Window.partitionBy("device", "unit").orderBy("lot_id", "wafer_id")
    first = wafers.withColumn("_i", F.row_number().over(order)).where(F.col("_i") <= k + 1)
    distinct = first.groupBy("device", "unit").agg(F.collect_list(named).alias("wafers"))
    distinct = distinct.withColumn("id", F.monotonically_increasing_id())
    numbered_path = tables.fresh_location(spark, "distinct_maps")
    distinct.write.parquet(numbered_path)
    distinct = spark.read.schema(distinct.schema).parquet(numbered_path)

    near = _neighbours(distinct.select("device", "id", "unit"), k, pivots, block)
    own = distinct.select("id", F.col("id").alias("other"), F.lit(1.0).alias("similarity"))
    candidates = (
        near.unionByName(own)
        .join(distinct.select(F.col("id").alias("other"), "wafers"), "other")
        .select("id", "similarity", F.explode("wafers").alias("similar"))
    )
    ranked = Window.partitionBy("id").orderBy(F.col("similarity").desc(), "similar")
    candidates = candidates.withColumn("_i", F.row_number().over(ranked)).where(F.col("_i") <= k + 1)
    lists = candidates.groupBy("id").agg(F.array_sort(F.collect_list(F.struct((-F.col("similarity")).alias("less"), "similar"))).alias("_all"))
    per_map = distinct.join(lists, "id").select("device", "unit", "_all")
    others = F.slice(F.filter("_all", lambda c: c["similar"] != F.struct("lot_id", "wafer_id")), 1, k)
    return (
        wafers.join(per_map, ["device", "unit"])
        .select("lot_id", "wafer_id", "device", F.posexplode(others).alias("_at", "_found"))
        .select(
            "lot_id",
            "wafer_id",
            "device",
            (F.col("_at") + 1).cast("int").alias("rank"),
            F.col("_found.similar.lot_id").alias("similar_lot_id"),
            F.col("_found.similar.wafer_id").alias("similar_wafer_id"),
            (-F.col("_found.less")).alias("similarity"),
        )
    )
