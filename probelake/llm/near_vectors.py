"""Near-duplicate vectors, by binary codes whose rotation is learned (iterative quantisation).

A rotation is fitted so that the signs of the rotated vectors lose as little as
possible. The signs are a vector's code. Codes are cut into substrings, one table
each; a vector is filed under its substring and all that differ in one bit, so that
two vectors meet if any of their substrings differ in two bits or fewer. Vectors
that meet and whose codes are close are compared by the cosine of the originals.

Larger tables need longer substrings, which agree less often. Further rotations
then lengthen the codes, so that there are enough substrings for near vectors to
meet as surely as in a small table.

Equal vectors are one entry, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.llm.components import components
from probelake.llm.storage import stored

BITS = 64


def learn_rotation(sample: np.ndarray, turns: int = 40, seed: int = 1) -> np.ndarray:
    """A projection of unit vectors to BITS values (or as many as they have dimensions) whose signs are balanced codes."""
    bits = min(BITS, sample.shape[1])
    _, axes = np.linalg.eigh(sample.T @ sample)
    axes = axes[:, ::-1][:, :bits]
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))[0]
    reduced = sample @ axes
    for _ in range(turns):
        left, _, right = np.linalg.svd(np.where(reduced @ rotation > 0, 1.0, -1.0).T @ reduced)
        rotation = (left @ right).T
    return axes @ rotation


def substrings(entries: int, bits: int, cosine: float, found: float) -> tuple[int, int]:
    """The width of substrings for so many ``entries``, and how many it takes for a share ``found`` of pairs to meet.

    The share is that expected of pairs at ``cosine`` exactly, whose signs differ in
    proportion to their angle; closer pairs meet more often.
    """
    # Substrings as long as the number of entries asks for keep the tables' cells equally full at every size.
    width = min(bits, max(8, math.ceil(math.log2(max(entries, 2)))))
    differ = math.acos(max(-1.0, min(1.0, cosine))) / math.pi
    missed = 1 - sum(math.comb(width, k) * differ**k * (1 - differ) ** (width - k) for k in range(3))
    needed = math.ceil(math.log(1 - found) / math.log(missed)) if missed > 1e-12 else 1
    return width, max(bits // width, needed)


def _codes(vectors: DataFrame, projections: list[np.ndarray], width: int, tables: int) -> DataFrame:
    """Per vector its code by the first projection, and the substrings of its codes by all of them."""
    size, bits = projections[0].shape
    projection = np.hstack(projections)
    places = 1 << np.arange(width, dtype=np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector").to_pylist()
            # A vector of another length is cut or filled up for its code only; cosines compare equal lengths.
            rows = np.array([(v + [0.0] * size)[:size] for v in lists], dtype=np.float64).reshape(len(lists), size)
            signs = rows @ projection > 0
            code = np.zeros((len(lists), BITS), dtype=np.uint8)
            code[:, :bits] = signs[:, :bits]
            parts = signs[:, : tables * width].reshape(len(lists) * tables, width) @ places
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(np.packbits(code, axis=1).view(">i8").ravel().astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(lists) + 1, dtype=np.int32) * tables), pa.array(parts)),
                ],
                names=["id", "code", "parts"],
            )

    return vectors.select("id", "vector").mapInArrow(encode, "id long, code long, parts array<long>")


def _meetings(codes: DataFrame, width: int, most_apart: int) -> DataFrame:
    """Pairs (a, b) whose codes differ in ``most_apart`` bits at most and agree nearly on a substring."""
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << k).cast("long") for k in range(width)])
    filed = (
        codes.select("id", "code", F.posexplode("parts").alias("table", "own"))
        .select("id", "code", "table", "own", F.explode(flips).alias("flip"))
        .select("id", "code", "table", "own", F.col("own").bitwiseXOR(F.col("flip")).alias("cell"))
    )
    a, b = (filed.select("table", "cell", *[F.col(c).alias(f"{c}_{k}") for c in ("id", "code", "own")]) for k in "ab")
    differ = F.col("own_a").bitwiseXOR(F.col("own_b"))
    lowest = differ.bitwiseAND(-differ)
    # Two substrings share several cells; the pair counts in one of them.
    one_cell = F.when(F.bit_count(differ) < 2, F.least("own_a", "own_b")).otherwise(
        F.least(F.col("own_a").bitwiseXOR(lowest), F.col("own_b").bitwiseXOR(lowest))
    )
    close = F.bit_count(F.col("code_a").bitwiseXOR(F.col("code_b"))) <= most_apart
    return a.join(b, ["table", "cell"]).where((F.col("id_a") < F.col("id_b")) & close & (F.col("cell") == one_cell)).select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()


def near_vectors(
    vectors: DataFrame, cosine: float = 0.9, sample: int = 10_000, most_apart: int = 22, found: float = 0.98, room: int = 0
) -> DataFrame:
    """Link the rows of ``vectors`` (vec_id, embedding) whose cosine is ``cosine`` or more.

    Returns per row: vec_id, n_links, component_id (the smallest vec_id reachable)
    and kept. Rotations are fitted on about ``sample`` vectors; every vector is
    filed and looked up. Of the pairs at ``cosine`` a share of ``found`` is expected
    to be linked, whatever the number of vectors. Tables are laid out for ``room``
    different vectors if there are fewer. Vectors that are missing, empty, zero, or have a missing or
    non-finite component link to nothing; so do vectors of different lengths.
    """
    values = F.col("embedding").cast("array<double>")
    sound = F.coalesce((F.size(values) > 0) & F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(values, lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(sound, values).alias("vector"))
    classes = stored(rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-classes")
    entries = classes.count()
    alone = rows.where("vector is null").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
    )
    if not entries:
        return alone
    drawn = classes.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, sample / entries))).select("vector").toArrow()
    lists = drawn.column("vector").to_pylist() or [classes.first()["vector"]]
    width = max(map(len, lists), key=[len(v) for v in lists].count)
    units = np.array([v for v in lists if len(v) == width])
    units /= np.abs(units).max(axis=1, keepdims=True)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    bits = min(BITS, width)
    length, tables = substrings(max(entries, room), bits, cosine, found)
    projections = [learn_rotation(units, seed=k + 1) for k in range(math.ceil(tables * length / bits))]
    pairs = _meetings(stored(_codes(classes, projections, length, tables), "vector-codes"), length, most_apart)

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)

    scaled = F.transform("vector", lambda x: x / F.array_max(F.transform("vector", lambda y: F.abs(y))))
    units_of = stored(classes.select("id", "copies", scaled.alias("v")).withColumn("v", F.transform("v", lambda x: x / F.sqrt(dot(F.col("v"), F.col("v"))))), "vector-units")
    left, right = (units_of.select(F.col("id").alias(k), F.col("copies").alias(f"copies_{k}"), F.col("v").alias(f"v_{k}")) for k in "ab")
    links = stored(
        pairs.join(left, "a").join(right, "b").where((F.size("v_a") == F.size("v_b")) & (dot(F.col("v_a"), F.col("v_b")) >= cosine)).select("a", "b", "copies_a", "copies_b"),
        "vector-links",
    )
    ends = links.select(F.col("a").alias("id"), F.col("copies_b").alias("n")).unionByName(links.select(F.col("b").alias("id"), F.col("copies_a").alias("n")))
    grouped = (
        classes.join(ends.groupBy("id").agg(F.sum("n").alias("others")), "id", "left")
        .join(components(links.select("a", "b")), "id", "left")
        .select("vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    found = rows.where("vector is not null").join(grouped, "vector").select("vec_id", "n_links", "component_id", (F.col("component_id") == F.col("vec_id")).alias("kept"))
    return found.unionByName(alone)
