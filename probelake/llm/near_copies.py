"""Near-copies among documents, by HyperMinHash sketches that are confirmed on whole shingle sets.

A document is its set of shingles, runs of a few lower-cased words. A sketch deals
the hashed shingles into buckets and keeps each bucket's smallest hash as its
number of leading zeros and a few bits that follow. Documents with equal sets form
a class first. Classes whose sketches agree on a band of buckets meet; pairs whose
estimated similarity, corrected for chance collisions, can reach the threshold are
compared on their full sets.

Only what is needed to connect documents is compared: in every band each class
meets the smallest class of its bucket. In buckets that are then still unconnected, each
meets one drawn by a hash; what even that leaves apart is compared if it shares one of
its rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelake.llm.components import components
from probelake.llm.storage import stored
from probelake.llm.words import split_words, text_slices

#: Bands of five buckets: two sets that are 0.8 similar miss all of them once in 30,000 times.
BANDS, ROWS = 26, 5
BUCKETS = BANDS * ROWS
#: Bits kept after the leading zeros.
MANTISSA = 10
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], dtype=np.uint64)
#: For each bucket, the order in which an empty one asks others for their value.
_DONORS = np.argsort(np.random.default_rng(8).random((BUCKETS, BUCKETS)), axis=1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Per text: the hashes of its distinct shingles of ``size`` words, in order. Fewer words are one shingle; none, no shingle."""
    words, rows = split_words(texts)
    encoded = pc.ascii_lower(words).dictionary_encode()
    names = pd.util.hash_array(np.array(encoded.dictionary.to_pylist(), dtype=object), categorize=False)
    hashes = names[encoded.indices.to_numpy()] if len(names) else np.zeros(0, np.uint64)
    counts = np.bincount(rows, minlength=len(texts))
    ends = np.cumsum(counts)
    shingles = np.full(len(hashes), size, dtype=np.uint64)
    for k in range(size):
        shingles[: len(hashes) - k] += _mixed(hashes[k:] + _ODD[k % 5]) * _ODD[(k + 1) % 5]
        shingles = _mixed(shingles)
    sets = []
    for end, n in zip(ends.tolist(), counts.tolist()):
        if n >= size:
            sets.append(np.unique(shingles[end - n : end - size + 1]))
        elif n:
            whole = np.uint64(n)
            for h in hashes[end - n : end]:
                whole = _mixed(np.array([whole]) * _ODD[0] + h)[0]
            sets.append(np.array([whole]))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a sorted, non-empty set: leading zeros and mantissa of the smallest hash in each bucket."""
    bucket = ((shingles >> np.uint64(32)) * np.uint64(BUCKETS)) >> np.uint64(32)
    first = np.flatnonzero(np.diff(bucket.astype(np.int64), prepend=-1))
    filled = bucket[first].astype(np.int64)
    # Buckets are ranges of hashes, so what tells hashes of a bucket apart is mixed anew into an even value.
    low = np.minimum.reduceat(_mixed(shingles), first)
    mantissa, exponent = np.frexp(np.maximum(low, np.uint64(1)).astype(np.float64))
    registers = np.zeros(BUCKETS, dtype=np.uint16)
    registers[filled] = (np.clip(64 - exponent, 0, 63) << MANTISSA) | ((mantissa * 2 - 1) * (1 << MANTISSA)).astype(np.int64)
    if len(filled) < BUCKETS:
        has = np.zeros(BUCKETS, dtype=bool)
        has[filled] = True
        empty = np.flatnonzero(~has)
        registers[empty] = registers[_DONORS[empty, has[_DONORS[empty]].argmax(axis=1)]]
    return registers


def _band_keys(registers: np.ndarray) -> np.ndarray:
    """One hash per band of every sketch."""
    bands = registers.reshape(-1, BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2]).copy()
    for k in range(ROWS):
        keys = _mixed(keys * _ODD[0] + bands[:, :, k] + _ODD[k % 5])
    return keys.view(np.int64)


def _fixed_lists(values: np.ndarray, width: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) // width + 1) * width, pa.int32()), pa.array(values))


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_shingles, two fingerprints of the whole set, registers and band keys."""
    schema = T.StructType(
        [docs.schema["doc_id"]]
        + [T.StructField(k, T.LongType()) for k in ("n_shingles", "print_a", "print_b")]
        + [T.StructField("registers", T.ArrayType(T.IntegerType())), T.StructField("keys", T.ArrayType(T.LongType()))]
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in text_slices(batch)):
            sets = shingle_sets(part.column("text"), size)
            registers = np.array([sketch(s) if len(s) else np.zeros(BUCKETS, np.uint16) for s in sets])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([_mixed(s ^ _ODD[2]).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    _fixed_lists(registers.astype(np.int32).ravel(), BUCKETS),
                    _fixed_lists(_band_keys(registers).ravel(), BANDS),
                ],
                names=schema.names,
            )

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(measure, schema)


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in text_slices(batch)):
            sets = shingle_sets(part.column("text"), size)
            ends = np.cumsum([0, *map(len, sets)])
            values = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))], names=["id", "shingles"])

    schema = T.StructType([T.StructField("id", docs.schema["doc_id"].dataType), T.StructField("shingles", T.ArrayType(T.LongType()))])
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(measure, schema)


def _hopeful(percent: int) -> Column:
    """Whether the classes a and b (columns n_a, n_b, r_a, r_b) can be similar enough, by set sizes and sketches."""
    equal = F.aggregate(F.zip_with("r_a", "r_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda total, x: total + x)
    # Two different minima share leading zeros and mantissa about once in 2^MANTISSA buckets, times a third.
    chance = BUCKETS / 3.0 / (1 << MANTISSA)
    estimate = (equal - chance) / (BUCKETS - chance)
    fewer, more = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    share = percent / 100.0
    # Four standard deviations of the estimate at the threshold.
    doubt = 4 * F.sqrt(F.lit(share * (1 - share)) / F.least(fewer, F.lit(BUCKETS)))
    return F.when(100 * fewer >= percent * more, estimate >= share - doubt).otherwise(False)


def _sides(classes: DataFrame) -> list[DataFrame]:
    """The classes with the columns that :func:`_hopeful` reads, once as a and once as b."""
    return [classes.select(F.col("id").alias(k), F.col("n_shingles").alias(f"n_{k}"), F.col("registers").alias(f"r_{k}")) for k in "ab"]


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, n_a, n_b) whose full sets are similar enough."""
    one, other = (sets.select(F.col("id").alias(k), F.col("shingles").alias(f"s_{k}")) for k in "ab")
    shared = F.size(F.array_intersect("s_a", "s_b"))
    return pairs.join(one, "a").join(other, "b").where(100 * shared >= percent * (F.col("n_a") + F.col("n_b") - shared)).select("a", "b")


def _sharing_rare_shingles(classes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of ``classes`` (id, component, shingles) in different components that can be similar enough.

    With all shingles in one order, rarest first, the place of the first that two sets
    share bounds how many they share. So only the rarest shingles of a set need to meet
    those of others, and versions of one text that differ too much never do.
    """
    terms = stored(classes.select("id", F.explode("shingles").alias("term")), "copy-terms")
    uses = terms.groupBy("term").agg(F.count("*").alias("uses")).where("uses > 1")
    ranked = terms.join(uses, "term", "left").groupBy("id").agg(F.sort_array(F.collect_list(F.struct(F.coalesce("uses", F.lit(1)).alias("uses"), "term"))).alias("terms"))
    first = F.slice("terms", F.lit(1), F.floor(F.size("terms") * (100 - percent) / 100).cast("int") + 1)
    rare = stored(
        ranked.select("id", F.size("terms").alias("n"), F.posexplode(first).alias("place", "term"))
        .where("term.uses > 1")
        .join(classes.select("id", "component"), "id")
        .select("id", "component", "n", "place", "term.term"),
        "copy-rare-terms",
    )
    one, other = (rare.select("term", *[F.col(c).alias(f"{c}_{k}") for c in ("id", "component", "n", "place")]) for k in "ab")
    most_shared = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    enough = (100 + percent) * most_shared >= percent * (F.col("n_a") + F.col("n_b"))
    met = one.join(other, "term").where((F.col("id_a") < F.col("id_b")) & (F.col("component_a") != F.col("component_b")) & enough)
    return met.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose shingle sets are linked by a similarity of ``percent`` or more.

    Returns per row: doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links, its own included) and kept (whether that is its own).
    Missing texts and texts without words have no shingle and link to nothing; an
    empty table gives no rows; other columns are ignored.
    """
    marked = stored(sketches(docs, shingle_words), "copy-sketches")
    prints = ["n_shingles", "print_a", "print_b"]
    classes = stored(
        marked.where("n_shingles > 0").groupBy(*prints).agg(F.min("doc_id").alias("id"), F.min_by(F.struct("registers", "keys"), "doc_id").alias("s")).select(*prints, "id", "s.*"),
        "copy-classes",
    )
    bands = classes.select("id", F.explode("keys").alias("key"))
    # A few orders for all buckets, so that a large group has a few dozen centers and not one per bucket.
    drawn = F.min_by("id", F.xxhash64("id", F.pmod("key", F.lit(8))))
    meetings = bands.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), drawn.alias("drawn")).where("low != high").drop("high")
    members = stored(bands.join(meetings, "key"), "copy-meetings")
    sets = stored(_full_sets(docs.select("doc_id", "text").join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"), shingle_words), "copy-sets")

    left, right = _sides(classes)

    def meet(stars: DataFrame) -> DataFrame:
        pairs = stars.where("id != center").select(F.least("id", "center").alias("a"), F.greatest("id", "center").alias("b")).distinct()
        met = pairs.join(left, "a").join(right, "b").where(_hopeful(percent)).select("a", "b", "n_a", "n_b")
        # Stored, so that Spark knows how few they are and need not shuffle all sets for them.
        return stored(_confirmed(stored(met, "copy-pairs"), sets, percent), "copy-links")

    def still_apart(joined: DataFrame) -> DataFrame:
        """The members of buckets whose classes are in different components."""
        placed = members.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
        apart = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("key")
        return placed.join(apart, "key")

    links = meet(members.select("id", F.col("low").alias("center")))
    joined = stored(components(links), "copy-components")
    drawn_links = meet(still_apart(joined).select("id", F.col("drawn").alias("center")))
    if drawn_links.limit(1).count():
        links = links.unionByName(drawn_links)
        joined = stored(components(links), "copy-components")

    open_ = stored(still_apart(joined).select("id", "component").distinct(), "copy-apart")
    rest = _sharing_rare_shingles(open_.join(sets, "id"), percent).join(left, "a").join(right, "b").where(_hopeful(percent))
    more = stored(_confirmed(rest.select("a", "b", "n_a", "n_b"), sets, percent), "copy-links")
    final = components(links.unionByName(more)) if more.limit(1).count() else joined

    grouped = classes.select(*prints, "id").join(final, "id", "left").select(*prints, F.coalesce("component", "id").alias("component_id"))
    return marked.select("doc_id", *prints).join(grouped, prints, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept")
    )
