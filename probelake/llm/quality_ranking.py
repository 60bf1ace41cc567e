"""A quality classifier from pairwise preferences.

Labelled documents are paired, a good one against a bad one. In a Bradley-Terry
model the better document of a pair wins with the logistic of the difference of
the two scores, so with scores linear in a text's features the weights are those
of a logistic regression, without intercept, on feature differences. A quantile
of the scores then parts good from bad: as many documents fall below it as are
labelled bad.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelake.llm.order import cell_count, running_start
from probelake.llm.samples import known_labels
from probelake.llm.storage import stored
from probelake.llm.words import split_words, text_slices

#: Characters counted by kind; what is in none of them, letters mostly, is counted by length alone.
KINDS = {
    "symbols": b"#*$%&|<>@^~=+_\\/{}[]",
    "calls": b"!?",
    "stops": b".,;:",
    "quotes": b"'\"()-",
    "digits": b"0123456789",
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lines": b"\n",
}
N_FEATURES = len(KINDS) + 5


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features per whole text, each a share on a scale that flattens large values."""
    texts = pc.fill_null(texts, "")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + n + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    ends = offsets - offsets[0]
    counts = []
    for characters in KINDS.values():
        kind_of = np.zeros(256, dtype=bool)
        kind_of[list(characters)] = True
        running = np.zeros(len(raw) + 1, dtype=np.int32)
        np.cumsum(kind_of[raw], out=running[1:])
        counts.append(running[ends[1:]] - running[ends[:-1]])

    words, rows = split_words(texts)
    n_words = np.bincount(rows, minlength=n)
    which = words.dictionary_encode().indices.to_numpy()
    keys = rows.astype(np.int64) << 32 | which
    same = np.zeros(n)
    if len(keys) > 1:  # a word that follows itself
        same += np.bincount(rows[1:][keys[1:] == keys[:-1]], minlength=n)
    distinct = np.bincount((np.unique(keys) >> 32).astype(np.int64), minlength=n)
    size = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    per_word = np.maximum(n_words, 1)
    shares = [np.sqrt(np.minimum(c / per_word, 4.0)) for c in counts]
    return np.column_stack(
        [
            *shares,
            np.sqrt(same / per_word),
            distinct / per_word * np.log1p(per_word),
            np.log1p(n_words),
            np.minimum(size / per_word, 40.0) / 10.0,
            n_words < 20,
        ]
    ).astype(np.float64)


def with_features(docs: DataFrame, *kept: str) -> DataFrame:
    """The ``kept`` columns of ``docs`` and ``features``, computed from its text."""
    schema = T.StructType([*[docs.schema[k] for k in kept], T.StructField("features", T.ArrayType(T.DoubleType()))])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in text_slices(batch)):
            values = text_features(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * N_FEATURES, pa.int32()), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([*[part.column(k) for k in kept], lists], names=[*kept, "features"])

    return docs.select(*kept, F.col("text").cast("string").alias("text")).mapInArrow(measure, schema)


@dataclass(frozen=True)
class Ranking:
    """Weights of the features, and the score that parts good documents from bad ones."""

    weights: tuple[float, ...]
    threshold: float


def parting_score(scores: DataFrame, rank: int, rows: int) -> float:
    """The middle between the ``rank``-th smallest ``score`` of ``rows`` rows and the next one.

    A sketch brackets both, so that only the distinct scores close to them are looked at.
    """
    margin = 3e-4
    low, high = (min(max(rank / rows + side, 0.0), 1.0) for side in (-margin, margin))
    ends = scores.agg(F.percentile_approx("score", [low, high], 10_000).alias("near"), F.min("score").alias("least"), F.max("score").alias("most")).first()
    low = ends["near"][0] if low > 0 else ends["least"]
    high = ends["near"][1] if high < 1 else ends["most"]
    reached = scores.where(F.col("score") < low).count()
    near = scores.where(F.col("score").between(low, high)).groupBy("score").agg(F.count("*").alias("n")).toArrow()
    values, order = near.column("score").to_numpy(), np.argsort(near.column("score").to_numpy())
    up_to = reached + np.cumsum(near.column("n").to_numpy()[order])
    at = np.minimum(np.searchsorted(up_to, [rank, rank + 1]), len(order) - 1)
    return float(values[order][at].mean())


def fit_ranking(docs: DataFrame, labels: DataFrame, rivals: int = 4) -> Ranking:
    """Learn from all labelled documents (``labels``: doc_id, label, 1 for good, 0 for bad).

    Every document of the rarer class meets ``rivals`` of the other class or
    more, and every one of the other class meets one or more. If a class is
    missing, all documents count as the other one.
    """
    # Features are small, so they are joined with the labels instead of the texts.
    measured = with_features(docs.where("doc_id is not null"), "doc_id")
    labelled = stored(measured.join(known_labels(labels), "doc_id").withColumn("label", (F.col("label") != 0).cast("int")), "ranking-examples")
    sizes = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    bad, good = sizes.get(0, 0), sizes.get(1, 0)
    if not bad or not good:
        return Ranking((0.0,) * N_FEATURES, 1.0 if bad else -1.0)
    place = F.xxhash64(F.col("doc_id").cast("string"))
    cell = F.floor((place / F.lit(2.0**64) + 0.5) * cell_count(bad + good))  # ranges of the hash, so that cells follow its order
    # Stored, because rows that tie could be numbered differently when they are computed again.
    rows = stored(running_start(labelled, "number", ["label"], cell, [place, F.col("doc_id")], F.lit(1)), "ranking-numbers")
    games = max(rivals * min(bad, good), max(bad, good))
    losers = rows.where("label = 0").select(F.col("number").alias("lost"), F.col("features").alias("worse"))
    winners = rows.where("label = 1").select(F.col("number").alias("won"), F.col("features").alias("better"))
    # Step the second index on each time the first wraps, so that no pair of documents meets twice.
    pairs = rows.sparkSession.range(games).select(
        F.col("id"), (F.col("id") % bad).alias("lost"), ((F.col("id") + F.floor(F.col("id") / F.lit(math.lcm(bad, good)))) % good).alias("won")
    )
    sign = F.when(F.col("id") % 2 == 0, 1.0).otherwise(-1.0)
    differences = pairs.join(losers, "lost").join(winners, "won").select(
        (F.col("id") % 2 == 0).cast("double").alias("label"),
        array_to_vector(F.zip_with("better", "worse", lambda a, b: (a - b) * sign)).alias("features"),
    )
    differences = stored(differences, "ranking-pairs")
    model = LogisticRegression(fitIntercept=False, regParam=1e-3, maxIter=60).fit(differences)
    weights = tuple(map(float, model.coefficients.toArray()))
    score = F.aggregate(
        F.zip_with("features", F.array(*map(F.lit, weights)), lambda x, w: x * w), F.lit(0.0), lambda total, x: total + x
    )
    return Ranking(weights, parting_score(rows.select(score.alias("score")), bad, bad + good))


def score_quality(docs: DataFrame, ranking: Ranking, name: str = "_score") -> DataFrame:
    """Add ``name``: the chance, from 0 to 1, that a document beats one that stands at the threshold.

    Works on whole texts; missing and empty ones get the score of an empty text.
    """
    schema = T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())])
    weights = np.array(ranking.weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in text_slices(batch)):
            margin = text_features(part.column("text")) @ weights - ranking.threshold
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(1.0 / (1.0 + np.exp(-np.clip(margin, -500, 500))))], names=[f.name for f in schema]
            )

    return docs.mapInArrow(score, schema)
