"""Labelled rows, all of them or bounded samples, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DRAWS = 1 << 40


def known_labels(labels: DataFrame) -> DataFrame:
    """One row per labelled document of ``labels`` (doc_id, label). Rows without a label are left out; an id with several keeps the smallest."""
    return labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").alias("label"))


def labelled_sample(labels: DataFrame, limit: int, seed: int = 11) -> DataFrame:
    """About ``limit`` rows of ``labels`` (doc_id, label) at most, the same ones in every run.

    A row is drawn by a hash of its id, so classes keep their shares (labels: see :func:`known_labels`).
    """
    known = known_labels(labels)
    share = min(1.0, limit / max(1, known.count()))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id").cast("string")), F.lit(_DRAWS))
    return known.where(draw < int(share * _DRAWS))


def sampled_documents(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """The sampled documents' doc_id, text and label. The sample is bounded, so it is sent to every executor."""
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
