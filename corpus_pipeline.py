"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the columns of ``documents``; the last returns packed pieces. Stages
are written to Parquet in between, so each reads a plain table and a failed run
can go on from the last one written.

Missing texts count as empty ones in every stage. Rows are told apart by themselves,
not by doc_id, so ids may be missing or repeated. Other columns, whatever their
names, are handed on as they are, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.llm.jobs import SEQUENCE_TOKENS, table, tokenizer_file
from probelake.llm.mixing import curriculum, mixed
from probelake.llm.near_copies import near_copies
from probelake.llm.packing import pack
from probelake.llm.quality_ranking import fit_ranking, score_quality
from probelake.llm.quality_rules import fit_quality_rules, let, rule_features, text_counts, verdict
from probelake.llm.storage import stored


def _quality_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))


def _own_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the rules learned from labelled ones; short, empty and repeated texts stay unless a rule rejects them."""
    rules = fit_quality_rules(docs, _quality_labels(spark, sf_dir))
    return docs.where(let(text_counts(F.col("text")), lambda counts: verdict(rules, rule_features(counts))))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score above the threshold of the quality ranking; equal texts share their score, empty ones too."""
    name = _own_name(docs, "quality_score")
    return score_quality(docs, fit_ranking(docs, _quality_labels(spark, sf_dir)), name).where(F.col(name) >= 0.5).drop(name)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies, whether or not their ids are missing or repeated."""
    row = _own_name(docs, "row")
    # Stored, because numbers given to rows can differ when they are computed again.
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    kept = near_copies(numbered.select(F.col(row).alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias(row))
    return numbered.join(kept, row, "left_semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights, in training order.

    A missing source is one of its own; documents without words have nothing to add and are left out.
    """
    return mixed(docs, stored(curriculum(docs, whole=True), "mix-schedule"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences for training; every piece carries its token ids. An empty text is its end token alone."""
    return pack(docs, tokenizer_file(), SEQUENCE_TOKENS, with_ids=True)


STAGES = [
    ("quality rules", apply_rules),
    ("quality classifier", keep_good),
    ("near-copies", drop_near_copies),
    ("source mix", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
