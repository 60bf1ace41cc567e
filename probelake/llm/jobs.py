"""The text operators applied to a folder of source tables.

Every job takes a session and the folder that holds ``documents``, ``labels``,
``pages`` and ``embeddings``, works on whole tables, and returns one row per
document, page or vector (packing: per piece).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.llm.collocations import collocations
from probelake.llm.language_model import fit_language_model, score_texts
from probelake.llm.languages import fit_languages, label_languages
from probelake.llm.manifest import climb, digest, field, manifest, path_digest
from probelake.llm.mixing import curriculum
from probelake.llm.near_copies import near_copies
from probelake.llm.near_vectors import near_vectors
from probelake.llm.packing import pack
from probelake.llm.quality_ranking import fit_ranking, score_quality
from probelake.llm.quality_rules import fit_quality_rules, judge
from probelake.llm.sentence_pieces import encode_texts
from probelake.llm.sharding import balanced_shards
from probelake.llm.storage import stored
from probelake.llm.url_templates import judge_urls
from probelake.llm.words import in_fold
from probelake.sources.tables import table_path

SHARDS = 24
SEQUENCE_TOKENS = 2048


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents to 24 shards of equal row counts, equal texts together as far as they fit.

    A missing text has size 8 and no checksum, and is linked to nothing. Every row
    has a place of its own, also if its doc_id is missing or repeated.
    """
    text = F.col("text")
    facts = stored(
        table(spark, data_dir, "documents").select(
            F.monotonically_increasing_id().alias("id"),
            "doc_id",
            (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.when(text.isNotNull(), F.concat_ws("-", F.hex(F.xxhash64(text)), F.hex(F.crc32(text)), F.octet_length(text))).alias("key"),
        ),
        "shard-facts",
    )
    shards = balanced_shards(facts.select("id"), facts.select("id", "key"), SHARDS)
    return facts.join(shards, "id").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return pack(table(spark, data_dir, "documents"), tokenizer_file(), SEQUENCE_TOKENS)


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together, over all documents."""
    return collocations(table(spark, data_dir, "documents"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents with a SentencePiece vocabulary and decode them again; ids and texts are returned as checksums."""
    coded = encode_texts(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "agrees",
    )


def vouch_for_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest of all documents, then check each against it after half of the texts have lost their line breaks.

    A document whose text had a line break to lose no longer leads to the root.
    """
    docs = table(spark, data_dir, "documents")

    def leaf(text):
        return digest(*[field(c) for c in (F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)])

    text = F.col("text")
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, leaf(F.translate(text, "\n", ""))).otherwise(leaf(text))
    leaves = docs.select("doc_id", "source", leaf(text).alias("leaf"), tampered.alias("tampered"))
    found = manifest(leaves, "source", "doc_id").withColumn("folded", climb(F.col("tampered"), F.col("path")))
    return found.select(
        "doc_id",
        *[F.lower(F.hex(c)).alias(c) for c in ("leaf", "subroot", "root")],
        path_digest(F.col("path")).alias("proof_sha256"),
        F.lower(F.hex("folded")).alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to source weights 1, 2, 3 in turn, in training order."""
    return curriculum(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", F.get("moments", F.lit(0)).alias("first_moment")
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by fixed base rules and by rules learned from ``labels.quality``."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    judged = judge(docs, fit_quality_rules(docs, labels)).select("doc_id", "_quality.*")
    return judged.select(
        "doc_id",
        "counts.words.n_words",
        "counts.words.word_chars",
        "counts.n_symbols",
        "counts.lines.n_dup_lines",
        "counts.words.n_repeat_words",
        "base_failed",
        "kept",
    )


def rank_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality by a ranking learned from ``labels.quality``.

    A third of the documents, drawn by id, is held out: their labels are not learned from.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(~in_fold("doc_id", 3, 1)).select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, fit_ranking(docs, labels), "score").select(
        "doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents from their texts.

    A fifth of the documents, drawn by id, is held out: their languages are not learned from.
    """
    docs = table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 5, 0)
    model = fit_languages(docs.where(~held_out).select("doc_id", "text", "lang"))
    return label_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model; a seventh of them, drawn by id, is held out from its training."""
    held_out = in_fold("doc_id", 7, 2)
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_language_model(docs.withColumn("training", ~held_out))
    return score_texts(docs, model, ["doc_id"]).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share four fifths or more of their four-word shingles."""
    return near_copies(table(spark, data_dir, "documents"), shingle_words=4)


#: Hosts and paths that are allowed or blocked whatever their pages look like.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the urls of all pages by fixed rules and, where none fits, by path templates learned from those that do."""
    return judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def find_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all embeddings with a cosine of 0.9 or more."""
    return near_vectors(table(spark, data_dir, "embeddings"))
