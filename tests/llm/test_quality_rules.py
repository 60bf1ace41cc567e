"""Counts against plain Python, and learned rules against labelled documents."""

from collections import Counter

from pyspark.sql import functions as F

from probelake.llm import jobs
from probelake.llm.quality_rules import fit_quality_rules, judge, text_counts
from probelake.llm.words import WORD_PATTERN

import re


def plain_counts(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(WORD_PATTERN, x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)
    )


#: Made-up texts with gaps at both ends, repeated windows that overlap, and characters outside the basic plane.
ODD = [None, "", " \n\t", "one", "a b", "a b c", "a a a a", "x y z x y z", " a b c d\na b c d \n\n", "é😀 #*$ a\x0bb\x0cc", "a b c d"]


def test_counts_equal_plain_python(spark, data_dir):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    docs = rows.unionByName(jobs.table(spark, data_dir, "documents").select((F.col("doc_id") + 1000).alias("doc_id"), "text"))
    c = F.col("c")
    got = docs.select("text", text_counts(F.col("text")).alias("c")).select(
        "text", c["words"]["n_words"], c["words"]["word_chars"], c["n_symbols"], c["lines"]["n_dup_lines"], c["words"]["n_repeat_words"]
    )
    for row in got.collect():
        assert tuple(row[1:]) == plain_counts(row[0]), row[0]


def test_learned_rules_reject_labelled_junk_and_keep_the_rest(spark, data_dir):
    kept = jobs.apply_quality_rules(spark, data_dir).where("not base_failed")
    labels = jobs.table(spark, data_dir, "labels").where("quality is not null")
    shares = {r.quality: r.share for r in kept.join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert shares[1] > 0.98 and shares[0] < 0.15


def test_without_both_classes_everything_is_kept(spark):
    docs = spark.createDataFrame([(i, "w " * 60 + str(i), "x") for i in range(5)], "doc_id long, text string, label string")
    for labels in ([], [(1, 1), (2, None)]):
        assert fit_quality_rules(docs, spark.createDataFrame(labels, "doc_id long, label int")) == []
    assert judge(docs, []).columns == [*docs.columns, "_quality"]
