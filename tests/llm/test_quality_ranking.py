"""Held-out accuracy, and scores of odd rows."""

import numpy as np
import os

from pyspark.sql import functions as F

from probelake.llm import jobs
from probelake.llm.quality_ranking import fit_ranking, score_quality


def test_held_out_labels_are_predicted(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = jobs.rank_quality(spark, data_dir)
    rows = scores.where("held_out").join(jobs.table(spark, data_dir, "labels"), "doc_id").select("quality", "score", "predicted").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    assert np.mean(good[:, None] > bad[None, :]) > 0.98
    assert np.mean([r.quality == r.predicted for r in rows]) > 0.96


def test_odd_rows_get_a_score_and_a_missing_class_decides_all(spark):
    docs = spark.createDataFrame([(1, None, 3.0), (1, "", 4.0), (2, " \n", 5.0), (3, "a b " * 300, None)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(3, 1), (2, None)], "doc_id long, label int")
    rows = score_quality(docs, fit_ranking(docs, labels)).collect()
    assert len(rows) == 4 and all(0.5 < r["_score"] <= 1 for r in rows)
    assert score_quality(docs.limit(0), fit_ranking(docs, labels)).count() == 0


def test_every_labelled_document_counts(spark):
    # Made-up texts: equal words, with signs and digits in amounts that no two texts share.
    signs, digits = F.col("id") % 150, F.floor(F.col("id") / 150)
    text = F.concat(F.repeat(F.lit("ab "), F.lit(50)), F.repeat(F.lit("#"), signs.cast("int")), F.repeat(F.lit("7"), digits.cast("int")))
    docs = spark.range(22_500).select(F.col("id").alias("doc_id"), text.alias("text"), (signs + F.pmod(F.xxhash64("id"), F.lit(40)) < 90).cast("int").alias("label"))
    bad = docs.where("label = 0").count()
    ranking = fit_ranking(docs.select("doc_id", "text"), docs.select("doc_id", "label"))
    assert score_quality(docs, ranking).where("_score < 0.5").count() == bad
