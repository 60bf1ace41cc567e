"""Held-out accuracy, spans of mixed texts, and the word path against brute force."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from probelake.llm import jobs
from probelake.llm.languages import best_languages, fit_languages, label_languages


def test_held_out_languages_are_predicted(spark, data_dir):
    rows = jobs.identify_languages(spark, data_dir).where("held_out").join(jobs.table(spark, data_dir, "documents"), "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


@pytest.mark.parametrize("seed", range(4))
def test_word_path_equals_the_best_of_all_paths(seed):
    rng = np.random.default_rng(seed)
    sizes = np.array([3, 0, 6, 1, 5])
    starts = np.cumsum(sizes) - sizes
    scores = rng.normal(size=(sizes.sum(), 3)) * 2

    def worth(path, rows):
        return sum(rows[i, k] for i, k in enumerate(path)) - 1.5 * sum(a != b for a, b in zip(path, path[1:]))

    got = best_languages(scores, starts, sizes, 1.5)
    for start, size in zip(starts, sizes):
        rows = scores[start : start + size]
        best = max(worth(p, rows) for p in itertools.product(range(3), repeat=int(size)))
        assert worth(got[start : start + size], rows) == pytest.approx(best)


def test_spans_of_mixed_texts_and_odd_rows(spark):
    #: Made-up sentences in two scripts and two languages.
    english, german, greek = "the house and the garden of the king", "das schöne haus und der große garten", "το σπίτι και ο κήπος"
    known = spark.createDataFrame(
        [(i, t, lang) for i, (t, lang) in enumerate([(english, "en"), (german, "de"), (greek, "el"), ("x", None)])], "doc_id long, text string, lang string"
    )
    model = fit_languages(known)
    docs = spark.createDataFrame(
        [(1, f"{english} {german}", 1), (2, greek + " 12", 1), (3, None, 1), (4, "12 %%", 1), (4, "", 1)], "doc_id long, text string, score int"
    )
    rows = label_languages(docs, model, penalty=3.0, with_spans=True).orderBy("doc_id").collect()
    assert [tuple(s) for s in rows[0].spans] == [(0, 7, "en"), (8, 14, "de")]
    assert [r.lang_pred for r in rows[1:]] == ["el", "und", "und", "und"]
    assert label_languages(docs, fit_languages(known.where(F.col("lang").isNull()))).where("lang_pred != 'und'").count() == 0
    assert label_languages(docs.limit(0), model).count() == 0
