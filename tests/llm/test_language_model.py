"""Counts against plain Python, chances that add up, and held-out texts better predicted than by the base."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from probelake.llm import jobs, language_model
from probelake.llm.language_model import fit_language_model, score_texts, seat_followers
from probelake.llm.seating import SYMBOLS, Spelling, character_chance, sample_restaurants, seat, spelled, summed
from probelake.llm.words import WORD_PATTERN


def tokens_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(WORD_PATTERN, lower), None]


def test_counts_and_base_equal_plain_python(spark, data_dir):
    texts = {r.doc_id: r.text for r in jobs.table(spark, data_dir, "documents").select("doc_id", "text").collect()}
    counts = Counter(t for i, text in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2 for t in tokens_of(text))
    n, v = sum(counts.values()), len(counts)
    rows = jobs.score_language_model(spark, data_dir).collect()
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)
    for r in rows:
        tokens = tokens_of(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens))
        assert r.score < 0
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_odd_rows_and_rare_words_by_join(spark):
    docs = spark.createDataFrame([(1, "A b b", True), (1, "A b b", True), (2, None, True), (3, "new b", None)], "doc_id long, text string, training boolean")
    model = fit_language_model(docs)
    few, many = ({(r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 9), round(r.score, 9)) for r in score_texts(docs, model, ["doc_id"], k).collect()} for k in (0, 100))
    assert few == many and {x[:3] for x in few} == {(1, 4, 4), (2, 1, 1), (3, 3, 2)}
    assert score_texts(docs.limit(0), fit_language_model(docs.limit(0)), ["doc_id"]).count() == 0


def test_words_in_their_order_score_higher_than_scrambled(spark, data_dir):
    docs = jobs.table(spark, data_dir, "documents").select("doc_id", "text", (F.col("doc_id") % 7 != 2).alias("training"))
    held = {r.doc_id: r.text.split() for r in docs.where("not training").collect() if r.text and len(r.text.split()) > 50}
    rng = np.random.default_rng(6)
    #: Texts and the same words in a made-up order.
    rows = [(i, k, " ".join(rng.permutation(words) if k else words)) for i, words in held.items() for k in (0, 1)]
    scores = {(r.doc_id, r.scrambled): r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, scrambled int, text string"), fit_language_model(docs), ["doc_id", "scrambled"]).collect()}
    assert sum(scores[i, 0] > scores[i, 1] for i in held) > 0.9 * len(held)


def test_restaurants_share_their_parents_and_chances_add_up():
    rng = np.random.default_rng(0)
    symbols = Spelling.symbols([ord(c) for c in "abcd"])
    words = ["".join(rng.choice(list("abcd"), rng.integers(1, 6))) for _ in range(300)]
    dishes, owner, _ = spelled(words, symbols)
    keys, customers = summed(dishes, np.ones(len(dishes)))
    levels = None
    for _ in range(4):
        levels = sample_restaurants(keys, customers, levels, rng)
    for child, parent in zip(levels[1:], levels):
        assert child.tables.sum() == parent.customers.sum() and (child.tables <= child.customers).all()
    for context in (0, 1, 66, 9999):
        assert character_chance(levels, context * SYMBOLS + np.arange(SYMBOLS)).sum() == pytest.approx(1)


def test_seating_follows_the_restaurant_process():
    rng, customers, fresh, discount = np.random.default_rng(3), 300, 2.0, 0.5
    plain = []
    for _ in range(2000):
        tables = 1
        for seated in range(1, customers):
            tables += rng.random() < fresh / (fresh + seated - discount * tables)
        plain.append(tables)
    got = seat(np.full(4000, customers), np.full(4000, fresh), discount, rng)
    assert got.mean() == pytest.approx(np.mean(plain), rel=0.03)


def test_followers_are_seated_by_the_restaurant_process(spark):
    words = spark.createDataFrame([("a", 3, -1.0), ("b", 1, math.log10(0.8))], "word string, followers long, log_chance double")
    pairs = spark.range(2000).selectExpr("concat('a b', id) pair", "'a' before", "'b' after", "40L n")
    rng, discount = np.random.default_rng(3), 0.5
    fresh, plain = 0.8 * (1 + 3 * discount), []
    for _ in range(2000):
        tables = 1
        for seated in range(1, 40):
            tables += rng.random() < fresh / (fresh + seated - discount * tables)
        plain.append(tables)
    got = [r.tables for r in seat_followers(pairs, words, discount, 0).collect()]
    assert len(got) == 2000 and np.mean(got) == pytest.approx(np.mean(plain), rel=0.05)


def test_tables_of_followers_are_customers_of_the_words(spark, monkeypatch):
    seen = {}

    def kept(df, name, store=language_model.stored):
        seen[name] = store(df, name)
        return seen[name]

    monkeypatch.setattr(language_model, "stored", kept)
    docs = spark.createDataFrame([(" ".join(["a b"] * 200), True), ("c d", True)], "text string, training boolean")
    fit_language_model(docs)
    tables = {r.word: (r.followers, r.follows) for r in seen["lm-vocabulary"].collect()}
    pairs = 7  # different ones in docs, with the ends of texts
    assert sum(f for f, _ in tables.values()) == sum(f for _, f in tables.values()) > pairs
    assert tables["b"][1] > 1 and tables["d"] == (1, 1)


def test_scores_do_not_depend_on_which_words_are_numbered(spark):
    # Made-up texts in which no pair or word is repeated, so that nothing is drawn by chance.
    training = spark.createDataFrame([("A b c d e", True), ("b c new", False)], "text string, training boolean")
    texts = spark.createDataFrame([(1, "a b c d e"), (2, "c b new"), (3, None), (4, "d e never")], "id long, text string")
    scores = []
    for numbered in (0, 100):
        model = fit_language_model(training, most_numbered=numbered)
        scores += [sorted(tuple(r) for r in score_texts(texts, model, ["id"], common).collect()) for common in (0, 100)]
    assert [r[:3] for r in scores[0]] == [(1, 6, 6), (2, 4, 3), (3, 1, 1), (4, 4, 3)]
    for other in scores[1:]:
        assert np.array(other) == pytest.approx(np.array(scores[0]), rel=1e-5)


def test_pairs_of_numbered_words_take_few_bytes(spark):
    rng = np.random.default_rng(5)
    # Made-up texts of numbers, nearly every pair of which is another one.
    texts = [(" ".join(map(str, rng.integers(1000, 4000, 2000))), True) for _ in range(100)]
    model = fit_language_model(spark.createDataFrame(texts, "text string, training boolean"), sweeps=1)
    assert model.pairs.count() == 0
    size, pairs = model.lists.selectExpr("sum(length(pairs) + length(counts))", "sum(once + twice)").first()
    assert pairs > 190_000 and size < 4 * pairs
