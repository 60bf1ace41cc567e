"""Collocations against plain counting of every phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from probelake.llm.collocations import TILE, collocations, count_pairs


def plain(rows, least, top):
    """What :func:`collocations` returns, by counting all phrases of up to four words."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    counts[lang][tuple(words[i : i + n])] += 1
    found = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, k = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


#: Made-up texts: a few words that often come in fixed orders, in two languages and none, with odd characters and breaks.
def made_up(seed):
    rng = random.Random(seed)
    phrases = ["New York city", "in spite of all", "of the", "é x ÉA", "a a a", "\x1cb c\x1c", "one"]
    rows = [
        (rng.choice([" ", "  ", ". ", "\n", "\t"]).join(rng.choice(phrases) for _ in range(rng.randrange(1, 30))), rng.choice(["en", "fr", None]))
        for _ in range(120)
    ]
    return rows + [(None, "en"), ("", None), (" \n ", "xx")] + rows[:5]


@pytest.mark.parametrize("numbered", [4, 1 << 18])
def test_phrases_are_those_of_plain_counting(spark, numbered):
    rows = made_up(numbered)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, phrase int").repartition(3)
    got = collocations(docs, least=12, top=25, numbered=numbered)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, 12, 25)


def test_an_empty_table_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_crowded_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(1)
    first, second = (np.minimum(rng.geometric(0.002, 600_000), 5 * TILE) for _ in range(2))
    pairs = first.astype(np.int64) << 32 | second
    found, counts = count_pairs(pairs)
    want = Counter(pairs.tolist())
    assert dict(zip(found.tolist(), counts.tolist())) == want and len(found) == len(want)
