"""Links and components against all pairs compared in plain Python."""

import random
import re

from probelake.llm import jobs
from probelake.llm import near_copies as near_copies_module
from probelake.llm.near_copies import _sharing_rare_shingles, near_copies
from probelake.llm.words import WORD_PATTERN


def plain_groups(texts, size):
    """Component and set size of every text by comparing all pairs. ``texts`` maps ids to texts."""
    sets = {}
    for i, text in texts.items():
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(WORD_PATTERN, lower)
        sets[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    ids, root = sorted(sets), {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and 5 * min(len(x), len(y)) >= 4 * max(len(x), len(y)):
                both = len(x & y)
                if 100 * both >= 80 * (len(x) + len(y) - both):
                    a_, b_ = find(a), find(b)
                    root[max(a_, b_)] = min(a_, b_)
    return {i: (len(sets[i]), find(i)) for i in ids}


def test_sample_documents_group_as_in_all_pairs(spark, data_dir):
    texts = {r.doc_id: r.text for r in jobs.table(spark, data_dir, "documents").select("doc_id", "text").collect()}
    rows = jobs.find_near_copies(spark, data_dir).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain_groups(texts, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_chains_short_texts_and_odd_rows(spark):
    #: Made-up chains: each text differs from the last in a few words, so that ends are linked only by what lies between.
    rng = random.Random(2)
    texts, words = {}, [f"w{rng.randrange(400)}" for _ in range(120)]
    for i in range(60):
        words = [*words]
        words[rng.randrange(120)] = f"n{i}"
        texts[100 - i] = " ".join(words)
    texts |= {200: None, 201: "", 202: " \n", 203: "one two", 204: "ONE  two", 205: "one two three", 206: "one"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, keys string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs).collect()}
    assert got == plain_groups(texts, 5)
    assert near_copies(docs.limit(0)).count() == 0


def test_versions_of_one_text_with_few_links_among_them(spark):
    #: Made-up versions of one text, most of them just too different from all others to be linked.
    rng = random.Random(5)
    base = [f"w{k}" for k in range(200)]
    texts = {}
    for i in range(150):
        words = [*base]
        for k in rng.sample(range(200), rng.choice([1, 3, 5, 6, 7])):
            words[k] = f"v{rng.randrange(60)}"
        texts[i] = " ".join(words[rng.randrange(8) :])
    del texts[0]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs).collect()}
    assert got == plain_groups(texts, 5)


def test_rare_shingles_find_every_similar_pair(spark):
    #: Made-up sets that share a core of 80 shingles and differ in 5 to 35 others.
    rng = random.Random(7)
    sets = {i: sorted({*range(80), *rng.sample(range(80, 200), rng.randrange(5, 36))}) for i in range(80)}
    classes = spark.createDataFrame([(i, i, s) for i, s in sets.items()], "id long, component long, shingles array<long>")
    found = {tuple(r) for r in _sharing_rare_shingles(classes, 80).collect()}
    similar = {
        (a, b) for a in sets for b in sets if a < b and 100 * len({*sets[a]} & {*sets[b]}) >= 80 * len({*sets[a]} | {*sets[b]})
    }
    assert similar and similar <= found


def test_copies_of_one_text_are_compared_a_few_times_each(spark, monkeypatch):
    #: Made-up copies of one text, each with a word of its own.
    rng = random.Random(9)
    texts = {}
    for i in range(400):
        words = [f"w{k}" for k in range(300)]
        words[rng.randrange(300)] = f"n{i}"
        texts[i] = " ".join(words)
    compared, confirm = [], near_copies_module._confirmed

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return confirm(pairs, sets, percent)

    monkeypatch.setattr(near_copies_module, "_confirmed", counted)
    rows = near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.component_id for r in rows} == {0}
    assert sum(compared) < 6 * len(texts), compared
