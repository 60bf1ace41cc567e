"""Encoding and decoding against the sentencepiece library."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from probelake.llm.sentence_pieces import PieceCoder, encode_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

#: Made-up texts: runs of spaces, space marks, control characters, special-token strings, characters outside the vocabulary.
TEXTS = [
    "Hello  world", " a", "", None, " ", "  ", "a\n\nb\x00c", "▁x ▁", "é́x　y", "<s> </s> <0x0A>",
    "a​b １２ﬁ", "\U0001f600 \U000e0001z", "=====-----          x", "the" * 50, "   " + "a" * 60 + " ", "Hello  world",
]


@pytest.fixture(scope="module")
def coder():
    with open(MODEL, "rb") as file:
        return PieceCoder(file.read())


def encoded(coder, texts):
    ids, lengths, agrees = coder.encode(pa.array(texts, pa.string()))
    ends = np.cumsum(lengths)
    return [ids[e - n : e].tolist() for e, n in zip(ends, lengths)], coder.decode(ids, lengths), agrees


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("aeinrsth  .,▁\n0"), st.characters(exclude_categories=["Cs"])), max_size=90), max_size=5))
def test_any_text_gets_the_librarys_ids_and_text(coder, texts):
    ids, decoded, agrees = encoded(coder, texts)
    assert ids == [coder.library.encode(t) for t in texts]
    assert decoded == [coder.library.decode(i) if i else "" for i in ids]
    assert all(agrees)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.integers(3, 258), st.integers(3, 31_999)), min_size=1, max_size=12))
def test_any_ids_get_the_librarys_text(coder, ids):
    assert coder.decode(np.array(ids), np.array([len(ids)])) == [coder.library.decode(ids)]


def test_a_very_long_word(coder):
    text = "abcdefghij" * 20_000
    ids, decoded, _ = encoded(coder, [text])
    assert ids == [coder.library.encode(text)] and decoded == [text]


def test_all_rows_are_encoded(spark, coder):
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in encode_texts(docs, MODEL).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert found[i].ids == coder.library.encode(text or "") and found[i].agrees
        assert found[i].decoded == (text or "").replace("▁", " ")
    assert encode_texts(docs.limit(0), MODEL).count() == 0
