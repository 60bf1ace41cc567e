"""Languages of whole texts, word by word.

A word's script narrows the languages it can be in; its character trigrams score
those. A Viterbi pass over the words of a text, which pays a penalty for every
change of language, turns the scores into spans. The text's language is the one
that most letters stand in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelake.llm.words import split_words, text_slices

UNKNOWN = "und"
#: First and last code points of scripts; letters elsewhere count as "other".
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "thai": [(0xE00, 0xE7F)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
    "hangul": [(0xAC00, 0xD7AF)],
}
OTHER_SCRIPT = len(SCRIPTS)
#: Trigrams are hashed to this many cells, which bounds the model.
CELLS = 1 << 16
_IMPOSSIBLE = -60.0


def _script(letter: str) -> int:
    code = ord(letter)
    return next((i for i, ranges in enumerate(SCRIPTS.values()) if any(a <= code <= b for a, b in ranges)), OTHER_SCRIPT)


def letters_of(words: pa.Array) -> pa.Array:
    """Distinct words in lower case and without what is no letter."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"\P{L}+", "")


def scripts_of(letters: pa.Array) -> np.ndarray:
    """The script of every word's first letter."""
    first = pc.utf8_slice_codeunits(letters, 0, 1).dictionary_encode()
    known = np.array([_script(c) if c else OTHER_SCRIPT for c in first.dictionary.to_pylist()] or [OTHER_SCRIPT])
    return known[first.indices.to_numpy()] if len(letters) else np.zeros(0, int)


def trigram_cells(letters: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Cells of the byte trigrams of every word, its edges marked by spaces, and the word each belongs to."""
    edged = pc.binary_join_element_wise(" ", letters, " ", "")
    sizes = pc.binary_length(edged).to_numpy(zero_copy_only=False).astype(np.int64)
    raw = np.frombuffer("".join(edged.to_pylist()).encode(), dtype=np.uint8).astype(np.uint32)
    if len(raw) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    word = np.repeat(np.arange(len(sizes)), sizes)
    grams = (raw[:-2] << 16) | (raw[1:-1] << 8) | raw[2:]
    inside = word[:-2] == word[2:]
    mixed = (grams[inside] * np.uint32(2654435761)) >> np.uint32(16)
    return mixed.astype(np.int64), word[:-2][inside]


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    #: Log probability of each trigram cell in each language.
    trigrams: np.ndarray
    #: Whether a language is written in a script.
    scripts: np.ndarray

    def word_scores(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per distinct word: its score in every language, the best being 0, and its number of letters."""
        letters = letters_of(words)
        size = pc.utf8_length(letters).to_numpy(zero_copy_only=False)
        cells, word = trigram_cells(letters)
        scores = np.column_stack([np.bincount(word, weights=t[cells], minlength=len(words)).astype(float) for t in self.trigrams])
        fits = self.scripts[:, scripts_of(letters)].T
        scores[~fits & fits.any(axis=1)[:, None]] += _IMPOSSIBLE
        scores[size == 0] = 0
        return scores - scores.max(axis=1, keepdims=True), size


def fit_languages(docs: DataFrame, examples: int = 5_000) -> LanguageModel | None:
    """Learn from at most about ``examples`` documents (text, lang, doc_id) of each language.

    Rows without a language teach nothing; None if no row has one.
    """
    known = docs.where("lang is not null")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    languages = tuple(sorted(sizes))
    draws = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(5), F.col("doc_id").cast("string")), F.lit(draws))
    shares = docs.sparkSession.createDataFrame(
        [(lang, i, int(draws * min(1.0, examples / sizes[lang]))) for i, lang in enumerate(languages)], "lang string, number int, below long"
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = np.zeros((len(languages), CELLS))
        scripts = np.zeros((len(languages), OTHER_SCRIPT + 1))
        for part in (p for batch in batches for p in text_slices(batch)):
            words, rows = split_words(part.column("text"))
            encoded = words.dictionary_encode()
            letters = letters_of(encoded.dictionary)
            cells, word = trigram_cells(letters)
            script = scripts_of(letters)
            written = pc.utf8_length(letters).to_numpy(zero_copy_only=False) > 0
            language = part.column("number").to_numpy()[rows]
            for i in np.unique(language):
                times = np.bincount(encoded.indices.to_numpy()[language == i], minlength=len(letters))
                grams[i] += np.bincount(cells, weights=times[word], minlength=CELLS)
                scripts[i] += np.bincount(script[written], weights=times[written], minlength=OTHER_SCRIPT + 1)
        table = np.hstack([grams, scripts])
        language, cell = np.nonzero(table)
        yield pa.RecordBatch.from_arrays(
            [pa.array(language, pa.int32()), pa.array(cell, pa.int32()), pa.array(table[language, cell])], names=["language", "cell", "n"]
        )

    sampled = known.select("lang", "doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(shares), "lang").where(draw < F.col("below"))
    counted = sampled.select("text", "number").mapInArrow(count, "language int, cell int, n double").groupBy("language", "cell").agg(F.sum("n").alias("n"))
    table = np.zeros((len(languages), CELLS + OTHER_SCRIPT + 1))
    for r in counted.collect():  # bounded by the number of cells
        table[r["language"], r["cell"]] = r["n"]
    grams, scripts = table[:, :CELLS], table[:, CELLS:]
    smooth = grams + 0.1
    return LanguageModel(
        languages, np.log(smooth / smooth.sum(axis=1, keepdims=True)), scripts >= 0.01 * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    )


def best_languages(scores: np.ndarray, starts: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """The likeliest language of every word, texts side by side.

    ``scores`` has a row per word, text by text; ``starts`` and ``sizes`` say
    where each text's words are. Longest texts come first, so that those which
    still have a word at a step are the first ones.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    steps = int(sizes[0]) if len(sizes) else 0
    active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(steps), side="right")
    switched = np.zeros(scores.shape, dtype=bool)
    came_from = np.zeros(len(scores), dtype=np.int16)
    value = np.zeros((len(sizes), scores.shape[1]))
    for t in range(steps):
        n = active[t]
        at, held = starts[:n] + t, value[:n]
        if t:
            best = held.argmax(axis=1)
            change = held[np.arange(n), best] - penalty
            came_from[at] = best
            switched[at] = change[:, None] > held
            held = np.maximum(held, change[:, None])
        value[:n] = held + scores[at]
    path = np.zeros(len(scores), dtype=np.int16)
    now = value.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        path[at] = now[:n]
        now[:n] = np.where(switched[at, now[:n]], came_from[at], now[:n])
    return path


def label_languages(docs: DataFrame, model: LanguageModel | None, penalty: float = 8.0, with_spans: bool = False) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): lang_pred, score and, if asked for, its spans.

    score is the share of the text's letters in spans of lang_pred. A text that is
    missing or has no letter is ``und`` with score 0; so is every text without a
    model. A span has the numbers of its first and last word, from 0, and a language.
    """
    fields = [docs.schema["doc_id"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    span = T.StructType([T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType()), T.StructField("lang", T.StringType())])
    fields += [T.StructField("spans", T.ArrayType(span))] * with_spans
    model = model or LanguageModel((UNKNOWN,), np.zeros((1, CELLS)), np.ones((1, OTHER_SCRIPT + 1), dtype=bool))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for part in (p for batch in batches for p in text_slices(batch)):
            n, k = part.num_rows, len(model.languages)
            words, rows = split_words(part.column("text"))
            encoded = words.dictionary_encode()
            scores, letters = model.word_scores(encoded.dictionary)
            which = encoded.indices.to_numpy()
            sizes = np.bincount(rows, minlength=n)
            starts = np.cumsum(sizes) - sizes
            path = best_languages(scores[which], starts, sizes, penalty)
            shares = np.bincount(rows * k + path, weights=letters[which], minlength=n * k).reshape(n, k)
            total = shares.sum(axis=1)
            found = np.where(total > 0, shares.argmax(axis=1), k)
            columns = [part.column("doc_id"), pa.array(names[found], pa.string()), pa.array(shares.max(axis=1) / np.maximum(total, 1))]
            if with_spans:
                first = np.flatnonzero(np.diff(rows * k + path, prepend=-1))
                last = np.append(first[1:], len(rows)) - 1 if len(first) else first
                at = rows[first]
                values = pa.StructArray.from_arrays(
                    [
                        pa.array(first - starts[at], pa.int32()),
                        pa.array(last - starts[at], pa.int32()),
                        pa.array(names[path[first]], pa.string()),
                    ],
                    names=["first", "last", "lang"],
                )
                ends = np.cumsum(np.bincount(at, minlength=n))
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), values))
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in fields])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(label, T.StructType(fields))
