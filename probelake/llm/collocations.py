"""Phrases whose words occur together more than by chance.

Words are numbered by frequency, and a phrase of two is a cell of a table addressed
by both numbers. A task cuts the table into square tiles: a crowded tile is counted
as a dense array, all others as one sorted list of addresses. Pairs that are
frequent enough are numbered by frequency in turn; two of them that overlap in a
word are a pair again and spell a phrase of three, and so on.

Only the commonest phrases of each length have numbers, so that what tasks must
know is bounded. The rest are counted by their text; a bitmap of checksums, bounded
too, tells which phrases that may be.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelake.llm.storage import stored
from probelake.llm.words import text_slices

#: Phrases of one length that have numbers.
NUMBERED = 1 << 18
#: Bits that mark the checksums of frequent phrases without a number.
MARKS = 1 << 27
#: Numbers along each side of a tile. A tile is crowded if an eighth of its cells could be filled.
TILE = 1 << 10
#: Pairs, and different texts, that a task holds before it passes their counts on.
HELD_PAIRS = 1 << 21
HELD_TEXTS = 400_000

RARE, UNNUMBERED = -1, -2
_BREAK = b"\xff"  # stands between pieces and texts; no UTF-8 text has it
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + _BREAK * 10)


def tokens(texts: list[bytes]) -> list[bytes]:
    """The words of UTF-8 texts in lower case (A to Z only), with a break wherever no phrase may run on."""
    return _BREAK.join(texts).translate(_LETTERS).replace(_BREAK, b" " + _BREAK + b" ").split()


def count_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different pairs (first number << 32 | second number) and how often each occurs."""
    first, second = pairs >> 32, pairs & 0xFFFFFFFF
    across = int(max(first.max(), second.max())) // TILE + 1 if len(pairs) else 1
    tile = first // TILE * across + second // TILE
    found, counts = [], []
    for crowded in np.flatnonzero(np.bincount(tile) >= TILE * TILE // 8):
        inside = tile == crowded
        cells = np.bincount((first[inside] % TILE) * TILE + second[inside] % TILE)
        filled = np.flatnonzero(cells)
        found.append((crowded // across * TILE + filled // TILE) << 32 | (crowded % across * TILE + filled % TILE))
        counts.append(cells[filled])
        pairs, first, second, tile = (x[~inside] for x in (pairs, first, second, tile))
    rest, times = np.unique(pairs, return_counts=True)
    return np.concatenate([*found, rest]), np.concatenate([*counts, times])


@dataclass
class Frequent:
    """What tasks know of the frequent phrases of one length."""

    #: One word: numbers by language and word. Longer: sorted pairs of the numbers of both parts, and each pair's own number.
    words: dict[str, dict[bytes, int]] | None
    pairs: np.ndarray
    numbers: np.ndarray
    #: Marks of those without a number; None if all have one.
    marks: np.ndarray | None

    def marked(self, phrase: bytes) -> bool:
        at = zlib.crc32(phrase) % MARKS
        return bool(self.marks[at >> 3] >> (at & 7) & 1)


def numbers_at(words: list[bytes], lang: str, known: list[Frequent]) -> np.ndarray:
    """For each position the number of the phrase that starts there, as long as ``known``; else RARE or UNNUMBERED."""
    find = (known[0].words.get(lang) or {}).get
    here = np.array([find(w, RARE) for w in words], dtype=np.int64)
    for length, level in enumerate(known, 1):
        maybe = (here == RARE) & np.array([w != _BREAK for w in words]) if length == 1 and level.marks is not None else None
        if length > 1:
            first, second = here[:-1], here[1:]
            pairs = first << 32 | second
            at = np.minimum(np.searchsorted(level.pairs, pairs), max(len(level.pairs) - 1, 0))
            found = (first >= 0) & (second >= 0) & (level.pairs[at] == pairs if len(level.pairs) else False)
            here = np.where(found, level.numbers[at] if len(level.pairs) else RARE, RARE)
            maybe = ~found & (first != RARE) & (second != RARE)
        if level.marks is not None:
            for p in np.flatnonzero(maybe).tolist():
                if level.marked(b" ".join(words[p : p + length])):
                    here[p] = UNNUMBERED
    return here


def _tally(docs: DataFrame, known: list[Frequent]) -> DataFrame:
    """Occurrences of the phrases one word longer than ``known``, as far as both their parts may be frequent.

    Columns: pair, or else lang and phrase; n.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def texts_out(held: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, counter in held.items():
            phrases = pa.array(list(counter), pa.binary()).cast(pa.string())
            n = len(counter)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(n, pa.int64()), pa.array([lang] * n, pa.string()), phrases, pa.array(list(counter.values()), pa.int64())],
                names=["pair", "lang", "phrase", "n"],
            )
        held.clear()

    def pairs_out(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if held:
            pairs, n = count_pairs(np.concatenate(held))
            nothing = pa.nulls(len(pairs), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(pairs), nothing, nothing, pa.array(n, pa.int64())], names=["pair", "lang", "phrase", "n"])
        held.clear()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        pairs: list[np.ndarray] = []
        texts: dict[str, Counter] = defaultdict(Counter)
        for batch in (part for whole in batches for part in text_slices(whole)):
            by_lang = defaultdict(list)
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                by_lang[lang].append(text)
            for lang, own in by_lang.items():
                words = tokens(own)
                if not known:
                    texts[lang].update(words)
                    del texts[lang][_BREAK]
                    continue
                here = numbers_at(words, lang, known)
                first, second = here[:-1], here[1:]
                numbered = (first >= 0) & (second >= 0)
                pairs.append(first[numbered] << 32 | second[numbered])
                for p in np.flatnonzero(~numbered & (first != RARE) & (second != RARE)).tolist():
                    texts[lang][b" ".join(words[p : p + len(known) + 1])] += 1
            if sum(map(len, pairs)) >= HELD_PAIRS:
                yield from pairs_out(pairs)
            if sum(map(len, texts.values())) >= HELD_TEXTS:
                yield from texts_out(texts)
        yield from pairs_out(pairs)
        yield from texts_out(texts)

    rows = docs.mapInArrow(counted, "pair long, lang string, phrase string, n long")
    return rows.groupBy("pair", "lang", "phrase").agg(F.sum("n").alias("n"))


def _numbered(phrases: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` commonest of the phrases that have a pair (or are words), numbered from the commonest on."""
    order = [F.col("n").desc(), F.col("lang"), F.col("phrase")]
    top = phrases.where("pair is not null or instr(phrase, ' ') = 0").orderBy(*order).limit(limit)
    return stored(top.withColumn("number", F.row_number().over(Window.orderBy(*order)) - 1), "numbered-phrases")


def _frequent(phrases: DataFrame, numbered: DataFrame, length: int) -> Frequent:
    """What tasks need to know of ``phrases``, all frequent ones of one length. Its size is bounded."""
    mark = F.crc32(F.col("phrase").cast("binary")) % MARKS + 1
    marks = (
        phrases.join(numbered, ["lang", "phrase"], "left_anti")
        .groupBy(F.bitmap_bucket_number(mark).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("bits"))
        .collect()
    )
    bits = np.zeros(MARKS // 8, dtype=np.uint8) if marks else None
    for row in marks:
        part = np.frombuffer(row["bits"], dtype=np.uint8)
        bits[(row["bucket"] - 1) * len(part) :][: len(part)] = part
    rows = numbered.select("lang", "phrase", "pair", "number").toArrow() if length == 1 else numbered.select("pair", "number").toArrow()
    numbers = rows.column("number").to_numpy().astype(np.int64)
    if length == 1:
        words = defaultdict(dict)
        for lang, word, number in zip(rows.column("lang").to_pylist(), rows.column("phrase").to_pylist(), numbers.tolist()):
            words[lang][word.encode()] = number
        return Frequent(dict(words), np.zeros(0, dtype=np.int64), numbers, bits)
    pairs = rows.column("pair").to_numpy()
    order = np.argsort(pairs)
    return Frequent(None, pairs[order].astype(np.int64), numbers[order], bits)


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4, numbered: int = NUMBERED) -> tuple[list[DataFrame], DataFrame]:
    """All phrases of 1 to ``longest`` words that occur ``least`` times or more in a language, and each language's words.

    Returns one table per length (lang, phrase, n) and the table (lang, n). A missing language is ``und``.
    """
    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    known: list[Frequent] = []
    tables: list[DataFrame] = []
    ranks = None
    for length in range(1, longest + 1):
        counts = _tally(texts, known)
        if length == 1:
            counts = stored(counts, "word-counts")
            totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
        counts = counts.where(F.col("n") >= least)
        if length > 1:
            counts = stored(counts, "phrase-counts")
            first = ranks.select(F.col("number").alias("_first"), F.col("lang").alias("_lang"), F.col("phrase").alias("_start"))
            second = ranks.select(F.col("number").alias("_second"), F.substring_index("phrase", " ", -1).alias("_end"))
            spelled = (
                counts.where("pair is not null")
                .withColumns({"_first": F.shiftright("pair", 32).cast("int"), "_second": F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int")})
                .join(first, "_first")
                .join(second, "_second")
                .select("pair", F.col("_lang").alias("lang"), F.concat_ws(" ", "_start", "_end").alias("phrase"), "n")
            )
            counts = stored(spelled.unionByName(counts.where("pair is null")), "frequent-phrases")
        tables.append(counts.select("lang", "phrase", "n"))
        if length < longest:
            ranks = _numbered(counts, numbered)
            known = [*known, _frequent(counts, ranks, length)]
    return tables, totals


def _part(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, inside_percent: int = 80, top: int = 2000, numbered: int = NUMBERED) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how closely their words belong together.

    ``docs`` has text and lang. Phrases do not run across punctuation or line
    breaks. A phrase cut in two scores twice its count by the sum of the parts'
    counts, in millionths; its weakest cut decides. A phrase inside a longer one that
    occurs ``inside_percent`` as often or more is left out. Missing and empty texts
    have no phrases, a missing language is ``und``, repeated rows count each time,
    other columns are ignored, and an empty table gives no rows.

    Returns lang, rank, phrase, a (its count), l and r (its parts' counts), n (the language's words) and score.
    """
    tables, totals = frequent_phrases(docs, least, longest, numbered)
    every = reduce(DataFrame.unionByName, tables)
    phrases = reduce(DataFrame.unionByName, tables[1:]).withColumnRenamed("n", "a").withColumn("_words", F.split("phrase", " "))
    size = F.size("_words")

    cuts = phrases.select("lang", "phrase", "a", "_words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.col("_words"), F.lit(1), F.col("k")).alias("_left"), _part(F.col("_words"), F.col("k") + 1, size).alias("_right"))
    for side, name in (("_left", "l"), ("_right", "r")):
        cuts = cuts.join(every.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # Decimals, because the product can pass 64 bits.
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + cast(r as decimal(20, 0)))")
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("_cut"))

    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: _part(F.col("_words"), i, n)),
        )
    )
    inside = phrases.where(size > 2).select("lang", "a", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("_outer"))
    kept = (
        weakest.select("lang", "phrase", "_cut.*")
        .join(inside, ["lang", "phrase"], "left")
        .where(F.col("_outer").isNull() | (100 * F.col("_outer") < inside_percent * F.col("a")))
    )
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
