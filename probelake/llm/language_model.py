"""Scoring texts with a hierarchical Pitman-Yor language model.

Every word is a restaurant whose dishes are the words that follow it, and whose
customers are their occurrences. Those who open a new table take the word from one
large restaurant of all words, whose customers are thus the tables of all others.
Those who open a new table there take it from a model of spelling, itself a
hierarchy of restaurants over the preceding characters
(:mod:`probelake.llm.seating`). Seatings of all levels are sampled by Gibbs sweeps:
pairs and words are seated where Spark holds them, given the present levels above,
and their tables are then counted for these. The first sweeps reseat everyone; the
followers of each word then keep their seats, and the chances of words are averaged
over the other sweeps.

The vocabulary and the pairs of neighbouring words stay distributed tables. The
commonest words, a bounded number, are numbered, and every task knows them. Pairs of
numbered words are kept as sorted, compressed lists of numbers, dealt out by a hash
of the pair; pairs with a rarer word are rows of text. To be scored, texts send what
their task does not know to where the same pairs and words are kept: numbered pairs
by their numbers, all else by a 64-bit hash. A text's score is the sum of its words'
chances without regard to order, and of what each pair seen in training adds to that.

A word that no training text has counts as one outcome, "a new word", whatever its
spelling: its chance is that of a new table times the share of spellings that are
no known word. So chances add up to one over the known words and that outcome.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelake.llm.seating import SYMBOLS, Spelling, sample_restaurants, seat, spelled, summed, word_chance
from probelake.llm.storage import stored
from probelake.llm.words import split_words, text_slices

#: Stands for the end of a text; no word contains a line break.
END = "\n"
_KEPT_KEYS = 2_000_000
#: Words that have numbers, at most.
NUMBERED = 1 << 20
#: Training tokens for each list of pairs, and pairs that a task holds before it passes them on.
_LIST_TOKENS, _HELD_PAIRS = 1 << 20, 1 << 22
#: Sweeps in which the followers of each word are seated.
_SEATINGS = 2
#: Numbered words whose tables are added up together.
_RUN = 1 << 12


@dataclass
class Numbered:
    """The commonest words: their hashes in order, and the number of each."""

    hashes: np.ndarray
    numbers: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of words by their hashes; -1 for words without one."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.numbers[at], -1).astype(np.int64)


@dataclass
class Levels:
    """What lies above pairs of numbered words: each word's tables of followers, and its chance whatever stands before it."""

    followers: np.ndarray
    chance: np.ndarray

    def fresh(self, pairs: np.ndarray, discount: float) -> np.ndarray:
        """The weight of a new table for each pair."""
        return (1.0 + discount * self.followers[pairs >> 32].astype(float)) * self.chance[pairs & 0xFFFFFFFF]


@dataclass
class WordModel:
    """The vocabulary, the pairs seen in training, and the training texts' totals.

    Words have their count and log10 chance, with the share that they leave to
    followers never seen after them. ``pairs`` ("before after") are those with a word
    that has no number; they have their count and what they add to that chance.
    ``lists`` holds the pairs of numbered words and their counts. Their tables are
    drawn from the levels ``seated``, what they add follows from the levels ``final``.
    """

    words: DataFrame
    pairs: DataFrame
    tokens: int
    distinct: int
    numbered: Broadcast
    lists: DataFrame
    discount: float
    seated: Levels
    final: Levels


def _hashes(words: pa.Array) -> np.ndarray:
    return hash_array(np.array(words.to_pylist(), dtype=object), categorize=False)


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers compressed byte by byte: all lowest bytes first, then the next ones."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd", asbytes=True), np.uint8) if n else np.zeros(0, np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).reshape(-1).view(kind)


def _dealt(keys: np.ndarray, lists: int) -> Iterator[tuple[int, np.ndarray]]:
    """Deal sorted ``keys`` out to lists: a list's number and the places of its keys, in order."""
    mixed = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    to = (mixed % np.uint64(lists)).astype(np.int32)
    ends = np.cumsum(np.bincount(to, minlength=lists))
    for k, places in enumerate(np.split(np.argsort(to, kind="stable"), ends[:-1])):
        if len(places):
            yield k, places


def _steps(keys: np.ndarray) -> bytes:
    return _packed(np.diff(keys, prepend=0))


def _keys(data: bytes) -> np.ndarray:
    """The sorted keys that :func:`_steps` has packed."""
    return np.cumsum(_unpacked(data))


@dataclass
class _Tokens:
    """A slice of texts: its different words, and all tokens and pairs of neighbours as places among these."""

    names: pa.Array
    hashes: np.ndarray
    numbers: np.ndarray
    tokens: np.ndarray
    text_of_token: np.ndarray
    before: np.ndarray
    after: np.ndarray
    text_of_pair: np.ndarray

    @staticmethod
    def of(part: pa.RecordBatch, numbered: Numbered) -> _Tokens:
        words, rows = split_words(part.column("text"))
        texts = np.arange(part.num_rows)
        encoded = pa.concat_arrays([pc.ascii_lower(words), pa.array([END], words.type)]).dictionary_encode()
        at = encoded.indices.to_numpy().astype(np.int64)
        # An end stands before and after every text.
        starts = np.searchsorted(rows, texts)
        line = np.append(np.insert(at[:-1], starts, at[-1]), at[-1])
        hashes = _hashes(encoded.dictionary)
        owners = np.insert(rows, starts, texts)
        return _Tokens(encoded.dictionary, hashes, numbered.find(hashes), line[:-1], owners, line[:-1], line[1:], owners)

    def pairs(self) -> np.ndarray:
        """The key of each pair: both numbers as one, or a hash of both words if one has no number."""
        before, after = self.numbers[self.before], self.numbers[self.after]
        keys, rare = before << 32 | after, (before < 0) | (after < 0)
        keys[rare] = _hashed_key(self.hashes[self.before[rare]], self.hashes[self.after[rare]])
        return keys


def _hashed_key(hashes: np.ndarray, after: np.ndarray | None = None) -> np.ndarray:
    """Keys of words, or of pairs if ``after`` is given, by their hashes. They are negative, those of numbered pairs are not."""
    mixed = hashes if after is None else (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + after
    return (mixed | np.uint64(1 << 63)).view(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """Per lower-cased word of ``docs`` (text, training): its occurrences in training texts, 0 included. Ends count too."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in text_slices(batch)):
            words, rows = split_words(part.column("text"))
            training = pc.fill_null(part.column("training"), False).to_numpy(zero_copy_only=False)
            encoded = pc.ascii_lower(words).dictionary_encode()
            times = np.bincount(encoded.indices.to_numpy(), weights=training[rows], minlength=len(encoded.dictionary))
            names = pa.concat_arrays([encoded.dictionary, pa.array([END])])
            yield pa.RecordBatch.from_arrays([names, pa.array(np.append(times, training.sum()).astype(np.int64))], names=["word", "n"])

    counted = docs.select(F.col("text").cast("string").alias("text"), "training").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def count_pairs(docs: DataFrame, shared: Broadcast, lists: int) -> DataFrame:
    """Pairs of neighbouring words in the training texts of ``docs``, dealt out to ``lists`` rows; ``shared`` has the numbered words.

    Columns: list; pairs and counts (packed) of numbered words, and how many of them
    occur once and twice; rare, all others, as an array of pair ("before after"), the
    numbers of both words (first, second; -1 for none) and n.
    """

    def table(rows: list[tuple], keys: np.ndarray, n: np.ndarray, names: pa.Array, sides: np.ndarray) -> pa.Table:
        """One row per list, given its number and the places of its keys; the keys below 0 come first and have names."""
        out = []
        for k, places in rows:
            rare = places[: np.searchsorted(keys[places], 0)]
            whole = places[len(rare) :]
            out.append((k, _steps(keys[whole]), _packed(n[whole]), int((n[whole] == 1).sum()), int((n[whole] == 2).sum()), _steps(keys[rare]), rare))
        ends = np.cumsum([0, *(len(r[-1]) for r in out)])
        at = np.concatenate([np.zeros(0, np.int64), *(r[-1] for r in out)])
        fields = [names.take(pa.array(at)), *(pa.array(x[at]) for x in (*sides, n))]
        named = pa.StructArray.from_arrays(fields, ["pair", "first", "second", "n"])
        columns = [pa.array([r[i] for r in out], t) for i, t in enumerate((pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.binary()))]
        return pa.Table.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), named)], names=["list", "pairs", "counts", "once", "twice", "keys", "rare"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def passed_on() -> Iterator[pa.RecordBatch]:
            keys, n = np.unique(np.concatenate([h[0] for h in held]), return_counts=True)
            rare, first = np.unique(np.concatenate([h[1] for h in held]), return_index=True)
            names = pa.concat_arrays([h[2] for h in held]).take(pa.array(first))
            sides = np.concatenate([h[3] for h in held], axis=1)[:, first]
            held.clear()
            yield from table(list(_dealt(keys, lists)), keys, n.astype(np.int64), names, sides).to_batches()

        for part in (p for batch in batches for p in text_slices(batch)):
            found = _Tokens.of(part, shared.value)
            keys = found.pairs()
            rare, first = np.unique(np.where(keys < 0, keys, 0), return_index=True)
            rare, first = rare[rare < 0], first[rare < 0]
            before, after = found.before[first], found.after[first]
            names = pc.binary_join_element_wise(found.names.take(pa.array(before)), found.names.take(pa.array(after)), " ")
            held.append((keys, rare, names, np.stack([found.numbers[before], found.numbers[after]]).astype(np.int32)))
            if sum(len(h[0]) for h in held) >= _HELD_PAIRS:
                yield from passed_on()
        if held:
            yield from passed_on()

    def merge(rows: pa.Table) -> pa.Table:
        parts = [(_keys(r["keys"]), _keys(r["pairs"]), _unpacked(r["counts"])) for r in rows.select(["keys", "pairs", "counts"]).to_pylist()]
        named = rows.column("rare").combine_chunks()
        named = (pa.concat_arrays(named.chunks) if isinstance(named, pa.ChunkedArray) else named).flatten()
        rare, own = np.concatenate([p[0] for p in parts]), named.field("n").to_numpy()
        keys, n = summed(np.concatenate([rare, *(p[1] for p in parts)]), np.concatenate([own, *(p[2] for p in parts)]))
        first = np.unique(rare, return_index=True)[1]
        sides = np.stack([named.field(k).to_numpy()[first] for k in ("first", "second")])
        return table([(rows.column("list")[0].as_py(), np.arange(len(keys)))], keys, n.astype(np.int64), named.field("pair").take(pa.array(first)), sides)

    schema = "list long, pairs binary, counts binary, once long, twice long, keys binary, rare array<struct<pair: string, first: int, second: int, n: long>>"
    texts = docs.where("training").select(F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(count, schema).groupBy("list").applyInArrow(merge, schema).drop("keys")


def _list_tables(number: int, pairs: np.ndarray, n: np.ndarray, levels: Levels, discount: float, sweep: int) -> np.ndarray:
    """Sample the tables of a list of numbered pairs. The same list, levels and sweep always draw the same."""
    tables = np.ones(len(pairs))
    again = n > 1
    tables[again] = seat(n[again], levels.fresh(pairs[again], discount), discount, np.random.default_rng([sweep, number]))
    return tables


def _tables_of_numbered(lists: DataFrame, words: int, levels: Levels | None = None, discount: float = 0.0, sweep: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """How many tables the numbered words have as words before and as words after others; without ``levels``, one for each pair."""
    shared = lists.sparkSession.sparkContext.broadcast(levels)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = -(-words // _RUN) * _RUN
        sides = np.zeros((2, size))
        for row in (r for batch in batches for r in batch.to_pylist()):
            pairs = _keys(row["pairs"])
            tables = np.ones(len(pairs)) if shared.value is None else _list_tables(row["list"], pairs, _unpacked(row["counts"]), shared.value, discount, sweep)
            for side, of in enumerate((pairs >> 32, pairs & 0xFFFFFFFF)):
                sides[side] += np.bincount(of, weights=tables, minlength=size)
        runs = sides.astype(np.int64).reshape(-1, _RUN)
        filled = np.flatnonzero(runs.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array([_packed(runs[k]) for k in filled], pa.binary())], names=["run", "tables"])

    def add(rows: pa.Table) -> pa.Table:
        total = np.sum([_unpacked(x) for x in rows.column("tables").to_pylist()], axis=0)
        return pa.table({"run": rows.column("run")[:1], "tables": pa.array([_packed(total)], pa.binary())})

    runs = lists.select("list", "pairs", "counts").mapInArrow(count, "run long, tables binary").groupBy("run").applyInArrow(add, "run long, tables binary")
    sides = np.zeros((2 * -(-words // _RUN), _RUN), np.int64)
    for row in runs.collect():  # bounded by the number of numbered words
        sides[row["run"]] = _unpacked(row["tables"])
    shared.destroy()
    before, after = sides.reshape(2, -1)[:, :words]
    return before, after


def _discount(once: int, twice: int) -> float:
    return float(np.clip(once / max(1, once + 2 * twice), 0.1, 0.9))


def _characters(words: DataFrame) -> list[int]:
    """Code points by how many distinct words have them, commonest first (as many as there are symbols for)."""

    def count(batches):
        held = (np.zeros(0, np.int64), np.zeros(0))
        for batch in batches:
            codes = np.frombuffer("".join(batch.column("word").to_pylist()).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
            held = summed(np.concatenate([held[0], codes.astype(np.int64)]), np.concatenate([held[1], np.ones(len(codes))]))
        yield pa.RecordBatch.from_arrays([pa.array(held[0]), pa.array(held[1])], names=["code", "n"])

    rows = words.where(F.col("word") != END).select("word").mapInArrow(count, "code long, n double").groupBy("code").agg(F.sum("n").alias("n"))
    return [r["code"] for r in rows.orderBy(F.desc("n"), "code").limit(SYMBOLS - 2).collect()]


def _spelling_word(words: pa.Array) -> list[str]:
    return ["" if w == END else w for w in words.to_pylist()]


def _generator(words: list[str], sweep: int) -> np.random.Generator:
    """Random numbers that depend on the sweep and the words alone, so that a repeated task draws the same."""
    import zlib

    return np.random.default_rng([sweep, len(words), zlib.crc32("\n".join(words[:50]).encode("utf-8", "surrogatepass"))])


def _table_counts(words: DataFrame, spelling: Spelling, state: dict, sweep: int) -> tuple[np.ndarray, np.ndarray, float, float]:
    """Seat all training words and count their tables by dish.

    Returns distinct dishes, customers of each, tables in all, and the chance that
    a new word is spelled like a known one.
    """
    shared = words.sparkSession.sparkContext.broadcast((spelling, state))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling, state = shared.value
        held, waiting, tables_in_all, known = (np.zeros(0, np.int64), np.zeros(0)), [], 0.0, 0.0
        for batch in batches:
            names = _spelling_word(batch.column("word"))
            customers = batch.column("follows").to_numpy()
            tables = np.ones(len(names))
            if spelling.levels:
                new = word_chance(spelling, names)
                known += new.sum()
                fresh = state["strength"] + state["discount"] * state["tables"]
                tables = seat(customers, fresh * new, state["discount"], _generator(names, sweep))
            dishes, owner, _ = spelled(names, spelling.symbol_of)
            waiting.append(summed(dishes, tables[owner]))
            tables_in_all += tables.sum()
            if sum(len(w[0]) for w in waiting) > _KEPT_KEYS:
                held, waiting = summed(*map(np.concatenate, zip(held, *waiting))), []
        held = summed(*map(np.concatenate, zip(held, *waiting)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(held[0], [-1, -2])), pa.array(np.append(held[1], [tables_in_all, known]))], names=["dish", "n"]
        )

    rows = words.where("n > 0").mapInArrow(count, "dish long, n double").groupBy("dish").agg(F.sum("n").alias("n"))
    table = rows.orderBy("dish").toArrow()  # bounded by the symbols and the order
    shared.destroy()
    dishes, counts = table.column("dish").to_numpy(), table.column("n").to_numpy()
    return dishes[2:], counts[2:], float(counts[1]), float(counts[0])


def _present_state(words: DataFrame) -> dict:
    """Totals of the restaurant of all words, with one table for each at first."""
    once, twice = (F.count_if(F.col("follows") == k).alias(name) for k, name in ((1, "once"), (2, "twice")))
    totals = words.agg(F.sum("n").alias("tokens"), F.sum("follows").alias("customers"), F.count_if(F.col("n") > 0).alias("distinct"), once, twice).first()
    return {
        "tokens": totals["tokens"] or 0,
        "distinct": totals["distinct"],
        "customers": totals["customers"] or 0,
        "discount": _discount(totals["once"], totals["twice"]),
        "strength": 1.0,
        "tables": float(totals["distinct"]),
    }


def _chances(words: DataFrame, shared: Broadcast, first_seed: int) -> DataFrame:
    """``words`` with log_chance, the log10 of each word's chance without regard to the word before it.

    It is averaged over the samples in ``shared``, each a Spelling and the totals of the restaurant of all words.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = _spelling_word(batch.column("word"))
            customers = batch.column("follows").to_numpy()
            chances = []
            for sweep, (spelling, state) in enumerate(shared.value):
                new = word_chance(spelling, names)
                fresh = state["strength"] + state["discount"] * state["tables"]
                seats = seat(customers, fresh * new, state["discount"], _generator(names, first_seed + sweep))
                drawn = fresh * np.where(customers > 0, new, state["unknown"])
                chances.append((customers - state["discount"] * seats + drawn) / (state["customers"] + state["strength"]))
            mean = np.mean(chances, axis=0) if chances else np.full(len(names), 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.log10(np.maximum(mean, 1e-290)))], names=[*batch.schema.names, "log_chance"])

    return words.mapInArrow(predict, T.StructType([*words.schema, T.StructField("log_chance", T.DoubleType())]))


def _with_levels_above(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """``pairs`` with the tables of the word before (followers) and the log_chance of the word after."""
    befores, afters = words.select(F.col("word").alias("before"), "followers"), words.select(F.col("word").alias("after"), "log_chance")
    return pairs.join(befores, "before").join(afters, "after")


def seat_followers(pairs: DataFrame, words: DataFrame, discount: float, sweep: int) -> DataFrame:
    """Sample at how many tables the occurrences of each pair (pair, before, after, n) sit in the restaurant of the word before.

    ``words`` has the tables of each such restaurant (followers) and each word's log_chance.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rng = _generator(batch.column("pair").to_pylist(), 200 + sweep)
            tables = seat(batch.column("n").to_numpy(), batch.column("fresh").to_numpy(), discount, rng)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(tables.astype(np.int64))], names=[*batch.schema.names[:-1], "tables"])

    fresh = (1.0 + discount * F.col("followers")) * F.pow(F.lit(10.0), F.col("log_chance"))
    weighed = _with_levels_above(pairs, words).select("pair", "before", "after", "n", fresh.alias("fresh"))
    return weighed.sortWithinPartitions("pair").mapInArrow(sample, "pair string, before string, after string, n long, tables long")


def _with_tables(words: DataFrame, pairs: DataFrame, tables: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``words`` (word, n, followers, follows, number) with more tables before (followers) and after (follows) other words.

    ``pairs`` (before, after, tables) are those with a word that has no number,
    ``tables`` those of the numbered words in pairs with each other, by number.
    """
    shared = words.sparkSession.sparkContext.broadcast([x.astype(np.int32) if x.max(initial=0) < 1 << 31 else x for x in tables])
    none = F.lit(0).cast("long")
    befores = pairs.select(F.col("before").alias("word"), F.col("tables").alias("_before"), none.alias("_after"))
    afters = pairs.select(F.col("after").alias("word"), none.alias("_before"), F.col("tables").alias("_after"))
    # Stored, so that Spark knows its size: it is small once only repeated pairs have more tables.
    more = stored(befores.unionByName(afters).groupBy("word").agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after")), "lm-more-tables")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("number").to_numpy()
            sides = [pa.array(batch.column(k).to_numpy() + np.where(number >= 0, np.append(side, 0)[number], 0)) for k, side in zip(("followers", "follows"), shared.value)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *sides, batch.column("number")], names=batch.schema.names)

    sides = ((F.col(k) + F.coalesce(m, F.lit(0))).alias(k) for k, m in (("followers", "_before"), ("follows", "_after")))
    added = stored(words.join(more, "word", "left").select("word", "n", *sides, "number").mapInArrow(add, words.schema), "lm-words")
    shared.destroy()
    return added


def _with_numbers(counts: DataFrame, shared: Broadcast) -> DataFrame:
    """``counts`` (word, n) with no tables yet (followers, follows) and each word's number, -1 for none."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            none = pa.array(np.zeros(batch.num_rows, np.int64))
            numbers = pa.array(shared.value.find(_hashes(batch.column("word"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, none, none, numbers], names=["word", "n", "followers", "follows", "number"])

    return counts.mapInArrow(add, "word string, n long, followers long, follows long, number long")


def _rare_gains(pairs: DataFrame, words: DataFrame, final: Levels, discount: float) -> DataFrame:
    """What each pair (pair, before, after, first, second, n, tables) adds to the log10 chance of its second word.

    Numbered words have their values in ``final``; a pair meets only its other words in ``words``.
    """
    shared = words.sparkSession.sparkContext.broadcast(final)
    rare = words.where("number < 0")
    befores, afters = rare.select(F.col("word").alias("before"), "followers"), rare.select(F.col("word").alias("after"), "log_chance")
    only_before = pairs.where("first < 0 and second >= 0").join(befores, "before").withColumn("log_chance", F.lit(0.0))
    only_after = pairs.where("first >= 0 and second < 0").join(afters, "after").withColumn("followers", F.lit(0).cast("long"))
    both = _with_levels_above(pairs.where("first < 0 and second < 0"), rare)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = shared.value
        for batch in batches:
            first, second, n, tables, followers, log_chance = (c.to_numpy() for c in batch.columns[1:])
            followers = np.where(first >= 0, np.append(levels.followers, 0)[first], followers)
            chance = np.where(second >= 0, np.append(levels.chance, 0)[second], 10.0**log_chance)
            gain = np.log10(1 + (n - discount * tables) / ((1.0 + discount * followers) * chance))
            yield pa.RecordBatch.from_arrays([batch.column("pair"), pa.array(gain)], names=["pair", "log_chance"])

    columns = ["pair", "first", "second", "n", "tables", "followers", "log_chance"]
    met = only_before.select(columns).unionByName(only_after.select(columns)).unionByName(both.select(columns))
    gains = stored(met.mapInArrow(add, "pair string, log_chance double"), "lm-pair-gains")
    shared.destroy()
    return gains


def _levels(words: DataFrame, numbered: int) -> Levels:
    rows = words.where("number >= 0").select("number", "followers", "log_chance").toArrow()  # bounded by the numbers given
    levels = Levels(np.zeros(numbered, np.float32), np.ones(numbered, np.float32))
    at = rows.column("number").to_numpy()
    levels.followers[at], levels.chance[at] = rows.column("followers").to_numpy(), 10.0 ** rows.column("log_chance").to_numpy()
    return levels


def fit_language_model(docs: DataFrame, sweeps: int = 3, most_numbered: int = NUMBERED) -> WordModel:
    """Learn from the rows of ``docs`` (text, training) whose ``training`` is true; all others only name words to score.

    The ``most_numbered`` commonest words at most are numbered. That changes how pairs are kept, not what is learned.
    """
    counts = stored(count_words(docs), "lm-counts")
    common = _common_words(counts, most_numbered)
    hashes = _hashes(common.sort_by([("n", "descending"), ("word", "ascending")]).column("word"))
    size = len(hashes)
    in_order, numbers = np.unique(hashes, return_index=True)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(Numbered(in_order, numbers.astype(np.int32)))
    lists = stored(count_pairs(docs, shared, 1 + (counts.agg(F.sum("n")).first()[0] or 0) // _LIST_TOKENS), "lm-pairs")
    before, after = (F.substring_index("pair", " ", k).alias(name) for k, name in ((1, "before"), (-1, "after")))
    one = F.lit(1).cast("long").alias("tables")
    pairs = lists.select(F.inline("rare")).select("pair", before, after, "first", "second", "n", one)
    of_numbered = _tables_of_numbered(lists, size)
    one_table_each = _with_tables(_with_numbers(counts, shared), pairs, of_numbered)
    few = [pairs.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first(), lists.agg(F.sum("once"), F.sum("twice")).first()]
    discount = _discount(*(sum(x or 0 for x in k) for k in zip(*few)))
    # A pair seen once has one table whatever is drawn, so only the others are seated.
    repeated = stored(pairs.where("n > 1"), "lm-repeated-pairs")
    seated, words = repeated, one_table_each
    levels, state = Levels(np.zeros(size, np.float32), np.ones(size, np.float32)), _present_state(words)
    tokens, distinct = state["tokens"], state["distinct"]
    spelling = Spelling(Spelling.symbols(_characters(words)), [])
    samples: list[tuple[Spelling, dict]] = []
    rng = np.random.default_rng(1)
    # The first sweep seats every word at one table; each sweep also finds how much of the last spelling model is known words.
    for sweep in range(sweeps + 2 if tokens else 0):
        dishes, customers, tables, known = _table_counts(words, spelling, state, sweep)
        if sweep:
            samples.append((spelling, state | {"unknown": max(1.0 - known, 1e-9)}))
        spelling = Spelling(spelling.symbol_of, sample_restaurants(dishes, customers, spelling.levels or None, rng))
        state = state | {"tables": tables}
        if sweep < _SEATINGS:
            now = context.broadcast([(spelling, state | {"unknown": 1e-9})])
            levels = _levels(_chances(words.where("number >= 0"), now, 300 + sweep), size)
            in_repeated = repeated.select(F.explode(F.array("before", "after")).alias("word")).distinct()
            seated = stored(seat_followers(repeated, _chances(words.join(in_repeated, "word", "left_semi"), now, 300 + sweep), discount, sweep), "lm-seated-pairs")
            now.destroy()
            more = [x - y for x, y in zip(_tables_of_numbered(lists, size, levels, discount, sweep), of_numbered)]
            words = _with_tables(one_table_each, seated.where("tables > 1").withColumn("tables", F.col("tables") - 1), more)
            state = _present_state(words) | {"tables": tables}

    averaged = context.broadcast(samples[1:])
    scored = stored(_chances(words, averaged, 100), "lm-vocabulary")
    averaged.destroy()
    fresh = 1.0 + discount * F.col("followers")  # the weight of a new table after a word
    left = F.when(F.col("n") > 0, F.log10(fresh / (F.col("n") + 1.0))).otherwise(0.0)
    final = _levels(scored, size)
    all_pairs = pairs.where("n = 1").unionByName(repeated.drop("tables").join(seated.select("pair", "tables"), "pair"))
    gains = _rare_gains(all_pairs, scored, final, discount)
    vocabulary = scored.select("word", "n", (F.col("log_chance") + left).alias("log_chance"), "number")
    return WordModel(vocabulary, gains, tokens, distinct, shared, lists, discount, levels, final)


def _common_words(words: DataFrame, most: int) -> pa.Table:
    """The commonest words, ``most`` at most: all with a count above one that so many reach."""
    grade = F.floor(F.log2(F.col("n")) * 8)
    grades = words.where("n > 0").groupBy(grade.alias("grade")).agg(F.count("*").alias("n")).orderBy(F.desc("grade")).collect()
    total, lowest = 0, None
    for r in grades:
        total += r["n"]
        if total > most:
            break
        lowest = r["grade"]
    return words.where(F.lit(False) if lowest is None else (F.col("n") > 0) & (grade >= lowest)).toArrow()


def _gains(row: dict, model: tuple[Levels, Levels, float], least: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The numbered pairs of a list that occur ``least`` times or more, and what each adds to the log10 chance of its second word."""
    seated, final, discount = model
    pairs, n = _keys(row["pairs"]), _unpacked(row["counts"])
    tables = _list_tables(row["list"], pairs, n, seated, discount, _SEATINGS - 1)
    often = n >= least
    pairs, n, tables = pairs[often], n[often], tables[often]
    return pairs, np.log10(1 + (n - discount * tables) / final.fresh(pairs, discount))


def _common_pairs(model: WordModel, shared: Broadcast, most: int) -> tuple[np.ndarray, np.ndarray]:
    """In order, the commonest numbered pairs, ``most`` at most, and what they add. Pairs of one count are in or out together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, pairs = np.unique(np.concatenate([_unpacked(x) for x in batch.column("counts").to_pylist()]), return_counts=True)
            # One in ``most`` tokens is common whatever the others are, so higher counts need not be told apart.
            capped = np.minimum(n, 1 + model_tokens // max(1, most))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (capped, pairs)], names=["n", "pairs"])

    model_tokens, total, least = model.tokens, 0, None
    for r in model.lists.select("counts").mapInArrow(count, "n long, pairs long").groupBy("n").agg(F.sum("pairs").alias("pairs")).orderBy(F.desc("n")).collect():
        total += r["pairs"]
        if total > most:
            break
        least = r["n"]
    if least is None:
        return np.zeros(0, np.int64), np.zeros(0)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _gains(row, shared.value, least)], names=["pair", "gain"])

    found = model.lists.select("list", "pairs", "counts").mapInArrow(find, "pair long, gain double").toArrow().sort_by("pair")
    return found.column("pair").to_numpy(), found.column("gain").to_numpy()


def _rare_lists(model: WordModel, lists: int) -> DataFrame:
    """Words without a number and their pairs, dealt out by their hashes: list, pairs (their keys), counts and gains."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word")
            spaces = pc.find_substring(words, " ").to_numpy()
            paired = spaces >= 0
            keys = np.zeros(len(words), np.int64)
            keys[~paired] = _hashed_key(_hashes(words.filter(pa.array(~paired))))
            sides = pc.split_pattern(words.filter(pa.array(paired)), " ").flatten()
            hashes = _hashes(sides)
            keys[paired] = _hashed_key(hashes[::2], hashes[1::2])
            order = np.argsort(keys)
            keys, n, gains = keys[order], batch.column("n").to_numpy()[order], batch.column("log_chance").to_numpy()[order]
            rows = [(k, _steps(keys[at]), _packed(n[at]), _packed(gains[at])) for k, at in _dealt(keys, lists)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["list", "pairs", "counts", "gains"])

    pairs = model.pairs.select(F.col("pair").alias("word"), F.lit(0).cast("long").alias("n"), "log_chance")
    rare = model.words.where("number < 0").select("word", "n", "log_chance").unionByName(pairs)
    return rare.mapInArrow(deal, "list long, pairs binary, counts binary, gains binary")


def score_texts(docs: DataFrame, model: WordModel, keep: list[str], common: int = 200_000) -> DataFrame:
    """Per row of ``docs``: the columns ``keep``, n_tokens, n_known, base_score and score.

    Tokens are the lower-cased words and one end. base_score sums log10 of
    (count + 1) / (tokens + distinct words + 1), score the model's log10 chances.
    A missing text is an empty one; repeated rows are scored once each. Tasks that
    read texts know all numbered words and the ``common`` commonest pairs at most.
    """
    context = docs.sparkSession.sparkContext
    levels = context.broadcast((model.seated, model.final, model.discount))
    values = model.words.where("number >= 0").select("number", "n", "log_chance").toArrow().sort_by("number")
    own = (np.log10(values.column("n").to_numpy() + 1.0), values.column("log_chance").to_numpy())
    shared = context.broadcast((own, _common_pairs(model, levels, common)))
    lists, model_words = 1 + model.tokens // _LIST_TOKENS, model.numbered
    below = float(np.log10(model.tokens + model.distinct + 1))
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), *keep, F.col("text").cast("string").alias("text"))
    sums = {"_tokens": T.LongType(), "_known": T.LongType(), "_base": T.DoubleType(), "_chance": T.DoubleType()}
    result = T.StructType([*(T.StructField(rows.schema[k].name, rows.schema[k].dataType) for k in ("_row", *keep)), *(T.StructField(k, t) for k, t in sums.items())])
    sent = [T.StructField("_list", T.LongType()), *(T.StructField(k, T.BinaryType()) for k in ("_keys", "_texts"))]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (logs, chances), (known_pairs, gains) = shared.value
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def passed_on(like: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            keys, texts = (np.concatenate(x) for x in zip(*held))
            held.clear()
            order = np.argsort(keys)
            keys, texts = keys[order], texts[order]
            # Most of a text's number is the same in all of a task, so it packs well.
            dealt = list(zip(*((k, _steps(keys[at]), _packed(texts[at])) for k, at in _dealt(keys, lists)))) or [[], [], []]
            nothing = [pa.nulls(len(dealt[0]), f.type) for f in like.schema][: len(result)]
            yield pa.RecordBatch.from_arrays([*nothing, pa.array(dealt[0], pa.int64()), *(pa.array(x, pa.binary()) for x in dealt[1:])], names=like.schema.names)

        scored = None
        for part in (p for batch in batches for p in text_slices(batch)):
            found, n, ids = _Tokens.of(part, model_words.value), part.num_rows, part.column("_row").to_numpy()
            number, of = found.numbers[found.tokens], found.text_of_token
            rare = number < 0
            held.append((_hashed_key(found.hashes[found.tokens[rare]]), ids[of[rare]]))
            number, of = number[~rare], of[~rare]
            known, base, chance = (np.bincount(of, weights=w, minlength=n) for w in (None, logs[number], chances[number]))
            pairs = found.pairs()
            if len(known_pairs):
                at = np.minimum(np.searchsorted(known_pairs, pairs), len(known_pairs) - 1)
                here = known_pairs[at] == pairs
                chance = chance + np.bincount(found.text_of_pair[here], weights=gains[at[here]], minlength=n)
            else:
                here = np.zeros(len(pairs), bool)
            held.append((pairs[~here], ids[found.text_of_pair[~here]]))
            tokens = np.bincount(found.text_of_token, minlength=n)
            scored = pa.RecordBatch.from_arrays(
                [
                    *(part.column(k) for k in ("_row", *keep)),
                    *map(pa.array, (tokens.astype(np.int64), known.astype(np.int64), base.astype(float), chance.astype(float), ids % lists)),
                    *(pa.nulls(n, pa.binary()) for _ in range(2)),
                ],
                names=[*result.names, "_list", "_keys", "_texts"],
            )
            yield scored
            if sum(len(keys) for keys, _ in held) >= _HELD_PAIRS:
                yield from passed_on(scored)
        if held:
            yield from passed_on(scored)

    def meet(group: pa.Table) -> pa.Table:
        """Add up what the words and pairs sent to one list are worth, for each text that sent them."""
        of_texts = group.select(result.names).filter(pc.is_valid(group.column("_row")))
        kept = group.select(["_list", "pairs", "counts", "gains"]).filter(pc.is_valid(group.column("pairs"))).rename_columns(["list", "pairs", "counts", "gains"])
        keys, counts, chances = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0)]
        for row in kept.to_pylist():
            if row["gains"] is None:
                pairs, gains = _gains(row, levels.value)
                n = np.zeros(len(pairs))
            else:
                pairs, n, gains = _keys(row["pairs"]), _unpacked(row["counts"]), _unpacked(row["gains"], np.float64)
            for column, more in ((keys, pairs), (counts, n), (chances, gains)):
                column.append(more)
        keys, counts, chances = (np.concatenate(x) for x in (keys, counts, chances))
        order = np.argsort(keys, kind="stable")
        keys, counts, chances = keys[order], counts[order], chances[order]
        out = [of_texts]
        asked = group.select(["_keys", "_texts"]).filter(pc.is_valid(group.column("_keys"))) if len(keys) else group.select(["_keys", "_texts"]).slice(0, 0)
        for row in asked.to_pylist():
            wanted, texts = _keys(row["_keys"]), _unpacked(row["_texts"])
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            here = keys[at] == wanted
            at = at[here]
            texts, of = np.unique(texts[here], return_inverse=True)
            known, base, chance = (np.bincount(of, weights=w, minlength=len(texts)) for w in (counts[at] > 0, np.log10(counts[at] + 1.0), chances[at]))
            values = (np.zeros(len(texts), np.int64), known.astype(np.int64), base.astype(float), chance.astype(float))
            nothing = [pa.nulls(len(texts), of_texts.schema.field(k).type) for k in keep]
            out.append(pa.Table.from_arrays([pa.array(texts), *nothing, *map(pa.array, values)], schema=of_texts.schema))
        return pa.concat_tables(out)

    looked_up = rows.mapInArrow(look_up, T.StructType([*result, *sent]))
    numbered_lists = model.lists.select(F.col("list").alias("_list"), "pairs", "counts", F.lit(None).cast("binary").alias("gains"))
    kept = numbered_lists.unionByName(_rare_lists(model, lists).withColumnRenamed("list", "_list"))
    met = looked_up.unionByName(kept, allowMissingColumns=True).groupBy("_list").applyInArrow(meet, result)
    scored = met.groupBy("_row").agg(*(F.first(k, ignorenulls=True).alias(k) for k in keep), *(F.sum(k).alias(k) for k in sums))
    return scored.select(
        *keep,
        F.col("_tokens").alias("n_tokens"),
        F.col("_known").alias("n_known"),
        (F.col("_base") - F.col("_tokens") * below).alias("base_score"),
        F.col("_chance").alias("score"),
    )
