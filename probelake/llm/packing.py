"""Packing tokenised documents into sequences of a fixed length.

Every document becomes token ids followed by one end id. What is longer than a
sequence is cut into full pieces and a rest; everything else stays whole. How
pieces share sequences depends only on how many pieces there are of each length,
a table that the sequence length bounds, so the packing is planned on those
counts and the plan is then applied to the pieces by a join:

1. Dominance reduction: a piece is fixed for good with a partner that no other
   choice of partners can beat (an exact complement, or the largest partner when
   no other set that fits holds more than it).
2. Best fit, largest first, places the lengths that the reduction left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelake.llm.order import cell_count, running_start
from probelake.llm.storage import stored
from probelake.llm.words import split_words, text_slices

#: Letters, then ASCII punctuation without the apostrophe: the tokenizer always parts them there.
_LETTERS_AND_MARKS = r"^(?P<letters>\p{L}+)(?P<marks>[!-&(-/:-@\[-`{-~]*)$"
_JOINED = 500
#: Bytes of text whose distinct words are encoded together; the more, the fewer words are encoded twice.
ENCODED_BYTES = 8 << 20


class WordEncoder:
    """Token ids of whole texts, encoding each distinct word of a batch once.

    Only for tokenizers that drop white space and mark word ends with ``</w>``:
    there a text's ids are those of its words in a row.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encode(self, texts: list[str], at_once: int) -> Iterator[list[int]]:
        """Ids of each text. An encoding holds far more than its ids, so only a few exist at a time."""
        for i in range(0, len(texts), at_once):
            for encoding in self.tokenizer.encode_batch_fast(texts[i : i + at_once], add_special_tokens=False):
                yield encoding.ids

    def runs(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of unbroken runs of letters or of marks: all of them in a row, and each run's number of ids.

        Runs are encoded many at a time, as one text, and parted at the word ends.
        """
        ids, lengths = [], []
        groups = [runs[i : i + _JOINED] for i in range(0, len(runs), _JOINED)]
        for group, got in zip(groups, self._encode([" ".join(g) for g in groups], 8)):
            got = np.array(got, dtype=np.int32)
            ends = np.flatnonzero(self.ends[got])
            if len(ends) == len(group):
                lengths.append(np.diff(ends, prepend=-1))
            else:  # a letter whose lower case is more than a letter: the run has several word ends
                each = list(self._encode(group, _JOINED))
                lengths.append(np.array([len(x) for x in each]))
                got = np.array([i for x in each for i in x], dtype=np.int32)
            ids.append(got)
        return _joined(ids, np.int32), _joined(lengths, np.int64)

    def words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words: a store of ids, and each word's start and number of ids in it."""
        parts = pc.extract_regex(words, _LETTERS_AND_MARKS)
        plain = pc.is_valid(parts).to_numpy(zero_copy_only=False)
        letters = parts.filter(pa.array(plain)).field("letters").dictionary_encode()
        marks = parts.filter(pa.array(plain)).field("marks").dictionary_encode()
        letter_ids, letter_sizes = self.runs(letters.dictionary.to_pylist())
        mark_ids = list(self._encode(marks.dictionary.to_pylist(), _JOINED))
        letter_starts = np.cumsum(letter_sizes) - letter_sizes
        others = [np.array(x, dtype=np.int32) for x in self._encode(words.filter(pa.array(~plain)).to_pylist(), _JOINED)]

        sizes = np.zeros(len(words), dtype=np.int64)
        a, b = letters.indices.to_numpy(), marks.indices.to_numpy()
        mark_sizes = np.array([len(x) for x in mark_ids], dtype=np.int64)
        sizes[plain] = letter_sizes[a] + mark_sizes[b] if len(a) else 0
        sizes[~plain] = [len(x) for x in others]
        starts = np.cumsum(sizes) - sizes
        store = np.zeros(int(sizes.sum()), dtype=np.int32)
        store[_spread(starts[plain], letter_sizes[a])] = letter_ids[_spread(letter_starts[a], letter_sizes[a])]
        for k, mark in enumerate(mark_ids):
            at = (starts[plain] + letter_sizes[a])[b == k]
            for i, token in enumerate(mark):
                store[at + i] = token
        store[_spread(starts[~plain], sizes[~plain])] = _joined(others, np.int32)
        return store, starts, sizes

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts in a row, each text closed by id 0, and where each text's ids end."""
        words, rows = split_words(texts)
        encoded = pc.ascii_lower(words).dictionary_encode()
        store, starts, sizes = self.words(encoded.dictionary)
        which = encoded.indices.to_numpy()
        size = sizes[which]
        ends = np.cumsum(np.bincount(rows, weights=size, minlength=len(texts)).astype(np.int64) + 1)
        ids = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.int32)
        ids[_spread(np.cumsum(size) - size + rows, size)] = store[_spread(starts[which], size)]
        return ids, ends


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this worker process. Tasks share it, as the memory of a dropped tokenizer does not come back."""
    return WordEncoder(tokenizer_json)


def _joined(parts: list[np.ndarray], kind) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, dtype=kind)


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, in a row."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))


def token_pieces(docs: DataFrame, tokenizer_json: str, length: int, with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32 and, if asked for, the ids themselves."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    fields = [
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ] + [T.StructField("ids", T.ArrayType(T.IntegerType()))] * with_ids

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in (part for whole in batches for part in text_slices(whole, limit=ENCODED_BYTES)):
            ids, ends = encoder.texts(batch.column("text"))
            sizes = np.diff(ends, prepend=0)
            count = -(-sizes // length)
            row = np.repeat(np.arange(len(sizes)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            start = piece * length
            size = np.minimum(length, sizes[row] - start)
            at = (ends - sizes)[row] + start
            raw = memoryview(ids.astype("<u4").tobytes())
            columns = [
                batch.column("doc_id").take(pa.array(row)),
                pa.array(piece, pa.int32()),
                pa.array(start, pa.int64()),
                pa.array(size, pa.int64()),
                pa.array([zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(at.tolist(), size.tolist())], pa.int64()),
            ]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(at, len(ids)), pa.int32()), pa.array(ids)))
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in fields])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(pieces, T.StructType(fields))


def reduce_by_dominance(counts: list[int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fix sets of lengths that no other choice can beat, take them out of ``counts`` and return them with their number.

    ``counts[s]`` is the number of pieces of length ``s``. A piece's set is fixed
    if it is full, if nothing else fits beside the piece, or if every set that
    fits beside it would also fit into its largest partner.
    """
    fixed = []
    changed = True
    while changed:
        changed = False
        for size in range(capacity, 0, -1):
            while counts[size]:
                room = capacity - size
                counts[size] -= 1  # a piece is no partner of itself
                partner = next((s for s in range(room, 0, -1) if counts[s]), 0)
                counts[size] += 1
                if partner and partner < room and _can_sum_into(counts, partner + 1, room):
                    break
                times = counts[size] if not partner else counts[size] // 2 if partner == size else min(counts[size], counts[partner])
                counts[size] -= times
                if partner:
                    counts[partner] -= times
                fixed.append(((size, partner) if partner else (size,), times))
                changed = True
    return fixed


def _can_sum_into(counts: list[int], low: int, high: int) -> bool:
    """Whether lengths that occur could add up to a sum from ``low`` to ``high`` (as if each occurred often enough)."""
    sums, wanted = 1, (1 << (high + 1)) - (1 << low)
    for size in range(1, high + 1):
        if counts[size]:
            step = size
            while step <= high:
                sums |= sums << step
                step *= 2
            if sums & wanted:
                return True
    return False


def best_fit(counts: list[int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, largest first, on counts: equal sequences are filled together."""
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for size in range(capacity, 0, -1):
        left = counts[size]
        while left:
            room = next((r for r in range(size, capacity) if by_room.get(r)), capacity)
            held, times = by_room[room].pop() if room < capacity else ((), left)
            each = min(room // size, left)
            used = min(times, left // each)
            left -= used * each
            by_room.setdefault(room - each * size, []).append((held + (size,) * each, used))
            if room < capacity and times > used:
                by_room[room].append((held, times - used))
    return [group for groups in by_room.values() for group in groups]


def sequence_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: rows (length, first, last, sequence, place).

    The pieces of that length numbered first to last go one each into the
    sequences from ``sequence`` on, at token ``place``.
    """
    left = [0] * (capacity + 1)
    for size, n in counts.items():
        left[size] = n
    groups = reduce_by_dominance(left, capacity) + best_fit(left, capacity)
    given, plan, sequence = [0] * (capacity + 1), [], 0
    for sizes, times in groups:
        place = 0
        for size in sizes:
            plan.append((size, given[size], given[size] + times - 1, sequence, place))
            given[size] += times
            place += size
        sequence += times
    return plan


def pack(docs: DataFrame, tokenizer_file: str, length: int = 2048, with_ids: bool = False) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of at most ``length`` tokens.

    Returns per piece: doc_id, piece, start, length, ids_crc32, sequence_id,
    offset and, with ``with_ids``, its token ids. Missing and empty texts are the
    end id alone; repeated rows are packed once each; other columns are ignored;
    an empty table gives no rows. ``tokenizer_file`` is read by the driver only.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        pieces = stored(token_pieces(docs, file.read(), length, with_ids), "token-pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(
        sequence_plan(counts, length), "length long, first long, last long, first_sequence long, offset long"
    )
    cells = cell_count(sum(counts.values()))
    numbered = running_start(
        pieces, "number", ["length"], F.pmod(F.xxhash64("doc_id", "piece"), F.lit(cells)), [F.col("doc_id"), F.col("piece")], F.lit(1)
    )
    # The plan has a few rows for each possible length, whatever the number of documents.
    return (
        numbered.join(F.broadcast(plan), "length")
        .where(F.col("number").between(F.col("first"), F.col("last")))
        .withColumn("sequence_id", F.col("first_sequence") + F.col("number") - F.col("first"))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * with_ids)
    )
