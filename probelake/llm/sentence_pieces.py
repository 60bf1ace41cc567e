"""Encoding and decoding texts with merge-type SentencePiece vocabularies.

A text starts as single characters. Every pair of neighbouring symbols that spells
a vocabulary piece stands on an agenda; the best-scored pair (the leftmost of
equals) is merged, its new neighbours join the agenda, and so on until it is
empty. Characters outside the vocabulary become byte pieces.

No piece runs past the end of a word into the next space, so words are encoded on
their own, each distinct one of a batch once. Short words work through their
agendas side by side in arrays; long ones have a heap each.
"""

from __future__ import annotations

import codecs
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelake.llm.words import text_slices

SPACE = "▁"
#: Bytes of text whose distinct words are encoded together.
ENCODED_BYTES = 4 << 20
#: Distinct words whose ids a worker process keeps between batches; it starts afresh when they are more.
KNOWN_WORDS = 500_000
#: Words of more characters have their own heap.
SHORT = 40
#: A space that ends a word. What follows it belongs to the next word, further spaces included.
_WORD_END = re.compile(r"(?<=[^ ]) ")
_NEVER = np.iinfo(np.int64).max


def _mark_each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("mark_each_byte", _mark_each_byte)


class PieceCoder:
    """Encodes and decodes with the vocabulary of a SentencePiece model whose normaliser leaves texts alone."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_proto=model)
        size = library.vocab_size()
        names = [library.id_to_piece(i) for i in range(size)]
        merged = [i for i in range(size) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        if library.normalize("A ﬁ  é") != f"{SPACE}A{SPACE}ﬁ{SPACE}{SPACE}é" or any(
            library.is_unused(i) or re.search(f"[^{SPACE}]{SPACE}", names[i]) for i in merged
        ):
            raise ValueError("this coder needs a vocabulary without normalisation, unused pieces and pieces that span words")
        byte = {int(names[i][3:5], 16): i for i in range(size) if library.is_byte(i)}
        self.bytes = np.array([byte[b] for b in range(256)], dtype=np.int64)
        # Symbols are numbered: pieces by id, then characters that only occur inside pieces.
        self.symbols = {names[i]: i for i in merged}
        for name in [names[i] for i in merged]:
            for character in name:
                self.symbols.setdefault(character, size + len(self.symbols))
        self.size = size
        # Equal scores share a rank, so that the leftmost pair wins among them.
        scores = np.array([-library.get_score(i) for i in merged])
        self.rank = dict(zip((names[i] for i in merged), np.unique(scores, return_inverse=True)[1].tolist()))
        pairs = {}
        for i in merged:
            name = names[i]
            for k in range(1, len(name)):
                left, right = self.symbols.get(name[:k]), self.symbols.get(name[k:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = (self.rank[name], i)
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks, self.pair_pieces = np.array([pairs[k] for k in self.pair_keys.tolist()], dtype=np.int64).T
        characters = sorted((ord(s), i) for s, i in self.symbols.items() if len(s) == 1)
        self.characters, self.character_symbols = np.array(characters, dtype=np.int64).T
        surfaces = [
            bytes([int(n[3:5], 16)]) if library.is_byte(i) else b"" if library.is_control(i) else n.replace(SPACE, " ").encode()
            for i, n in enumerate(names)
        ]
        self.surfaces = pa.array(surfaces, pa.binary())
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.store = np.zeros(0, dtype=np.int32)
        self.sizes = np.zeros(0, dtype=np.int64)
        self.agreed = np.zeros(0, dtype=bool)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank and the piece that each pair of symbols spells; _NEVER if none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        found = (self.pair_keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(found, self.pair_ranks[at], _NEVER), self.pair_pieces[at]

    def short_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of many words in a row, and the word of each; a negative symbol is a character that no piece has."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        at = np.minimum(np.searchsorted(self.characters, points), len(self.characters) - 1)
        symbols = np.where(self.characters[at] == points, self.character_symbols[at], -1 - points)
        done_symbols, done_words = [], []
        ranks, pieces = self._agenda(symbols, word)
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            best = np.minimum.reduceat(ranks, starts)
            over = np.repeat(best == _NEVER, sizes)
            if over.any():  # these words' agendas are empty
                done_symbols.append(symbols[over])
                done_words.append(word[over])
                symbols, word, ranks, pieces = (x[~over] for x in (symbols, word, ranks, pieces))
                continue
            is_best = np.flatnonzero(ranks == np.repeat(best, sizes))
            first = is_best[np.flatnonzero(np.diff(word[is_best], prepend=-1))]  # the leftmost in each word
            symbols = symbols.copy()
            symbols[first] = pieces[first]
            left = np.ones(len(symbols), dtype=bool)
            left[first + 1] = False
            symbols, word, ranks, pieces = (x[left] for x in (symbols, word, ranks, pieces))
            first = first - np.arange(len(first))
            for i in (first, first[first > 0] - 1):
                last = i + 1 == len(word)
                after = np.where(last, i, i + 1)
                rank, piece = self._pairs(symbols[i], symbols[after])
                ranks[i] = np.where(last | (word[i] != word[after]), _NEVER, rank)
                pieces[i] = piece
        symbols, word = np.concatenate([*done_symbols, symbols]), np.concatenate([*done_words, word])
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _agenda(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ranks, pieces = np.full(len(symbols), _NEVER), np.zeros(len(symbols), dtype=np.int64)
        if len(symbols) > 1:
            ranks[:-1], pieces[:-1] = self._pairs(symbols[:-1], symbols[1:])
            ranks[:-1][word[:-1] != word[1:]] = _NEVER
        return ranks, pieces

    def long_word(self, word: str) -> list[int]:
        """Symbols of one word, in time that grows little faster than its length."""
        symbols = list(word)
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        agenda = []

        def propose(i: int, j: int) -> None:
            if 0 <= i and j < len(word) and (rank := self.rank.get(symbols[i] + symbols[j])) is not None:
                heapq.heappush(agenda, (rank, i, symbols[i], symbols[j]))

        for i in range(len(word) - 1):
            propose(i, i + 1)
        while agenda:
            _, i, left, right = heapq.heappop(agenda)
            j = after[i]
            if j >= len(word) or symbols[i] != left or symbols[j] != right:
                continue  # one of the two has been merged with something else
            symbols[i], symbols[j], after[i] = left + right, "", after[j]
            if after[i] < len(word):
                before[after[i]] = i
            propose(i, after[i])
            propose(before[i], i)
        return [self.symbols.get(s, -1 - ord(s[0])) for s in symbols if s]

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words (each with its leading space mark) in a row, and each word's number of ids."""
        short = [i for i, w in enumerate(words) if len(w) <= SHORT]
        symbols, word = self.short_words([words[i] for i in short])
        parts, owners = [symbols], [np.array(short, dtype=np.int64)[word]]
        for i, w in enumerate(words):
            if len(w) > SHORT:
                parts.append(np.array(self.long_word(w), dtype=np.int64))
                owners.append(np.full(len(parts[-1]), i))
        symbols, owner = np.concatenate(parts), np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        symbols, owner = symbols[order], owner[order]
        foreign = np.flatnonzero((symbols < 0) | (symbols >= self.size))
        if len(foreign):
            names = {i: s for s, i in self.symbols.items() if i >= self.size}
            raw = [(chr(-1 - s) if s < 0 else names[s]).encode() for s in symbols[foreign].tolist()]
            times = np.ones(len(symbols), dtype=np.int64)
            times[foreign] = [len(r) for r in raw]
            at = _spread((np.cumsum(times) - times)[foreign], times[foreign])
            symbols, owner = np.repeat(symbols, times), np.repeat(owner, times)
            symbols[at] = self.bytes[np.frombuffer(b"".join(raw), dtype=np.uint8)]
        return symbols, np.bincount(owner, minlength=len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of whole texts in a row, each text's number of ids, and whether the library agrees on all of its words."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
        gaps = pc.or_(pc.starts_with(texts, " "), pc.match_substring(texts, "  ")).to_numpy(zero_copy_only=False)
        text = pc.binary_length(texts).to_numpy(zero_copy_only=False).nonzero()[0]
        plain = pc.split_pattern(texts.take(pa.array(text[~gaps[text]])), " ")
        gapped = [_WORD_END.split(t) for t in texts.take(pa.array(text[gaps[text]])).to_pylist()]
        found = pa.concat_arrays([plain.flatten(), pa.array([w for words in gapped for w in words], pa.string())])
        text = np.repeat(
            np.concatenate([text[~gaps[text]], text[gaps[text]]]),
            np.concatenate([pc.list_value_length(plain).to_numpy(zero_copy_only=False), [len(w) for w in gapped]]).astype(np.int64),
        )
        if gapped:
            order = np.argsort(text, kind="stable")
            text, found = text[order], found.take(pa.array(order))
        coded = found.dictionary_encode()
        places = self.learn(coded.dictionary.to_pylist())
        starts = np.cumsum(self.sizes) - self.sizes
        which = places[coded.indices.to_numpy()]
        ids = self.store[_spread(starts[which], self.sizes[which])]
        lengths = np.bincount(text, weights=self.sizes[which], minlength=len(texts)).astype(np.int64)
        return ids, lengths, np.bincount(text, weights=~self.agreed[which], minlength=len(texts)) == 0

    def learn(self, words: list[str]) -> np.ndarray:
        """Encode those of ``words`` that are not known yet, compare them with the library, and return the places of all."""
        if len(self.known) + len(words) > KNOWN_WORDS:
            self._forget()
        new = [w for w in words if w not in self.known]
        ids, sizes = self.words([SPACE + w.replace(" ", SPACE) for w in new])
        theirs = self.library.encode(new, num_threads=1)
        their_sizes = np.array([len(t) for t in theirs], dtype=np.int64)
        agreed = sizes == their_sizes
        mine = ids[np.repeat(agreed, sizes)]
        same = mine == np.fromiter((i for t, a in zip(theirs, agreed.tolist()) if a for i in t), np.int64, len(mine))
        agreed[np.repeat(np.flatnonzero(agreed), sizes[agreed])[~same]] = False
        # The library gives an empty text no space mark, so it has nothing to say about a lone one.
        agreed |= np.array([not w for w in new], dtype=bool)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.store = np.concatenate([self.store, ids.astype(np.int32)])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.agreed = np.concatenate([self.agreed, agreed])
        return np.array([self.known[w] for w in words], dtype=np.int64)

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
        """The texts that runs of ids spell.

        The space mark that a text starts with goes (not a space given as a byte piece); bytes that are no text become U+FFFD.
        """
        surfaces = self.surfaces.take(pa.array(ids))
        sizes = pc.binary_length(surfaces).to_numpy(zero_copy_only=False)
        raw = surfaces.buffers()[2].to_pybytes() if len(ids) else b""
        ends = np.append(0, np.cumsum(sizes, dtype=np.int64))[np.append(0, np.cumsum(lengths))].tolist()
        firsts = np.append(ids, self.bytes[0])[(np.cumsum(lengths) - lengths)]
        marked = (~np.isin(firsts, self.bytes)).tolist()
        return [raw[a + (m and raw[a : a + 1] == b" ") : b].decode("utf-8", "mark_each_byte") for a, b, m in zip(ends, ends[1:], marked)]


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, in a row."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))


@lru_cache(maxsize=1)
def _coder(model: bytes) -> PieceCoder:
    """The coder of this worker process, shared by its tasks."""
    return PieceCoder(model)


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode the ``text`` of every row of ``docs`` and decode it again.

    Returns doc_id, ids (array of int), decoded, and agrees: whether the
    sentencepiece library encodes each distinct word of the text alike. Missing
    and empty texts have no ids and decode to an empty text; repeated rows are
    encoded once each; other columns are ignored; an empty table gives no rows.
    ``model_file`` is read by the driver only.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    fields = [
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("ids", T.ArrayType(T.IntegerType())),
        T.StructField("decoded", T.StringType()),
        T.StructField("agrees", T.BooleanType()),
    ]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model.value)
        for batch in (part for whole in batches for part in text_slices(whole, limit=ENCODED_BYTES)):
            ids, lengths, agrees = coder.encode(batch.column("text"))
            ends = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
            columns = [batch.column("doc_id"), pa.ListArray.from_arrays(ends, pa.array(ids)), pa.array(coder.decode(ids, lengths), pa.string()), pa.array(agrees)]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in fields])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(encoded, T.StructType(fields))
