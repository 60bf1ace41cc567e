"""Packing against the plain tokenizer and against brute-force laws."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from probelake.llm.packing import pack, sequence_plan

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

#: Made-up texts: punctuation, contractions, capitals that lower to two letters, special-token strings, odd spaces.
TEXTS = [
    "The cat, sat. on the MAT!",
    "it's they'll 'quoted' don't...",
    "İstanbul été naïve ẞ ΣΣ a b",
    "x<|endoftext|>y <|startoftext|>",
    "123 4,5 a1b2 %%% word%%% \U0001f600\U0001f600 中文",
    "",
    None,
    "  \n\t ",
    "again and again " * 60,
    "The cat, sat. on the MAT!",
]


def test_pieces_are_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    docs = spark.createDataFrame(
        [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "repeated")], "doc_id long, text string, length string"
    )
    rows = pack(docs, TOKENIZER, 50, with_ids=True).collect()
    plain = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(TEXTS):
        want = plain.encode(text or "", add_special_tokens=False).ids + [0]
        copies = 2 if i == 0 else 1
        for p in range(-(-len(want) // 50)):
            part = want[50 * p : 50 * p + 50]
            got = [r for r in rows if (r.doc_id, r.piece) == (i, p)]
            assert len(got) == copies
            for r in got:
                assert (r.start, r.length, r.ids) == (50 * p, len(part), part)
                assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 50


def test_an_empty_table_packs_to_nothing(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_everything_as_well_as_plain_best_fit(seed):
    rng = random.Random(seed)
    capacity = 60
    counts = {s: rng.randrange(40) for s in rng.sample(range(1, capacity + 1), 25)}
    rooms, placed = defaultdict(list), defaultdict(int)
    for size, first, last, sequence, place in sequence_plan(counts, capacity):
        placed[size] += last - first + 1
        for k in range(last - first + 1):
            rooms[sequence + k].append((place, size))
    assert dict(placed) == {s: n for s, n in counts.items() if n}
    for parts in rooms.values():
        end = 0
        for place, size in sorted(parts):
            assert place == end
            end += size
        assert end <= capacity
    rest = []  # rooms that plain best fit leaves, piece by piece
    for size in sorted((s for s, n in counts.items() for _ in range(n)), reverse=True):
        fitting = [r for r in rest if r >= size]
        room = min(fitting, default=capacity)
        if fitting:
            rest.remove(room)
        rest.append(room - size)
    assert len(rooms) <= len(rest)
