"""Words of whole texts, for Arrow batches and for Column expressions.

A word is a run of characters other than space and the control characters
tab to carriage return. Missing texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
GAP_PATTERN = r"[\x20\x09-\x0D]+"
GAP_CHARACTERS = "\t\n\x0b\x0c\r "
#: Arrow batches are worked through in pieces of about this many bytes of text.
SLICE_BYTES = 1 << 20


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows holding about ``limit`` bytes of text each (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    if not len(sizes):
        return
    piece = (np.cumsum(sizes, dtype=np.int64) - 1) // limit
    starts = np.flatnonzero(np.diff(piece, prepend=-2))
    for start, stop in zip(starts, [*starts[1:], len(sizes)]):
        yield batch.slice(int(start), int(stop - start))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, and for each the row it stands in."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    rows = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    filled = pc.greater(pc.binary_length(words), 0)
    return words.filter(filled), rows[filled.to_numpy(zero_copy_only=False)]


def word_array(text: Column) -> Column:
    """The words of ``text`` as an array column; empty for a missing text or one without words."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(GAP_CHARACTERS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP_PATTERN))


def word_count(text: Column) -> Column:
    """The number of words of ``text`` (missing: 0), as a long."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold: the CRC-32 of its id's decimal text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == fold
