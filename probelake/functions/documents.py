"""Checks on JSON texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_one_object(text: str) -> Column:
    """Whether the text column is one complete JSON object with nothing after it.

    A parser stops at the end of the first object, so the text must also be the
    only element when it stands in an array.
    """
    alone = F.json_array_length(F.concat(F.lit("["), F.col(text), F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone, F.lit(False))
