"""Running totals over groups of any size.

A window over a whole group would gather it in one task. Here each group is cut
into cells by a hash, cells are totalled, and only the rows of one cell are put
in order together; a row's total is its cell's start plus its place there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that a cell holds on average.
CELL_ROWS = 20_000


def cell_count(rows: int) -> int:
    """Cells that keep a group of ``rows`` rows at about CELL_ROWS each; a few at least, so that small inputs spread too."""
    return 16 + rows // CELL_ROWS


def running_start(df: DataFrame, name: str, groups: list[str], cell: Column, order: list[Column], amount: Column) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows that precede a row in its group.

    Rows are ordered by ``cell``, then by ``order``. Rows that tie in everything
    get consecutive places. A null group is a group of its own.
    """
    keys = [F.coalesce(F.col(g).cast("string"), F.lit("")).alias(f"_g{i}") for i, g in enumerate(groups)]
    nulls = [F.col(g).isNull().alias(f"_n{i}") for i, g in enumerate(groups)]
    own = [f"_g{i}" for i in range(len(groups))] + [f"_n{i}" for i in range(len(groups))]
    placed = df.select("*", *keys, *nulls, cell.alias("_cell"), amount.cast("long").alias("_amount"))
    totals = placed.groupBy(*own, "_cell").agg(F.sum("_amount").alias("_total"))
    before = Window.partitionBy(*own).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*own, "_cell", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*own, "_cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.join(starts, [*own, "_cell"])
        .withColumn(name, F.col("_start") + F.coalesce(F.sum("_amount").over(within), F.lit(0)))
        .drop(*own, "_cell", "_amount", "_start")
    )
