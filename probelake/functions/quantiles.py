"""Exact nearest-rank percentiles.

The percentile ``p`` of ``n`` values is the smallest value with at least
``ceil(p * n)`` values at or below it: always an observed value, never an
interpolation. ``ceil(p * n)`` is computed in integers from ``p`` as a fraction,
so 0.95 of 20 is exactly 19.

Two forms:

* :func:`nearest_rank` picks from a sorted array. Use it for groups with a
  physical bound, such as the die of one wafer.
* :func:`exact_quantiles` works on groups of any size. It never gathers a group
  in one task: a mergeable sketch brackets each wanted rank, and only the few
  values inside the bracket are ranked.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_for(p: float, n: Column) -> Column:
    """``ceil(p * n)`` in exact integer arithmetic, at least 1."""
    frac = Fraction(str(p))
    num, den = frac.numerator, frac.denominator
    return F.greatest(F.lit(1).cast("long"), ((n.cast("long") * num + (den - 1)) / den).cast("long"))


def nearest_rank(sorted_values: Column, p: float) -> Column:
    """Nearest-rank percentile of an ascending array; NULL for an empty array."""
    n = F.size(sorted_values)
    return F.when(n > 0, F.element_at(sorted_values, rank_for(p, n).cast("int")))


def exact_quantiles(
    df: DataFrame,
    keys,
    value: str,
    probs: dict[str, float],
    accuracy: int = 10000,
    group_aggs: dict | None = None,
    value_counts: dict | None = None,
) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per ``keys``.

    Returns one row per group with at least one non-NULL value: the keys, ``n``,
    one column per entry of ``probs`` (output name to probability), and the
    optional extras below.

    Two passes over the values, neither of which gathers a group in one task:

    1. one grouped aggregate computes ``n`` and a mergeable sketch
       (``percentile_approx``, rank error at most ``n / accuracy``) giving, for
       each wanted rank, a bracket of two values taken ``3 / accuracy`` below
       and above it, so the exact answer lies inside; ``group_aggs`` (name to
       aggregate column) are computed in the same aggregate;
    2. the values, joined once to their group's brackets, are counted below
       each bracket, and only those inside one (about ``6 n / accuracy`` per
       percentile) are kept, counted per distinct value and ranked; the answer
       is the first value whose running count reaches the wanted rank. ``value_counts`` (name
       to a function of the value column, returning a condition that may use the
       ``group_aggs`` columns) are counted in this same pass.
    """
    keys = list(keys)
    group_aggs = group_aggs or {}
    value_counts = value_counts or {}
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    margin = 3.0 / accuracy
    names = list(probs)
    points = []
    for name in names:
        p = probs[name]
        points += [max(0.0, p - margin), min(1.0, p + margin)]
    sketch = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", points, accuracy).alias("_pts"),
        *[agg.alias(name) for name, agg in group_aggs.items()],
    )
    # One bracket row per group, with a (rank, low, high) triple per wanted percentile.
    bounds = []
    for i, name in enumerate(names):
        p = probs[name]
        bounds += [
            rank_for(p, F.col("_n")).alias(f"_k{i}"),
            (F.lit(None).cast("double") if p - margin <= 0 else F.col("_pts")[2 * i]).alias(f"_lo{i}"),
            (F.lit(None).cast("double") if p + margin >= 1 else F.col("_pts")[2 * i + 1]).alias(f"_hi{i}"),
        ]
    brackets = sketch.select(*keys, "_n", *group_aggs, *bounds)

    placed = vals.join(brackets, keys)
    v = F.col("_v")

    def below(i):
        return F.col(f"_lo{i}").isNotNull() & (v < F.col(f"_lo{i}"))

    def inside(i):
        return ~below(i) & (F.col(f"_hi{i}").isNull() | (v <= F.col(f"_hi{i}")))

    counts = placed.groupBy(*keys).agg(
        *[F.count_if(below(i)).alias(f"_below{i}") for i in range(len(names))],
        *[F.count_if(cond(v)).alias(name) for name, cond in value_counts.items()],
    )
    tagged = F.filter(
        F.array(*[F.when(inside(i), F.lit(i)) for i in range(len(names))]), lambda x: x.isNotNull()
    )
    candidates = (
        placed.where(F.size(tagged) > 0)
        .select(*keys, "_v", F.explode(tagged).alias("_q"))
        .groupBy(*keys, "_q", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w = Window.partitionBy(*keys, "_q").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = candidates.withColumn("_cum", F.sum("_c").over(w))
    facts = brackets.join(counts, keys)
    joined = ranked.join(facts, keys)
    below_q = F.element_at(F.array(*[F.col(f"_below{i}") for i in range(len(names))]), F.col("_q") + 1)
    k_q = F.element_at(F.array(*[F.col(f"_k{i}") for i in range(len(names))]), F.col("_q") + 1)
    picked = joined.where(
        (below_q + F.col("_cum") - F.col("_c") < k_q) & (k_q <= below_q + F.col("_cum"))
    ).select(*keys, "_q", "_v")
    found = picked.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_q") == i, F.col("_v"))).alias(name) for i, name in enumerate(names)]
    )
    return facts.join(found, keys, "left").select(
        *keys,
        F.col("_n").alias("n"),
        *group_aggs,
        *value_counts,
        *names,
    )
