"""Mixing sources to target weights along a training run.

Every source has a weight that moves linearly over the run, so its share of the
tokens changes with time while its total meets a target. A source's documents,
in a fixed pseudo-random order and repeated as often as the target needs, form
one stream of tokens. The share of the target that a document's first token
stands at, put through the inverse of the integrated schedule, is the moment of
the run at which the document is trained on. Sorting by that moment interleaves
the sources.

Column expressions and joins only: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelake.llm.order import cell_count, running_start
from probelake.llm.storage import stored
from probelake.llm.words import word_count

#: A source's words are taken this often at most.
MOST_REPEATS = 3


def source_targets(sizes: DataFrame, weights: tuple[float, ...], repeats: int = MOST_REPEATS) -> DataFrame:
    """Per source: its size and target, all targets adding up to all sizes.

    ``sizes`` has source and size per document. Sources in code-point order (a
    missing source last) get ``weights`` in turn. A target stops at ``repeats``
    times the source's size, and the others share the excess by weight. Sources
    stop in the order of size to weight, so one running total over the sources
    finds the level that all remaining ones reach.
    """
    everyone = Window.partitionBy(F.lit(0))
    values = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("_place", F.row_number().over(everyone.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("weight", F.element_at(values, (F.pmod(F.col("_place") - 1, F.lit(len(weights))) + 1).cast("int")))
        .withColumn("_most", F.col("source_size") * float(repeats))
    )
    by_stop = everyone.orderBy(F.col("_most") / F.col("weight"), "_place")
    staged = (
        ranked.withColumn("_full", F.coalesce(F.sum("_most").over(by_stop.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("_weights", F.sum("weight").over(by_stop.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("_level", (F.sum("source_size").over(everyone) - F.col("_full")) / F.col("_weights"))
    )
    # The first source whose even share stays below its stop sets the level for all that follow.
    even = F.when(F.col("_level") * F.col("weight") <= F.col("_most"), F.struct("_stop", "_level"))
    return (
        staged.withColumn("_stop", F.row_number().over(by_stop))
        .withColumn("_reached", F.min(even).over(everyone)["_level"])
        .withColumn("target", F.least(F.col("_most"), F.coalesce(F.col("_reached") * F.col("weight"), F.col("_most"))))
        .select("source", "source_size", "weight", "target")
    )


def moment(share: Column, ramp: Column) -> Column:
    """When a source has given ``share`` of its target, if its weight moves from ``1 - ramp`` to ``1 + ramp`` times its mean.

    The integral of the weight up to ``t`` is ``(1 - ramp) t + ramp t^2``; this is its inverse.
    """
    start = 1 - ramp
    return F.when(F.abs(ramp) < 1e-9, share).otherwise(
        (F.sqrt(F.greatest(start * start + 4 * ramp * share, F.lit(0.0))) - start) / (2 * ramp)
    )


def curriculum(
    docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), ramp: float = 0.5, seed: int = 7, whole: bool = False
) -> DataFrame:
    """Schedule every document of ``docs`` (doc_id, text, source).

    Returns per row: doc_id, source, size, source_size, target, taken and
    ``moments``, the times in [0, 1] at which its copies start, in the order of
    the first; documents not taken come last and have none. Sources above the
    mean weight grow over the run by ``ramp``, those below it shrink. The last
    copy of a source is cut where the target is met; with ``whole``, a copy is
    taken whole if at least half of it lies before the target.

    Missing or empty texts have size 0 and are never taken; a missing source is
    a source; repeated rows are scheduled once each; other columns are ignored;
    an empty table gives no rows.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    place = F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"))
    cells = cell_count(sizes.count())
    streams = running_start(sizes, "_first", ["source"], F.pmod(place, F.lit(cells)), [place, F.col("size")], F.col("size"))
    targets = source_targets(sizes, weights)
    mean = F.lit(sum(weights) / len(weights))
    targets = targets.withColumn("_ramp", F.signum(F.col("weight") - mean) * F.lit(float(ramp)))
    joined = _with_source(streams, targets)
    goal = F.round("target").cast("long")

    def copy(epoch: int) -> Column:
        begin = F.col("_first") + epoch * F.col("source_size")
        inside = F.greatest(F.lit(0), F.least(F.col("size"), goal - begin))
        taken = F.when(2 * inside >= F.col("size"), F.col("size")).otherwise(0) if whole else inside
        return F.struct(taken.cast("long").alias("taken"), moment(F.try_divide(begin, F.col("target")), F.col("_ramp")).alias("at"))

    copies = F.filter(F.array(*[copy(k) for k in range(MOST_REPEATS)]), lambda c: c["taken"] > 0)
    return (
        joined.withColumn("_copies", copies)
        .withColumn("taken", F.aggregate("_copies", F.lit(0).cast("long"), lambda total, c: total + c["taken"]))
        .withColumn("moments", F.transform("_copies", lambda c: c["at"]))
        .select("doc_id", "source", "size", "source_size", "target", "taken", "moments")
        .orderBy(F.coalesce(F.get("moments", F.lit(0)), F.lit(2.0)), "doc_id")
    )


def _with_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on source, a missing source matching a missing one."""
    renamed = right.withColumnRenamed("source", "_source")
    return left.join(renamed, left["source"].eqNullSafe(renamed["_source"])).drop("_source")


def mixed(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """The rows of ``docs`` in training order, each as often as ``schedule`` (from :func:`curriculum`) takes it.

    Rows that share a doc_id are told apart by source, size and, if those tie, by number.
    """
    keys = ["_id", "_source", "_size"]
    packed = docs.select(
        F.col("doc_id").alias("_id"),
        F.col("source").alias("_source"),
        word_count(F.col("text")).alias("_size"),
        F.struct(*docs.columns).alias("_row"),
        F.lit(None).cast("array<double>").alias("moments"),
    )
    moments = schedule.where("taken > 0").select(
        F.col("doc_id").alias("_id"),
        F.col("source").alias("_source"),
        F.col("size").alias("_size"),
        F.lit(None).cast(packed.schema["_row"].dataType).alias("_row"),
        "moments",
    )
    # Rows and their moments are dealt out together, so that whole texts are shuffled once here and once for the order.
    together = packed.unionByName(moments).withColumn("_is_row", F.col("_row").isNotNull()).repartition(*keys)
    nth = F.row_number().over(Window.partitionBy(*keys, "_is_row").orderBy(F.lit(0)))
    own = F.max("moments").over(Window.partitionBy(*keys, "_nth"))
    return (
        together.withColumn("_nth", nth)
        .withColumn("_own", own)
        .where("_is_row")
        .select("_row", F.explode("_own").alias("_at"))
        .orderBy("_at")
        .select("_row.*")
    )
