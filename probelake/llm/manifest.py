"""A Merkle manifest of a data set: one digest that vouches for every row.

Rows are leaves. The leaves of a group stand in order, and every run of ``arity``
neighbours is hashed into a parent until one node is left, the group's root; the
groups' roots are hashed into one root in the same way. Whoever keeps that root
can check a single row from the row itself and the siblings on its way up.

Each level is a table. A node finds its siblings by equijoins on their computed
places, so no group is gathered in one task; the first node of each run emits the
parent. The siblings are then handed down from the top, each level joining that
of its parents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.llm.order import running_start
from probelake.llm.storage import stored


def digest(*parts: Column) -> Column:
    """SHA-256 over the parts as one text, as 32 bytes."""
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _text(node: Column) -> Column:
    """A digest, or several in a row, as lower-case hexadecimal text."""
    return F.lower(F.hex(node))


def field(value: Column) -> Column:
    """A value as text that cannot run into its neighbours: its size in UTF-8 bytes, a colon and the value; ``-`` if missing."""
    value = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def climb(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to by the siblings of ``path``, an array of (before, after) from the bottom up."""
    return F.aggregate(path, leaf, lambda node, s: digest(_text(s["before"]), _text(node), _text(s["after"])))


def path_digest(path: Column) -> Column:
    """SHA-256 over all siblings of a path in order, as text."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(_text(s["before"]), _text(s["after"]))), ""), 256)


def _levels(nodes: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """Hash trees bottom up. ``nodes`` has tree, place (gapless from 0), size (nodes of the tree) and node.

    Returns the levels below the roots, each node with the siblings ``before`` and
    ``after`` it, and the roots (tree, node).
    """
    levels, roots = [], []
    while True:
        roots.append(nodes.where("size = 1").select("tree", "node"))
        nodes = nodes.where("size > 1")
        if nodes.isEmpty():
            break
        slot = F.col("place") % arity
        level = nodes
        for k in range(1, arity):
            other = nodes.select("tree", F.col("place").alias("_at"), F.struct(slot.alias("slot"), "node").alias(f"_s{k}"))
            level = level.withColumn("_at", F.col("place") - slot + (slot + k) % arity).join(other, ["tree", "_at"], "left").drop("_at")
        siblings = F.array_sort(F.array_compact(F.array(*[f"_s{k}" for k in range(1, arity)])))

        def side(of):
            return F.aggregate(F.filter(siblings, of), F.lit(b""), lambda all_, s: F.concat(all_, s["node"]))

        level = stored(
            level.select("tree", "place", "size", "node", side(lambda s: s["slot"] < slot).alias("before"), side(lambda s: s["slot"] > slot).alias("after")),
            "manifest-level",
        )
        levels.append(level)
        nodes = level.where(slot == 0).select(
            "tree",
            (F.col("place") / arity).cast("long").alias("place"),
            F.ceil(F.col("size") / arity).alias("size"),
            digest(_text(F.col("before")), _text(F.col("node")), _text(F.col("after"))).alias("node"),
        )
    found = roots[0]
    for more in roots[1:]:
        found = found.unionByName(more)
    return levels, found


def _paths(levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """Every lowest node's siblings up to its root, then those that ``tops`` (tree, path, ...) gives the root; other columns are handed down."""
    carried = [c for c in tops.columns if c not in ("tree", "path")]
    found = None
    for i, level in reversed(list(enumerate(levels))):
        # Trees of one node above this level start here.
        started = tops.select("tree", F.lit(0).cast("long").alias("_up"), F.col("path").alias("_path"), *carried)
        lone = level.where(F.col("size") <= arity).select("tree").distinct()
        above = started.join(lone, "tree", "left_semi")
        if found is not None:
            above = above.unionByName(found.select("tree", F.col("place").alias("_up"), F.col("path").alias("_path"), *carried))
        found = (
            level.withColumn("_up", (F.col("place") / arity).cast("long"))
            .join(above, ["tree", "_up"])
            .select("tree", "place", F.concat(F.array(F.struct("before", "after")), "_path").alias("path"), *carried)
        )
    return found


def manifest(rows: DataFrame, group: str, order: str, arity: int = 3) -> DataFrame:
    """Add to ``rows`` (``group``, ``order``, leaf and any other columns) the columns subroot, root and path.

    ``leaf`` is a digest of 32 bytes. Leaves ascend by ``order``, groups by
    ``group``, missing values first; rows that tie in both stand in the order of
    their leaves. A group's lone leaf is its own subroot. ``path`` holds the siblings
    up to ``root`` as (before, after) for :func:`climb`. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    # Ranges of rows in order are numbered, then the rows within each, so that no task needs a whole group.
    ranged = rows.withColumn("_tree", tree).repartitionByRange("_tree", order, "leaf").withColumn("_range", F.spark_partition_id())
    ranged = stored(ranged, "manifest-leaves")
    placed = stored(running_start(ranged, "_place", ["_tree"], F.col("_range"), [F.col(order), F.col("leaf")], F.lit(1)), "manifest-places")
    sizes = placed.groupBy("_tree").agg(F.count("*").alias("size"))
    leaves = placed.join(sizes, "_tree").select(F.col("_tree").alias("tree"), F.col("_place").alias("place"), "size", F.col("leaf").alias("node"))
    levels, subroots = _levels(leaves, arity)
    subroots = stored(subroots, "manifest-subroots")

    # The groups' roots are few beside the rows; they are numbered in the same way.
    tops = stored(subroots.repartitionByRange("tree").withColumn("_range", F.spark_partition_id()), "manifest-tops")
    tops = stored(running_start(tops, "place", [], F.col("_range"), [F.col("tree")], F.lit(1)), "manifest-top-places")
    count = tops.count()
    nodes = tops.select(F.lit("").alias("tree"), "place", F.lit(count).cast("long").alias("size"), "node")
    upper, root = _levels(nodes, arity)
    empty = F.array().cast("array<struct<before:binary,after:binary>>")
    root = root.select("tree", F.col("node").alias("root"), empty.alias("path"))
    if upper:
        above = _paths(upper, root, arity).select("place", "path", "root")
    else:
        above = root.select(F.lit(0).cast("long").alias("place"), "path", "root")
    tops = stored(tops.join(above, "place").select("tree", F.col("node").alias("subroot"), "root", "path"), "manifest-top-paths")

    lone = tops.join(sizes.where("size = 1").select(F.col("_tree").alias("tree")), "tree", "left_semi").withColumn("place", F.lit(0).cast("long"))
    paths = lone if not levels else _paths(levels, tops, arity).unionByName(lone)
    paths = paths.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), "subroot", "root", "path")
    return placed.drop("_range").join(paths, ["_tree", "_place"]).drop("_tree", "_place")
