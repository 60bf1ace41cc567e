"""Sharding documents so that linked ones meet, by balanced label propagation.

Documents are linked if they share a key (equal texts, say). All start in
pseudo-random shards. In every round each linked document looks at the shards of
its neighbours and asks to move where most of them are; shards admit no more
than they have room for. Neighbours are counted per key and shard, so a key
costs as many rows as it has shards, however many documents share it.

Shard sizes are exact at the end: each shard keeps at most its quota, and what is
left over, with all documents that have no links, fills the free places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.llm.order import CELL_ROWS, cell_count, running_start
from probelake.llm.storage import stored


def propagate(links: DataFrame, shards: int, quotas: list[int], rounds: int) -> DataFrame:
    """Shards of linked documents after ``rounds`` rounds.

    ``links`` has one row per document and key: ``id``, ``key``. Returns id, shard
    and the smallest of its keys, with ``near``, the number of documents in the
    shard that share that key.
    """
    place = F.pmod(F.xxhash64("id", F.lit(0)), F.lit(shards)).cast("int")
    state = stored(links.select("id", "key", place.alias("shard")), "shard-round")
    for turn in range(1, rounds + 1):
        held = {r["shard"]: r["n"] for r in state.groupBy("shard").agg(F.count_distinct("id").alias("n")).collect()}
        room = [max(0, quotas[s] - held.get(s, 0)) for s in range(shards)]
        moves = _wishes(state, room, turn)
        wanted = {r["wish"]: r["n"] for r in moves.where("wish != shard").groupBy("wish").agg(F.count("*").alias("n")).collect()}
        if not wanted:
            break
        admitted = F.array(*[F.lit(min(1.0, room[s] / wanted[s]) if s in wanted else 0.0) for s in range(shards)])
        # One draw per key and round: neighbours that ask for the same shard go together.
        draw = F.pmod(F.xxhash64("first_key", F.lit(turn)), F.lit(1 << 20)) / float(1 << 20)
        own = F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(1 << 20)) / float(1 << 20)
        lucky = F.when(F.col("crowd") > F.get(F.array(*map(F.lit, room)), F.col("wish")), own).otherwise(draw)
        moved = moves.select("id", F.when(lucky < F.get(admitted, F.col("wish")), F.col("wish")).otherwise(F.col("shard")).alias("shard"))
        state = stored(state.select("id", "key").join(moved, "id"), "shard-round")
    near = stored(state.groupBy("key", "shard").agg(F.count("*").alias("near")), "shard-crowds")
    return state.join(near, ["key", "shard"]).groupBy("id", "shard").agg(F.min(F.struct("key", "near")).alias("first")).select("id", "shard", "first.*")


def _wishes(state: DataFrame, room: list[int], turn: int) -> DataFrame:
    """Per document: its shard, and the one with most neighbours among those with room and its own."""
    counts = state.groupBy("key", "shard").agg(F.count("*").alias("n"))
    # Stored, because Spark splits a busy key's side of a join only if the other side is not aggregated in the same stage.
    votes = stored(counts.groupBy("key").agg(F.collect_list(F.struct("shard", "n")).alias("votes"), F.sum("n").alias("crowd")), "shard-votes")
    open_shards = F.array(*[F.lit(s) for s, free in enumerate(room) if free] or [F.lit(-1)])
    heard = state.join(votes, "key").groupBy("id", "shard").agg(
        F.flatten(F.collect_list("votes")).alias("votes"), F.min("key").alias("first_key"), F.max("crowd").alias("crowd")
    )

    def best(votes: Column, own: Column) -> Column:
        usable = F.filter(votes, lambda v: (v["shard"] == own) | F.array_contains(open_shards, v["shard"]))
        summed = F.transform(
            F.array_distinct(F.transform(usable, lambda v: v["shard"])),
            lambda s: F.struct(
                F.aggregate(F.filter(usable, lambda v: v["shard"] == s), F.lit(0).cast("long"), lambda a, v: a + v["n"]).alias("n"),
                F.pmod(s * 7 + turn, F.lit(len(room))).alias("tie"),
                s.alias("shard"),
            ),
        )
        return F.array_max(summed)["shard"]

    return heard.select("id", "shard", "first_key", "crowd", best(F.col("votes"), F.col("shard")).alias("wish"))


def balanced_shards(docs: DataFrame, links: DataFrame, shards: int, rounds: int = 4) -> DataFrame:
    """Give every id of ``docs`` a shard and a place in it; shard sizes differ by one document at most.

    ``docs`` has distinct, non-null ``id``; ``links`` has ``id`` and ``key`` and
    names each pair once. Null keys and keys of a single document link nothing.
    Returns id, shard (from 0) and slot (gapless from 0). An empty table gives no rows.
    """
    total = docs.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    shared = stored(links.where("key is not null").groupBy("key").agg(F.count("*").alias("_n")).where("_n > 1").select("key"), "shard-keys")
    placed = propagate(links.join(shared, "key").select("id", "key"), shards, quotas, rounds)
    # Neighbours stand together in their shard, so that the quota cuts through few keys; large crowds are spread over cells.
    cells = cell_count(total // shards)
    area = F.floor(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) * cells / F.lit(1 << 30))
    spread = F.pmod(F.xxhash64("id"), F.floor(F.col("near") / CELL_ROWS) + 1)
    numbered = running_start(placed, "slot", ["shard"], F.struct(area, spread), [F.col("key"), F.col("id")], F.lit(1))
    quota = F.get(F.array(*map(F.lit, quotas)), F.col("shard"))
    kept = stored(numbered.where(F.col("slot") < quota).select("id", "shard", "slot"), "shard-kept")

    held = {r["shard"]: r["n"] for r in kept.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    free, first = [], 0
    for s in range(shards):
        free.append((s, first, first + quotas[s] - held.get(s, 0), held.get(s, 0)))
        first = free[-1][2]
    rest = running_start(
        docs.select("id").join(kept, "id", "left_anti"), "number", [], F.pmod(F.xxhash64("id"), F.lit(cell_count(total))), [F.col("id")], F.lit(1)
    )
    gaps = docs.sparkSession.createDataFrame(free, "shard int, first long, end long, held long")
    filled = rest.join(F.broadcast(gaps), (F.col("number") >= F.col("first")) & (F.col("number") < F.col("end")))
    return kept.unionByName(filled.select("id", "shard", (F.col("number") - F.col("first") + F.col("held")).alias("slot")))
