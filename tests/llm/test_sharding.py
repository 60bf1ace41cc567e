"""Shard sizes are exact, places are gapless, and linked documents meet."""

import zlib
from collections import Counter, defaultdict

from probelake.llm import jobs
from probelake.llm.sharding import balanced_shards


def check_balance(rows, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    sizes = [len(slots.get(s, [])) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    for places in slots.values():
        assert sorted(places) == list(range(len(places)))


def test_documents_get_equal_shards_and_copies_meet(spark, data_dir):
    rows = jobs.shard_documents(spark, data_dir).collect()
    texts = {r.doc_id: r.text for r in jobs.table(spark, data_dir, "documents").select("doc_id", "text").collect()}
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)
    check_balance(rows, 24)
    groups = defaultdict(list)
    for r in rows:
        assert r.size == len(texts[r.doc_id].encode()) + 8 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode())
        groups[texts[r.doc_id]].append(r.shard)
    copies = [g for g in groups.values() if len(g) > 1]
    together = sum(max(Counter(g).values()) for g in copies) / sum(map(len, copies))
    assert together > 0.95


def test_rows_with_missing_and_repeated_ids_have_places_of_their_own(spark, tmp_path):
    rows = [(None, "a"), (None, "b"), (1, "c"), (1, "c"), (2, "d"), (2, "e"), *[(i, f"text {i}") for i in range(3, 60)]]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = jobs.shard_documents(spark, str(tmp_path)).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in rows)
    check_balance(got, 24)


def test_a_crowd_larger_than_a_shard_fills_shards(spark):
    ids = spark.range(600).select("id")
    links = ids.selectExpr("id", "case when id < 300 then 'crowd' when id < 400 then concat('pair', id div 2) when id < 450 then null else cast(id as string) end key")
    rows = balanced_shards(ids, links, 6).collect()
    check_balance(rows, 6)
    shard = {r.id: r.shard for r in rows}
    assert sum(shard[i] == shard[i + 1] for i in range(300, 400, 2)) >= 40
    crowd = Counter(shard[i] for i in range(300))
    assert sum(sorted(crowd.values())[-3:]) >= 240


def test_links_by_several_keys_and_an_empty_table(spark):
    ids = spark.range(40).select("id")
    chain = ids.selectExpr("id", "explode(array(concat('a', id div 2), concat('b', (id + 1) div 2))) key")
    check_balance(balanced_shards(ids, chain, 3).collect(), 3)
    assert balanced_shards(ids.limit(0), chain.limit(0), 3).count() == 0
