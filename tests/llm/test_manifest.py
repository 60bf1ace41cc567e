"""The manifest against one built row by row in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from probelake.llm.jobs import vouch_for_documents
from probelake.llm.manifest import climb, manifest, path_digest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str], arity: int) -> tuple[str, list[list[str]]]:
    """The root over ``leaves`` and each leaf's siblings, bottom up."""
    proofs, under, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        runs = [range(i, min(i + arity, len(level))) for i in range(0, len(level), arity)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    proofs[leaf] += [level[j] for j in run if j != i]
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
        level = [sha(*[level[i] for i in run]) for run in runs]
    return level[0], proofs


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_roots_and_paths_are_those_of_a_plain_tree(spark, arity):
    rng = random.Random(arity)
    counts = {None: 1, "": 2, "a": 31, "b": 3, "é": 10, "-": 28}
    rows = [(source, key, sha(str(source), str(key))) for source, n in counts.items() for key in rng.sample(range(1000), n)]
    rng.shuffle(rows)
    leaves = spark.createDataFrame(rows, "source string, key long, name string").withColumn("leaf", F.unhex("name"))
    found = manifest(leaves, "source", "key", arity)
    got = {r.name: r for r in found.select(
        "name", F.lower(F.hex("subroot")).alias("subroot"), F.lower(F.hex("root")).alias("root"),
        path_digest(F.col("path")).alias("proof"), F.lower(F.hex(climb(F.col("leaf"), F.col("path")))).alias("climbed"),
    ).collect()}
    trees = [[n for s, k, n in sorted((r for r in rows if r[0] == source), key=lambda r: r[1])]
             for source in sorted(counts, key=lambda s: (s is not None, (s or "").encode()))]
    built = [plain_tree(t, arity) for t in trees]
    root, upper = plain_tree([b[0] for b in built], arity)
    assert len(got) == len(rows)
    for tree, (subroot, proofs), above in zip(trees, built, upper):
        for name, proof in zip(tree, proofs):
            assert (got[name].subroot, got[name].root, got[name].climbed) == (subroot, root, root)
            assert got[name].proof == sha(*proof, *above)


def test_one_source_one_row_and_no_rows(spark):
    schema = "source string, key long, leaf binary"
    one = manifest(spark.createDataFrame([("a", 1, b"x" * 32)], schema), "source", "key").first()
    assert one.root == one.subroot == one.leaf and one.path == []
    assert manifest(spark.createDataFrame([], schema), "source", "key").count() == 0


def test_repeated_rows_have_places_of_their_own(spark):
    rows = [("a", 1, b"x" * 32)] * 3 + [("a", None, b"y" * 32)]
    found = manifest(spark.createDataFrame(rows, "source string, key long, leaf binary"), "source", "key").collect()
    want, _ = plain_tree([(b"y" * 32).hex()] + [(b"x" * 32).hex()] * 3, 3)
    assert len(found) == 4 and {bytes(r.root).hex() for r in found} == {want}


def test_only_documents_that_lost_a_line_break_fail(spark, tmp_path):
    rows = [(i, None if i == 7 else "a\nb" if i % 3 else "ab", None, None if i == 5 else "web", 3) for i in range(40)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: r for r in vouch_for_documents(spark, folder).collect()}
    import zlib

    for i, text, lang, source, n in rows:
        changed = text is not None and "\n" in text and zlib.crc32(str(i).encode()) % 2 == 0
        assert found[i].verified is not changed
        values = [str(i), source, lang, str(n), text]
        assert found[i].leaf == sha(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])
