"""Source targets against repeated resharing, and the schedule's laws on small and sample tables."""

import pytest

from probelake.llm import jobs
from probelake.llm.mixing import curriculum, mixed, source_targets


def reshared(sizes, weights, repeats=3):
    """Targets by plain repetition: cap what is above, share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped, total = {}, sum(sizes.values())
    while True:
        rest = [s for s in names if s not in capped]
        if not rest:
            return capped
        left = total - sum(capped.values())
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = {s: repeats * sizes[s] for s in rest if share[s] > repeats * sizes[s]}
        if not over:
            return capped | share
        capped |= over


@pytest.mark.parametrize(
    "sizes", [{"a": 100, "b": 100, "c": 100}, {"a": 1000, "b": 10, "c": 5, "d": 400, None: 30}, {"a": 0, "b": 7}, {"z": 0}]
)
def test_targets_equal_repeated_resharing(spark, sizes):
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    got = {r.source: r.target for r in source_targets(rows, (1.0, 2.0, 3.0)).collect()}
    want = reshared(sizes, (1.0, 2.0, 3.0))
    assert got.keys() == want.keys()
    for source, target in want.items():
        assert got[source] == pytest.approx(target)


def test_schedule_meets_targets_and_repeats(spark, data_dir):
    first = {r.doc_id: r for r in jobs.mix_sources(spark, data_dir).collect()}
    again = {r.doc_id: r for r in jobs.mix_sources(spark, data_dir).collect()}
    assert first == again
    source = {r.doc_id: r.source for r in jobs.table(spark, data_dir, "documents").select("doc_id", "source").collect()}
    taken, target = {}, {}
    for r in first.values():
        assert 0 <= r.taken <= 3 * r.size
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
        target[source[r.doc_id]] = r.target
    for s in taken:
        assert abs(taken[s] - target[s]) <= 1


def test_odd_rows_are_scheduled_and_repeated_whole(spark):
    docs = spark.createDataFrame(
        [(1, "a b c", "x", 5), (1, "a b c", "x", 6), (2, None, "x", 7), (3, " \n", None, 8), (4, "d e", None, 9), (5, "f", "y", 1)],
        "doc_id long, text string, source string, size int",
    )
    schedule = curriculum(docs, whole=True)
    rows = schedule.collect()
    assert len(rows) == 6
    assert all(r.taken % r.size == 0 if r.size else r.taken == 0 for r in rows)
    out = mixed(docs, schedule)
    assert out.columns == docs.columns
    texts = [r.text for r in out.collect()]
    assert sum(len(t.split()) for t in texts) == sum(r.taken for r in rows)
    assert curriculum(docs.limit(0)).count() == 0


def test_whole_texts_are_shuffled_once_by_row_and_once_by_moment(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (None, "c", None)], "doc_id long, text string, source string")
    schedule = spark.createDataFrame([(1, "x", 2, 2, [0.5]), (None, None, 1, 3, [0.1, 0.4, 0.8])], "doc_id long, source string, size long, taken long, moments array<double>")
    out = mixed(docs, schedule)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange " in line for line in plan.splitlines()) == 2, plan
    assert [r.text for r in out.collect()] == ["c", "c", "a b", "c"]
