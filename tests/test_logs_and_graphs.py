import os

import pytest

from row_checks import assert_same_rows
from probelake.operators import correlation, logs
from probelake.plans import correlation as graph_jobs
from probelake.plans import logs as log_jobs

CASES = [
    (log_jobs.recent_errors, logs.RECENT_ERRORS_SQL),
    (log_jobs.lot_request_trace, logs.LOT_REQUEST_TRACE_SQL),
    (log_jobs.slow_jobs, logs.SLOW_JOBS_SQL),
    (log_jobs.errors_by_user, logs.ERRORS_BY_USER_SQL),
    (graph_jobs.test_correlations, correlation.TEST_CORRELATIONS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, job, sql, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, d), sql, d)


def test_clusters_are_components(spark):
    # Made-up edges: two components {A, B, C} and {D, E}.
    pairs = spark.createDataFrame([("A", "B"), ("B", "C"), ("D", "E")], "test_a string, test_b string")
    got = {r.test_name: (r.cluster_id, r.cluster_size) for r in correlation.test_clusters(pairs).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 2), "E": ("D", 2)}


def test_failure_paths_bfs(spark):
    # Made-up chain A-B-C-D and a branch B-E; sources A and D.
    pairs = spark.createDataFrame(
        [("A", "B"), ("B", "C"), ("C", "D"), ("B", "E")], "test_a string, test_b string"
    )
    sources = spark.createDataFrame([("A",), ("D",)], "test_name string")
    got = {r.test_name: (r.hops, r.nearest_source) for r in correlation.failure_paths(pairs, sources).collect()}
    assert got == {"A": (0, "A"), "D": (0, "D"), "B": (1, "A"), "C": (1, "D"), "E": (2, "A")}


def test_graph_jobs_run(spark, data_dir):
    clusters = graph_jobs.test_clusters(spark, data_dir).collect()
    paths = graph_jobs.failure_paths(spark, data_dir).collect()
    assert all(r.cluster_size >= 2 for r in clusters)
    assert all(r.hops >= 0 for r in paths)
