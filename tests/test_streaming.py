import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from probelake.operators import alerting
from probelake.plans import scoring as scoring_jobs
from probelake.sources import messages, tables
from probelake.streaming import alerts, features, ingest
from probelake.streaming import serving as serving_streams


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_stream_ingest_equals_batch_and_survives_restart(spark, data_dir):
    root = tables.fresh_location(spark, "test_ingest")
    streamed = ingest.stream_ingest_messages(spark, data_dir, root=root)
    batch = messages.assemble_die(tables.read_table(spark, data_dir, "tester_messages"))
    cols = ["stdf_filename", "die_x", "die_y", "touchdown", "bin", "site_num"]
    assert _rows(streamed, cols) == _rows(batch, cols)
    again = ingest.stream_ingest_messages(spark, data_dir, root=root)
    assert again.count() == streamed.count()
    dead = spark.read.parquet(f"{root}/dead")
    assert dead.count() == messages.dead_letters(tables.read_table(spark, data_dir, "tester_messages")).count()
    assert "value" in dead.columns


def test_score_stream_covers_every_request(spark, data_dir):
    models = tables.fresh_location(spark, "test_models")
    scoring_jobs.fit_catalog_models(spark, data_dir, models)
    out = serving_streams.score_request_stream(spark, data_dir, models)
    valid = scoring_jobs.validate_requests(spark, data_dir)
    expected = valid.select(F.sum(F.when(F.col("status") == "ok", F.col("n_vectors")).otherwise(1))).first()[0]
    assert out.count() == expected
    assert out.groupBy("request_id", "position").count().where("count > 1").count() == 0


def _batch_transitions(spark, samples, until):
    """What the episodes of the batch rules say should have changed up to a time."""
    log = spark.createDataFrame([], tables.schemas.SERVED_PREDICTIONS)
    rules = [r[0] for r in alerts.GAUGE_RULES]
    expected = []
    for e in alerting.alert_evaluation(samples, log).where(F.col("rule").isin(rules)).collect():
        end = e.ended_at + timedelta(seconds=alerting.EVAL_STEP)
        steps = [(e.started_at, "inactive", "pending"), (end, e.state, "inactive")]
        if e.firing_at:
            steps.insert(1, (e.firing_at, "pending", "firing"))
        expected += [(e.rule, e.subject, *s) for s in steps if s[0] <= until]
    return sorted(expected)


def test_alert_transitions_are_those_of_the_batch_rules(spark, data_dir):
    samples = tables.read_table(spark, data_dir, "metric_samples")
    until = samples.agg(F.max("ts")).first()[0] - timedelta(minutes=10)
    cols = ["rule", "series", "ts", "from_state", "to_state"]
    found = _rows(alerts.stream_alert_state(spark, data_dir), cols)
    assert found and found == _batch_transitions(spark, samples, until)


def test_alerts_of_late_files_and_silent_series(spark):
    # Made-up samples: one service goes down and falls silent, one recovers; half-hour files come in pairs, the later one first.
    start = datetime(2026, 1, 1)
    rows = []
    for minute in range(0, 240):
        ts = start + timedelta(minutes=minute, seconds=7)
        rows.append(("service_up", {"job": "broker", "instance": "b"}, ts, 0.0 if 50 <= minute < 75 or minute == 100 else 1.0))
        if minute < 65:
            rows.append(("service_up", {"job": "database", "instance": "d"}, ts, 0.0 if minute >= 28 else 1.0))
    samples = spark.createDataFrame(rows, tables.schemas.METRIC_SAMPLES)
    folder = tables.fresh_location(spark, "test_alerts")
    for half_hour in (1, 0, 3, 2, 5, 4, 7, 6):
        since = start + timedelta(minutes=30 * half_hour)
        part = samples.where((F.col("ts") >= since) & (F.col("ts") < since + timedelta(minutes=30)))
        part.coalesce(1).write.mode("append").parquet(tables.table_path(folder, "metric_samples"))
    found = _rows(alerts.stream_alert_state(spark, folder, delay="1 hour"), ["rule", "series", "ts", "from_state", "to_state"])
    assert found == _batch_transitions(spark, samples, rows[-1][2] - timedelta(hours=1))
    assert [r[4] for r in found if r[0] == "DatabaseDown"] == ["pending", "firing", "inactive"]


def test_stream_ingest_with_bounded_redelivery_state(spark, data_dir):
    root = tables.fresh_location(spark, "test_ingest_window")
    queries = ingest.start_ingest(
        ingest.message_stream(spark, data_dir, max_per_trigger=1), f"{root}/die", f"{root}/dead",
        f"{root}/_checkpoints", redelivery_window="7 days",
    )
    for q in queries:
        ingest.run_available(q)
    batch = messages.assemble_die(tables.read_table(spark, data_dir, "tester_messages"))
    assert spark.read.parquet(f"{root}/die").count() == batch.count()


def _newest_first(spark, data_dir, name, time):
    """A folder whose table ``name`` is four files, the newest rows in the first."""
    root = tables.fresh_location(spark, "test_order")
    table = tables.read_table(spark, data_dir, name)
    timed = table.withColumn("_t", F.unix_micros(time).cast("double"))
    edges = [float("inf"), *timed.approxQuantile("_t", [0.75, 0.5, 0.25], 0.01), float("-inf")]
    for high, low in zip(edges, edges[1:]):
        part = timed.where((F.col("_t") < high) & (F.col("_t") >= low)).drop("_t")
        part.coalesce(1).write.mode("append").parquet(tables.table_path(root, name))
    return root
