import os

import pytest

from row_checks import assert_same_rows
from probelake.operators import alerting
from probelake.sources import tables


def test_latency_alert_sees_a_breach_across_two_windows(spark):
    # Made-up log: slow answers from 00:02 to 00:11:30 fill one window of a five-minute grid only; fast ones surround them.
    from datetime import datetime, timedelta

    start = datetime(2026, 1, 1)
    rows = [
        (f"p{i}", "m", "success", start + timedelta(seconds=10 * i), 900.0 if 120 <= 10 * i < 690 else 20.0)
        for i in range(120)
    ]
    log = spark.createDataFrame(rows, "prediction_id string, model_name string, status string, prediction_timestamp timestamp, latency_ms double")
    samples = spark.createDataFrame([], "metric string, labels map<string,string>, ts timestamp, value double")
    (found,) = alerting.alert_evaluation(samples, log).where("rule = 'HighPredictionLatency'").collect()
    assert found.state == "firing" and found.firing_at == found.started_at + timedelta(minutes=5)


def test_alert_rules_share_one_search_for_episodes(spark, tiny_dir):
    found = alerting.alert_evaluation(*[tables.read_table(spark, tiny_dir, n) for n in ("metric_samples", "served_predictions")])
    # A union on top would have a task order the rows of every rule at once.
    assert found._jdf.queryExecution().optimizedPlan().nodeName() != "Union"
