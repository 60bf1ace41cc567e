import os
from datetime import datetime, timedelta

import pytest

from row_checks import assert_same_rows
from probelake.operators import series
from probelake.plans import series as jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counter_rate_matches_sql(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(jobs.counter_rate(spark, d), series.COUNTER_RATE_SQL, d)


def _samples(spark, rows):
    return spark.createDataFrame(rows, "metric string, labels map<string,string>, ts timestamp, value double")


def test_counter_reset_and_range(spark):
    # Made-up counter: 0, 10, 3 (reset), 8 at 60 s spacing, repeated sample included.
    t0 = datetime(2026, 1, 1, 0, 0, 0)
    lab = {"job": "x"}
    rows = [("c_total", lab, t0 + timedelta(seconds=60 * i), v) for i, v in enumerate([0.0, 10.0, 3.0, 8.0])]
    rows.append(rows[1])
    got = {r.ts: r for r in series.counter_rate(_samples(spark, rows)).collect()}
    last = got[t0 + timedelta(seconds=180)]
    assert last.increase == pytest.approx(10 + 3 + 5) and last.irate == pytest.approx(5 / 60)
    assert got[t0].increase is None and got[t0].irate is None


def test_service_down_episode_brute_force(spark):
    # Made-up scrapes every 15 s: down from 00:01:00 to 00:04:59, then up again.
    t0 = datetime(2026, 1, 1, 0, 0, 0)
    lab = {"job": "broker", "instance": "b1"}
    rows = [("service_up", lab, t0 + timedelta(seconds=15 * i), 0.0 if 4 <= i < 20 else 1.0) for i in range(40)]
    got = series.service_down_alerts(_samples(spark, rows)).collect()
    # brute force over 30 s evaluations
    down = []
    for k in range(0, 25):
        t = t0 + timedelta(seconds=30 * k)
        inside = [r for r in rows if t - timedelta(minutes=5) < r[2] <= t]
        if inside and max(inside, key=lambda r: r[2])[3] == 0:
            down.append(t)
    assert len(got) == 1
    assert got[0].started_at == down[0] and got[0].ended_at == down[-1]
    assert got[0].firing_at == down[0] + timedelta(seconds=120)


def test_utilization_and_quality_ratio_run(spark, data_dir):
    util = jobs.resource_utilization(spark, data_dir).collect()
    assert all(r.mem_used_pct is None or 0 <= r.mem_used_pct <= 100 for r in util)
    ratios = jobs.quality_failure_ratio(spark, data_dir).collect()
    assert all(r.failure_ratio is None or 0 <= r.failure_ratio <= 1 for r in ratios)
