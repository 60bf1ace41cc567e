"""Values of lot features, accuracy reports, metric reports and the joined wafer view."""

import os

import pytest
from pyspark.sql import functions as F

from row_checks import assert_same_rows
from probelake.operators import stats
from probelake.plans import features, views
from probelake.sources import tables


def test_wafer_view_carries_the_statistics_of_its_day(spark, data_dir):
    die = tables.read_table(spark, data_dir, "die_results")
    daily = {(r.device, r.test_date, r.test_name): r["mean"] for r in stats.daily_moments(stats.test_values(die)).collect()}
    rows = views.unified_wafer_view(spark, data_dir).collect()
    assert len(rows) == die.select("lot_id", "wafer_id", "device").distinct().count()
    assert all(r.pattern_type for r in rows)
    for r in rows:
        for test in ("IDDQ", "TEMP"):
            assert r[f"{test}_day_mean"] == pytest.approx(daily.get((r.device, r.test_date, test)))
