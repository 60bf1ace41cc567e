"""Weekly control limits, retests and splits by test time."""

import os
from datetime import date, datetime

import pytest

from row_checks import assert_same_frames, assert_same_rows
from probelake.operators import control, training
from probelake.operators.reference_sql import over_wafer_features
from probelake.plans import features, reports

CASES = [
    (features.lot_yield_trend, over_wafer_features(control.LOT_YIELD_TREND_SQL)),
    (features.time_based_split, training.SPLIT_BY_PERIOD_SQL),
    (reports.retest_recovery, control.RETEST_RECOVERY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, d), sql, d)


def test_limits_come_from_earlier_weeks_alone(spark):
    # Made-up lots: three even weeks, one far off, one without a yield.
    rows = [("D", f"L{i}", y, datetime(2026, 1, day)) for i, (y, day) in enumerate([(0.8, 5), (0.8, 6), (0.8, 12), (0.5, 20), (0.8, 21), (None, 28)])]
    lots = spark.createDataFrame(rows, "device string, lot_id string, lot_avg_yield double, lot_completion_time timestamp")
    found = {r.week_start: r for r in control.lot_yield_trend(lots).collect()}
    first, third = found[date(2026, 1, 5)], found[date(2026, 1, 19)]
    assert (first.baseline_lots, first.center_line, first.lower_limit, first.out_of_control) == (0, None, None, [])
    assert third.baseline_lots == 3 and third.lower_limit == third.upper_limit == pytest.approx(0.8) and third.out_of_control == ["L3"]
    earlier = control.lot_yield_trend(lots.where("lot_completion_time < '2026-01-20'"))
    assert_same_frames(earlier, control.lot_yield_trend(lots).where("week_start < '2026-01-19'"))
