"""Plan shapes: the flagship aggregate shuffles once, filters reach the scan,
and the relational operators run without Python."""


from probelake.operators import evidence
from probelake.operators import features as feat
from probelake.operators import quality, reports, spatial, stats
from probelake.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> int:
    return sum(1 for line in plan.splitlines() if "Exchange " in line and "Broadcast" not in line)


def test_wafer_features_shuffle_once(spark, data_dir):
    die = tables.read_table(spark, data_dir, "die_results")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(feat.wafer_features(die))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert _exchanges(plan) == 1, plan


def test_device_filter_reaches_scan(spark, data_dir):
    die = tables.read_table(spark, data_dir, "die_results")
    plan = _plan(reports.worst_wafers(feat.wafer_features(die)))
    assert "PushedFilters: [IsNotNull(device), EqualTo(device,DX7100)]" in plan, plan


def test_time_bounds_reach_scan(spark, data_dir):
    die = tables.read_table(spark, data_dir, "die_results")
    plan = _plan(stats.kl_drift(die))
    assert "GreaterThanOrEqual(test_timestamp" in plan and "LessThan(test_timestamp" in plan, plan


def test_no_python_in_relational_operators(spark, data_dir):
    die = tables.read_table(spark, data_dir, "die_results")
    devices = tables.read_table(spark, data_dir, "devices")
    for df in (
        feat.wafer_features(die),
        spatial.majority_bin(die),
        spatial.wafer_map_vector(die),
        stats.parametric_stats(die),
        quality.contract_check(die, devices),
    ):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan, plan


def test_measurement_maps_stay_out_of_the_shuffle(spark, data_dir):
    plan = _plan(feat.wafer_features(tables.read_table(spark, data_dir, "die_results"))).splitlines()
    shuffle = next(i for i, line in enumerate(plan) if "Exchange hashpartitioning" in line)
    assert not any("parametric_tests#" in line for line in plan[:shuffle]), plan


def test_evidence_joins_files_and_not_their_die(spark, tiny_dir):
    log, die = (tables.read_table(spark, tiny_dir, name) for name in ("served_predictions", "die_results"))
    plan = _plan(evidence.prediction_evidence(log, die))
    assert "partial_min(ingestion_timestamp" in plan, plan
