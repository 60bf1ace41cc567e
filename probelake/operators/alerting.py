"""Evaluation of the platform's fifteen alert rules over metric series and the
prediction log.

Each rule is a signal evaluated on a UTC-aligned grid, a comparison and a hold
time. For every subject (a series, model, host or stack) the grid times where
the comparison holds are grouped into episodes (:func:`series.episodes`): an
episode is pending from its first evaluation and firing once it has held for
the rule's hold time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.operators import series, serving

# Gauge rules on the latest sample: rule, metric, job label (or None), comparison, threshold, hold s, severity.
GAUGE_RULES = (
    ("ScoringServiceDown", "service_up", "scoring-api", "==", 0.0, 120, "critical"),
    ("ConsumerLagHigh", "consumer_lag", None, ">", 1000.0, 600, "warning"),
    ("BrokerDown", "service_up", "broker", "==", 0.0, 120, "critical"),
    ("SchedulerDown", "service_up", "scheduler", "==", 0.0, 300, "critical"),
    ("DatabaseConnectionsHigh", "db_connections", None, ">", 80.0, 300, "warning"),
    ("DatabaseDown", "service_up", "database", "==", 0.0, 120, "critical"),
    ("DailyCostHigh", "cost_usd_daily", None, ">", 10.0, 3600, "warning"),
    ("MonthlyCostHigh", "cost_usd_monthly", None, ">", 100.0, 3600, "critical"),
)
EVAL_STEP = 30
#: A series without a sample for this many seconds is silent: no rule holds for it.
LOOKBACK = 300


def _compare(col, op, threshold):
    return {"==": col == threshold, ">": col > threshold, "<": col < threshold}[op]


def _alert(rule: str, severity: str, step: int, hold: int) -> Column:
    """A rule as a value of the rows for which it holds; step and hold are in seconds."""
    return F.struct(F.lit(rule).alias("rule"), F.lit(severity).alias("severity"), F.lit(step).alias("step"), F.lit(hold).alias("hold"))


def _holding(rows: DataFrame, subject: str, time: Column, alerts: list[tuple[Column, Column]]) -> DataFrame:
    """Per row and alert of ``alerts`` (condition, alert) whose condition is true: rule, severity, step, hold, subject and t."""
    true = F.filter(F.array(*[F.when(condition, alert) for condition, alert in alerts]), lambda x: x.isNotNull())
    return rows.select(F.col(subject).alias("subject"), time.alias("t"), F.explode(true).alias("_alert")).select("_alert.*", "subject", "t")


def alert_evaluation(samples: DataFrame, log: DataFrame) -> DataFrame:
    """Pending and firing episodes of all fifteen rules.

    The times at which rules hold are gathered first, so that one task puts one
    set of rows in order, not one per rule.
    """
    parts = []
    rule_metrics = {r[1] for r in GAUGE_RULES} | {"workflow_failed_runs_total"}
    distinct = series.distinct_samples(samples, sorted(rule_metrics))

    gauges = distinct.where(
        F.col("metric").isin(sorted({r[1] for r in GAUGE_RULES}))
    ).select("series", "ts", "value", "metric", F.col("labels")["job"].alias("job"))
    grid = series.as_of_grid(gauges, EVAL_STEP, LOOKBACK, keep=["metric", "job"])
    alerts = []
    for rule, metric, job, op, threshold, hold, severity in GAUGE_RULES:
        sel = F.col("metric") == metric
        if job is not None:
            sel = sel & (F.col("job") == job)
        alerts.append((sel & _compare(F.col("value"), op, threshold), _alert(rule, severity, EVAL_STEP, hold)))
    parts.append(_holding(grid, "series", F.col("t"), alerts))

    window_end = F.timestamp_add("SECOND", F.lit(300), F.col("window_start"))
    p95 = serving.latency_p95(log, slide_seconds=EVAL_STEP)
    slow = _alert("HighPredictionLatency", "warning", EVAL_STEP, 300)
    parts.append(_holding(p95, "model_name", window_end, [(F.col("above_threshold"), slow)]))

    errors = serving.failure_ratio(log)
    parts.append(_holding(errors, "model_name", window_end, [(F.col("failure_ratio") > 0.1, _alert("HighErrorRate", "critical", 60, 300))]))

    failed_runs = distinct.where(F.col("metric") == "workflow_failed_runs_total").select("series", "ts", "value")
    inc = series.windowed_increase(failed_runs, 3600, 60)
    parts.append(_holding(inc, "series", F.col("t"), [(F.col("increase") > 3, _alert("WorkflowFailures", "warning", 60, 300))]))

    quality = series.quality_failure_ratio(samples)
    parts.append(_holding(quality, "stack", F.col("ts"), [(F.col("above_threshold"), _alert("DataQualityFailures", "warning", 60, 1800))]))

    alerts = [
        (_compare(F.col(col), op, threshold), _alert(rule, severity, 60, hold))
        for rule, col, op, threshold, hold, severity in (
            ("HighCpuUsage", "cpu_used_pct", ">", 90.0, 600, "warning"),
            ("HighMemoryUsage", "mem_used_pct", ">", 90.0, 600, "warning"),
            ("LowDiskSpace", "disk_free_pct", "<", 10.0, 300, "critical"),
        )
    ]
    parts.append(_holding(series.resource_utilization(samples), "instance", F.col("ts"), alerts))

    holding = parts[0]
    for p in parts[1:]:
        holding = holding.unionByName(p)
    runs = series.episodes(holding, ["rule", "severity", "step", "hold", "subject"], F.col("step"), F.col("hold"))
    state = F.when(F.col("firing_at").isNotNull(), F.lit("firing")).otherwise(F.lit("pending")).alias("state")
    return runs.select("rule", "severity", "subject", "started_at", "ended_at", "firing_at", state)
