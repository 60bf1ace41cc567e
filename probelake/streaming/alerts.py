"""Alert state kept per rule and series while metric samples stream in.

Each threshold rule on a scraped gauge moves a series between ``inactive``,
``pending`` (condition true, not yet for the rule's hold time) and ``firing``.
Rules are evaluated at the same times as in batch, every half minute on the latest
sample of the past five, but only up to the watermark: samples wait in the state
until nothing older can arrive, so their order of arrival does not matter. A timer
per series goes on evaluating when no samples come, so a silent series ends its
alert as it does in batch. The state is the few samples after the watermark.
"""

from __future__ import annotations

import sys
from bisect import bisect_right

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from probelake.operators.alerting import EVAL_STEP, GAUGE_RULES, LOOKBACK
from probelake.operators.series import series_id
from probelake.sources import tables
from probelake.streaming.sources import run_available, table_stream

cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT = "rule string, series string, ts timestamp, from_state string, to_state string, severity string"
STATE = "status string, since long, done long, times array<long>, readings array<double>, holding array<boolean>"
_RULES = {rule: (hold, severity) for rule, *_, hold, severity in GAUGE_RULES}
_US = 1_000_000


def rule_rows(samples: DataFrame) -> DataFrame:
    """Samples tagged with every gauge rule they feed and whether its condition holds."""
    parts = []
    for rule, metric, job, op, threshold, _, _ in GAUGE_RULES:
        sel = F.col("metric") == metric
        if job is not None:
            sel = sel & (F.col("labels")["job"] == job)
        cond = (F.col("value") == threshold) if op == "==" else (F.col("value") > threshold)
        parts.append(
            samples.where(sel).select(
                F.lit(rule).alias("rule"),
                series_id().alias("series"),
                "ts",
                F.unix_micros("ts").alias("time"),
                F.col("value").alias("reading"),
                cond.alias("holds"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _next_evaluation(time: int) -> int:
    """The first evaluation at or after a time, in microseconds."""
    return -(-time // (EVAL_STEP * _US)) * EVAL_STEP * _US


def advance(rule: str, state: tuple, samples: set, until: int) -> tuple[tuple, int | None, list[tuple]]:
    """Evaluate one series up to the time ``until``; return its new state, its next evaluation (None: nothing to wait for) and its transitions.

    ``state`` is (status, since, evaluated up to, samples), samples are (time,
    reading, holds); of readings at the same time the largest counts.
    """
    hold = _RULES[rule][0]
    status, since, done, known = state
    known = sorted({*known, *samples})
    times = [s[0] for s in known]
    due = _next_evaluation(done + 1)
    changes = []
    while due is not None and due <= until:
        latest = bisect_right(times, due) - 1
        heard = latest >= 0 and due - times[latest] < LOOKBACK * _US
        if not heard and status == "inactive":
            due = _next_evaluation(times[latest + 1]) if latest + 1 < len(times) else None
            continue
        new = "inactive"
        if heard and known[latest][2]:
            since = due if status == "inactive" else since
            new = "firing" if due - since >= hold * _US else "pending"
        if new != status:
            changes.append((due, status, new))
            status = new
        due += EVAL_STEP * _US
    # Of the samples that have been evaluated, the latest may still be heard.
    return (status, since, max(done, until), known[max(bisect_right(times, until) - 1, 0) :]), due, changes


def _advance(key, batches, state):
    rule, series = key
    before = ("inactive", None, 0, [])
    if state.exists:
        status, since, done, *samples = state.get
        before = (status, since, done, list(zip(*samples)))
    new = {(int(t), float(r), bool(h)) for batch in batches for t, r, h in zip(batch["time"], batch["reading"], batch["holds"])}
    (status, since, done, samples), due, changes = advance(rule, before, new, state.getCurrentWatermarkMs() * 1000)
    if due is None:
        state.remove()
    else:
        state.update((status, since, done, *[list(column) for column in zip(*samples)]))
        state.setTimeoutTimestamp(due // 1000)
    yield pd.DataFrame(
        [(rule, series, pd.Timestamp(t, unit="us", tz="UTC"), old, new, _RULES[rule][1]) for t, old, new in changes],
        columns=["rule", "series", "ts", "from_state", "to_state", "severity"],
    )


def alert_transitions(stream: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Transitions of every gauge rule per series, from a stream of metric samples that come at most ``delay`` late."""
    tagged = rule_rows(stream.withWatermark("ts", delay))
    return tagged.groupBy("rule", "series").applyInPandasWithState(
        _advance, OUTPUT, STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


def stream_alert_state(spark: SparkSession, data_dir: str, root: str | None = None, delay: str = "10 minutes") -> DataFrame:
    """Run the alert state machine over the metric stream until caught up; return the transitions.

    The last ``delay`` of the samples is evaluated once later ones arrive.
    """
    root = root or tables.fresh_location(spark, "stream_alerts")
    q = (
        alert_transitions(table_stream(spark, data_dir, "metric_samples"), delay)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .option("path", f"{root}/transitions")
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    return spark.read.schema(OUTPUT).parquet(f"{root}/transitions")
