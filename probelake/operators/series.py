"""Scraped metric series: counter rates, host utilisation, service-down episodes,
quality failure ratios and alert-rule evaluation.

A series is ``(metric, labels)``, identified by a canonical text id. Samples
repeated with the same series, time and value count once. All time arithmetic is
in UTC microseconds.

Two building blocks carry the work:

* :func:`as_of_grid` gives, for each evaluation time on a UTC-aligned grid,
  the latest sample of each series within a look-back. Each sample is expanded
  to the few grid points where it is the latest one (bounded by the look-back
  and the next sample), so no as-of join is needed.
* :func:`episodes` turns the grid points where a condition holds into maximal
  runs (gaps and islands) with pending and firing times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelake.functions.timeparts import utc_ceil, utc_floor

_US = 1_000_000


def series_id(metric: str = "metric", labels: str = "labels") -> Column:
    """``metric{a="1",b="2"}`` with labels sorted by name."""
    pairs = F.transform(
        F.array_sort(F.map_entries(F.col(labels))),
        lambda e: F.concat(e["key"], F.lit('="'), e["value"], F.lit('"')),
    )
    return F.concat(F.col(metric), F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def distinct_samples(samples: DataFrame, metrics=None) -> DataFrame:
    """Samples with their series id, one row per ``(series, ts, value)``."""
    if metrics is not None:
        samples = samples.where(F.col("metric").isin(list(metrics)))
    staged = samples.withColumn("series", series_id())
    return staged.dropDuplicates(["series", "ts", "value"])


def latest_values(samples: DataFrame, metric: str) -> DataFrame:
    """Per series of ``metric``: the value of its latest sample, the largest if several share that time."""
    newest = F.max(F.struct("ts", "value"))
    found = samples.where(F.col("metric") == metric).groupBy(series_id().alias("series")).agg(newest.alias("_last"))
    return found.select("series", F.col("_last.value").alias("value"))


def with_steps(samples: DataFrame) -> DataFrame:
    """Add the previous sample time and the reset-adjusted step into each sample of its series."""
    w = Window.partitionBy("series").orderBy("ts", "value")
    prev = F.lag("value").over(w)
    return samples.withColumn("prev_ts", F.lag("ts").over(w)).withColumn(
        "step", F.when(prev.isNull(), None).when(F.col("value") >= prev, F.col("value") - prev).otherwise(F.col("value"))
    )


def counter_rate(samples: DataFrame, range_seconds: int = 300) -> DataFrame:
    """Per counter sample: increase over ``(ts - range, ts]``, per-second rate and instant rate.

    The increase sums the steps between consecutive samples that both lie in
    the range, i.e. every step in the range except the one into its first sample.
    """
    counters = with_steps(distinct_samples(samples.where(F.col("metric").endswith("_total"))))
    micros = F.unix_micros("ts")
    frame = Window.partitionBy("series").orderBy(micros).rangeBetween(-(range_seconds * _US - 1), 0)
    n = F.count(F.lit(1)).over(frame)
    total = F.sum("step").over(frame)
    first_step = F.first("step").over(frame)
    increase = F.when(n >= 2, F.coalesce(total, F.lit(0.0)) - F.coalesce(first_step, F.lit(0.0)))
    irate = F.when(
        F.col("prev_ts").isNotNull(),
        F.col("step") / ((F.unix_micros("ts") - F.unix_micros("prev_ts")) / float(_US)),
    )
    return counters.select(
        "series", "metric", "ts", "value", increase.alias("increase"), irate.alias("irate")
    ).select("series", "metric", "ts", "value", "increase", (F.col("increase") / range_seconds).alias("rate"), "irate")


def as_of_grid(samples: DataFrame, step_seconds: int, lookback_seconds: int, keep=()) -> DataFrame:
    """Per series and grid time ``t``: the latest sample in ``(t - lookback, t]``.

    ``samples`` needs ``series``, ``ts`` and ``value``; ``keep`` lists more
    columns to carry along.
    """
    w = Window.partitionBy("series").orderBy("ts", "value")
    nxt = F.lead("ts").over(w)
    end_us = F.least(
        F.coalesce(F.unix_micros(nxt), F.lit(2**62)), F.unix_micros("ts") + lookback_seconds * _US
    )
    first = utc_ceil("ts", step_seconds)
    staged = samples.withColumn("_end", end_us).withColumn("_first", F.unix_micros(first))
    points = F.when(
        F.col("_first") < F.col("_end"),
        F.sequence(F.col("_first"), F.col("_end") - 1, F.lit(step_seconds * _US)),
    ).otherwise(F.array().cast("array<bigint>"))
    return staged.select(
        "series", "ts", "value", *keep, F.explode(points).alias("_t")
    ).select("series", F.timestamp_micros("_t").alias("t"), "ts", "value", *keep)


def episodes(holding: DataFrame, keys, step_seconds: int | Column, hold_seconds: int | Column) -> DataFrame:
    """Maximal runs of consecutive grid times per ``keys``: start, end and firing time.

    ``firing_at`` is ``hold_seconds`` after the start when the run lasts that long.
    Both numbers of seconds may also be columns, if they are among the keys.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("t")
    gap = F.unix_micros("t") - F.unix_micros(F.lag("t").over(w))
    marked = holding.withColumn("_new", F.when(gap.isNull() | (gap > step_seconds * _US), 1).otherwise(0))
    marked = marked.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = marked.groupBy(*keys, "_run").agg(F.min("t").alias("started_at"), F.max("t").alias("ended_at"))
    fire = F.timestamp_add("SECOND", F.lit(hold_seconds), F.col("started_at"))
    return runs.select(
        *keys, "started_at", "ended_at", F.when(fire <= F.col("ended_at"), fire).alias("firing_at")
    )


# Jobs whose service_up series alert when down, with their hold times in seconds.
SERVICE_DOWN_HOLD = {"scoring-api": 120, "broker": 120, "database": 120, "scheduler": 300}


def service_down_alerts(samples: DataFrame, holds=None, step_seconds: int = 30, lookback_seconds: int = 300) -> DataFrame:
    """Down episodes of ``service_up`` series for the alerting jobs, with firing times."""
    holds = holds or SERVICE_DOWN_HOLD
    up = distinct_samples(samples, ["service_up"]).where(F.col("labels")["job"].isin(list(holds)))
    staged = up.select(
        "series", "ts", "value", F.col("labels")["job"].alias("job"), F.col("labels")["instance"].alias("instance")
    )
    grid = as_of_grid(staged, step_seconds, lookback_seconds, keep=["job", "instance"]).where(F.col("value") == 0)
    parts = []
    for job, hold in holds.items():
        runs = episodes(grid.where(F.col("job") == job), ["series", "job", "instance"], step_seconds, hold)
        parts.append(runs)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("job", "instance", "started_at", "ended_at", "firing_at", F.lit("critical").alias("severity"))


def _global_bounds(samples: DataFrame, step_seconds: int):
    """First and last sample times floored to the grid, as scalar subqueries."""
    lo = samples.select(utc_floor(F.min("ts"), step_seconds)).scalar()
    hi = samples.select(utc_floor(F.max("ts"), step_seconds)).scalar()
    return lo, hi


def resource_utilization(samples: DataFrame, step_seconds: int = 60, lookback_seconds: int = 300) -> DataFrame:
    """Per instance and minute: CPU used %, memory used % and disk free % from node metrics."""
    node = distinct_samples(
        samples,
        ["cpu_idle_seconds_total", "mem_available_bytes", "mem_total_bytes", "disk_free_bytes", "disk_size_bytes"],
    )
    lo, hi = _global_bounds(samples, step_seconds)
    staged = with_steps(node).select(
        "series", "ts", "value", "metric", F.col("labels")["instance"].alias("instance"), "prev_ts", "step"
    )
    grid = as_of_grid(staged, step_seconds, lookback_seconds, keep=["metric", "instance", "prev_ts", "step"])
    grid = grid.where((F.col("t") >= lo) & (F.col("t") <= hi))
    in_range = F.unix_micros("prev_ts") > F.unix_micros("t") - lookback_seconds * _US
    idle_rate = F.when(
        (F.col("metric") == "cpu_idle_seconds_total") & F.col("prev_ts").isNotNull() & in_range,
        F.col("step") / ((F.unix_micros("ts") - F.unix_micros("prev_ts")) / float(_US)),
    )

    def gauge(name):
        return F.max(F.when(F.col("metric") == name, F.col("value")))

    per = grid.groupBy("instance", "t").agg(
        F.avg(idle_rate).alias("idle"),
        gauge("mem_available_bytes").alias("avail"),
        gauge("mem_total_bytes").alias("mem_total"),
        gauge("disk_free_bytes").alias("free"),
        gauge("disk_size_bytes").alias("size"),
    )
    out = per.select(
        "instance",
        F.col("t").alias("ts"),
        (100.0 - 100.0 * F.col("idle")).alias("cpu_used_pct"),
        F.try_divide(100.0 * (F.col("mem_total") - F.col("avail")), F.col("mem_total")).alias("mem_used_pct"),
        F.try_divide(100.0 * F.col("free"), F.col("size")).alias("disk_free_pct"),
    )
    return out.where(
        F.col("cpu_used_pct").isNotNull() | F.col("mem_used_pct").isNotNull() | F.col("disk_free_pct").isNotNull()
    )


def windowed_increase(samples: DataFrame, range_seconds: int, step_seconds: int, keep=()) -> DataFrame:
    """Per series and grid time ``t``: reset-adjusted increase over ``(t - range, t]``.

    A step into sample ``j`` counts at ``t`` when both ``j`` and its predecessor
    lie in the range, i.e. for ``t`` in ``[ts_j, prev_ts_j + range)``; each step
    is expanded to those grid points and summed. Grid times without any such
    step (fewer than two samples in range) are absent.
    """
    stepped = with_steps(samples).where(F.col("prev_ts").isNotNull())
    first = F.unix_micros(utc_ceil("ts", step_seconds))
    end = F.unix_micros("prev_ts") + range_seconds * _US
    points = F.when(first < end, F.sequence(first, end - 1, F.lit(step_seconds * _US))).otherwise(
        F.array().cast("array<bigint>")
    )
    expanded = stepped.select("series", "step", *keep, F.explode(points).alias("_t"))
    return expanded.groupBy("series", *keep, F.timestamp_micros("_t").alias("t")).agg(F.sum("step").alias("increase"))


def quality_failure_ratio(
    samples: DataFrame, range_seconds: int = 3600, step_seconds: int = 60, threshold: float = 0.05
) -> DataFrame:
    """Per stack and minute: failed share of quality checks over the past hour, flagged above ``threshold``."""
    checks = distinct_samples(samples, ["quality_checks_total"]).select(
        "series", "ts", "value", F.col("labels")["stack"].alias("stack"), F.col("labels")["result"].alias("result")
    )
    lo, hi = _global_bounds(samples, step_seconds)
    inc = windowed_increase(checks, range_seconds, step_seconds, keep=["stack", "result"])
    inc = inc.where((F.col("t") >= lo) & (F.col("t") <= hi))
    per = inc.groupBy("stack", "t").agg(
        F.sum(F.when(F.col("result") == "fail", F.col("increase"))).alias("fail_increase"),
        F.sum(F.when(F.col("result") == "pass", F.col("increase"))).alias("pass_increase"),
    )
    both = per.where(F.col("fail_increase").isNotNull() & F.col("pass_increase").isNotNull())
    total = F.col("fail_increase") + F.col("pass_increase")
    ratio = F.when(total != 0, F.col("fail_increase") / total)
    return both.select(
        "stack",
        F.col("t").alias("ts"),
        "fail_increase",
        "pass_increase",
        ratio.alias("failure_ratio"),
        F.coalesce(ratio > threshold, F.lit(False)).alias("above_threshold"),
    )


COUNTER_RATE_SQL = """
WITH s AS (
  SELECT DISTINCT metric || '{' || coalesce(array_to_string(list_transform(list_sort(map_entries(labels)),
           lambda e: e.key || '="' || e.value || '"'), ','), '') || '}' AS series, metric, ts, value
  FROM metric_samples WHERE metric LIKE '%\\_total' ESCAPE '\\'
), st AS (
  SELECT *, lag(ts) OVER w AS prev_ts,
         CASE WHEN lag(value) OVER w IS NULL THEN NULL
              WHEN value >= lag(value) OVER w THEN value - lag(value) OVER w ELSE value END AS step
  FROM s WINDOW w AS (PARTITION BY series ORDER BY ts, value)
)
SELECT a.series, a.metric, a.ts, a.value,
       (SELECT CASE WHEN count(*) >= 2 THEN coalesce(sum(b.step) FILTER (WHERE b.prev_ts > a.ts - INTERVAL 5 MINUTE), 0.0) END
        FROM st b WHERE b.series = a.series AND b.ts > a.ts - INTERVAL 5 MINUTE AND b.ts <= a.ts) AS increase,
       (SELECT CASE WHEN count(*) >= 2 THEN coalesce(sum(b.step) FILTER (WHERE b.prev_ts > a.ts - INTERVAL 5 MINUTE), 0.0) END
        FROM st b WHERE b.series = a.series AND b.ts > a.ts - INTERVAL 5 MINUTE AND b.ts <= a.ts) / 300 AS rate,
       CASE WHEN a.prev_ts IS NOT NULL THEN a.step / ((epoch_us(a.ts) - epoch_us(a.prev_ts)) / 1e6) END AS irate
FROM st a
"""

_MINUTES_SQL = """
  SELECT unnest(generate_series(date_trunc('minute', min(ts)), date_trunc('minute', max(ts)), INTERVAL 1 MINUTE)) AS t FROM metric_samples
"""

RESOURCE_UTILIZATION_SQL = f"""
WITH grid AS ({_MINUTES_SQL}),
s AS (SELECT DISTINCT metric, labels, ts, value FROM metric_samples WHERE metric IN
      ('cpu_idle_seconds_total', 'mem_available_bytes', 'mem_total_bytes', 'disk_free_bytes', 'disk_size_bytes')),
g AS (
  SELECT metric, labels, labels['instance'] AS instance, t, list(struct_pack(at := epoch_us(ts), v := value) ORDER BY ts DESC, value DESC) AS l
  FROM grid JOIN s ON ts <= t AND ts > t - INTERVAL 5 MINUTE GROUP BY ALL
), m AS (
  SELECT instance, t AS ts,
         avg((CASE WHEN l[1].v >= l[2].v THEN l[1].v - l[2].v ELSE l[1].v END) * 1000000 / (l[1].at - l[2].at))
           FILTER (metric = 'cpu_idle_seconds_total' AND len(l) > 1) AS idle,
         max(l[1].v) FILTER (metric = 'mem_available_bytes') AS available, max(l[1].v) FILTER (metric = 'mem_total_bytes') AS total,
         max(l[1].v) FILTER (metric = 'disk_free_bytes') AS free, max(l[1].v) FILTER (metric = 'disk_size_bytes') AS size
  FROM g GROUP BY ALL
), r AS (
  SELECT instance, ts, 100 - 100 * idle AS cpu_used_pct, 100 * (total - available) / total AS mem_used_pct, 100 * free / size AS disk_free_pct
  FROM m
)
SELECT * FROM r WHERE coalesce(cpu_used_pct, mem_used_pct, disk_free_pct) IS NOT NULL
"""

QUALITY_FAILURE_RATIO_SQL = f"""
WITH grid AS ({_MINUTES_SQL}),
s AS (SELECT DISTINCT labels, ts, value FROM metric_samples WHERE metric = 'quality_checks_total'),
steps AS (
  SELECT labels['stack'] AS stack, labels['result'] AS result, ts, lag(ts) OVER w AS previous,
         CASE WHEN value >= lag(value) OVER w THEN value - lag(value) OVER w ELSE value END AS step
  FROM s WINDOW w AS (PARTITION BY labels ORDER BY ts, value)
), i AS (
  SELECT stack, t AS ts, sum(step) FILTER (result = 'fail') AS fail_increase, sum(step) FILTER (result = 'pass') AS pass_increase
  FROM grid JOIN steps ON steps.ts <= t AND previous > t - INTERVAL 1 HOUR GROUP BY ALL
), r AS (
  SELECT *, CASE WHEN fail_increase + pass_increase <> 0 THEN fail_increase / (fail_increase + pass_increase) END AS failure_ratio
  FROM i WHERE fail_increase IS NOT NULL AND pass_increase IS NOT NULL
)
SELECT *, coalesce(failure_ratio > 0.05, false) AS above_threshold FROM r
"""
