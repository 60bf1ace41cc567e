"""The platform's published targets, measured."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelake.functions.quantiles import exact_quantiles
from probelake.functions.timeparts import utc_date
from probelake.operators import ingest_monitor, registry, series, serving


def _percentile(df: DataFrame, value: str, p: float = 0.95) -> DataFrame:
    """The nearest-rank percentile of a column as one row, NULL without values."""
    found = exact_quantiles(df.select(F.lit(1).alias("_all"), value), ["_all"], value, {"observed": p})
    return found.agg(F.max("observed").alias("observed"))


def kpi_report(
    die: DataFrame, log: DataFrame, versions: DataFrame, runs: DataFrame, samples: DataFrame, wafers: DataFrame
) -> DataFrame:
    """One row per target: what was measured over the whole tables, the target, and whether it is met.

    ``wafers`` are the wafer features, which tell right predictions from wrong
    ones. A measure without data is NULL and not met.
    """
    served = log.dropDuplicates(["prediction_id"])
    day = F.unix_date(utc_date("prediction_timestamp"))
    n_days = F.max("_day") - F.min("_day") + 1
    users = served.select(day.alias("_day"), "user_id").groupBy("_day").agg(
        F.count(F.lit(1)).alias("_served"), F.count_distinct("user_id").alias("_users")
    )
    per_day = {c: users.agg(F.try_divide(F.sum(c), n_days).alias("observed")) for c in ("_served", "_users")}
    traceable = registry.lineage_audit(log, versions, runs).agg((100 * F.avg(F.col("traceable").cast("double"))).alias("observed"))
    up = series.distinct_samples(samples.where(F.col("labels")["job"] == "scoring-api"), ["service_up"])
    uptime = up.agg((100 * F.avg((F.col("value") == 1).cast("double"))).alias("observed"))
    cost = series.latest_values(samples, "cost_usd_monthly").agg(F.sum("value").alias("observed"))
    newest = F.row_number().over(Window.partitionBy("model_name").orderBy(F.desc("week_start")))
    last_week = serving.accuracy_trend(log, wafers).withColumn("_newest", newest).where("_newest = 1")
    accuracy = last_week.agg((100 * F.avg("accuracy")).alias("observed"))

    observed = F.col("observed")
    measures: list[tuple[str, DataFrame, float, Column]] = [
        ("ingest_lag_s", _percentile(ingest_monitor.file_lags(die), "lag_s"), 300.0, observed < 300),
        ("latency_ms", _percentile(served, "latency_ms"), 100.0, observed < 100),
        ("daily_predictions", per_day["_served"], 10_000.0, observed >= 10_000),
        ("daily_users", per_day["_users"], 50.0, observed >= 50),
        ("lineage_pct", traceable, 100.0, observed >= 100),
        ("uptime_pct", uptime, 99.9, observed >= 99.9),
        ("monthly_cost_usd", cost, 100.0, observed < 100),
        ("accuracy_pct", accuracy, 85.0, observed > 85),
    ]
    rows = [
        measured.select(
            F.lit(name).alias("kpi"),
            observed.cast("double").alias("observed"),
            F.lit(target).alias("target"),
            F.coalesce(met, F.lit(False)).alias("met"),
        )
        for name, measured, target, met in measures
    ]
    return reduce(DataFrame.unionByName, rows)


#: What the report measures, but for lineage and accuracy.
MEASURES_SQL = """
WITH p AS (SELECT DISTINCT prediction_id, latency_ms, user_id, CAST(timezone('UTC', prediction_timestamp) AS DATE) AS d FROM served_predictions),
days AS (SELECT max(d) - min(d) + 1 AS n FROM p),
lags AS (SELECT epoch(max(ingestion_timestamp)) - epoch(max(test_timestamp)) AS lag FROM die_results GROUP BY stdf_filename, device),
up AS (SELECT DISTINCT labels, ts, value FROM metric_samples WHERE metric = 'service_up' AND labels['job'] = 'scoring-api'),
cost AS (SELECT labels, max(value) AS v FROM metric_samples m WHERE metric = 'cost_usd_monthly'
         AND ts = (SELECT max(ts) FROM metric_samples WHERE metric = m.metric AND labels = m.labels) GROUP BY labels)
SELECT 'ingest_lag_s', quantile_disc(lag, 0.95) FROM lags
UNION ALL SELECT 'latency_ms', quantile_disc(latency_ms, 0.95) FROM p
UNION ALL SELECT 'daily_predictions', count(*) / (SELECT n FROM days) FROM p
UNION ALL SELECT 'daily_users', count(DISTINCT (d, user_id)) FILTER (WHERE user_id IS NOT NULL) / (SELECT n FROM days) FROM p
UNION ALL SELECT 'uptime_pct', 100.0 * avg((value = 1)::INT) FROM up
UNION ALL SELECT 'monthly_cost_usd', sum(v) FROM cost
"""
