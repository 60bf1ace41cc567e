"""Searches over JSON service logs.

A line is a record when it parses as one JSON object; plain-text, truncated
and other lines are skipped, and identical lines count once. Levels are
normalised (trimmed, upper-cased, ``WARN`` read as ``WARNING``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelake.functions.documents import is_one_object

RECORD = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("correlation_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("context", T.MapType(T.StringType(), T.StringType())),
        T.StructField("duration_ms", T.StringType()),
    ]
)


def parse_records(lines: DataFrame) -> DataFrame:
    """Distinct JSON-object lines as typed records.

    Any other line is skipped. ``duration_ms`` counts only when it is a JSON number.
    """
    distinct = lines.select("line").distinct().where(is_one_object("line"))
    rec = F.from_json("line", RECORD)
    level = F.upper(F.trim(rec["level"]))
    duration_text = F.get_json_object("line", "$.duration_ms")
    is_number = rec["duration_ms"].isNotNull() & ~F.trim(F.regexp_extract("line", r'"duration_ms"\s*:\s*(.)', 1)).isin('"')
    return distinct.select(
        F.try_to_timestamp(rec["timestamp"]).alias("ts"),
        F.when(level == "WARN", F.lit("WARNING")).otherwise(level).alias("level"),
        rec["service"].alias("service"),
        rec["correlation_id"].alias("correlation_id"),
        rec["user_id"].alias("user_id"),
        rec["message"].alias("message"),
        rec["context"].alias("context"),
        F.when(is_number, duration_text.try_cast("double")).alias("duration_ms"),
    )


def recent_errors(records: DataFrame, hours: int = 24) -> DataFrame:
    """ERROR records within ``hours`` before the latest record time, inclusive.

    The latest time is a scalar subquery, evaluated once and inlined.
    """
    latest = records.select(F.max("ts")).scalar()
    return records.where(
        (F.col("level") == "ERROR") & (F.col("ts") >= latest - F.expr(f"INTERVAL {hours} HOURS"))
    ).select("ts", "service", "correlation_id", "user_id", "message")


def lot_request_trace(records: DataFrame, lot: str = "QMON001", service: str = "scoring-api") -> DataFrame:
    """Records of ``service`` whose context names ``lot`` exactly."""
    return records.where((F.col("service") == service) & (F.col("context")["lot_id"] == lot)).select(
        "ts", "level", F.col("context")["wafer_id"].alias("wafer_id"), "correlation_id", "message"
    )


def slow_jobs(records: DataFrame, service: str = "feature-job", min_ms: float = 10000.0) -> DataFrame:
    """Records of ``service`` with a numeric duration above ``min_ms``."""
    return records.where((F.col("service") == service) & (F.col("duration_ms") > min_ms)).select(
        "ts", "correlation_id", "message", "duration_ms"
    )


def errors_by_user(records: DataFrame) -> DataFrame:
    """ERROR records per user: their count and the number of distinct services."""
    return (
        records.where((F.col("level") == "ERROR") & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("errors"), F.count_distinct("service").alias("services"))
    )


_RECORDS_SQL = """
WITH r AS (
  SELECT DISTINCT line FROM service_logs WHERE json_valid(line) AND json_type(line) = 'OBJECT'
)
SELECT CAST(line->>'timestamp' AS TIMESTAMPTZ) AS ts,
       CASE WHEN upper(trim(line->>'level')) = 'WARN' THEN 'WARNING' ELSE upper(trim(line->>'level')) END AS level,
       line->>'service' AS service, line->>'correlation_id' AS correlation_id,
       line->>'user_id' AS user_id, line->>'message' AS message,
       line->'context'->>'lot_id' AS ctx_lot, line->'context'->>'wafer_id' AS ctx_wafer,
       CASE WHEN json_type(line->'duration_ms') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(line->>'duration_ms' AS DOUBLE) END AS duration_ms
FROM r
"""

RECENT_ERRORS_SQL = f"""
WITH p AS ({_RECORDS_SQL})
SELECT ts, service, correlation_id, user_id, message FROM p
WHERE level = 'ERROR' AND ts >= (SELECT max(ts) FROM p) - INTERVAL 24 HOURS
"""

LOT_REQUEST_TRACE_SQL = f"""
WITH p AS ({_RECORDS_SQL})
SELECT ts, level, ctx_wafer AS wafer_id, correlation_id, message FROM p
WHERE service = 'scoring-api' AND ctx_lot = 'QMON001'
"""

SLOW_JOBS_SQL = f"""
WITH p AS ({_RECORDS_SQL})
SELECT ts, correlation_id, message, duration_ms FROM p
WHERE service = 'feature-job' AND duration_ms > 10000
"""

ERRORS_BY_USER_SQL = f"""
WITH p AS ({_RECORDS_SQL})
SELECT user_id, count(*) AS errors, count(DISTINCT service) AS services FROM p
WHERE level = 'ERROR' AND user_id IS NOT NULL GROUP BY user_id
"""
