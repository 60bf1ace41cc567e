"""Helpers to run the plain-SQL statements of the operators modules over a
set of source tables, for checking results against an independent engine.

The wafer feature statement is composed in front of statements that read the
``wafer_features`` view, so each statement stands alone.
"""

from __future__ import annotations

from pathlib import Path

WAFER_FEATURES_SQL = (Path(__file__).parent / "wafer_features.sql").read_text()


def over_wafer_features(sql: str) -> str:
    """``sql`` with the wafer feature table defined in front of it."""
    return f"WITH wafer_features AS (\n{WAFER_FEATURES_SQL}\n)\nSELECT * FROM (\n{sql}\n)"
