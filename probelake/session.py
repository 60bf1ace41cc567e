"""A SparkSession configured the way the jobs expect.

Jobs never rely on the session time zone for their results (see
:mod:`probelake.functions.timeparts`), but a UTC session makes displayed
timestamps match the stored ones. Adaptive execution is left on so shuffles are
coalesced and skewed joins are split at run time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(app_name: str = "probelake", master: str | None = None, **conf) -> SparkSession:
    """Create or reuse a session with the defaults above plus ``conf``.

    ``conf`` keys use underscores for dots, e.g. ``spark_checkpoint_dir="s3a://..."``;
    plain Spark keys can also be passed in a ``settings`` dict.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULTS)
    settings.update(conf.pop("settings", {}) or {})
    settings.update({k.replace("_", "."): v for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
