"""Jobs relating parametric tests to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probelake.operators import correlation
from probelake.plans.features import die_table
from probelake.sources import tables


def test_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top correlated test pairs per lot."""
    return correlation.test_correlations(die_table(spark, data_dir))


def test_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities of tests that vary together on each device."""
    return correlation.test_communities(die_table(spark, data_dir))


def test_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of strongly correlated tests."""
    return correlation.test_clusters(correlation.test_correlations(die_table(spark, data_dir)))


def failure_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hop counts from failing tests through the correlation graph."""
    die = die_table(spark, data_dir)
    limits = tables.read_table(spark, data_dir, "test_limits")
    pairs = correlation.test_correlations(die)
    return correlation.failure_paths(pairs, correlation.failing_tests(die, limits))
