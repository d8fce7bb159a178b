"""The inputs every job starts from: distinct views, the users table, enriched views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewrank.operators import changelog, enrich
from viewrank.sources import tables


def views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed page views, one row per ``seq``."""
    return changelog.distinct_views(tables.read_pageviews(spark, base_dir))


def users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current users table reduced from the user changelog."""
    return changelog.latest_users(tables.read_user_changes(spark, base_dir))


def enriched_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views joined to their viewer's current profile."""
    return enrich.lookup_join(views(spark, base_dir), users(spark, base_dir))


def enriched_views_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views joined to their viewer's profile as it was at the view's time."""
    return enrich.as_of_join(tables.read_pageviews(spark, base_dir), tables.read_user_changes(spark, base_dir))
