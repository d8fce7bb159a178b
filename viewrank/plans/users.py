"""Keeping a stored users table current from the user changelog.

The table holds the changes themselves, reduced per merge, and readers take the newest of each key.
Merges therefore may repeat, overlap or come in any order, and readers may run beside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank import session
from viewrank.operators.changelog import PROFILE_FIELDS
from viewrank.sinks.merge import newest_by_key, read_if_exists
from viewrank.sources import tables

USER_COLUMNS = ("user_key", "seq", "ts", *PROFILE_FIELDS)


def merge_user_changes(changes: DataFrame, table_path: str) -> None:
    """Merge a batch of user changes into the stored table: upserts, and deletes on tombstones.

    Changes with a null key are skipped. Safe to repeat, and merging the
    changelog in several ranges gives the same table as one run.
    """
    rows = changes.where(F.col("user_key").isNotNull()).select(
        "user_key",
        "seq",
        "ts",
        F.col("profile").isNull().alias("deleted"),
        *[F.col(f"profile.{f}").alias(f) for f in PROFILE_FIELDS],
    )
    newest_by_key(rows, "user_key", "seq").write.mode("append").parquet(table_path)


def compact_users(spark: SparkSession, table_path: str, compacted_path: str) -> None:
    """Write a stored users table anew with one row per key, for a table that has taken many merges."""
    newest_by_key(spark.read.parquet(table_path), "user_key", "seq").write.parquet(compacted_path)


def read_users_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Current users in a stored table: one row per live key."""
    current = newest_by_key(spark.read.parquet(table_path), "user_key", "seq")
    return current.where(~F.col("deleted")).select(*USER_COLUMNS)


def users_as_recorded(spark: SparkSession, table_path: str, record_path: str) -> DataFrame:
    """Current users in a stored table, always as they were when this was first called with ``record_path``.

    The table only grows by files, so its files at that moment are its state. Their names are recorded before anything is
    read, and a repeated micro-batch reads the same ones.
    """
    recorded = read_if_exists(spark, record_path)
    if recorded is None:
        files = spark.read.parquet(table_path).inputFiles()
        spark.createDataFrame([(f,) for f in files], "file string").coalesce(1).write.parquet(record_path)
        recorded = spark.read.parquet(record_path)
    files = [r["file"] for r in recorded.collect()]
    current = newest_by_key(spark.read.parquet(*files), "user_key", "seq")
    return current.where(~F.col("deleted")).select(*USER_COLUMNS)


def users_upsert(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the whole user changelog into a stored users table and return the table."""
    table = table_path or session.new_work_dir(spark, "users_table")
    merge_user_changes(tables.read_user_changes(spark, base_dir), table)
    return read_users_table(spark, table)
