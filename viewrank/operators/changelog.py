"""Changelog reductions: repeated deliveries, the latest row per key, version histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.operators.scan import next_value

PROFILE_FIELDS = ("registertime", "userid", "regionid", "gender")


VIEW_COLUMNS = ("seq", "ts", "userid", "pageid", "viewtime")


def distinct_views(views: DataFrame, columns: tuple[str, ...] = VIEW_COLUMNS) -> DataFrame:
    """One row per view, keeping ``columns``.

    Rows sharing a ``seq`` are exact copies (repeated deliveries of one
    view), so a plain ``distinct`` over the columns a job needs removes them.
    It runs as a hash aggregation with a map-side step and lets column
    pruning reach the scan; grouping by ``seq`` alone would have to carry
    the other columns through ``first()``, which Spark can only sort-aggregate.
    """
    return views.select(*columns).distinct()


def latest_users(changes: DataFrame) -> DataFrame:
    """The current users table: per non-null ``user_key``, the change of highest ``seq``.

    Keys whose latest change is a tombstone (null profile) are left out. Keys
    compare exactly, so ``''`` is a key like any other. Runs as one
    aggregation with a map-side partial step, so a key with many changes
    does not load one task.
    """
    latest = (
        changes.where(F.col("user_key").isNotNull())
        .groupBy("user_key")
        .agg(F.max_by(F.struct("seq", "ts", "profile"), "seq").alias("last"))
    )
    return latest.where(F.col("last.profile").isNotNull()).select(
        "user_key",
        F.col("last.seq").alias("seq"),
        F.col("last.ts").alias("ts"),
        *[F.col(f"last.profile.{f}").alias(f) for f in PROFILE_FIELDS],
    )


def tombstoned_keys(changes: DataFrame) -> DataFrame:
    """Keys whose latest change is a tombstone (deleted users)."""
    latest = (
        changes.where(F.col("user_key").isNotNull())
        .groupBy("user_key")
        .agg(F.max_by(F.col("profile").isNull(), "seq").alias("deleted"))
    )
    return latest.where(F.col("deleted")).select("user_key")


def user_versions(changes: DataFrame, block_seconds: int = 3600) -> DataFrame:
    """Each user's profile history with validity intervals ``[valid_from, valid_to)``.

    Changes of a key are ordered by ``(ts, seq)``; ``valid_to`` is the next
    change's ``ts`` (null for the last). A tombstone is a version with
    ``deleted`` true and null fields. Equal time stamps give empty intervals.
    Keys are split into ``block_seconds`` blocks of time for the ordering, so a
    key with a very long history is still ordered in parallel.
    """
    distinct = changes.where(F.col("user_key").isNotNull()).dropDuplicates(["seq"])
    block = F.floor(F.unix_micros("ts") / F.lit(block_seconds * 1_000_000))
    with_next = next_value(distinct, ["user_key"], ["ts", "seq"], "ts", "valid_to", block)
    return with_next.select(
        "user_key",
        "seq",
        F.col("ts").alias("valid_from"),
        "valid_to",
        F.col("profile").isNull().alias("deleted"),
        *[F.col(f"profile.{f}").alias(f) for f in PROFILE_FIELDS],
    )
