"""Batch jobs over the landed tables.

Every job reads the views and the user changelog with their declared
schemas, removes repeated deliveries, and builds on the same operators:
lookup join, window assignment, two-level aggregation and top-k ranking.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank import config, schemas, session
from viewrank.functions.keys import output_key, top_page_value
from viewrank.operators import changelog, enrich, lateness, ranking, stats, updates, windows
from viewrank.plans import inputs
from viewrank.sinks.merge import read_rankings, replace_rankings
from viewrank.sinks.tables import write_keyed_records, write_table
from viewrank.sources import tables

TOP_PAGE_COLUMNS = ("window_start", "gender", "rank", "pageid", "total_viewtime", "unique_users")
STATS_COLUMNS = ("window_start", "window_end", "gender", "pageid", "total_viewtime", "unique_users")


# ---------------------------------------------------------------- inputs


def pageview_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed page views with their declared schema, repeated deliveries removed.

    A part file that lacks a column is an error.
    """
    landed = tables.read_pageviews(spark, base_dir)
    nullable = [c for c in landed.columns if c not in schemas.PAGEVIEWS_FILLED]
    tables.check_part_files(landed, schemas.PAGEVIEWS, nullable, "pageviews")
    raw = tables.require_values(landed, schemas.PAGEVIEWS_FILLED)
    return changelog.distinct_views(raw, tuple(raw.columns))


def users_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current users table: latest change per key, tombstoned keys removed."""
    return inputs.users(spark, base_dir)


def user_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user's profile versions with ``[valid_from, valid_to)`` intervals."""
    return changelog.user_versions(tables.read_user_changes(spark, base_dir)).select(
        "user_key", "seq", "valid_from", "valid_to", "deleted", "userid", "regionid", "gender"
    )


# ---------------------------------------------------------------- joins


def lookup_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views enriched with their viewer's current gender and user id."""
    return inputs.enriched_views(spark, base_dir)


def unmatched_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views the user lookup drops, for counting and inspecting join misses."""
    return enrich.unmatched_views(inputs.views(spark, base_dir), inputs.users(spark, base_dir))


def join_misses_by_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views dropped by the user lookup per hour and cause, with their view time.

    Causes: null id, empty id, deleted user, a case or white-space variant of
    a live key, or an unknown user. Counts are over distinct views.
    """
    changes = tables.read_user_changes(spark, base_dir)
    users = changelog.latest_users(changes)
    missed = enrich.unmatched_views(inputs.views(spark, base_dir), users)
    classified = enrich.classify_misses(missed, users, changelog.tombstoned_keys(changes))
    # Hours since the epoch, so buckets do not depend on the session time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600)
    return classified.groupBy(hour.alias("hour"), "reason").agg(
        F.count("*").alias("views"), F.sum("viewtime").alias("viewtime")
    )


def versioned_lookup_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views enriched with the viewer's profile as it was at the view's time."""
    return inputs.enriched_views_as_of(spark, base_dir)


# ---------------------------------------------------------------- windows and statistics


def hopping_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every view once per hopping window that contains it."""
    return windows.assign_windows(inputs.views(spark, base_dir)).select("seq", "window_start", "window_end")


def _windowed(spark: SparkSession, base_dir: str, spec: config.HoppingWindows = config.DEFAULT_WINDOWS) -> DataFrame:
    return windows.assign_windows(inputs.enriched_views(spark, base_dir), spec)


def window_viewtime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total view time per (window, gender, page)."""
    return stats.window_viewtime(_windowed(spark, base_dir)).select(
        "window_start", "window_end", "gender", "pageid", "total_viewtime"
    )


def window_unique_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct viewers per (window, gender, page)."""
    return stats.hopping_page_stats(inputs.enriched_views(spark, base_dir)).select(
        "window_start", "window_end", "gender", "pageid", "unique_users"
    )


def page_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total view time and the sorted set of distinct viewers per (window, gender, page)."""
    return stats.hopping_page_stats(inputs.enriched_views(spark, base_dir), with_users=True).select(*STATS_COLUMNS, "users")


def approx_unique_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct viewers per (window, gender, page), 2% relative standard error."""
    return stats.approx_unique_users(inputs.enriched_views(spark, base_dir)).select(
        "window_start", "gender", "pageid", "unique_users"
    )


# ---------------------------------------------------------------- rankings


def rank_pages(
    enriched: DataFrame,
    spec: config.HoppingWindows = config.DEFAULT_WINDOWS,
    k: int = config.TOP_K,
    approx: bool = False,
    sliced: bool = False,
) -> DataFrame:
    """The ranking: top ``k`` pages per (window, gender) from enriched views.

    ``sliced`` sums views by slices that overlapping windows share. It shuffles fewer rows where viewers
    return to a page within a window, as they do in long windows.
    """
    if sliced:
        per_page = stats.sliced_page_stats(enriched, spec)
    elif approx:
        per_page = stats.approx_page_stats(enriched, spec)
    else:
        per_page = stats.hopping_page_stats(enriched, spec)
    return ranking.top_pages(per_page, k).select(*TOP_PAGE_COLUMNS)


def top_pages_by_gender(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Top 10 pages per gender in every 60 s window advancing 10 s, written as a table."""
    ranked = rank_pages(inputs.enriched_views(spark, base_dir))
    out = output_dir or session.new_work_dir(spark, "top_pages_by_gender")
    return write_table(ranked, out)


def top_pages_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 pages per gender over day-long windows advancing every four hours."""
    return rank_pages(inputs.enriched_views(spark, base_dir), config.DAILY_WINDOWS, sliced=True)


def minute_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 pages per gender for every whole-minute window."""
    return rank_pages(inputs.enriched_views(spark, base_dir), config.MINUTE_WINDOWS)


def top_pages_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 pages per gender and window, each view seeing its viewer's profile as of its time."""
    return rank_pages(inputs.enriched_views_as_of(spark, base_dir))


def approx_top_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ranking with approximate distinct viewers (ranks and totals stay exact)."""
    return rank_pages(inputs.enriched_views(spark, base_dir), approx=True)


def ranking_arrays(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ordered top-10 list per (window, gender), before it is flattened to rows."""
    return ranking.ranking_arrays(rank_pages(inputs.enriched_views(spark, base_dir)))


def top_page_records(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The ranking as keyed output records: ``<window start>:<gender>`` and a JSON value."""
    ranked = rank_pages(inputs.enriched_views(spark, base_dir))
    records = ranked.select(
        output_key().alias("out_key"), top_page_value().alias("value"), "window_start", "rank"
    )
    out = output_dir or session.new_work_dir(spark, "top_page_records")
    write_keyed_records(records, out)
    return spark.read.schema(records.schema).parquet(out)


def backfill_top_pages(
    spark: SparkSession,
    base_dir: str,
    table_path: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Recompute the ranking of windows starting in ``[start, end)`` and replace them in a table.

    ``start`` and ``end`` without a time zone are read as UTC.

    Only views that can fall in those windows are read (the time filter
    reaches the Parquet scan). Rankings that the range no longer has are removed from the
    table; those outside stay. Running the same backfill again, also after one that was
    interrupted, gives the same table (:func:`viewrank.sinks.merge.read_rankings`).
    Open bounds mean the whole history.
    """
    # Bounds without a zone are UTC, whatever the session time zone.
    start = start.replace(tzinfo=timezone.utc) if start is not None and start.tzinfo is None else start
    end = end.replace(tzinfo=timezone.utc) if end is not None and end.tzinfo is None else end
    spec = config.DEFAULT_WINDOWS
    v = inputs.views(spark, base_dir)
    if start is not None:
        v = v.where(F.col("ts") >= F.lit(start))
    if end is not None:
        v = v.where(F.col("ts") < F.lit(end) + F.expr(f"INTERVAL {spec.size_seconds} SECONDS"))
    enriched = enrich.lookup_join(v, inputs.users(spark, base_dir))
    ranked = rank_pages(enriched, spec)
    in_range = F.lit(True)
    if start is not None:
        in_range = in_range & (F.col("window_start") >= F.lit(start))
    if end is not None:
        in_range = in_range & (F.col("window_start") < F.lit(end))
    replace_rankings(ranked.where(in_range), table_path, in_range)
    return read_rankings(spark, table_path).where(in_range)


def top_pages_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill of the ranking over the whole history into a fresh stored table."""
    table = session.new_work_dir(spark, "top_pages_backfill")
    return backfill_top_pages(spark, base_dir, table).select(*TOP_PAGE_COLUMNS)


# ---------------------------------------------------------------- lateness and changelogs


def counted_and_late(spark: SparkSession, base_dir: str, grace_seconds: int = config.GRACE_SECONDS):
    """(counted, late) (view, window) pairs of enriched views replayed in arrival order.

    The enriched views feed both sides of the stream-time scan, so they are
    materialised once rather than joined twice.
    """
    enriched = session.materialize(inputs.enriched_views(spark, base_dir))
    timed = lateness.with_stream_time(enriched)
    return lateness.split_late(windows.assign_windows(timed), grace_seconds)


def late_views(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Side output of (view, window) pairs that arrive too late to count, written as a table."""
    _, late = counted_and_late(spark, base_dir)
    side = late.select("seq", "ts", "window_start", "window_end", "stream_time")
    out = output_dir or session.new_work_dir(spark, "late_views")
    return write_table(side, out)


def page_stats_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running total and viewer count of every window key after each counted view."""
    enriched = session.materialize(inputs.enriched_views(spark, base_dir))
    return updates.hopping_stats_changelog(lateness.with_stream_time(enriched))
