"""Continuous jobs over the view stream, the user changelog stream and raw topic records.

Each job is a Structured Streaming query with a checkpoint under its work
folder, so a stopped job resumes where it left off. The functions here run
their query to the end of the available input (``availableNow``) and return
the job's result table; ``start_*`` variants leave a query running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewrank import config, session
from viewrank.operators import enrich
from viewrank.plans import inputs
from viewrank.plans.users import merge_user_changes, read_users_table, users_as_recorded
from viewrank.sinks.merge import read_if_exists
from viewrank.sources import records as rec
from viewrank.sources import streams, tables
from viewrank.streaming.incremental import IncrementalTopPages
from viewrank.streaming.live import LiveEnrichedViews, start_live, start_live_ranking


# What identifies a raw record.
RECORD_KEY = ["topic", "partition", "offset"]


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def enriched_view_stream(
    spark: SparkSession,
    base_dir: str,
    users: DataFrame | None = None,
    max_files_per_trigger: int = config.MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """The view stream joined to a users table, repeated deliveries included.

    The users side is a batch DataFrame (stream-static join); by default the
    current users table reduced from the changelog, materialised once so that
    micro-batches do not re-read the whole changelog.
    """
    views = streams.pageview_stream(spark, base_dir, max_files_per_trigger)
    if users is None:
        users = session.materialize(inputs.users(spark, base_dir))
    return enrich.lookup_join(views, users)


def start_top_pages_engine(
    spark: SparkSession,
    base_dir: str,
    work_dir: str,
    modes: tuple[str, ...],
    max_files_per_trigger: int = config.MAX_FILES_PER_TRIGGER,
    available_now: bool = True,
    users_table: str | None = None,
    echo_rows: int = 0,
) -> tuple[StreamingQuery, IncrementalTopPages]:
    """Start the view stream feeding an :class:`IncrementalTopPages` in ``work_dir``.

    Views join the users as they are now. With ``users_table``, the path of a table that
    :func:`start_users_table_stream` keeps current, every micro-batch joins the users as they are then.
    ``echo_rows`` prints that many rows of each batch's results, to watch a job run.
    """
    engine = IncrementalTopPages(work_dir, modes=modes, echo_rows=echo_rows)

    def process(batch: DataFrame, batch_id: int) -> None:
        if users_table:
            # Recorded once, so that a repeated batch sees the users of its first try.
            users = users_as_recorded(batch.sparkSession, users_table, f"{work_dir}/users_read/batch_id={batch_id}")
            batch = enrich.lookup_join_spread(batch, users)
        engine.process_batch(batch, batch_id)

    read = streams.pageview_stream if users_table else enriched_view_stream
    writer = (
        read(spark, base_dir, max_files_per_trigger=max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), engine


def run_top_pages_engine(
    spark: SparkSession,
    base_dir: str,
    work_dir: str,
    modes: tuple[str, ...],
    max_files_per_trigger: int = config.MAX_FILES_PER_TRIGGER,
    users_table: str | None = None,
) -> IncrementalTopPages:
    query, engine = start_top_pages_engine(
        spark, base_dir, work_dir, modes, max_files_per_trigger, users_table=users_table
    )
    _run(query)
    return engine


def top_pages_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Final top-10 pages per gender and window, each window sent once when no view can change it."""
    work = work_dir or session.new_work_dir(spark, "top_pages_stream")
    engine = run_top_pages_engine(spark, base_dir, work, ("final",))
    engine.flush(spark)
    return engine.final_rankings(spark)


def top_pages_updates_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rankings corrected after every micro-batch; the newest ranking of each group."""
    work = work_dir or session.new_work_dir(spark, "top_pages_updates_stream")
    engine = run_top_pages_engine(spark, base_dir, work, ("updates",))
    return engine.latest_rankings(spark)


def throttled_top_pages(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rankings held 60 s of stream time per group before being sent; each group's last emission."""
    work = work_dir or session.new_work_dir(spark, "throttled_top_pages")
    engine = run_top_pages_engine(spark, base_dir, work, ("throttled",))
    engine.flush(spark)
    return engine.last_emissions(spark)


def top_pages_emissions(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every emission of the rate-limited ranking, with the stream time at which it was sent."""
    work = work_dir or session.new_work_dir(spark, "top_pages_emissions")
    engine = run_top_pages_engine(spark, base_dir, work, ("throttled",))
    engine.flush(spark)
    return engine.emissions(spark)


def top_pages_live(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Final top-10 pages where each view sees the users as they stand when it arrives.

    Both tables are read as streams side by side, to their end. User changes are logged up to two hours after their
    time, so views wait that long for them.
    """
    work = work_dir or session.new_work_dir(spark, "top_pages_live")
    query, live = start_live_ranking(
        streams.pageview_stream(spark, base_dir),
        streams.user_change_stream(spark, base_dir),
        work,
        users_delay_seconds=config.USERS_DELAY_SECONDS,
        available_now=True,
    )
    _run(query)
    live.settle(spark)
    live.ranking.flush(spark)
    return live.ranking.final_rankings(spark)


def page_stats_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Page statistics as a stream of per-key updates; the last update of each key."""
    work = work_dir or session.new_work_dir(spark, "page_stats_stream")
    engine = run_top_pages_engine(spark, base_dir, work, ())
    return engine.page_stats(spark)


def page_stats_merge(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """The stored page-statistics table after merging every micro-batch's changed keys."""
    work = work_dir or session.new_work_dir(spark, "page_stats_merge")
    engine = run_top_pages_engine(spark, base_dir, work, ())
    return engine.page_stats(spark)


def page_stats_compaction(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Statistics of closed windows, folded from the per-batch updates into one partition an hour."""
    work = work_dir or session.new_work_dir(spark, "page_stats_compaction")
    engine = run_top_pages_engine(spark, base_dir, work, ())
    engine.compact(spark)
    # Hours since the epoch, so that they do not depend on the session time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("window_start") / 3600) * 3600)
    return engine.closed_stats(spark).select(
        hour.alias("hour"), "window_start", "gender", "pageid", "total_viewtime", "unique_users"
    )


# ---------------------------------------------------------------- users


def start_users_table_stream(
    spark: SparkSession,
    base_dir: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int = config.MAX_FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the users table at ``table_path`` current from the user changelog stream."""
    changes = streams.user_change_stream(spark, base_dir, max_files_per_trigger)
    writer = (
        changes.writeStream.foreachBatch(lambda df, _batch_id: merge_user_changes(df, table_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def users_latest_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """The current users table maintained from the changelog stream."""
    work = work_dir or session.new_work_dir(spark, "users_latest_stream")
    _run(start_users_table_stream(spark, base_dir, f"{work}/users", f"{work}/checkpoint"))
    return read_users_table(spark, f"{work}/users")


def enriched_views_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Views enriched with their viewer as the user changelog has them when the view arrives.

    Both streams run side by side, and enriched views are written continuously. However late a view is, it is enriched,
    once; later changes of a user do not revise it.
    """
    work = work_dir or session.new_work_dir(spark, "enriched_views_stream")
    live = LiveEnrichedViews(work, config.USERS_DELAY_SECONDS)
    _run(start_live(streams.pageview_stream(spark, base_dir), streams.user_change_stream(spark, base_dir), live, available_now=True))
    live.settle(spark)
    return live.enriched(spark)


# ---------------------------------------------------------------- raw topic records


def top_pages_topic_stream(
    spark: SparkSession, base_dir: str, work_dir: str | None = None, records: DataFrame | None = None
) -> DataFrame:
    """The whole job on raw topic records, continuously: decode, users, lateness cut, ranking, keyed output.

    Two queries read the record stream: one keeps the users table from the
    users topic (a replicated table, so repeated records are harmless), one
    decodes views and feeds the incremental ranking
    in ``final`` mode, which writes keyed records. Invalid records of both
    topics are written, with their reason, under ``quarantine``.

    ``records`` is any stream with the columns of a topic dump, such as
    :func:`viewrank.sources.streams.kafka_record_stream`; by default the dump in ``base_dir``.
    """
    work = work_dir or session.new_work_dir(spark, "top_pages_topic_stream")
    registry = rec.load_registry(tables.read_schema_registry(spark, base_dir))
    users_path = f"{work}/users"

    def users_batch(batch: DataFrame, batch_id: int) -> None:
        found = batch.where(F.col("topic") == "users").dropDuplicates(RECORD_KEY)
        checked = rec.check_records(found, registry)
        rec.quarantined(checked).write.mode("overwrite").parquet(f"{work}/quarantine/topic=users/batch_id={batch_id}")
        merge_user_changes(rec.change_rows(checked), users_path)

    raw = streams.topic_record_stream(spark, base_dir) if records is None else records
    _run(
        raw.writeStream.foreachBatch(users_batch)
        .option("checkpointLocation", f"{work}/users_checkpoint")
        .trigger(availableNow=True)
        .start()
    )

    engine = IncrementalTopPages(f"{work}/ranking", modes=("final",), keyed_records=True)

    def views_batch(batch: DataFrame, batch_id: int) -> None:
        checked = rec.check_records(batch.dropDuplicates(RECORD_KEY), registry)
        rec.quarantined(checked).write.mode("overwrite").parquet(
            f"{work}/quarantine/topic=pageviews/batch_id={batch_id}"
        )
        views = rec.view_rows(checked)
        users = read_if_exists(batch.sparkSession, users_path)
        users = read_users_table(batch.sparkSession, users_path) if users is not None else None
        if users is None:
            return
        engine.process_batch(enrich.lookup_join(views, users), batch_id)

    _run(
        raw.where(F.col("topic") == "pageviews")
        .writeStream.foreachBatch(views_batch)
        .option("checkpointLocation", f"{work}/views_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    engine.flush(spark)
    return engine.final_rankings(spark)
