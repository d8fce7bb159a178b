"""Reports: what moved in the ranking, which views were lost, which rankings late views changed, visits and main viewers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank import config, session
from viewrank.functions.keys import group_label
from viewrank.operators import changelog, influence, lateness, ranking, stats, visits, windows
from viewrank.operators.joins import join_null_safe
from viewrank.plans import inputs
from viewrank.plans.batch import TOP_PAGE_COLUMNS
from viewrank.sinks.merge import replace_rankings
from viewrank.sources import tables


def top_pages_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages that entered, left, rose or fell in each gender's top 10 from one minute to the next.

    Every ranking row counts for its own minute and, as the previous rank, for the next one, so a single
    aggregation compares the minutes, those without any view included.
    """
    per_page = stats.window_viewtime(windows.assign_windows(inputs.enriched_views(spark, base_dir), config.MINUTE_WINDOWS))
    ranked = session.materialize(ranking.top_pages(per_page).select("window_start", "window_end", "gender", "pageid", "rank"))
    none = F.lit(None).cast("int")
    now = ranked.select("window_start", "gender", "pageid", none.alias("previous_rank"), "rank")
    before = ranked.select(
        F.col("window_end").alias("window_start"), "gender", "pageid", F.col("rank").alias("previous_rank"), none.alias("rank")
    )
    return (
        now.unionByName(before)
        .groupBy("window_start", "gender", "pageid")
        .agg(F.max("previous_rank").alias("previous_rank"), F.max("rank").alias("rank"))
        .where(~F.col("rank").eqNullSafe(F.col("previous_rank")))
        .select("window_start", "gender", "pageid", group_label().alias("page_key"), "previous_rank", "rank")
    )


def _hour() -> Column:
    # Hours since the epoch, so that they do not depend on the session time zone.
    return F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600).alias("hour")


def view_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the landed views of every hour went: repeated, unmatched, joined, counted in windows or too late.

    ``deliveries = repeats + joined + unmatched``, and ``counted + late`` is ``joined`` times the windows per view.
    """
    landed = tables.read_pageviews(spark, base_dir)
    enriched = session.materialize(inputs.enriched_views(spark, base_dir))
    pairs = windows.assign_windows(lateness.with_stream_time(enriched))
    counts = lateness.counts_in_window()
    hours = [
        landed.groupBy(_hour()).agg(F.count("*").alias("deliveries")),
        changelog.distinct_views(landed).groupBy(_hour()).agg(F.count("*").alias("views")),
        enriched.groupBy(_hour()).agg(F.count("*").alias("joined")),
        pairs.groupBy(_hour()).agg(F.count_if(counts).alias("counted"), F.count_if(~counts).alias("late")),
    ]
    audit = hours[0]
    for more in hours[1:]:
        audit = audit.join(more, "hour", "left")
    return audit.na.fill(0).select(
        "hour",
        "deliveries",
        (F.col("deliveries") - F.col("views")).alias("repeats"),
        "joined",
        (F.col("views") - F.col("joined")).alias("unmatched"),
        "counted",
        "late",
    )


def late_view_corrections(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Corrected top 10 of every published ranking that late views would change, also replaced in the stored table.

    ``table_path`` is a table of published rankings (:mod:`viewrank.sinks.merge`). Without it, the rankings are
    published to a new one first. Only rankings with a late view are compared, and only those that differ are
    replaced, so a second run leaves the table as it is.
    """
    enriched = session.materialize(inputs.enriched_views(spark, base_dir))
    timed = session.materialize(lateness.with_stream_time(enriched))

    def ranked(grace_seconds: int | None = None) -> DataFrame:
        return ranking.top_pages(stats.hopping_page_stats(timed, grace_seconds=grace_seconds)).select(*TOP_PAGE_COLUMNS)

    in_time = session.materialize(ranked(config.GRACE_SECONDS), "in-time")
    if table_path is None:
        table_path = session.new_work_dir(spark, "published-rankings")
        replace_rankings(in_time, table_path)

    _, late = lateness.split_late(windows.assign_windows(timed))
    touched = session.materialize(late.select(*ranking.RANK_GROUP).distinct(), "touched")

    def lists(rows: DataFrame) -> DataFrame:
        return ranking.ranking_arrays(join_null_safe(rows, touched, ranking.RANK_GROUP, "left_semi"))

    before = lists(in_time).select(
        F.col("window_start").alias("late_start"), F.col("gender").alias("late_gender"), F.col("pages").alias("published")
    )
    same = (F.col("window_start") == F.col("late_start")) & F.col("gender").eqNullSafe(F.col("late_gender"))
    changed = lists(ranked()).join(before, same, "left").where(~F.col("pages").eqNullSafe(F.col("published")))
    corrections = session.materialize(ranking.flatten_rankings(changed).select(*TOP_PAGE_COLUMNS), "corrections")
    replace_rankings(corrections, table_path)
    return corrections


def viewer_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every viewer's visits, with entry page, exit page, length and view time, and the viewer's current gender."""
    found = visits.viewer_visits(inputs.views(spark, base_dir))
    genders = inputs.users(spark, base_dir).select(F.col("user_key").alias("userid"), "gender")
    return found.join(genders, "userid", "left").select(
        "userid", "visit_start", "visit_end", "gender", "entry_page", "exit_page", "views", "pages", "total_viewtime"
    )


def ranking_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """The viewer on whom each top-10 place rests most, and where the page would stand without them."""
    views = inputs.enriched_views(spark, base_dir).select("ts", "gender", "pageid", "userid", "viewtime")
    laid = windows.lay_by_page(windows.window_ranges(views))
    return influence.ranking_influence(windows.each_window(laid).select("*", *windows.window_bounds()))
