"""The changelog of page statistics: running values of every window key after each view."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewrank.config import DEFAULT_WINDOWS, GRACE_SECONDS, HoppingWindows
from viewrank.operators.scan import DEFAULT_BLOCK_ROWS, running_aggregate
from viewrank.operators.windows import PAGE_WINDOW, each_window, lay_by_page, window_bounds, window_ranges

KEY = ("window_start", "gender", "pageid")


def page_stats_changelog(counted: DataFrame, block_size: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One row per counted (view, window), in arrival order, with the key's running statistics.

    ``total_viewtime`` is the running sum of ``viewtime`` and ``unique_users``
    the running number of distinct viewers, both over the key's counted views
    up to and including this one. A viewer counts from their first view of
    the key: one aggregation per (key, viewer) finds it, and a marker row at
    that ``seq`` is added to the scan (same ``seq`` as the view, so the view's
    running value includes it). Neither step holds a whole key in one task,
    and no join back to the views is needed. ``counted`` is read twice;
    materialise it first when it is expensive to recompute.
    """
    views = counted.select(
        *KEY, "seq", "viewtime", F.lit(0).cast("long").alias("__first"), F.lit(True).alias("__view")
    )
    firsts = (
        counted.where(F.col("userid").isNotNull())
        .groupBy(*KEY, "userid")
        .agg(F.min("seq").alias("seq"))
        .select(
            *KEY, "seq", F.lit(0).cast("long").alias("viewtime"), F.lit(1).cast("long").alias("__first"),
            F.lit(False).alias("__view"),
        )
    )
    running = running_aggregate(
        views.unionByName(firsts),
        "seq",
        {"total_viewtime": "viewtime", "unique_users": "__first"},
        how="sum",
        partition_cols=KEY,
        block_size=block_size,
    )
    return running.where(F.col("__view")).select("seq", *KEY, "total_viewtime", "unique_users")


def hopping_stats_changelog(
    timed: DataFrame, windows: HoppingWindows = DEFAULT_WINDOWS, grace_seconds: int = GRACE_SECONDS
) -> DataFrame:
    """:func:`page_stats_changelog` of views with their ``stream_time``, shuffling each view once and not once per window.

    Views are dealt to the windows that they are in time for where a page's views of a block of time lie together. The
    running values are taken there, so a page that takes most views of a short time loads that task.
    """
    views = timed.select("seq", "ts", "gender", "pageid", "userid", "viewtime", "stream_time")
    ranges = window_ranges(views, windows, grace_seconds).drop("ts", "stream_time")
    viewer = Window.partitionBy(*PAGE_WINDOW, "userid").orderBy("seq")
    so_far = Window.partitionBy(*PAGE_WINDOW).orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_new = F.col("userid").isNotNull() & (F.row_number().over(viewer) == 1)
    rows = each_window(lay_by_page(ranges)).withColumn("is_new", is_new)
    return rows.select(
        "seq",
        window_bounds(windows)[0],
        "gender",
        "pageid",
        F.sum("viewtime").over(so_far).alias("total_viewtime"),
        F.count_if("is_new").over(so_far).alias("unique_users"),
    )
