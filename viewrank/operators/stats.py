"""Per-window page statistics: total view time and distinct viewers.

Exact distinct counts run as two aggregations: first per (window, gender,
page, viewer), then per (window, gender, page). Both have a map-side partial
step, and the first one spreads a hot page over its viewers, so a page
holding a large share of all views still aggregates in parallel.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrank.config import APPROX_RSD, DEFAULT_WINDOWS, HoppingWindows
from viewrank.operators.windows import PAGE_BLOCK, PAGE_WINDOW, each_window, lay_by_page, window_bounds, window_ranges

WINDOW_KEY = ("window_start", "window_end", "gender", "pageid")


def viewer_totals(windowed: DataFrame) -> DataFrame:
    """View time per (window, gender, page, viewer): the first, viewer-level aggregation."""
    return windowed.groupBy(*WINDOW_KEY, "userid").agg(F.sum("viewtime").alias("viewtime"))


def window_viewtime(windowed: DataFrame) -> DataFrame:
    """Total view time per (window, gender, page)."""
    return windowed.groupBy(*WINDOW_KEY).agg(F.sum("viewtime").alias("total_viewtime"))


def window_unique_users(windowed: DataFrame) -> DataFrame:
    """Exact number of distinct profile ``userid`` per (window, gender, page)."""
    viewers = windowed.select(*WINDOW_KEY, "userid").distinct()
    return viewers.groupBy(*WINDOW_KEY).agg(F.count("userid").alias("unique_users"))


def page_stats(windowed: DataFrame, with_users: bool = False) -> DataFrame:
    """Total view time and exact distinct viewers per (window, gender, page).

    With ``with_users`` the sorted set of distinct viewers is added as
    ``users``, the form in which the job's aggregate record holds it.
    """
    aggs = [
        F.sum("viewtime").alias("total_viewtime"),
        F.count("userid").alias("unique_users"),
    ]
    if with_users:
        aggs.append(F.array_sort(F.collect_list("userid")).alias("users"))
    return viewer_totals(windowed).groupBy(*WINDOW_KEY).agg(*aggs)


def hopping_page_stats(
    views: DataFrame,
    windows: HoppingWindows = DEFAULT_WINDOWS,
    with_users: bool = False,
    grace_seconds: int | None = None,
) -> DataFrame:
    """:func:`page_stats` of views not yet dealt to windows, shuffling each view once and not once per window.

    With ``grace_seconds``, a view counts only in the windows that it is in time for by its ``stream_time``.
    """
    columns = ["ts", "gender", "pageid", "userid", "viewtime"] + ["stream_time"] * (grace_seconds is not None)
    ranges = window_ranges(views.select(*columns), windows, grace_seconds).drop("ts", "stream_time")
    return laid_page_stats(lay_by_page(ranges), windows, with_users)


def laid_page_stats(laid: DataFrame, windows: HoppingWindows, with_users: bool = False, **more: Column) -> DataFrame:
    """Page statistics of views that :func:`viewrank.operators.windows.lay_by_page` has brought together.

    In the order of their first window, a viewer's views bring them anew to the windows after the last one
    reached before. So viewers are counted while the windows are listed, and no set of them is held. ``more`` adds aggregates.
    """
    earlier = Window.partitionBy(*PAGE_BLOCK, "userid").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    rows = each_window(laid.withColumn("reached", F.max("last").over(earlier)))
    is_new = F.col("userid").isNotNull() & (F.col("reached").isNull() | (F.col("start") > F.col("reached")))
    aggs = {"total_viewtime": F.sum("viewtime"), "unique_users": F.count_if(is_new)}
    if with_users:
        aggs["users"] = F.array_sort(F.collect_list(F.when(is_new, F.col("userid"))))
    aggs |= more
    found = rows.groupBy(*PAGE_WINDOW).agg(*[agg.alias(name) for name, agg in aggs.items()])
    return found.select(*window_bounds(windows), "gender", "pageid", *aggs)


def viewer_map(users: str = "users"):
    """The viewer set as a map from viewer id to true, the aggregate record's own form of a set."""
    return F.map_from_arrays(F.col(users), F.transform(F.col(users), lambda _: F.lit(True)))


def sketch_log2_buckets(rsd: float) -> int:
    """Smallest HyperLogLog size (log2 of the bucket count) with standard error at most ``rsd``.

    The standard error of an HLL sketch with 2^k buckets is about 1.04 / sqrt(2^k).
    """
    k = 4
    while 1.04 / math.sqrt(2**k) > rsd:
        k += 1
    if k > 21:
        raise ValueError(f"relative standard error {rsd} is too small for a sketch")
    return k


def viewer_sketch(rsd: float = APPROX_RSD) -> Column:
    """Aggregate: a mergeable sketch of the distinct non-null ``userid``."""
    # Sketches skip empty strings, but '' is a real viewer id: prefix every id.
    return F.hll_sketch_agg(F.concat(F.lit("u"), F.col("userid")), sketch_log2_buckets(rsd))


def sketch_estimate(sketch: Column | str) -> Column:
    """The number of distinct viewers in a sketch."""
    return F.round(F.hll_sketch_estimate(sketch)).cast("long")


def approx_page_stats(
    views: DataFrame, windows: HoppingWindows = DEFAULT_WINDOWS, rsd: float = APPROX_RSD
) -> DataFrame:
    """Total view time and approximate distinct viewers in one aggregation, over hopping windows.

    Distinct viewers come from HyperLogLog sketches (Apache DataSketches,
    ``hll_sketch_agg``) sized for ``rsd``. The sketches start as short exact
    lists and grow to the full bucket array only for keys with many viewers,
    so the many small keys stay cheap. Views are shuffled once, before they are dealt to windows, and are not ordered by
    viewer as in :func:`hopping_page_stats`. A key with at least one viewer reports at least 1.

    Each view brings a sketch to each of its windows, many times its own bytes. So all shuffle partitions are kept:
    joined to larger ones by their bytes, as adaptive execution does, they would not fit in memory.
    """
    estimate = sketch_estimate(viewer_sketch(rsd))
    tasks = int(views.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = lay_by_page(window_ranges(views.select("ts", "gender", "pageid", "userid", "viewtime"), windows), tasks)
    found = each_window(laid).groupBy(*PAGE_WINDOW).agg(
        F.sum("viewtime").alias("total_viewtime"),
        F.when(F.count("userid") > 0, F.greatest(estimate, F.lit(1))).otherwise(F.lit(0)).alias("unique_users"),
    )
    return found.select(*window_bounds(windows), "gender", "pageid", "total_viewtime", "unique_users")


def approx_unique_users(
    views: DataFrame, windows: HoppingWindows = DEFAULT_WINDOWS, rsd: float = APPROX_RSD
) -> DataFrame:
    """Approximate distinct profile ``userid`` per (window, gender, page)."""
    return approx_page_stats(views, windows, rsd).drop("total_viewtime")


def sliced_page_stats(enriched: DataFrame, windows: HoppingWindows) -> DataFrame:
    """:func:`page_stats` of hopping windows, from sums by slice that overlapping windows share.

    A slice is as long as the windows' advance. Views are first summed per (slice, gender, page, viewer), and each sum goes
    to the windows over its slice only after the viewer-level shuffles, which so carry one row where windowed views carry one for
    each window. A viewer counts in a window with the first slice that has them: in windows that start after their slice before.
    """
    micros, per_event = windows.advance_seconds * 1_000_000, windows.per_event
    slices = enriched.groupBy(
        F.floor(F.unix_micros("ts") / micros).alias("slice"), "gender", "pageid", "userid"
    ).agg(F.sum("viewtime").alias("viewtime"))
    before = F.lag("slice").over(Window.partitionBy("gender", "pageid", "userid").orderBy("slice"))
    starts = F.explode(F.sequence(F.col("slice") - (per_event - 1), F.col("slice")))
    first_here = F.col("userid").isNotNull() & (F.col("before").isNull() | (F.col("before") < F.col("start")))
    stats = (
        slices.withColumn("before", before)
        .select("gender", "pageid", "userid", "viewtime", "before", starts.alias("start"))
        .groupBy("start", "gender", "pageid")
        .agg(F.sum("viewtime").alias("total_viewtime"), F.count_if(first_here).alias("unique_users"))
    )
    start = F.timestamp_micros(F.col("start") * micros)
    return stats.select(
        start.alias("window_start"),
        (start + F.expr(f"INTERVAL {windows.size_seconds} SECONDS")).alias("window_end"),
        "gender", "pageid", "total_viewtime", "unique_users",
    )
