"""When rate-limited rankings are sent, and what they hold.

The first update of a (window, gender) starts a hold at the stream time of its view. The hold ends with the first view
that brings stream time ``hold`` further, and the ranking is sent as it stands with that view. The next
update after it starts the next hold. All of this follows the order of the views alone, so the log of rankings sent is the same
however the views are cut into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrank.operators.joins import join_null_safe
from viewrank.operators.scan import block_size_for, running_aggregate
from viewrank.operators.windows import PAGE_BLOCK, PAGE_WINDOW, each_window

# Views are brought together by this to find the holds of their groups.
GROUP_BLOCK = ["block", "gender"]
GROUP = [*GROUP_BLOCK, "start"]
NEVER = (1 << 63) - 1


def hold_starts(views: DataFrame, held: DataFrame, hold_us: int) -> DataFrame:
    """When each hold of each group began: ``block, gender, start, n, since_us``.

    ``views`` are rows of :func:`viewrank.operators.windows.window_ranges` with the stream time in microseconds that each
    view found (``before_us``) and left (``time_us``); ``held`` has the groups already on hold (``since_us``). A hold is over for a
    view that found stream time at its end or later, so the next such view of the group begins another.

    Views are shuffled once, before they are dealt to windows. A group is reduced to one update per stream time, so its list is
    bounded by the clock and not by the number of its views.
    """
    updates = views.select(*GROUP_BLOCK, "first", "last", "time_us", "before_us", F.lit(True).alias("is_new")).unionByName(
        held.select(
            *GROUP_BLOCK,
            F.col("start").alias("first"),
            F.col("start").alias("last"),
            F.col("since_us").alias("time_us"),
            F.lit(None).cast("long").alias("before_us"),
            F.lit(False).alias("is_new"),
        )
    )
    per_time = (
        each_window(updates.repartition(*GROUP_BLOCK))
        .groupBy(*GROUP, "time_us", "is_new")
        .agg(F.max("before_us").alias("before_us"))
    )
    found = per_time.groupBy(*GROUP).agg(F.sort_array(F.collect_list(F.struct("time_us", "is_new", "before_us"))).alias("updates"))
    return found.select(*GROUP, F.posexplode(_chain(F.col("updates"), hold_us)).alias("n", "since_us"))


def _chain(updates: Column, hold_us: int) -> Column:
    """When the holds of one group began, from its updates in order."""
    start = F.array().cast("array<bigint>")

    def add(begun: Column, update: Column) -> Column:
        goes_on = update["before_us"] < F.get(begun, F.size(begun) - 1) + hold_us
        return F.when(goes_on, begun).otherwise(F.concat(begun, F.array(update["time_us"])))

    return F.aggregate(updates, start, add)


def with_ends(begun: DataFrame, views: DataFrame, hold_us: int) -> DataFrame:
    """Add the view that ends each hold (``ends_us, ends_seq``), null when none does yet.

    It is the first view that leaves stream time at the end of the hold or later. Looking for it is a running maximum over
    times in falling order, so it runs in blocks like every other scan.
    """
    steps = views.where(F.col("before_us").isNull() | (F.col("time_us") > F.col("before_us")))
    falling = (-F.col("time_us")).alias("order")
    rows = steps.select(falling, F.struct((-F.col("time_us")).alias("time"), "seq").alias("step")).unionByName(
        begun.select("since_us").distinct().withColumn("order", -(F.col("since_us") + hold_us)), allowMissingColumns=True
    )
    found = running_aggregate(rows, "order", {"next": "step"}, how="max", block_size=block_size_for(rows, "order"))
    ends = found.where(F.col("since_us").isNotNull()).select(
        "since_us", (-F.col("next.time")).alias("ends_us"), F.col("next.seq").alias("ends_seq")
    )
    return begun.join(ends, "since_us")


def stats_when_sent(ended: DataFrame, views: DataFrame, hold_us: int, per_event: int) -> DataFrame:
    """Page statistics of each group at the end of each of its holds ``n``, one row per (hold, page).

    ``ended`` has the holds that end, and ``views`` all views so far as rows of :func:`viewrank.operators.windows.window_ranges`,
    each in at most ``per_event`` windows. ``before_us`` is the stream time that a view found, null for views before this input.
    Every viewer's time goes to the first hold that it is in time for, and from there into the later ones.

    A view's holds are looked up by its last window, before it is dealt to windows; then views are brought together by page.
    """
    ends = ended.groupBy("gender", "start").agg(F.collect_list(F.col("since_us") + hold_us).alias("ends"))
    by_last = (
        ends.withColumn("last", F.explode(F.sequence(F.col("start"), F.col("start") + (per_event - 1))))
        .groupBy("gender", "last")
        .agg(F.map_from_entries(F.collect_list(F.struct(F.col("last") - F.col("start"), "ends"))).alias("ends"))
    )
    found_us = F.coalesce("before_us", F.lit(-NEVER))

    def of_windows(value: Callable[[Column], Column]) -> Column:
        back = F.sequence(F.col("last") - F.col("first"), F.lit(0).cast("long"))
        return F.transform(back, lambda place: F.coalesce(value(F.try_element_at("ends", place)), F.lit(0)))

    looked_up = join_null_safe(views, by_last, ["gender", "last"]).select(
        *PAGE_BLOCK,
        "first",
        "userid",
        "viewtime",
        of_windows(lambda ends: F.size(F.filter(ends, lambda end: end <= found_us))).alias("over"),
        of_windows(F.size).alias("holds"),
    )
    rows = (
        # By hash and not by ranges, for which holds would be looked up twice.
        looked_up.repartition(*PAGE_BLOCK)
        .select("*", F.posexplode("over").alias("place", "n"))
        .withColumns({"start": F.col("first") + F.col("place"), "holds": F.get("holds", F.col("place"))})
        .where(F.col("n") < F.col("holds"))
    )
    per_viewer = rows.groupBy(*PAGE_WINDOW, "userid", "n", "holds").agg(F.sum("viewtime").alias("viewtime"))
    is_new = F.col("userid").isNotNull() & (F.col("n") == F.min("n").over(Window.partitionBy(*PAGE_WINDOW, "userid")))
    return (
        per_viewer.withColumn("is_new", is_new)
        .groupBy(*PAGE_WINDOW, "n", "holds")
        .agg(F.sum("viewtime").alias("viewtime"), F.count_if("is_new").alias("viewers"))
        .withColumn("n", F.explode(F.sequence("n", F.col("holds") - 1)))
        .groupBy(*PAGE_WINDOW, "n")
        .agg(F.sum("viewtime").alias("total_viewtime"), F.sum("viewers").alias("unique_users"))
    )
