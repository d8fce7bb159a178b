"""Event-time window assignment."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.config import DEFAULT_WINDOWS, HoppingWindows


def assign_windows(df: DataFrame, windows: HoppingWindows = DEFAULT_WINDOWS, ts_col: str = "ts") -> DataFrame:
    """One row per (row, window containing its ``ts``), with ``window_start`` and ``window_end``.

    Windows are epoch-aligned, ``[start, start + size)``, one every ``advance``
    seconds; each row lands in ``size / advance`` windows. Spark plans this as
    an in-stage ``Expand`` with no shuffle.
    """
    size = f"{windows.size_seconds} seconds"
    if windows.advance_seconds == windows.size_seconds:
        win = F.window(ts_col, size)
    else:
        win = F.window(ts_col, size, f"{windows.advance_seconds} seconds")
    return (
        df.withColumn("__window", win)
        .withColumn("window_start", F.col("__window.start"))
        .withColumn("window_end", F.col("__window.end"))
        .drop("__window")
    )


# Windows are dealt to tasks in blocks as long as this many windows side by side.
BLOCK_WINDOWS = 20
# Views that one task deals to their windows and counts there. Each becomes a row per window, so tasks are sized by views and not
# by the bytes they are shuffled as.
TASK_VIEWS = 1 << 16
# What rows of :func:`lay_by_page` lie together by, and what each window of a page is grouped by there.
PAGE_BLOCK = ("block", "gender", "pageid")
PAGE_WINDOW = (*PAGE_BLOCK, "start")


def block_within_hour(windows: HoppingWindows) -> int:
    """Windows in a block of at most :data:`BLOCK_WINDOWS` lengths that never reaches from one hour into the next."""
    seconds = math.gcd(BLOCK_WINDOWS * windows.size_seconds, 3600)
    return 1 if seconds % windows.advance_seconds else seconds // windows.advance_seconds


def window_ranges(
    views: DataFrame,
    windows: HoppingWindows = DEFAULT_WINDOWS,
    grace_seconds: int | None = None,
    block: int | None = None,
) -> DataFrame:
    """Views with the range of windows that each counts in, ``first`` to ``last``, and the ``block`` of time of these.

    Windows are numbered by their start, in advances since the epoch. With ``grace_seconds``, windows that the view is too
    late for (by its ``stream_time``) are left out. A view whose windows reach into two blocks is in both, once each.
    """
    advance = windows.advance_seconds * 1_000_000
    block = block or BLOCK_WINDOWS * windows.per_event
    last = F.floor(F.unix_micros("ts") / advance)
    first = last - (windows.per_event - 1)
    if grace_seconds is not None:
        closed = F.unix_micros("stream_time") - (grace_seconds + windows.size_seconds) * 1_000_000
        first = F.greatest(first, F.floor(closed / advance) + 1)
    ranged = views.withColumns({"first": first, "last": last}).where(F.col("first") <= F.col("last"))
    blocks = F.sequence(F.floor(F.col("first") / block), F.floor(F.col("last") / block))
    return (
        ranged.withColumn("block", F.explode(blocks))
        .withColumn("first", F.greatest("first", F.col("block") * block))
        .withColumn("last", F.least("last", F.col("block") * block + (block - 1)))
    )


def tasks_for(views: int) -> int:
    """How many tasks deal ``views`` views to their windows, so that a task's memory does not grow with the table."""
    return max(1, math.ceil(views / TASK_VIEWS))


def lay_by_page(ranges: DataFrame, tasks: int | None = None) -> DataFrame:
    """Rows of :func:`window_ranges` brought together by gender, page and block of time.

    Groupings that include :data:`PAGE_BLOCK` then need no further shuffle, so each view is shuffled once and not once
    per window. Blocks keep a busy page from landing in one task. Tasks get ranges of time, so the pages of a window lie in few
    of them: rankings then move few rows, and tables by hour few files per task. Without a number of ``tasks``, adaptive
    execution sizes them by the bytes shuffled.
    """
    return ranges.repartitionByRange(*([] if tasks is None else [tasks]), *PAGE_BLOCK)


def each_window(laid: DataFrame) -> DataFrame:
    """One row per window of each row of :func:`lay_by_page`, with its number as ``start``."""
    return laid.withColumn("start", F.explode(F.sequence("first", "last")))


def window_bounds(windows: HoppingWindows = DEFAULT_WINDOWS) -> tuple[Column, Column]:
    """``window_start`` and ``window_end`` of the window numbered ``start``."""
    begin = F.timestamp_micros(F.col("start") * (windows.advance_seconds * 1_000_000))
    end = begin + F.expr(f"INTERVAL {windows.size_seconds} SECONDS")
    return begin.alias("window_start"), end.alias("window_end")
