"""Stream time and the lateness cut, replayed over a table in arrival order.

Stream time at a view is the largest event time of the (joined) views that
arrived up to and including it. A view counts in a window only while the
window's end exceeds stream time minus the grace; otherwise that (view,
window) pair is late and goes to the side output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.config import GRACE_SECONDS
from viewrank.operators.scan import block_size_for, running_aggregate


def with_stream_time(
    views: DataFrame,
    order_col: str = "seq",
    ts_col: str = "ts",
    start: Column | None = None,
    block_size: int | None = None,
    with_before: bool = False,
) -> DataFrame:
    """Add ``stream_time``: the running maximum of ``ts_col`` in ``order_col`` order.

    ``start`` is the stream time carried in from earlier input (for example
    earlier micro-batches). The running maximum is computed per block of
    arrival order in parallel and stitched together through a per-block table.
    Without ``block_size``, blocks are sized from the number of views
    (one small aggregation), giving a few blocks per core; pass a size to skip it.
    ``with_before`` also adds ``stream_before``, the stream time that the view found; null for the first of all.
    """
    if block_size is None:
        block_size = block_size_for(views, order_col)
    times = ["stream_time", "stream_before"] if with_before else ["stream_time"]
    out = running_aggregate(
        views, order_col, dict.fromkeys(times, ts_col), how="max", block_size=block_size, before=["stream_before"]
    )
    if start is not None:
        out = out.withColumns({time: F.greatest(F.col(time), start) for time in times})
    return out


def counts_in_window(grace_seconds: int = GRACE_SECONDS) -> Column:
    """True when the (view, window) pair still counts: window end > stream time - grace."""
    return F.col("window_end") > F.col("stream_time") - F.expr(f"INTERVAL {int(grace_seconds)} SECONDS")


def split_late(windowed: DataFrame, grace_seconds: int = GRACE_SECONDS) -> tuple[DataFrame, DataFrame]:
    """Split (view, window) pairs carrying ``stream_time`` into (counted, late)."""
    flag = counts_in_window(grace_seconds)
    return windowed.where(flag), windowed.where(~flag)
