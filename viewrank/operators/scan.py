"""Ordered scans (running totals, next values) that stay parallel under skew.

A plain window over one partition key puts a whole key in one task, so a key
holding a third of the rows would stall the job. These helpers split each
key's rows into blocks of the ordering column, scan every block in parallel,
and carry each block's total into the following blocks through a small
per-block table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrank.operators.joins import join_null_safe

_BLOCK = "__block"

# Rows of one ordering block; a block is scanned by one task.
DEFAULT_BLOCK_ROWS = 1 << 20


def _agg(how: str, col: Column | str) -> Column:
    if how == "sum":
        return F.sum(col)
    if how == "max":
        return F.max(col)
    raise ValueError(f"unsupported running aggregate {how!r}")


def _combine(how: str, prior: Column, within: Column) -> Column:
    if how == "sum":
        return F.coalesce(prior, F.lit(0)) + within
    return F.greatest(prior, within)


def running_aggregate(
    df: DataFrame,
    order_col: str,
    values: dict[str, str],
    how: str = "sum",
    partition_cols: Sequence[str] = (),
    block_size: int = DEFAULT_BLOCK_ROWS,
    before: Sequence[str] = (),
) -> DataFrame:
    """Add, for each ``out: value`` in ``values``, the running ``how`` of ``value``.

    Rows are ordered by the numeric ``order_col`` within ``partition_cols`` (the
    whole frame when empty); the running value includes the current row and
    every row with the same ``order_col``; for the outputs of a running
    maximum that are named in ``before`` it includes earlier rows only. Blocks are ranges of ``block_size`` values of ``order_col``.

    Only partitions that span several blocks need a carried-in total, so the
    per-block table is cut to those rows before it is joined back; it is
    usually small enough for a broadcast.
    """
    parts = list(partition_cols)
    keyed = parts + [_BLOCK]
    d = df.withColumn(_BLOCK, F.floor(F.col(order_col) / F.lit(block_size)))
    in_block = Window.partitionBy(*keyed).orderBy(order_col)
    for out, value in values.items():
        frame = in_block.rangeBetween(Window.unboundedPreceding, -1 if out in before else Window.currentRow)
        d = d.withColumn(f"__in_{out}", _agg(how, value).over(frame))

    totals = d.groupBy(*keyed).agg(*[_agg(how, value).alias(f"__tot_{out}") for out, value in values.items()])
    before = Window.partitionBy(*parts) if parts else Window.partitionBy()
    before = before.orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select(
        *keyed,
        *[_agg(how, f"__tot_{out}").over(before).alias(f"__pre_{out}") for out in values],
    ).where(F.col(f"__pre_{next(iter(values))}").isNotNull())
    # Nothing comes before a null block, so without other keys a plain join will do. It keeps the rows where the scan had them.
    joined = join_null_safe(d, prior, keyed, "left") if parts else d.join(prior, _BLOCK, "left")
    for out in values:
        joined = joined.withColumn(out, _combine(how, F.col(f"__pre_{out}"), F.col(f"__in_{out}")))
    return joined.drop(_BLOCK, *[f"__in_{o}" for o in values], *[f"__pre_{o}" for o in values])


def block_size_for(df: DataFrame, order_col: str) -> int:
    """Block size for a whole-frame scan over ``order_col``.

    Aims at four blocks per core, or at more of :data:`DEFAULT_BLOCK_ROWS` rows each. The number of rows
    decides, not the span of the values, so sparse values give no more blocks than dense ones.
    """
    lo, hi, rows = df.agg(F.min(order_col), F.max(order_col), F.count("*")).first()
    if lo is None:
        return DEFAULT_BLOCK_ROWS
    blocks = max(4 * df.sparkSession.sparkContext.defaultParallelism, rows // DEFAULT_BLOCK_ROWS)
    return max(1024, (int(hi) - int(lo)) // blocks + 1)


def next_value(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    out_col: str,
    block_expr: Column,
) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the next row in ``order_cols`` order within each partition.

    ``block_expr`` must be non-decreasing in the ordering (for example the hour
    of a time stamp that leads the ordering). Each (partition, block) is
    ordered in its own task; a block's last row takes the first value of the
    partition's next non-empty block.
    """
    parts = list(partition_cols)
    keyed = parts + [_BLOCK]
    d = df.withColumn(_BLOCK, block_expr)
    in_block = Window.partitionBy(*keyed).orderBy(*order_cols)
    d = d.withColumn("__next_in", F.lead(value_col).over(in_block))
    firsts = d.groupBy(*keyed).agg(
        F.min_by(F.col(value_col), F.struct(*order_cols)).alias("__first")
    )
    by_block = Window.partitionBy(*parts).orderBy(_BLOCK)
    firsts = firsts.select(*keyed, F.lead("__first").over(by_block).alias("__next_block"))
    out = join_null_safe(d, firsts, keyed, "left")
    return out.withColumn(out_col, F.coalesce("__next_in", "__next_block")).drop(
        _BLOCK, "__next_in", "__next_block"
    )
