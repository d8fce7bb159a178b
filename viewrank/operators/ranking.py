"""Top-k pages per (window, gender) and the encodings of a ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewrank.config import TOP_K

RANK_GROUP = ("window_start", "gender")


def top_pages(stats: DataFrame, k: int = TOP_K, group_cols: Sequence[str] = RANK_GROUP) -> DataFrame:
    """Keep the ``k`` best pages of each group, with ``rank`` 1..n (n <= k).

    Pages order by ``total_viewtime`` descending, then ``pageid`` ascending
    (binary, so by code point); ties never extend the list. A row-number
    filter lets Spark cut each group to ``k`` rows before the shuffle
    (``WindowGroupLimit``), so a group with many pages moves only k rows per task.
    """
    order = Window.partitionBy(*group_cols).orderBy(F.desc("total_viewtime"), F.asc("pageid"))
    ranked = stats.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k)


def ranking_arrays(ranked: DataFrame, group_cols: Sequence[str] = RANK_GROUP) -> DataFrame:
    """One row per group with ``pages``: the ranked pages best first, as structs."""
    entries = F.struct(
        F.col("rank"),
        F.struct("pageid", "total_viewtime", "unique_users").alias("page"),
    )
    return ranked.groupBy(*group_cols).agg(
        F.transform(F.array_sort(F.collect_list(entries)), lambda e: e["page"]).alias("pages")
    )


def flatten_rankings(rankings: DataFrame, group_cols: Sequence[str] = RANK_GROUP) -> DataFrame:
    """Rows from :func:`ranking_arrays`: one per page, ``rank`` from its position; empty lists emit nothing."""
    return rankings.select(*group_cols, F.posexplode("pages").alias("pos", "page")).select(
        *group_cols,
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("page.pageid").alias("pageid"),
        F.col("page.total_viewtime").alias("total_viewtime"),
        F.col("page.unique_users").alias("unique_users"),
    )
