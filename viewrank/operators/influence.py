"""How far a ranking rests on single viewers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.config import TOP_K
from viewrank.operators.joins import join_null_safe
from viewrank.operators.ranking import RANK_GROUP, top_pages
from viewrank.operators.stats import WINDOW_KEY
from viewrank.session import materialize


def ranking_influence(windowed: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each ranked page with its main viewer, and its rank if that viewer had not seen it.

    ``main_user`` has the largest view time on the page (of equals the first id by code point, a null id last).
    ``rank_without`` counts all pages of the group, also those below rank ``k``, and is null for a page that nobody
    else viewed.

    To find it, every page of a group is compared with the at most ``k`` reduced totals of the group and counted, so a
    group is neither sorted nor gathered, however many pages it has. Rows that
    :func:`viewrank.operators.windows.lay_by_page` has brought together (with their ``block``) are summed where they lie.
    """
    key = [*WINDOW_KEY, *(["block"] if "block" in windowed.columns else [])]
    by_weight = F.struct((-F.col("viewtime")).alias("less"), F.col("userid").isNull().alias("unknown"), "userid")
    pages = materialize(
        windowed.groupBy(*key, "userid")
        .agg(F.sum("viewtime").alias("viewtime"))
        .groupBy(*key)
        .agg(F.sum("viewtime").alias("total_viewtime"), F.min(by_weight).alias("main"), F.count("*").alias("viewers"))
        .select(
            *RANK_GROUP,
            "pageid",
            "total_viewtime",
            F.col("main.userid").alias("main_user"),
            (-F.col("main.less")).alias("main_viewtime"),
            "viewers",
        ),
        "page-influence",
    )
    ranked = materialize(top_pages(pages, k), "ranked-influence")
    reduced = F.struct("rank", "pageid", (F.col("total_viewtime") - F.col("main_viewtime")).alias("total"))
    groups = ranked.groupBy(*RANK_GROUP).agg(F.array_sort(F.collect_list(reduced)).alias("reduced"))

    def stands_above(place: int) -> Column:
        other = F.get("reduced", F.lit(place))
        ahead = (F.col("total_viewtime") > other["total"]) | (
            (F.col("total_viewtime") == other["total"]) & (F.col("pageid") < other["pageid"])
        )
        return ahead & (F.col("pageid") != other["pageid"])

    above = (
        join_null_safe(pages, groups, RANK_GROUP)
        .groupBy(*RANK_GROUP)
        .agg(F.array(*[F.count_if(stands_above(i)) for i in range(k)]).alias("above"))
    )
    without = F.when(F.col("viewers") > 1, F.get("above", F.col("rank") - 1) + 1).cast("int")
    return join_null_safe(ranked, above, RANK_GROUP).select(
        *RANK_GROUP, "rank", "pageid", "total_viewtime", "main_user", "main_viewtime", without.alias("rank_without")
    )
