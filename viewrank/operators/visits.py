"""Visits: a viewer's page views without a long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewrank.config import VISIT_GAP_SECONDS
from viewrank.session import materialize


def viewer_visits(views: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """One row per visit of each non-empty ``userid``, from distinct ``views``.

    A view ``gap_seconds`` or more after the viewer's one before, in order of ``(ts, seq)``, starts a visit.

    Two views in the same slice of ``gap_seconds`` always share a visit. So views are first reduced to one row per
    (viewer, slice, page), and only slices are put in order to find where visits start. A crawler with a third of all
    views is thus added up in parallel, and has no more slices to order than anyone else.
    """
    moment = F.struct("ts", "seq")
    slice_of = F.floor(F.unix_micros("ts") / (gap_seconds * 1_000_000))
    pages = materialize(
        views.where(F.col("userid") != "")
        .groupBy("userid", slice_of.alias("slice"), "pageid")
        .agg(
            F.min(moment).alias("first"),
            F.max(moment).alias("last"),
            F.count("*").alias("views"),
            F.sum("viewtime").alias("viewtime"),
        ),
        "visit-slices",
    )
    in_order = Window.partitionBy("userid").orderBy("slice")
    pause = F.unix_micros("begin") - F.unix_micros(F.lag("end").over(in_order))
    starts = (
        pages.groupBy("userid", "slice")
        .agg(F.min("first.ts").alias("begin"), F.max("last.ts").alias("end"))
        .withColumn("opens", F.when(F.coalesce(pause >= gap_seconds * 1_000_000, F.lit(True)), F.col("begin")))
        .select("userid", "slice", F.max("opens").over(in_order).alias("visit_start"))
    )
    per_page = pages.join(starts, ["userid", "slice"]).groupBy("userid", "visit_start", "pageid").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("views").alias("views"), F.sum("viewtime").alias("viewtime")
    )
    return per_page.groupBy("userid", "visit_start").agg(
        F.max("last.ts").alias("visit_end"),
        F.min_by("pageid", "first").alias("entry_page"),
        F.max_by("pageid", "last").alias("exit_page"),
        F.sum("views").alias("views"),
        F.count("*").alias("pages"),
        F.sum("viewtime").alias("total_viewtime"),
    )
