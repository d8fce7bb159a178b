"""Stored audience summaries: view time and viewers of every page, for any period, without its views.

Each load of views adds one row per (slice of time, gender, page) with the view time and a HyperLogLog sketch of the viewers.
Sketches of different slices merge, so an hour, a day or any window made of whole slices is answered from the stored rows alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank import config, session
from viewrank.operators.stats import sketch_estimate, viewer_sketch
from viewrank.operators.windows import assign_windows
from viewrank.plans import inputs

HOUR = 3600
PERIODS = {"hour": config.HoppingWindows(HOUR, HOUR), "day": config.HoppingWindows(24 * HOUR, 24 * HOUR)}


def add_views(enriched: DataFrame, table_path: str, load: str, slice_seconds: int = HOUR) -> None:
    """Add the summaries of ``enriched`` views to the stored table, as the part named ``load``.

    Loads must hold different views, such as ranges of ``seq``. Repeating one, also after it was interrupted,
    replaces its own part, so nothing counts twice, and no earlier view or summary is read.
    """
    micros = slice_seconds * 1_000_000
    start = F.timestamp_micros(F.floor(F.unix_micros("ts") / micros) * micros)
    summaries = enriched.groupBy(start.alias("ts"), "gender", "pageid").agg(
        F.sum("viewtime").alias("viewtime"), viewer_sketch().alias("viewers")
    )
    summaries.write.mode("overwrite").parquet(f"{table_path}/load={load}")


def audience(spark: SparkSession, table_path: str, period: config.HoppingWindows) -> DataFrame:
    """View time and viewers in each window of ``period``: ``window_start, gender, pageid, total_viewtime, unique_users``.

    A row with a null ``pageid`` covers all pages of its gender together. Windows must consist of whole stored slices.
    """
    stored = assign_windows(spark.read.parquet(table_path), period)
    pages = stored.groupBy("window_start", "gender", "pageid").agg(
        F.sum("viewtime").alias("viewtime"), F.hll_union_agg("viewers").alias("viewers")
    )
    everything = pages.groupBy("window_start", "gender", F.lit(None).cast("string").alias("pageid")).agg(
        F.sum("viewtime").alias("viewtime"), F.hll_union_agg("viewers").alias("viewers")
    )
    return pages.unionByName(everything).select(
        "window_start", "gender", "pageid", F.col("viewtime").alias("total_viewtime"), sketch_estimate("viewers").alias("unique_users")
    )


def audience_rollup(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Viewers and view time per page and gender of every hour and day, answered from stored hourly summaries."""
    table = table_path or session.new_work_dir(spark, "audience")
    add_views(inputs.enriched_views(spark, base_dir), table, "all")
    found = None
    for name, period in PERIODS.items():
        rows = audience(spark, table, period).withColumnRenamed("window_start", "period_start")
        rows = rows.select(F.lit(name).alias("period"), *rows.columns)
        found = rows if found is None else found.unionByName(rows)
    return found
