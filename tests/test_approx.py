"""Approximate distinct viewers stay within three standard errors of the exact count."""

from __future__ import annotations

from pyspark.sql import functions as F

from viewrank.operators.stats import sketch_log2_buckets
from viewrank.plans import batch


def test_sketch_size_meets_error():
    k = sketch_log2_buckets(0.02)
    assert 1.04 / (2**k) ** 0.5 <= 0.02 < 1.04 / (2 ** (k - 1)) ** 0.5


def test_approx_unique_users_close_to_exact(spark, sf001):
    # Null gender is a group of its own; give it a value so the test's join matches it.
    g = F.coalesce("gender", F.lit("<null>")).alias("gender")
    exact = batch.window_unique_users(spark, sf001).select(
        "window_start", g, "pageid", F.col("unique_users").alias("exact")
    )
    approx = batch.approx_unique_users(spark, sf001).select("window_start", g, "pageid", "unique_users")
    joined = approx.join(exact, ["window_start", "gender", "pageid"], "full_outer")
    assert joined.where(F.col("exact").isNull() | F.col("unique_users").isNull()).count() == 0
    bad = joined.where(
        (F.abs(F.col("unique_users") - F.col("exact")) > F.col("exact") * 0.06) | (F.col("unique_users") < 1)
    )
    assert bad.count() == 0


def test_approx_ranking_keeps_exact_ranks(spark, sf001):
    cols = ["window_start", "gender", "rank", "pageid", "total_viewtime"]
    g = F.coalesce("gender", F.lit("<null>"))
    exact = batch.top_pages_daily(spark, sf001).withColumn("gender", g)
    approx = batch.rank_pages(
        batch.inputs.enriched_views(spark, sf001), batch.config.DAILY_WINDOWS, approx=True
    ).withColumn("gender", g)
    assert exact.select(*cols).exceptAll(approx.select(*cols)).count() == 0
    assert approx.select(*cols).exceptAll(exact.select(*cols)).count() == 0
    both = approx.join(exact.withColumnRenamed("unique_users", "exact"), cols)
    assert both.where(F.abs(F.col("unique_users") - F.col("exact")) > F.col("exact") * 0.06).count() == 0
    assert both.agg(F.max("exact")).first()[0] > 100
