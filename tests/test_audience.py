"""Audiences of any period from stored summaries."""

from __future__ import annotations

from pyspark.sql import functions as F

from viewrank import config
from viewrank.operators import stats, windows
from viewrank.plans import audience, inputs


def _check(found, exact) -> int:
    """Every exact count is met within 6%, or by one."""
    key = ["window_start", "gender", "pageid"]
    exact = {tuple(r[k] for k in key): (r["total_viewtime"], r["unique_users"]) for r in exact.collect()}
    got = {tuple(r[k] for k in key): (r["total_viewtime"], r["unique_users"]) for r in found.collect()}
    assert got.keys() == exact.keys()
    for k, (viewtime, users) in exact.items():
        assert got[k][0] == viewtime and abs(got[k][1] - users) <= max(1, 0.06 * users)
    return len(exact)


def test_hours_and_days_match_exact_counts(spark, sf001):
    rows = audience.audience_rollup(spark, sf001).withColumnRenamed("period_start", "window_start").persist()
    enriched = inputs.enriched_views(spark, sf001)
    for name, period in audience.PERIODS.items():
        windowed = windows.assign_windows(enriched, period)
        of_all = windowed.groupBy("window_start", "gender").agg(
            F.sum("viewtime").alias("total_viewtime"), F.countDistinct("userid").alias("unique_users")
        )
        exact = stats.page_stats(windowed).drop("window_end").unionByName(of_all.withColumn("pageid", F.lit(None).cast("string")))
        assert _check(rows.where(F.col("period") == name), exact) > 0


def test_loads_add_up_and_repeats_count_once(spark, sf0001, tmp_path):
    """Slices of ten seconds answer hopping windows; the second load is repeated."""
    enriched, table = inputs.enriched_views(spark, sf0001), str(tmp_path / "audience")
    for part in (0, 1, 1):
        audience.add_views(enriched.where(F.col("seq") % 2 == part), table, f"part-{part}", slice_seconds=10)
    found = audience.audience(spark, table, config.DEFAULT_WINDOWS).where(F.col("pageid").isNotNull())
    assert _check(found, stats.page_stats(windows.assign_windows(enriched))) > 0


def test_slices_give_the_statistics_of_windows(spark, sf0001):
    enriched = inputs.enriched_views(spark, sf0001)
    for spec in (config.DEFAULT_WINDOWS, config.DAILY_WINDOWS, config.MINUTE_WINDOWS):
        whole = stats.page_stats(windows.assign_windows(enriched, spec))
        sliced = stats.sliced_page_stats(enriched, spec).select(*whole.columns)
        assert whole.exceptAll(sliced).isEmpty() and sliced.exceptAll(whole).isEmpty()


def test_slices_shuffle_fewer_rows_for_viewers_who_return(spark, sf0001):
    enriched = inputs.enriched_views(spark, sf0001)
    windowed = stats.viewer_totals(windows.assign_windows(enriched, config.DAILY_WINDOWS)).count()
    slices = enriched.select(F.floor(F.unix_seconds("ts") / config.DAILY_WINDOWS.advance_seconds), "gender", "pageid", "userid")
    assert 2 * slices.distinct().count() < windowed
