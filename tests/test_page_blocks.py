"""Views brought together by page give the statistics of their windows, and are shuffled once."""

from __future__ import annotations

from pyspark.sql import functions as F

from viewrank import config
from viewrank.operators import holds, lateness, stats, windows
from viewrank.streaming.incremental import IncrementalTopPages


def _views(spark):
    """Made-up views over two blocks of windows, with returning viewers, null ids and late arrivals."""
    n = F.col("id")
    rows = spark.range(3000).select(
        n.alias("seq"),
        F.timestamp_millis(1_700_000_000_000 + n * 997 - F.when(n % 7 == 0, (n % 11) * 9000).otherwise(0)).alias("ts"),
        F.when(n % 5 > 0, F.concat(F.lit("user"), (n * n) % 6)).alias("userid"),
        F.when(n % 3 > 0, F.lit("x")).alias("gender"),
        F.concat(F.lit("/page"), n % 4).alias("pageid"),
        (n % 13 - 2).alias("viewtime"),
    )
    return lateness.with_stream_time(rows)


def test_statistics_equal_those_of_windowed_views(spark):
    views, grace = _views(spark), 20
    for spec in (config.DEFAULT_WINDOWS, config.MINUTE_WINDOWS):
        windowed = windows.assign_windows(views, spec)
        counted = windowed.where(lateness.counts_in_window(grace))
        assert 0 < counted.count() < windowed.count()
        for rows, seconds in ((windowed, None), (counted, grace)):
            want = stats.page_stats(rows, with_users=True)
            found = stats.hopping_page_stats(views, spec, with_users=True, grace_seconds=seconds).select(*want.columns)
            assert want.exceptAll(found).isEmpty() and found.exceptAll(want).isEmpty()


def test_views_are_shuffled_before_they_are_dealt_to_windows(spark):
    text = [f"cast(id % {n} as string) {name}" for n, name in ((2, "gender"), (3, "pageid"), (5, "userid"))]
    views = spark.range(10).selectExpr("timestamp_seconds(id) ts", *text, "id viewtime")
    for found in (stats.hopping_page_stats(views, with_users=True), stats.approx_page_stats(views)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1
        assert plan.index("explode(sequence(first") < plan.index("Exchange")


def test_batches_store_views_once_and_add_up(spark, tmp_path):
    views = _views(spark).drop("stream_time").withColumn("user_key", F.col("userid"))
    engine = IncrementalTopPages(str(tmp_path), grace_seconds=86_340)
    for batch in range(3):
        engine.process_batch(views.where(F.floor(F.col("seq") / 1000) == batch), batch)
    assert engine.read(spark, "pairs").count() < 1.2 * views.count()
    want = stats.page_stats(windows.assign_windows(views))
    found = engine.page_stats(spark).select(*want.columns)
    assert want.exceptAll(found).isEmpty() and found.exceptAll(want).isEmpty()


def test_more_views_make_more_tasks_and_not_larger_ones(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(windows, "TASK_VIEWS", 100)
    asked, lay = [], windows.lay_by_page
    monkeypatch.setattr(windows, "lay_by_page", lambda rows, tasks: asked.append(tasks) or lay(rows, tasks))
    views = _views(spark).drop("stream_time").withColumn("user_key", F.col("userid"))
    engine = IncrementalTopPages(str(tmp_path))
    for batch, (first, last) in enumerate(((0, 999), (1000, 2999))):
        engine.process_batch(views.where(F.col("seq").between(first, last)), batch)
    assert 10 <= asked[0] <= 12 and 20 <= asked[1] <= 36
    pages = spark.range(1000).selectExpr("id block", "'x' gender", "'/page' pageid")
    assert lay(pages, 10).rdd.getNumPartitions() == 10


def test_sketches_use_every_shuffle_partition(spark):
    text = [f"cast(id % {n} as string) {name}" for n, name in ((2, "gender"), (3, "pageid"), (5, "userid"))]
    views = spark.range(5000).selectExpr("timestamp_seconds(id * 600) ts", *text, "id viewtime")
    found = stats.approx_page_stats(views)
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_a_hold_does_not_shuffle_views_once_per_window(spark):
    times = {"time_us": F.unix_micros("stream_time"), "before_us": F.unix_micros("stream_before")}
    views = lateness.with_stream_time(_views(spark).drop("stream_time"), with_before=True).withColumns(times)
    ranges = windows.window_ranges(views, grace_seconds=20)
    held = spark.createDataFrame([], "block long, gender string, start long, since_us long")
    ended = spark.createDataFrame([], "block long, gender string, start long, since_us long")
    sent = holds.stats_when_sent(ended, ranges, 60_000_000, config.DEFAULT_WINDOWS.per_event)
    for found, dealt in ((holds.hold_starts(ranges, held, 60_000_000), "explode(sequence(first"), (sent, "posexplode(over")):
        plan = found._jdf.queryExecution().executedPlan().toString()
        # Nothing is shuffled after the views were dealt to windows: the plan lists the last step first.
        assert plan.count("REPARTITION_BY_COL") == 1 and "Exchange" not in plan[: plan.index(dealt)]
        assert plan.index(dealt) < plan.index("REPARTITION_BY_COL")
