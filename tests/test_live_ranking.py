"""Rankings where views see the users as they stand when they arrive."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from viewrank import config
from viewrank.plans import expected_sql as sql
from viewrank.sources import records as rec
from viewrank.sources import streams, tables
from viewrank.streaming import jobs, live


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_live_ranking_of_whole_tables(spark, request, tables):
    base = request.getfixturevalue(tables)
    assert_same_rows(jobs.top_pages_live(spark, base), base, sql.TOP_PAGES_LIVE)


def _split(table: pa.Table, parts: int, folder: str, which: range) -> None:
    """Land some of ``parts`` files that hold the table in arrival order."""
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in which:
        path = f"{folder}/part-{i}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (time.time() - 1000 + i,) * 2)


def _run(spark, root, work, delay=config.USERS_DELAY_SECONDS):
    query, engine = live.start_live_ranking(
        streams.pageview_stream(spark, root, 1), streams.user_change_stream(spark, root, 1), work,
        modes=("final", "updates"), users_delay_seconds=delay, available_now=True,
    )
    query.awaitTermination()
    return engine


def test_a_stopped_ranking_goes_on_where_it_was(spark, odd, tmp_path, monkeypatch):
    """Small files of both streams, a stop after half of them, and views of the first half delivered again."""
    monkeypatch.setattr(live, "FOLD_EVERY", 2)
    root, work = str(tmp_path / "tables"), str(tmp_path / "work")
    views, changes = (pq.read_table(f"{odd}/{n}.parquet").sort_by("seq") for n in ("pageviews", "user_changes"))
    for which in (range(2), range(2, 4)):
        _split(views, 4, f"{root}/pageviews.parquet", which)
        _split(changes, 4, f"{root}/user_changes.parquet", which)
        if which[0]:
            pq.write_table(views.slice(views.num_rows // 3, 200), f"{root}/pageviews.parquet/part-again.parquet")
        engine = _run(spark, root, work)
        if not which[0]:
            assert engine.ranking.read(spark, "progress") is not None
    engine.settle(spark)
    engine.ranking.flush(spark)
    assert spark.read.parquet(f"{work}/users").count() > 0
    assert_same_rows(engine.ranking.latest_rankings(spark), odd, sql.TOP_PAGES_LIVE)
    final = engine.ranking.final_rankings(spark)
    assert_same_rows(final, odd, sql.TOP_PAGES_LIVE)
    assert engine.ranking.keyed_records(spark).count() == final.count()


def test_both_streams_may_come_from_topics(spark, sf0001, tmp_path):
    """Raw records of both topics give the ranking of the tables that they decode to."""
    registry = rec.load_registry(tables.read_schema_registry(spark, sf0001))
    checked = rec.check_records(tables.read_topic_records(spark, sf0001), registry)
    extra = {"topic_partition": F.lit(0), "topic_offset": F.lit(0).cast("long")}
    rec.view_rows(checked).withColumns(extra).write.parquet(str(tmp_path / "pageviews.parquet"))
    rec.change_rows(checked).write.parquet(str(tmp_path / "user_changes.parquet"))

    raw = rec.check_records(streams.topic_record_stream(spark, sf0001), registry)
    query, engine = live.start_live_ranking(
        rec.view_rows(raw), rec.change_rows(raw), str(tmp_path / "work"), users_delay_seconds=config.USERS_DELAY_SECONDS, available_now=True
    )
    query.awaitTermination()
    engine.settle(spark)
    engine.ranking.flush(spark)
    assert_same_rows(engine.ranking.final_rankings(spark), str(tmp_path), sql.TOP_PAGES_LIVE)
