"""Rankings corrected batch by batch from their last state, and copies that go when the application ends."""

from __future__ import annotations

import datetime as dt
import subprocess
import sys
import time

from viewrank.operators import ranking, stats, windows
from viewrank.streaming.incremental import IncrementalTopPages

START = dt.datetime(2025, 3, 10, 12)
SCHEMA = "seq long, ts timestamp, user_key string, userid string, gender string, pageid string, viewtime long"


def _views(spark, first, *views):
    rows = [(first + i, START, "u", f"u{i}", None, page, time) for i, (page, time) in enumerate(views)]
    return spark.createDataFrame(rows, SCHEMA)


def _same(engine, spark, batches):
    whole = batches[0]
    for more in batches[1:]:
        whole = whole.unionByName(more)
    want = ranking.top_pages(stats.page_stats(windows.assign_windows(whole)), engine.k)
    got = engine.latest_rankings(spark)
    return sorted(map(repr, want.select(*got.columns).collect())) == sorted(map(repr, got.collect()))


def test_statistics_are_read_only_where_a_ranking_sinks(spark, tmp_path, monkeypatch):
    engine = IncrementalTopPages(str(tmp_path / "state"), k=2, modes=("updates",))
    batches = [_views(spark, 0, ("a", 50), ("b", 40), ("c", 30), ("d", 20))]
    batches.append(_views(spark, 10, ("d", 25), ("e", 1)))
    with monkeypatch.context() as patch:
        patch.setattr(engine, "_stats", lambda *_: 1 / 0)
        for i, batch in enumerate(batches):
            engine.process_batch(batch, i)
            assert _same(engine, spark, batches[: i + 1])
    # ``a`` falls behind ``b`` and ``c``, which were in neither the last ranking nor this batch.
    batches.append(_views(spark, 20, ("a", -45), ("d", 1)))
    engine.process_batch(batches[2], 2)
    assert _same(engine, spark, batches)


def test_intermediate_copies_go_when_the_application_ends(tmp_path):
    code = f"""
from viewrank.session import build_session, materialize
spark = build_session("local[1]", conf={{"spark.checkpoint.dir": "{tmp_path}"}})
assert materialize(spark.range(3), "copy").count() == 3
spark.range(3).write.parquet("{tmp_path}/kept")
"""
    subprocess.run([sys.executable, "-c", code], check=True, timeout=120)
    # Spark's Java process ends a little later than Python's.
    deadline = time.monotonic() + 60
    while list(tmp_path.glob("copy-*")) and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not list(tmp_path.glob("copy-*")) and (tmp_path / "kept").exists()
