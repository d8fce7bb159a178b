"""Visits and main viewers on rows built by hand."""

from __future__ import annotations

import datetime as dt

from viewrank.operators import influence, visits, windows

START = dt.datetime(2025, 3, 10, 23, 50)


def _views(spark, rows, extra=""):
    return spark.createDataFrame(rows, f"seq long, ts timestamp, userid string, pageid string, viewtime long{extra}")


def test_a_pause_of_the_gap_starts_a_visit(spark):
    """One view just inside the gap and one exactly at it; equal times go by seq; visits run over midnight."""
    times = [0, 1799.999, 1799.999, 3599.999, 90_000]
    rows = [(9 - i, START + dt.timedelta(seconds=s), "u", f"p{i}", 10) for i, s in enumerate(times)]
    rows += [(20, START, None, "p", 1), (21, START, "", "p", 1)]
    found = visits.viewer_visits(_views(spark, rows)).orderBy("visit_start").collect()
    got = [((r.visit_start - START).total_seconds(), r.entry_page, r.exit_page, r.views, r.pages, r.total_viewtime) for r in found]
    assert got == [(0, "p0", "p1", 3, 3, 30), (3599.999, "p3", "p3", 1, 1, 10), (90_000, "p4", "p4", 1, 1, 10)]


def test_one_long_visit_over_many_slices(spark):
    rows = [(i, START + dt.timedelta(minutes=20 * i), "u", f"p{i % 3}", 1) for i in range(100)]
    (visit,) = visits.viewer_visits(_views(spark, rows)).collect()
    assert (visit.views, visit.pages, visit.visit_end) == (100, 3, rows[-1][1])


def test_rank_without_the_main_viewer(spark):
    """``a`` leads by one viewer and would fall below the top two; ties in view time go to the first id, null last."""
    views = [("a", "x", 90), ("a", "y", 1), ("b", "y", 20), ("b", None, 20), ("c", "y", 15), ("d", "x", 5)]
    rows = [(i, START, user, page, time, None) for i, (page, user, time) in enumerate(views)]
    windowed = windows.assign_windows(_views(spark, rows, ", gender string"))
    found = influence.ranking_influence(windowed, k=3).where("window_start = timestamp'2025-03-10 23:50:00'").orderBy("rank")
    got = [(r.pageid, r.total_viewtime, r.main_user, r.main_viewtime, r.rank_without) for r in found.collect()]
    assert got == [("a", 91, "x", 90, 4), ("b", 40, "y", 20, 2), ("c", 15, "y", 15, None)]
