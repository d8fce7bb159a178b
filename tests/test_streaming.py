"""Streaming jobs converge to the batch answer, across micro-batches and restarts."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
import pytest

from tests.compare import assert_same_rows
from viewrank.plans import expected_sql as sql
from viewrank.streaming import jobs
from viewrank.streaming.incremental import IncrementalTopPages


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_final_rankings_match_lateness_cut(spark, request, tables):
    base = request.getfixturevalue(tables)
    assert_same_rows(jobs.top_pages_stream(spark, base), base, sql.TOP_PAGES_WITH_LATENESS_CUT)


def test_corrected_and_throttled_rankings(spark, sf001):
    assert_same_rows(jobs.top_pages_updates_stream(spark, sf001), sf001, sql.TOP_PAGES_WITH_LATENESS_CUT)
    assert_same_rows(jobs.throttled_top_pages(spark, sf001), sf001, sql.TOP_PAGES_WITH_LATENESS_CUT)


def test_page_stats_stream_and_merge(spark, odd):
    assert_same_rows(jobs.page_stats_stream(spark, odd), odd, sql.PAGE_STATS_WITH_LATENESS_CUT)
    assert_same_rows(jobs.page_stats_merge(spark, odd), odd, sql.PAGE_STATS_WITH_LATENESS_CUT)


def test_closed_windows_are_folded(spark, sf001):
    assert_same_rows(jobs.page_stats_compaction(spark, sf001), sf001, sql.CLOSED_PAGE_STATS)


def test_users_added_while_a_ranking_runs_match_later_views(spark, split_tables):
    root, parts = split_tables
    work = tempfile.mkdtemp(prefix="viewrank-work-")
    changes = jobs.tables.read_user_changes(spark, root)
    jobs.merge_user_changes(changes.limit(0), f"{work}/users")
    _land(root, parts, 1)
    engine = jobs.run_top_pages_engine(spark, root, work, (), users_table=f"{work}/users")
    assert engine.page_stats(spark).count() == 0
    jobs.merge_user_changes(changes, f"{work}/users")
    _land(root, parts, 2, start=1)
    engine = jobs.run_top_pages_engine(spark, root, work, (), users_table=f"{work}/users")
    assert engine.page_stats(spark).count() > 0


def test_users_stream(spark, odd):
    assert_same_rows(jobs.users_latest_stream(spark, odd), odd, sql.USERS_LATEST)


@pytest.fixture()
def split_tables(sf0001):
    """A copy of the small tables whose views are split into 6 files in arrival order."""
    root = tempfile.mkdtemp(prefix="viewrank-split-")
    shutil.copy(f"{sf0001}/user_changes.parquet", f"{root}/user_changes.parquet")
    views = pq.read_table(f"{sf0001}/pageviews.parquet")
    parts = []
    step = (views.num_rows + 5) // 6
    for i in range(6):
        parts.append(views.slice(i * step, step))
    return root, parts


def _land(root: str, parts, upto: int, start: int = 0) -> None:
    folder = f"{root}/pageviews.parquet"
    os.makedirs(folder, exist_ok=True)
    for i in range(start, upto):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(parts[i], path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))


def test_restart_resumes_without_loss_or_repeats(spark, split_tables):
    root, parts = split_tables
    work = tempfile.mkdtemp(prefix="viewrank-work-")
    modes = ("final", "updates", "throttled")
    _land(root, parts, 3)
    jobs.run_top_pages_engine(spark, root, work, modes, max_files_per_trigger=1)
    _land(root, parts, 6, start=3)
    engine = jobs.run_top_pages_engine(spark, root, work, modes, max_files_per_trigger=1)
    progress = spark.read.parquet(f"{work}/progress")
    assert progress.count() >= 6
    engine.flush(spark)

    _land_full = f"{root}/full"
    os.makedirs(_land_full)
    shutil.copy(f"{root}/user_changes.parquet", f"{_land_full}/user_changes.parquet")
    pq.write_table(pq.read_table(f"{root}/pageviews.parquet"), f"{_land_full}/pageviews.parquet")
    final = engine.final_rankings(spark)
    assert final.count() == final.dropDuplicates(["window_start", "gender", "rank"]).count()
    assert_same_rows(final, _land_full, sql.TOP_PAGES_WITH_LATENESS_CUT)
    assert_same_rows(engine.latest_rankings(spark), _land_full, sql.TOP_PAGES_WITH_LATENESS_CUT)
    assert_same_rows(engine.last_emissions(spark), _land_full, sql.TOP_PAGES_WITH_LATENESS_CUT)
    assert_same_rows(engine.page_stats(spark), _land_full, sql.PAGE_STATS_WITH_LATENESS_CUT)
    # Folding closed windows, twice, changes no statistics and removes what this run wrote for them.
    for _ in range(2):
        engine.compact(spark)
        assert_same_rows(engine.page_stats(spark), _land_full, sql.PAGE_STATS_WITH_LATENESS_CUT)


class RecordingEngine(IncrementalTopPages):
    """Keeps each micro-batch's input so a test can replay it as a retry would."""

    def process_batch(self, batch, batch_id):
        batch.write.mode("overwrite").parquet(f"{self.work_dir}/inputs/batch_id={batch_id}")
        super().process_batch(batch.sparkSession.read.parquet(f"{self.work_dir}/inputs/batch_id={batch_id}"), batch_id)


def test_retried_batch_leaves_state_unchanged(spark, split_tables):
    root, parts = split_tables
    work = tempfile.mkdtemp(prefix="viewrank-work-")
    _land(root, parts, 6)
    engine = RecordingEngine(work, modes=("updates", "final", "throttled"))
    query = (
        jobs.enriched_view_stream(spark, root, max_files_per_trigger=2)
        .writeStream.foreachBatch(engine.process_batch)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    state = ("seen", "pairs", "updates", "rankings", "final", "pending", "emissions", "progress")
    before = {name: sorted(spark.read.parquet(f"{work}/{name}").collect(), key=repr) for name in state}
    last = spark.read.parquet(f"{work}/progress").agg({"batch_id": "max"}).first()[0]
    assert last >= 2
    IncrementalTopPages.process_batch(engine, spark.read.parquet(f"{work}/inputs/batch_id={last}"), last)
    after = {name: sorted(spark.read.parquet(f"{work}/{name}").collect(), key=repr) for name in state}
    assert after == before


def _emission_log(enriched: list, end: bool) -> set:
    """The rankings that should be sent, view by view in arrival order."""
    us = 1_000_000
    stream, stats, held, log = 0, {}, {}, set()

    def send(group, at, flushed):
        pages = [(-sum(v.values()), page, sum(u is not None for u in v)) for page, v in stats[group].items()]
        log.update((at, flushed, *group, rank, page, -total, n) for rank, (total, page, n) in enumerate(sorted(pages)[:10], 1))

    for seq, ts, userid, gender, pageid, viewtime in enriched:
        stream = max(stream, ts)
        due = [g for g, since in held.items() if since + 60 * us <= stream]
        for i in range(6):
            start = (ts // (10 * us) - i) * 10 * us
            if start + 60 * us > stream - 86_340 * us:
                viewers = stats.setdefault((start, gender), {}).setdefault(pageid, {})
                viewers[userid] = viewers.get(userid, 0) + viewtime
                held.setdefault((start, gender), stream)
        for g in due:
            send(g, stream, False)
            del held[g]
    for g in held if end else ():
        send(g, stream, True)
    return log


@pytest.mark.parametrize("files", [1, 6])
def test_emission_log_does_not_depend_on_the_batches(spark, split_tables, files):
    root, parts = split_tables
    _land(root, parts, 6)
    work = tempfile.mkdtemp(prefix="viewrank-work-")
    engine = jobs.run_top_pages_engine(spark, root, work, ("throttled",), max_files_per_trigger=7 - files)
    engine.flush(spark)
    us = [F.unix_micros(c).alias(c) for c in ("emitted_at", "window_start")]
    got = engine.emissions(spark).select(us[0], "flushed", us[1], "gender", "rank", "pageid", "total_viewtime", "unique_users").collect()
    enriched = jobs.inputs.enriched_views(spark, root).orderBy("seq")
    views = enriched.select("seq", F.unix_micros("ts"), "userid", "gender", "pageid", "viewtime").collect()
    want = _emission_log([tuple(v) for v in views], end=True)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_folding_while_a_job_runs_changes_no_result(spark, split_tables):
    """A grace of an hour closes most windows, which are folded after every batch; a second run folds on."""
    root, parts = split_tables
    results = []
    for fold_every in (0, 1):
        work = tempfile.mkdtemp(prefix="viewrank-work-")
        engine = IncrementalTopPages(work, modes=("final", "throttled"), grace_seconds=3600, fold_every=fold_every)
        for batch_id, part in enumerate(parts[::2]):
            if batch_id == 2:
                engine = IncrementalTopPages(work, modes=engine.modes, grace_seconds=3600, fold_every=fold_every)
            path = f"{work}/input-{batch_id}/pageviews.parquet"
            os.makedirs(os.path.dirname(path))
            pq.write_table(part, path)
            views = jobs.inputs.views(spark, os.path.dirname(path))
            engine.process_batch(jobs.enrich.lookup_join(views, jobs.inputs.users(spark, root)), batch_id)
        engine.flush(spark)
        found = (engine.page_stats(spark), engine.final_rankings(spark), engine.emissions(spark))
        results.append([sorted(df.collect(), key=repr) for df in found])
        assert bool(engine.unused_folders(spark)) == bool(fold_every)
    assert results[0] == results[1] and all(results[0])


def test_a_repeated_batch_sends_no_record_twice(spark, split_tables):
    root, parts = split_tables
    _land(root, parts, 6)
    work, sent = tempfile.mkdtemp(prefix="viewrank-work-"), []
    engine = RecordingEngine(work, modes=("final",), grace_seconds=3600, send=lambda df: sent.extend(df.select("out_key", "value").collect()))
    query = (
        jobs.enriched_view_stream(spark, root, max_files_per_trigger=3)
        .writeStream.foreachBatch(engine.process_batch)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    before = len(sent)
    assert before > 0
    IncrementalTopPages.process_batch(engine, spark.read.parquet(f"{work}/inputs/batch_id=1"), 1)
    assert len(sent) == before
    engine.flush(spark)
    engine.flush(spark)
    assert len(sent) == engine.keyed_records(spark).count() == engine.final_rankings(spark).count()


def test_enriched_views_see_the_users_of_their_arrival(spark, odd):
    assert_same_rows(jobs.enriched_views_stream(spark, odd), odd, sql.ENRICHED_ON_ARRIVAL)


def test_enriched_view_stream_keeps_very_late_and_drops_repeated_views(spark, odd):
    """A second run brings views days older than the first run's, and some of its views again."""
    root, work = (tempfile.mkdtemp(prefix=f"viewrank-{n}-") for n in ("late", "work"))
    os.symlink(f"{odd}/user_changes.parquet", f"{root}/user_changes.parquet")
    views = pq.read_table(f"{odd}/pageviews.parquet").to_pandas().drop_duplicates("seq")
    views = views.sort_values("ts", ascending=False, ignore_index=True)
    half = len(views) // 2
    views.loc[half:, "seq"] += views["seq"].max() + 1  # the older half arrives after the newer one
    views = pa.Table.from_pandas(views, pq.read_schema(f"{odd}/pageviews.parquet"), preserve_index=False)
    os.makedirs(f"{root}/pageviews.parquet")
    for name, part in (("a", views.slice(0, half)), ("b", views.slice(half - 100))):
        pq.write_table(part, f"{root}/pageviews.parquet/{name}.parquet")
        got = jobs.enriched_views_stream(spark, root, work)
    assert_same_rows(got, root, sql.ENRICHED_ON_ARRIVAL)


def test_users_stream_resumes_after_stop(spark, odd):
    root = tempfile.mkdtemp(prefix="viewrank-users-")
    changes = pq.read_table(f"{odd}/user_changes.parquet")
    folder = f"{root}/user_changes.parquet"
    os.makedirs(folder)
    step = (changes.num_rows + 3) // 4
    work = tempfile.mkdtemp(prefix="viewrank-work-")
    table, checkpoint = f"{work}/users", f"{work}/checkpoint"
    for i in range(4):
        path = f"{folder}/part-{i}.parquet"
        pq.write_table(changes.slice(i * step, step), path)
        stamp = time.time() - 100 + i
        os.utime(path, (stamp, stamp))
        if i in (1, 3):
            jobs.start_users_table_stream(spark, root, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    os.makedirs(f"{root}/whole")
    pq.write_table(pq.read_table(folder), f"{root}/whole/user_changes.parquet")
    assert_same_rows(jobs.read_users_table(spark, table), f"{root}/whole", sql.USERS_LATEST)


def test_echo_prints_emissions(spark, split_tables, capsys):
    root, parts = split_tables
    _land(root, parts, 2)
    work = tempfile.mkdtemp(prefix="viewrank-work-")
    query, _ = jobs.start_top_pages_engine(spark, root, work, ("updates",), echo_rows=3)
    query.awaitTermination()
    out = capsys.readouterr().out
    assert "-- rankings, batch 0" in out and "window_start" in out
