"""Page statistics and rankings maintained across micro-batches.

The lateness cut follows arrival order view by view: stream time at a view
is the largest event time of the views so far, and a view counts in a window
only while the window's end exceeds stream time minus the grace. Spark's
watermark advances only between micro-batches, so it cannot give that cut;
instead each micro-batch (a batch DataFrame inside ``foreachBatch``) carries
the stream time of the previous batch in, replays its own views in arrival
order with the parallel block scan, and keeps only the counted pairs.

State lives in Parquet tables under one work folder. Every micro-batch adds its own
files and changes no others, so a retried batch overwrites its own output and an
interrupted one loses nothing:

``progress/batch_id=k``   stream time after batch k; written last, it completes the batch
``seen/view_hour=h/batch_id=k``     views taken so far, to recognise repeated deliveries
``pairs/window_hour=h/batch_id=k``  views of batch k, each with the range of windows that it counts in
``updates/window_hour=h/batch_id=k``  new statistics of every key that batch k changed
``closed/window_hour=h``  statistics of windows that no view can change any more (:meth:`compact`)
``rankings/window_hour=h/batch_id=k``  re-ranked groups touched by batch k  (mode ``updates``)
``final/batch_id=k``      rankings of windows that became final        (mode ``final``)
``holds/batch_id=k``      when the holds of each group began in batch k, those from before included  (mode ``throttled``)
``pending/batch_id=k``    groups waiting out their hold after batch k  (mode ``throttled``)
``emissions/batch_id=k``  rankings sent when a hold expired            (mode ``throttled``)

The current statistics of a key are those of its newest update. A micro-batch
touches only windows within the grace of stream time, so the hours it reads are bounded
by the grace, not by the history. All page statistics are kept, not only the
top pages, because a page outside the top k can climb back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank import config
from viewrank.functions.keys import output_key, top_page_value
from viewrank.operators import holds, lateness, ranking, stats, windows
from viewrank.operators.joins import join_null_safe
from viewrank.session import remove_folder
from viewrank.sinks.merge import HOUR_PARTITION, by_partition, hour_partition, read_if_exists

MODES = ("updates", "final", "throttled")
KEY = ("window_start", "gender", "pageid")
GROUP = ("window_start", "gender")
VIEW_HOUR = "view_hour"
RANGE_COLUMNS = (*windows.PAGE_BLOCK, "first", "last", "userid", "viewtime")
STATS_COLUMNS = ("window_start", "window_end", "gender", "pageid", "total_viewtime", "unique_users")
STATS_SCHEMA = (
    "window_start timestamp, window_end timestamp, gender string, pageid string, total_viewtime long, unique_users long"
)
TOP_PAGE_COLUMNS = ("window_start", "gender", "rank", "pageid", "total_viewtime", "unique_users")


def _hour_of(micros: int) -> str:
    stamp = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
    return stamp.strftime("%Y-%m-%d-%H")


class IncrementalTopPages:
    """``foreachBatch`` handler keeping page statistics and rankings current.

    Feed it enriched views (``seq, ts, user_key, userid, gender, pageid,
    viewtime``) in arrival order, one micro-batch at a time. Rows sharing a
    ``seq`` must be exact copies; they count once, also when batches apart.
    """

    def __init__(
        self,
        work_dir: str,
        spec: config.HoppingWindows = config.DEFAULT_WINDOWS,
        grace_seconds: int = config.GRACE_SECONDS,
        k: int = config.TOP_K,
        hold_seconds: int = config.HOLD_SECONDS,
        modes: Iterable[str] = (),
        keyed_records: bool = False,
        echo_rows: int = 0,
        send: Callable[[DataFrame], None] | None = None,
        fold_every: int = config.FOLD_EVERY,
    ) -> None:
        unknown = set(modes) - set(MODES)
        if unknown:
            raise ValueError(f"unknown modes {sorted(unknown)}")
        self.work_dir = work_dir.rstrip("/")
        self.spec = spec
        self.grace_us = grace_seconds * 1_000_000
        self.grace_seconds = grace_seconds
        self.k = k
        self.hold_us = hold_seconds * 1_000_000
        self.modes = tuple(modes)
        # Store final rankings as keyed records too, and hand each batch's to ``send``, such as a topic writer.
        self.with_records = keyed_records or send is not None
        self.send = send
        # Print up to this many rows of every emission to standard output, for watching a job.
        self.echo_rows = echo_rows
        # Micro-batches after which a running job folds closed windows (:meth:`compact`); 0 for never.
        self.fold_every = fold_every
        # (table, hour partition, batch) of the state files that this object wrote.
        self._written: set[tuple[str, str, int]] = set()

    # ------------------------------------------------------------ storage

    def path(self, name: str, batch_id: int | None = None) -> str:
        base = f"{self.work_dir}/{name}"
        return base if batch_id is None else f"{base}/batch_id={batch_id}"

    def read(self, spark: SparkSession, name: str) -> DataFrame | None:
        return read_if_exists(spark, self.path(name))

    def _write(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(name, batch_id))
        written = df.sparkSession.read.schema(df.schema).parquet(self.path(name, batch_id))
        self._echo(written, name, batch_id)
        return written

    def _write_hours(
        self, df: DataFrame, name: str, batch_id: int, hour: str = HOUR_PARTITION, in_order: bool = False
    ) -> DataFrame:
        """Store ``df`` under ``name/<hour>=h/batch_id=k``, replacing only what an earlier try of this batch left.

        ``in_order`` says that its rows lie in order of time, so that they need not be brought together by hour.
        """
        base = self.path(name)
        rows = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        (
            (rows if in_order else by_partition(rows, hour))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(hour, "batch_id")
            .parquet(base)
        )
        schema = df.withColumn("batch_id", F.lit(batch_id).cast("long")).schema
        written = df.sparkSession.read.schema(schema).option("basePath", base).parquet(base)
        written = written.where(F.col("batch_id") == batch_id)
        self._echo(written, name, batch_id)
        return written

    def _echo(self, written: DataFrame, name: str, batch_id: int) -> None:
        if self.echo_rows and name in ("updates", "rankings", "final", "emissions"):
            print(f"-- {name}, batch {batch_id}")
            written.show(self.echo_rows, truncate=False)

    def previous(self, spark: SparkSession, batch_id: int) -> tuple[int | None, int | None]:
        """(id, stream time in microseconds) of the last committed batch before ``batch_id``.

        Batch ids follow each other closely, so the previous batch is read by its path;
        the whole progress table is listed only when the last two ids left no record.
        """
        for last_id in (batch_id - 1, batch_id - 2):
            last = read_if_exists(spark, self.path("progress", last_id), "stream_us long, prev_batch_id long")
            row = None if last is None else last.first()
            if row is not None:
                return last_id, row["stream_us"]
        progress = self.read(spark, "progress")
        if progress is None:
            return None, None
        row = (
            progress.where(F.col("batch_id") < batch_id)
            .agg(F.max_by(F.struct("batch_id", "stream_us"), "batch_id").alias("last"))
            .first()["last"]
        )
        if row is None:
            return None, None
        return row["batch_id"], row["stream_us"]

    # ------------------------------------------------------------ one micro-batch

    def process_batch(self, batch: DataFrame, batch_id: int, may_repeat: bool = True) -> None:
        """Count and rank one micro-batch. Without ``may_repeat``, no view of it has come before."""
        spark = batch.sparkSession
        prev_id, prev_us = self.previous(spark, batch_id)
        # The micro-batch feeds two actions (its latest event time, then the
        # counted pairs); keep it rather than read the source twice.
        views = self._new_views(batch, batch_id, prev_us) if may_repeat else batch
        views = views.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if may_repeat:
                seen = views.select("seq", hour_partition("ts").alias(VIEW_HOUR))
                seen = self._write_hours(seen, "seen", batch_id, VIEW_HOUR)
                self._written |= {("seen", f"{VIEW_HOUR}={r[0]}", batch_id) for r in seen.select(VIEW_HOUR).distinct().collect()}
            self._process(spark, views, batch_id, prev_id, prev_us)
        finally:
            views.unpersist()

    def _new_views(self, batch: DataFrame, batch_id: int, prev_us: int | None) -> DataFrame:
        """The batch's views that no earlier batch had, less those too late for every window."""
        views = batch.distinct()
        if prev_us is None:
            return views
        oldest = prev_us - self.grace_us - self.spec.size_seconds * 1_000_000
        views = views.where(F.unix_micros("ts") > oldest)
        seen = self.read(batch.sparkSession, "seen")
        if seen is None:
            return views
        earlier = seen.where((F.col("batch_id") < batch_id) & (F.col(VIEW_HOUR) >= _hour_of(oldest)))
        return views.join(earlier.select("seq"), "seq", "left_anti")

    def _process(
        self, spark: SparkSession, views: DataFrame, batch_id: int, prev_id: int | None, prev_us: int | None
    ) -> None:
        batch_max = views.agg(F.unix_micros(F.max("ts"))).first()[0]
        stream_us = prev_us if batch_max is None else max(batch_max, prev_us or batch_max)

        hours: list[str] = []
        if batch_max is not None:
            start = None if prev_us is None else F.timestamp_micros(F.lit(prev_us))
            timed = lateness.with_stream_time(views, start=start, with_before="throttled" in self.modes)
            if "throttled" in self.modes:
                timed = timed.persist(StorageLevel.MEMORY_AND_DISK)
            # One row per view, not per window; its windows start within one hour.
            ranges = windows.window_ranges(timed, self.spec, self.grace_seconds, windows.block_within_hour(self.spec))
            start = F.timestamp_micros(F.col("first") * (self.spec.advance_seconds * 1_000_000))
            ranges = ranges.select(*RANGE_COLUMNS, hour_partition(start).alias(HOUR_PARTITION))
            delta = self._write_hours(ranges, "pairs", batch_id).drop("batch_id")
            # Bounded by the grace plus the batch's span of stream time: a counted
            # window ends after (previous stream time - grace).
            hours = sorted(r[0] for r in delta.select(HOUR_PARTITION).distinct().collect())

        if hours:
            updates = self._update_stats(spark, batch_id, delta, hours)
            self._written |= {(name, f"{HOUR_PARTITION}={hour}", batch_id) for name in ("pairs", "updates") for hour in hours}
            if "updates" in self.modes:
                self._rank_touched(spark, batch_id, updates, hours)
        if "throttled" in self.modes:
            if batch_max is None:
                self._write(self._held(spark, prev_id), "pending", batch_id)
            else:
                self._throttle(spark, batch_id, prev_id, timed)
                timed.unpersist()
        if "final" in self.modes and stream_us is not None:
            self._emit_final(spark, batch_id, prev_us, stream_us)

        spark.createDataFrame(
            [(batch_id, stream_us, prev_id)], "batch_id long, stream_us long, prev_batch_id long"
        ).drop("batch_id").write.mode("overwrite").parquet(self.path("progress", batch_id))
        if self.fold_every and batch_id % self.fold_every == self.fold_every - 1:
            self.compact(spark)

    def _pairs_of_hours(self, spark: SparkSession, hours: list[str]) -> DataFrame:
        """Stored views that count in windows of the given hours, listing only their folders."""
        base = self.path("pairs")
        return spark.read.option("basePath", base).parquet(*[f"{base}/{HOUR_PARTITION}={h}" for h in hours])

    def _update_stats(self, spark: SparkSession, batch_id: int, delta: DataFrame, hours: list[str]) -> DataFrame:
        rows = delta.select(*RANGE_COLUMNS, F.lit(True).alias("fresh"))
        earlier = self._pairs_of_hours(spark, hours).where(F.col("batch_id") < batch_id)
        # Counted from the files' footers.
        known = earlier.count()
        tasks = windows.tasks_for(delta.count() + known)
        if known:
            touched = delta.select(*windows.PAGE_BLOCK).distinct()
            earlier = join_null_safe(earlier, touched, windows.PAGE_BLOCK, "left_semi")
            rows = rows.unionByName(earlier.select(*RANGE_COLUMNS, F.lit(False).alias("fresh")))
        found = stats.laid_page_stats(windows.lay_by_page(rows, tasks), self.spec, changed=F.bool_or("fresh"))
        updates = found.where("changed").select(*STATS_COLUMNS, hour_partition().alias(HOUR_PARTITION))
        return self._write_hours(updates, "updates", batch_id, in_order=True)

    def _newest_updates(self, spark: SparkSession, open_from: str) -> DataFrame | None:
        updates = self.read(spark, "updates")
        if updates is None:
            return None
        updates = updates.where(F.col(HOUR_PARTITION) >= open_from)
        # An hour that a single batch has changed holds each key once.
        batches = updates.groupBy(HOUR_PARTITION).agg(F.min("batch_id").alias("first"), F.max("batch_id").alias("last"))
        once = F.col(HOUR_PARTITION).isin([r[0] for r in batches.where(F.col("first") == F.col("last")).collect()])
        newest = (
            updates.where(~once)
            .groupBy(HOUR_PARTITION, "window_start", "window_end", "gender", "pageid")
            .agg(F.max_by(F.struct("total_viewtime", "unique_users"), "batch_id").alias("last"))
            .select("window_start", "window_end", "gender", "pageid", "last.*", HOUR_PARTITION)
        )
        return newest.unionByName(updates.where(once).select(*STATS_COLUMNS, HOUR_PARTITION))

    def _stats(self, spark: SparkSession) -> DataFrame | None:
        """The current statistics of every key, with their hour. Filters on the hour reach the files."""
        open_from = self._open_from(spark)
        current = self._newest_updates(spark, open_from)
        if not open_from:
            return current
        closed = self.read(spark, "closed").where(F.col(HOUR_PARTITION) < open_from)
        closed = closed.select(*STATS_COLUMNS, HOUR_PARTITION)
        return closed if current is None else closed.unionByName(current)

    def _open_from(self, spark: SparkSession) -> str:
        """The first hour whose statistics are not yet folded; empty when none are."""
        folds = self.read(spark, "folds")
        return "" if folds is None else folds.agg(F.max("open_from")).first()[0]

    def compact(self, spark: SparkSession) -> None:
        """Fold the statistics of closed windows into one partition an hour.

        A window is closed when stream time has passed its end by the grace. Hours with closed windows
        only are read from the fold from then on, and the per-batch files that this object
        wrote for them are removed, with its lists of views that old. Files of earlier runs are no longer read but stay
        (:meth:`unused_folders`). An hour that still has open windows keeps its updates and is
        folded again next time. An interrupted run leaves the old files valid.
        """
        _, stream_us = self.previous(spark, 1 << 62)
        done = self._open_from(spark)
        stats = self._newest_updates(spark, done)
        if stream_us is None or stats is None:
            return
        # A late view's ranking may be on hold a little longer than its window takes views.
        end = stream_us - self.grace_us - (self.hold_us if "throttled" in self.modes else 0)
        open_from = _hour_of(end - self.spec.size_seconds * 1_000_000 + 1)
        stats = stats.where(F.unix_micros("window_end") <= end)
        (
            by_partition(stats)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(HOUR_PARTITION)
            .parquet(self.path("closed"))
        )
        if open_from > done:
            spark.createDataFrame([(open_from,)], "open_from string").write.mode("append").parquet(self.path("folds"))
        self._remove_folded(spark, max(open_from, done))

    def _remove_folded(self, spark: SparkSession, open_from: str) -> None:
        for written in sorted(self._written):
            name, hour, batch_id = written
            if hour.split("=")[1] < open_from:
                remove_folder(spark, f"{self.path(name)}/{hour}/batch_id={batch_id}")
                self._written.discard(written)

    def unused_folders(self, spark: SparkSession) -> list[str]:
        """State folders that no job reads any more, left by earlier runs; whoever keeps the storage may delete them."""
        open_from, found = self._open_from(spark), []
        for name, column in (("pairs", HOUR_PARTITION), ("updates", HOUR_PARTITION), ("seen", VIEW_HOUR)):
            stored = self.read(spark, name)
            if stored is not None and open_from:
                hours = stored.where(F.col(column) < open_from).select(F.col(column).cast("string")).distinct().collect()
                found += sorted(f"{self.path(name)}/{column}={h[0]}" for h in hours)
        return found

    def closed_stats(self, spark: SparkSession) -> DataFrame:
        """The folded statistics of closed windows."""
        return self._or_empty(self.read(spark, "closed"), spark)

    @staticmethod
    def _or_empty(stats: DataFrame | None, spark: SparkSession) -> DataFrame:
        if stats is None:
            stats = spark.createDataFrame([], STATS_SCHEMA)
        return stats.select(*STATS_COLUMNS)

    def _ranked(self, stats: DataFrame) -> DataFrame:
        return ranking.top_pages(stats, self.k).select(*TOP_PAGE_COLUMNS)

    def _rank_touched(self, spark: SparkSession, batch_id: int, updates: DataFrame, hours: list[str]) -> None:
        """Re-rank the groups that the batch changed, from their last rankings and the changed pages alone.

        A page that is in neither stood below the end of a full last ranking and still does. So the new ranking is
        right unless it ends lower than the last one, as it can after negative view times. Only for such groups are
        all statistics read.
        """
        changed = updates.select(*STATS_COLUMNS)
        rankings = self.read(spark, "rankings")
        if rankings is None:
            self._write_rankings(self._ranked(changed), batch_id)
            return
        earlier = rankings.where((F.col("batch_id") < batch_id) & F.col(HOUR_PARTITION).isin(*hours))
        touched = join_null_safe(earlier, changed.select(*GROUP).distinct(), list(GROUP), "left_semi")
        last = self._latest_per_group(touched).select(*TOP_PAGE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
        unchanged = join_null_safe(last, changed.select(*KEY), list(KEY), "left_anti").drop("rank")
        ranked = self._ranked(changed.drop("window_end").unionByName(unchanged)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            end = F.struct((-F.col("total_viewtime")).alias("less"), "pageid")
            was, now = (r.where(F.col("rank") == self.k).select(*GROUP, end.alias(name)) for r, name in ((last, "was"), (ranked, "now")))
            sunk = join_null_safe(was, now, list(GROUP)).where(F.col("now") > F.col("was")).select(*GROUP)
            if not sunk.isEmpty():
                stats = self._stats(spark).where(F.col(HOUR_PARTITION).isin(*hours))
                again = self._ranked(join_null_safe(stats, sunk, list(GROUP), "left_semi"))
                self._write_rankings(join_null_safe(ranked, sunk, list(GROUP), "left_anti").unionByName(again), batch_id)
            else:
                self._write_rankings(ranked, batch_id)
        finally:
            ranked.unpersist()
            last.unpersist()

    def _write_rankings(self, ranked: DataFrame, batch_id: int) -> None:
        self._write_hours(ranked.withColumn(HOUR_PARTITION, hour_partition()), "rankings", batch_id)

    def _final_rows(self, spark: SparkSession, low_us: int | None, high_us: int | None) -> DataFrame | None:
        """Statistics of windows whose end lies in ``(low, high]`` (open bounds when None)."""
        stats = self._stats(spark)
        if stats is None:
            return None
        end_us = F.unix_micros("window_end")
        cond = F.lit(True)
        if low_us is not None:
            cond = cond & (end_us > F.lit(low_us))
            cond = cond & (F.col(HOUR_PARTITION) >= _hour_of(low_us - self.spec.size_seconds * 1_000_000))
        if high_us is not None:
            cond = cond & (end_us <= F.lit(high_us)) & (F.col(HOUR_PARTITION) <= _hour_of(high_us))
        return stats.where(cond)

    def _emit_final(self, spark: SparkSession, batch_id: int, prev_us: int | None, stream_us: int) -> None:
        low = None if prev_us is None else prev_us - self.grace_us
        high = stream_us - self.grace_us
        if low is not None and high <= low:
            return
        rows = self._final_rows(spark, low, high)
        if rows is None:
            return
        ranked = self._ranked(rows)
        ranked = self._write(ranked, "final", batch_id)
        if self.with_records:
            self._send_once(self._write(self._records(ranked), "records", batch_id), self.path("sent", batch_id))

    def _send_once(self, records: DataFrame, commit_path: str) -> None:
        """Hand ``records`` to ``send`` unless ``commit_path`` says that this was done; a repeated batch sends nothing."""
        spark = records.sparkSession
        if self.send is None or read_if_exists(spark, commit_path) is not None:
            return
        self.send(records)
        spark.range(1).write.mode("overwrite").parquet(commit_path)

    @staticmethod
    def _records(ranked: DataFrame) -> DataFrame:
        return ranked.select(output_key().alias("out_key"), top_page_value().alias("value"), "window_start", "rank")

    def _held(self, spark: SparkSession, prev_id: int | None) -> DataFrame:
        """Groups on hold after batch ``prev_id``, with the stream time at which the hold began."""
        schema = "window_start timestamp, gender string, since_us long"
        held = None if prev_id is None else read_if_exists(spark, self.path("pending", prev_id), schema)
        return spark.createDataFrame([], schema) if held is None else held

    def _throttle(self, spark: SparkSession, batch_id: int, prev_id: int | None, timed: DataFrame) -> None:
        """Send the ranking of every hold that ends within the batch, as it stood then."""
        block = windows.block_within_hour(self.spec)
        times = {"time_us": F.unix_micros("stream_time"), "before_us": F.unix_micros("stream_before")}
        views = windows.window_ranges(timed.withColumns(times), self.spec, self.grace_seconds, block)
        start = F.floor(F.unix_micros("window_start") / (self.spec.advance_seconds * 1_000_000))
        held = self._held(spark, prev_id).withColumn("start", start).withColumn("block", F.floor(F.col("start") / block))
        begun = self._write(holds.hold_starts(views, held, self.hold_us), "holds", batch_id)
        found = holds.with_ends(begun, timed.withColumns(times), self.hold_us).withColumn("window_start", windows.window_bounds(self.spec)[0])
        found = found.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._write(found.where(F.col("ends_us").isNull()).select(*GROUP, "since_us"), "pending", batch_id)
            ended = found.where(F.col("ends_us").isNotNull())
            first, last = ended.agg(F.min(hour_partition()), F.max(hour_partition())).first()
            rows = views.select(*RANGE_COLUMNS, "before_us")
            if first is not None:
                # Only the hours with rankings to send are read.
                earlier = self.read(spark, "pairs").where(F.col(HOUR_PARTITION).between(first, last) & (F.col("batch_id") < batch_id))
                rows = rows.unionByName(earlier.select(*RANGE_COLUMNS, F.lit(None).cast("long").alias("before_us")))
            sent = holds.stats_when_sent(ended, rows, self.hold_us, self.spec.per_event).withColumn("window_start", windows.window_bounds(self.spec)[0])
            ranked = ranking.top_pages(sent, self.k, group_cols=(*GROUP, "n"))
            ranked = join_null_safe(ranked, ended.select(*GROUP, "n", "ends_us", "ends_seq"), [*GROUP, "n"])
            self._write(
                ranked.select(*TOP_PAGE_COLUMNS, F.timestamp_micros("ends_us").alias("emitted_at"), F.col("ends_seq").alias("sent_seq")),
                "emissions",
                batch_id,
            )
        finally:
            found.unpersist()

    # ------------------------------------------------------------ end of input

    def flush(self, spark: SparkSession) -> None:
        """Treat the input as complete: emit every window and held group not yet sent.

        Writes ``final_flush`` and ``emissions_flush``, replacing an earlier flush.
        """
        progress = self.read(spark, "progress")
        if progress is None:
            return
        last = progress.agg(F.max_by(F.struct("batch_id", "stream_us"), "batch_id").alias("l")).first()["l"]
        last_id, stream_us = last["batch_id"], last["stream_us"]
        if stream_us is None:
            return
        if "final" in self.modes:
            rows = self._final_rows(spark, stream_us - self.grace_us, None)
            if rows is not None:
                ranked = self._ranked(rows)
                ranked.write.mode("overwrite").parquet(self.path("final_flush"))
                if self.with_records:
                    self._records(ranked).write.mode("overwrite").parquet(self.path("records_flush"))
                    self._send_once(spark.read.parquet(self.path("records_flush")), self.path("sent_flush", last_id))
        if "throttled" in self.modes:
            pending = read_if_exists(spark, self.path("pending", last_id))
            stats = self._stats(spark)
            if pending is not None and stats is not None:
                rows = join_null_safe(stats, pending.select(*GROUP), list(GROUP), "left_semi")
                emitted = self._ranked(rows).withColumns(
                    {"emitted_at": F.timestamp_micros(F.lit(stream_us)), "sent_seq": F.lit(holds.NEVER)}
                )
                emitted.write.mode("overwrite").parquet(self.path("emissions_flush"))

    # ------------------------------------------------------------ results

    def page_stats(self, spark: SparkSession) -> DataFrame:
        """The current statistics of every key."""
        return self._or_empty(self._stats(spark), spark)

    def stats_updates(self, spark: SparkSession) -> DataFrame:
        """Every statistics update not yet folded, with the micro-batch that emitted it."""
        return self.read(spark, "updates").select("batch_id", *STATS_COLUMNS)

    @staticmethod
    def _latest_per_group(rows: DataFrame, order_col: str = "batch_id") -> DataFrame:
        last = rows.groupBy(*GROUP).agg(F.max(order_col).alias(order_col))
        return join_null_safe(rows, last, [*GROUP, order_col], "left_semi")

    def latest_rankings(self, spark: SparkSession) -> DataFrame:
        """The newest ranking of every group (mode ``updates``)."""
        rows = self.read(spark, "rankings")
        return self._latest_per_group(rows).select(*TOP_PAGE_COLUMNS)

    def final_rankings(self, spark: SparkSession) -> DataFrame:
        """Every window's final ranking (mode ``final``), end-of-input flush included."""
        final = self.read(spark, "final")
        flushed = read_if_exists(spark, self.path("final_flush"))
        parts = []
        if final is not None:
            parts.append(final.select(*TOP_PAGE_COLUMNS))
        if flushed is not None:
            extra = flushed.select(*TOP_PAGE_COLUMNS)
            if final is not None:
                extra = join_null_safe(extra, final.select(*GROUP).distinct(), list(GROUP), "left_anti")
            parts.append(extra)
        if not parts:
            return spark.createDataFrame([], self._empty_schema())
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def keyed_records(self, spark: SparkSession) -> DataFrame | None:
        recs = self.read(spark, "records")
        flushed = read_if_exists(spark, self.path("records_flush"))
        cols = ("out_key", "value", "window_start", "rank")
        if recs is None:
            return flushed
        if flushed is None:
            return recs.select(*cols)
        done = recs.select("out_key").distinct()
        return recs.select(*cols).unionByName(flushed.join(done, "out_key", "left_anti").select(*cols))

    def emissions(self, spark: SparkSession) -> DataFrame:
        """Every ranking that the rate-limited job sent: when in stream time, and with which view (``sent_seq``).

        Rankings still on hold at the end of the input are sent then (``flushed``).
        """
        parts = []
        regular = self.read(spark, "emissions")
        if regular is not None:
            parts.append(regular.withColumn("flushed", F.lit(False)))
        flushed = read_if_exists(spark, self.path("emissions_flush"))
        if flushed is not None:
            parts.append(flushed.withColumn("flushed", F.lit(True)))
        cols = ("sent_seq", "flushed", "emitted_at", *TOP_PAGE_COLUMNS)
        if not parts:
            return spark.createDataFrame(
                [], "sent_seq long, flushed boolean, emitted_at timestamp, " + self._empty_schema()
            )
        out = parts[0].select(*cols)
        for p in parts[1:]:
            out = out.unionByName(p.select(*cols))
        return out

    def last_emissions(self, spark: SparkSession) -> DataFrame:
        """Each group's last emitted ranking (mode ``throttled``)."""
        return self._latest_per_group(self.emissions(spark), "sent_seq").select(*TOP_PAGE_COLUMNS)

    @staticmethod
    def _empty_schema() -> str:
        return "window_start timestamp, gender string, rank int, pageid string, total_viewtime long, unique_users long"
