"""Enriching and ranking page views while the users change: both streams run side by side in one query.

Each view sees the users as they stand when it arrives, and later changes do not revise it. A view's arrival time is the
largest event time of all views up to it, so the match depends on the data and not on how the streams are cut
into micro-batches. A view waits until the user changes read so far have reached its arrival time, or until the
users stream has nothing new, and is then matched and ranked.

State lies under the work folder. Every step writes folders of its own id and reads those of earlier ids only, so
a repeated step sees the users it saw the first time:

``arrivals/step=n``   new views with their arrival time, waiting ones included
``changes/step=n``    new user changes
``users/step=n``      what later views can still see of all earlier changes, written every few steps
``steps/step=n``      how far views, users and releases are; written last, it completes the step
``ranking/``          the statistics and rankings of :class:`viewrank.streaming.incremental.IncrementalTopPages`
``enriched/step=n``   matched views, of :class:`LiveEnrichedViews`
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewrank.operators import enrich, lateness
from viewrank.sinks.merge import read_if_exists
from viewrank.streaming.incremental import IncrementalTopPages

VIEW_COLUMNS = ("seq", "ts", "userid", "pageid", "viewtime")
CHANGE_COLUMNS = ("seq", "ts", "user_key", "profile")
STEP_SCHEMA = "views_us long, users_us long, released_us long, users_step long"
# Steps after which the changes are folded into one users table.
FOLD_EVERY = 50


def side_by_side(views: DataFrame, changes: DataFrame) -> DataFrame:
    """Both streams as one, each row with either a ``view`` or a ``change``, so that one checkpoint covers both."""
    return views.select(F.struct(*VIEW_COLUMNS).alias("view")).unionByName(
        changes.select(F.struct(*CHANGE_COLUMNS).alias("change")), allowMissingColumns=True
    )


class LiveViews:
    """``foreachBatch`` handler of a stream made by :func:`side_by_side`, which hands matched views on.

    Views must come in arrival order (``seq``), one micro-batch after the other; repeated deliveries count once.
    ``users_delay_seconds`` is how long after its time a user change may still be logged: views wait that much longer for the users.
    """

    def __init__(self, work_dir: str, users_delay_seconds: int = 0) -> None:
        self.work_dir = work_dir.rstrip("/")
        self.delay_us = users_delay_seconds * 1_000_000

    def _deliver(self, matched: DataFrame, step: int) -> None:
        """Take the views that step ``step`` releases; a repeated step brings the same ones."""
        raise NotImplementedError

    def _oldest(self, spark: SparkSession, step: int) -> int | None:
        """Event time in microseconds up to which new views are of no use; None when all are."""
        return None

    def _path(self, name: str, step: int | None = None) -> str:
        return f"{self.work_dir}/{name}" + ("" if step is None else f"/step={step}")

    def _earlier(self, spark: SparkSession, step: int) -> list:
        """The completed steps before ``step``, newest first."""
        steps = read_if_exists(spark, self._path("steps"))
        return [] if steps is None else steps.where(F.col("step") < step).orderBy(F.desc("step")).collect()

    def _read_steps(self, spark: SparkSession, name: str, steps: list[int]) -> DataFrame | None:
        if not steps:
            return None
        return spark.read.option("basePath", self._path(name)).parquet(*[self._path(name, s) for s in steps])

    # Steps have even ids for micro-batches; the odd id after one is for what is released once the input has ended.

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._step(batch, 2 * batch_id)

    def settle(self, spark: SparkSession) -> None:
        """Release the views still waiting, once both streams have been read to their end.

        A stream that goes on later continues from here.
        """
        done = [s["step"] for s in self._earlier(spark, 1 << 62)]
        if done:
            last = max(s for s in done if s % 2 == 0)
            self._step(None, last + 1, spark)

    def _step(self, batch: DataFrame | None, step: int, spark: SparkSession | None = None) -> None:
        spark = spark or batch.sparkSession
        earlier = self._earlier(spark, step)
        last = earlier[0].asDict() if earlier else dict.fromkeys(["views_us", "users_us", "released_us", "users_step"])
        views_us, users_us, released_us = last["views_us"], last["users_us"], last["released_us"]
        new_changes = None
        if batch is not None:
            self._take_views(batch, step, earlier, views_us)
            batch.where(F.col("change").isNotNull()).select("change.*").write.mode("overwrite").parquet(self._path("changes", step))
            arrived = spark.read.parquet(self._path("arrivals", step)).agg(F.unix_micros(F.max("arrival"))).first()[0]
            new_changes = spark.read.parquet(self._path("changes", step)).agg(F.unix_micros(F.max("ts"))).first()[0]
            views_us = max((t for t in (views_us, arrived) if t is not None), default=None)
            users_us = max((t for t in (users_us, new_changes) if t is not None), default=None)
        # With nothing new in the users stream, the users are as they stand now.
        release = views_us if new_changes is None else users_us - self.delay_us
        bounds = [t for t in (released_us, release) if t is not None]
        bound = max(bounds) if bounds else None

        users_step = self._fold_users(spark, step, earlier, last)
        if bound is not None:
            ready = self._ready(spark, step, earlier, released_us, bound)
            if ready is not None:
                changes = self._changes(spark, step, earlier, users_step)
                matched = enrich.as_of_join(ready, changes, at="arrival", newest_by=("seq",), block_seconds=60)
                self._deliver(matched, step)
        state = (views_us, users_us, bound, users_step)
        spark.createDataFrame([state], STEP_SCHEMA).coalesce(1).write.mode("overwrite").parquet(self._path("steps", step))

    def _take_views(self, batch: DataFrame, step: int, earlier: list, views_us: int | None) -> None:
        """Store the batch's new views with their arrival time."""
        views = batch.where(F.col("view").isNotNull()).select("view.*").distinct()
        start = None if views_us is None else F.timestamp_micros(F.lit(views_us))
        oldest = self._oldest(batch.sparkSession, step)
        if oldest is not None:
            views = views.where(F.unix_micros("ts") > oldest)
        first, last = views.agg(F.min("ts"), F.max("ts")).first()
        # A repeated view has the event time of its first copy, and no view arrives before its event time.
        recent = [s["step"] for s in earlier if s["step"] % 2 == 0 and (oldest is None or (s["views_us"] or 0) > oldest)]
        known = self._read_steps(batch.sparkSession, "arrivals", recent)
        if known is not None and first is not None:
            views = views.join(known.where(F.col("ts").between(first, last)).select("seq"), "seq", "left_anti")
        timed = lateness.with_stream_time(views, start=start).withColumnRenamed("stream_time", "arrival")
        timed.select(*VIEW_COLUMNS, "arrival").write.mode("overwrite").parquet(self._path("arrivals", step))

    def _ready(self, spark: SparkSession, step: int, earlier: list, released_us: int | None, bound: int) -> DataFrame | None:
        """Views whose arrival time the users have now reached."""
        released = -(1 << 62) if released_us is None else released_us
        waiting = [s["step"] for s in earlier if s["step"] % 2 == 0 and (s["views_us"] or released) > released]
        views = self._read_steps(spark, "arrivals", waiting + [step] * (step % 2 == 0))
        if views is None:
            return None
        arrival = F.unix_micros("arrival")
        return views.where((arrival <= bound) & ((F.col("step") == step) | (arrival > released)))

    def _changes(self, spark: SparkSession, step: int, earlier: list, users_step: int | None) -> DataFrame:
        """All user changes up to ``step`` that its views can see."""
        ids = [s["step"] for s in earlier] + [step]
        found = self._read_steps(spark, "changes", [s for s in ids if s % 2 == 0 and (users_step is None or s >= users_step)])
        if users_step is not None:
            folded = spark.read.parquet(self._path("users", users_step))
            found = folded if found is None else folded.unionByName(found.drop("step"))
        return found.select(*CHANGE_COLUMNS)

    def _fold_users(self, spark: SparkSession, step: int, earlier: list, last: dict) -> int | None:
        """Every few steps, keep of the changes before ``step`` only what views from now on can see."""
        since, released_us = last["users_step"], last["released_us"]
        if step % 2 or released_us is None or step - (since or 0) < 2 * FOLD_EVERY:
            return since
        changes = self._changes(spark, earlier[0]["step"], earlier[1:], since)
        past = F.unix_micros("ts") <= released_us
        newest = (
            changes.where(past & F.col("user_key").isNotNull())
            .groupBy("user_key")
            .agg(F.max_by(F.struct(*CHANGE_COLUMNS), "seq").alias("change"))
            .select("change.*")
        )
        newest.unionByName(changes.where(~past)).write.mode("overwrite").parquet(self._path("users", step))
        return step


class LiveTopPages(LiveViews):
    """Ranks the matched views."""

    def __init__(self, work_dir: str, ranking: IncrementalTopPages, users_delay_seconds: int = 0) -> None:
        super().__init__(work_dir, users_delay_seconds)
        self.ranking = ranking

    def _deliver(self, matched: DataFrame, step: int) -> None:
        self.ranking.process_batch(matched, step, may_repeat=False)

    def _oldest(self, spark: SparkSession, step: int) -> int | None:
        """Older views count in no window any more."""
        _, ranked_us = self.ranking.previous(spark, step)
        return None if ranked_us is None else ranked_us - self.ranking.grace_us - self.ranking.spec.size_seconds * 1_000_000


class LiveEnrichedViews(LiveViews):
    """Stores the matched views, however late they are."""

    def _deliver(self, matched: DataFrame, step: int) -> None:
        matched.write.mode("overwrite").parquet(self._path("enriched", step))

    def enriched(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self._path("enriched")).select(*enrich.ENRICHED_COLUMNS)


def start_live(views: DataFrame, changes: DataFrame, live: LiveViews, available_now: bool = False) -> StreamingQuery:
    """Start feeding both streams to ``live``; started again on the same work folder, the query resumes."""
    writer = (
        side_by_side(views, changes)
        .writeStream.foreachBatch(live.process_batch)
        .option("checkpointLocation", f"{live.work_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_live_ranking(
    views: DataFrame,
    changes: DataFrame,
    work_dir: str,
    modes: tuple[str, ...] = ("final",),
    users_delay_seconds: int = 0,
    available_now: bool = False,
    send: Callable[[DataFrame], None] | None = None,
) -> tuple[StreamingQuery, LiveTopPages]:
    """Start ranking ``views`` while ``changes`` keep changing the users.

    Both are streams, each from files or from a topic (:mod:`viewrank.sources.streams`). Rankings are also stored as
    keyed records, and ``send`` gets those of each batch once, to write them to a topic.
    """
    ranking = IncrementalTopPages(f"{work_dir}/ranking", modes=modes, keyed_records=True, send=send)
    live = LiveTopPages(work_dir, ranking, users_delay_seconds)
    return start_live(views, changes, live, available_now), live
