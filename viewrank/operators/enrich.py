"""Enriching views with their viewer's profile: current-table lookup and as-of lookup."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewrank.functions.keys import lookup_key

ENRICHED_COLUMNS = ("seq", "ts", "user_key", "userid", "gender", "pageid", "viewtime")


def _hinted(users: DataFrame, broadcast: bool | None) -> DataFrame:
    # With no hint the planner broadcasts the users side only when its estimated
    # or (with adaptive execution) measured size is under the broadcast
    # threshold, and otherwise shuffles both sides with skew splitting.
    return F.broadcast(users) if broadcast else users


def lookup_join(views: DataFrame, users: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Inner many-to-one join of views to the users table on the user's record key.

    The view's ``userid`` (null read as ``''``) must equal ``user_key`` exactly.
    ``gender`` and ``userid`` come from the user's profile; ``pageid``,
    ``viewtime`` and ``ts`` from the view. Unmatched views drop.
    """
    v = views.select("seq", "ts", "pageid", "viewtime", lookup_key("userid").alias("__lookup"))
    u = _hinted(
        users.select("user_key", F.col("userid").alias("__p_userid"), F.col("gender").alias("__p_gender")),
        broadcast,
    )
    joined = v.join(u, v["__lookup"] == u["user_key"], "inner")
    return joined.select(
        "seq",
        "ts",
        "user_key",
        F.col("__p_userid").alias("userid"),
        F.col("__p_gender").alias("gender"),
        "pageid",
        "viewtime",
    )


def lookup_join_spread(views: DataFrame, users: DataFrame, hot_share: float = 0.01) -> DataFrame:
    """:func:`lookup_join` for micro-batches, where the planner does not split busy keys by itself.

    Viewers with more than ``hot_share`` of the views are looked up by broadcast, so their views stay spread as they came.
    At most ``1 / hot_share`` viewers can be that busy, which bounds what is broadcast. ``views`` is read twice.
    """
    key = lookup_key("userid")
    counts = views.groupBy(key.alias("user_key")).agg(F.count("*").alias("views"))
    busiest = counts.orderBy(F.desc("views")).limit(math.ceil(1 / hot_share))
    all_views = views.count()
    hot = [r["user_key"] for r in busiest.where(F.col("views") > hot_share * all_views).collect()]
    if not hot:
        return lookup_join(views, users)
    spread = lookup_join(views.where(key.isin(hot)), users.where(F.col("user_key").isin(hot)), broadcast=True)
    return spread.unionByName(lookup_join(views.where(~key.isin(hot)), users.where(~F.col("user_key").isin(hot))))


def unmatched_views(views: DataFrame, users: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Views that :func:`lookup_join` drops, with their own columns (null ``userid`` kept)."""
    keys = _hinted(users.select("user_key"), broadcast)
    v = views.withColumn("__lookup", lookup_key("userid"))
    return v.join(keys, v["__lookup"] == keys["user_key"], "left_anti").select(
        "seq", "ts", "userid", "pageid", "viewtime"
    )


def as_of_join(
    views: DataFrame,
    changes: DataFrame,
    at: str = "ts",
    newest_by: Sequence[str] = ("ts", "seq"),
    block_seconds: int = 3600,
) -> DataFrame:
    """Join each view to its viewer's profile as it stood at the view's time ``at``.

    Of the ``changes`` (``seq, ts, user_key, profile``) of the view's key with ``ts`` not after ``at``, the one
    with the largest ``newest_by`` counts. Views with no such change, or whose change deletes the key, drop.
    Repeated deliveries of a view or a change count once.

    Views and changes are laid in one order of time per key, and the newest change so far is carried forward.
    Each key is cut into blocks of time that are scanned in parallel; what a block ends with is handed to
    the key's later blocks through a narrow table. So a view is shuffled once, a change is never copied, and neither a busy
    viewer nor a long history lands in one task.
    """
    change = F.struct(
        *newest_by,
        F.col("profile").isNull().alias("deleted"),
        F.col("profile.userid").alias("userid"),
        F.col("profile.gender").alias("gender"),
    )
    rows = (
        views.select(
            lookup_key("userid").alias("user_key"),
            F.unix_micros(at).alias("time"),
            F.struct("seq", "ts", "pageid", "viewtime").alias("view"),
        )
        .unionByName(
            changes.where(F.col("user_key").isNotNull()).select(
                "user_key", F.unix_micros("ts").alias("time"), change.alias("change")
            ),
            allowMissingColumns=True,
        )
        .withColumn("block", F.floor(F.col("time") / (block_seconds * 1_000_000)))
    )
    block = ["user_key", "block"]
    so_far = Window.partitionBy(*block).orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = rows.withColumn("inside", F.max("change").over(so_far)).where(F.col("view").isNotNull())

    earlier = Window.partitionBy("user_key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    handed = (
        rows.groupBy(*block)
        .agg(F.max("change").alias("newest"))
        .select(*block, F.max("newest").over(earlier).alias("before"))
        .where(F.col("before").isNotNull())
    )
    return (
        scanned.join(handed, block, "left")
        .select(*block, "view", F.greatest("inside", "before").alias("change"))
        .where(~F.col("change.deleted"))
        # Copies of a view share its block, so removing them needs no further shuffle.
        .select("block", "view.seq", "view.ts", "user_key", "change.userid", "change.gender", "view.pageid", "view.viewtime")
        .distinct()
        .select(*ENRICHED_COLUMNS)
    )


def classify_misses(unmatched: DataFrame, users: DataFrame, tombstoned_keys: DataFrame) -> DataFrame:
    """Give each unmatched view the first matching cause of its miss, as ``reason``.

    ``null_userid`` and ``empty_userid``: no usable id; ``deleted_user``: the
    key exists but its latest change deletes it; ``near_match``: the id equals
    a live key once case and surrounding white space are ignored;
    ``unknown_user``: none of these. All lookups are equi-joins on keys, so
    they broadcast or shuffle by size like the lookup itself.
    """
    normal = F.lower(F.trim(F.col("user_key")))
    near = users.select(normal.alias("__near")).distinct().withColumn("__is_near", F.lit(True))
    deleted = tombstoned_keys.select(F.col("user_key").alias("__deleted")).distinct()
    v = unmatched.withColumn("__near_key", F.lower(F.trim(F.col("userid"))))
    v = v.join(deleted, v["userid"] == deleted["__deleted"], "left")
    v = v.join(near, v["__near_key"] == near["__near"], "left")
    reason = (
        F.when(F.col("userid").isNull(), "null_userid")
        .when(F.col("userid") == "", "empty_userid")
        .when(F.col("__deleted").isNotNull(), "deleted_user")
        .when(F.col("__is_near"), "near_match")
        .otherwise("unknown_user")
    )
    return v.withColumn("reason", reason).drop("__near_key", "__deleted", "__near", "__is_near")
