"""Shards of near equal bytes from a k-d tree over document metadata."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrank.llm.columns import row_key, text_or_empty, whole_row, without
from viewrank.llm.cuts import TAKE_ALL, weighted_cuts
from viewrank.session import materialize

COORDINATE_BITS = 20
# Rows numbered by one task when slots are dealt out.
ROWS_PER_BLOCK = 2048


def coordinates() -> list[Column]:
    """The metadata dimensions, each scaled to [0, 2^20): language, source and length.

    Names have no order, so a hash spreads them; rows of one name stay on one point.
    """
    length = F.log2(F.octet_length(text_or_empty()) + F.lit(1.0)) / 32
    return [
        row_key(COORDINATE_BITS, F.col("lang")),
        row_key(COORDINATE_BITS, F.col("source")),
        F.least(F.floor(length * (1 << COORDINATE_BITS)), F.lit((1 << COORDINATE_BITS) - 1)),
    ]


def _points(docs: DataFrame) -> DataFrame:
    """Metadata point, tie-breaking hash and byte size of each document, beside its ``row``."""
    return docs.select(
        whole_row(without(docs, ["shard"])),
        F.struct(
            F.array(*coordinates()).alias("at"),
            row_key(COORDINATE_BITS, F.col("doc_id"), F.col("text")).alias("tie"),
            (F.octet_length(text_or_empty()) + 1).cast("long").alias("size"),
        ).alias("kd"),
    )


def _by_place(nodes: DataFrame, depth: int) -> DataFrame:
    """One row with ``nodes`` of one level of the tree as an array, by their place in the level; null where there is none.

    The tree has one node for each shard, so it is as small as the list of shards.
    """
    places = nodes.sparkSession.range(1 << depth).select(F.col("id").alias("place"))
    fields = [c for c in nodes.columns if c != "place"]
    placed = places.join(nodes, "place", "left").select(F.struct("place", *fields).alias("node"))
    return materialize(placed.agg(F.array_sort(F.collect_list("node")).alias("nodes")), "kd-level")


def _node(level: DataFrame) -> Column:
    """The node of a level at which a point stands."""
    return F.get(level.scalar(), F.col("kd_place").cast("int"))


def _at_root(points: DataFrame, shards: int) -> DataFrame:
    """Points with their place in the tree; ``kd_first`` and ``kd_last`` bound the shards still open to them."""
    bounds = {"kd_place": 0, "kd_first": 0, "kd_last": shards}
    return points.withColumns({name: F.lit(value).cast("long") for name, value in bounds.items()})


def _descend(points: DataFrame, level: DataFrame) -> DataFrame:
    """Move every point one level down. Nodes are looked up by place, so no level joins the points again."""
    middle = F.floor((F.col("kd_first") + F.col("kd_last")) / 2)
    below = _key(F.col("kd_node.axis")) < F.col("kd_node.cut")
    is_leaf = F.col("kd_node.axis").isNull()
    return (
        points.withColumn("kd_node", _node(level))
        .withColumn("kd_below", F.when(~is_leaf, below))
        .select(
            *[c for c in points.columns if not c.startswith("kd_")],
            (F.col("kd_place") * 2 + F.when(F.col("kd_below"), 0).otherwise(1)).alias("kd_place"),
            F.when(~F.col("kd_below"), middle).otherwise(F.col("kd_first")).alias("kd_first"),
            F.when(F.col("kd_below"), middle).otherwise(F.col("kd_last")).alias("kd_last"),
        )
    )


def _key(axis: Column) -> Column:
    """Order along one dimension; a hash of the row divides rows that share a coordinate."""
    return F.shiftleft(F.element_at(F.col("kd.at"), axis + 1), COORDINATE_BITS) + F.col("kd.tie")


def kd_shards(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """``docs`` with a ``shard``, so that all shards hold nearly the same bytes.

    The table is halved by bytes at the weighted median of its widest metadata
    dimension, and each part again, until ``shards`` parts are left, or as many as
    bring each to ``target_bytes``. A part that must hold an odd number of shards
    is cut in proportion. Medians come from histograms
    (:mod:`viewrank.llm.cuts`), so no part is sorted or gathered, and a single
    hot source or length is divided by a hash of its rows.

    A document counts its UTF-8 bytes plus one, so null and empty texts are
    spread too. Null metadata is a value of its own. Repeated rows share a
    shard. An input column named ``shard`` is replaced.
    """
    points = materialize(_points(docs).select("kd"), "kd-points")
    if shards is None:
        total = points.agg(F.sum("kd.size")).first()[0] or 0
        shards = max(1, math.ceil(total / target_bytes))
    placed, levels = _at_root(points, shards), []
    for depth in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        if levels:
            # Points are moved on from where the last level left them.
            placed = materialize(_descend(placed, levels[-1]), "kd-placed")
        placed = placed.where(F.col("kd_last") - F.col("kd_first") > 1)
        spread = [F.max(F.col("kd.at")[i]) - F.min(F.col("kd.at")[i]) for i in range(len(coordinates()))]
        extents = placed.groupBy("kd_place", "kd_first", "kd_last").agg(
            F.sum("kd.size").alias("bytes"), F.array(*spread).alias("extent")
        )
        middle = F.floor((F.col("kd_first") + F.col("kd_last")) / 2)
        nodes = materialize(
            extents.select(
                F.col("kd_place").alias("place"),
                (F.array_position("extent", F.array_max("extent")).cast("int") - 1).alias("axis"),
                (F.col("bytes") * (middle - F.col("kd_first")) / (F.col("kd_last") - F.col("kd_first"))).alias(
                    "budget"
                ),
            ),
            "kd-nodes",
        )
        rows = placed.withColumn("kd_node", _node(_by_place(nodes, depth))).select(
            F.col("kd_place").alias("bucket_group"),
            _key(F.col("kd_node.axis")).alias("bucket_key"),
            F.col("kd.size").alias("weight"),
        )
        cuts = weighted_cuts(rows, nodes.select(F.col("place").alias("bucket_group"), "budget"))
        cuts = cuts.withColumnRenamed("bucket_group", "place")
        level = nodes.join(cuts, "place", "left").select("place", "axis", F.coalesce("cut", F.lit(TAKE_ALL)).alias("cut"))
        levels.append(_by_place(level, depth))
    found = _at_root(_points(docs), shards)
    for level in levels:
        found = _descend(found, level)
    return found.select("row.*", F.col("kd_first").cast("int").alias("shard"))


def number_slots(sharded: DataFrame, shards: int) -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... within each shard, without ordering a whole shard in one task.

    ``sharded`` must be cheap to read twice, for example a written table. Rows
    are dealt to blocks by hash, numbered within a block, and moved up by the
    rows of the shard's earlier blocks.
    """
    blocks = math.ceil(sharded.count() / shards / ROWS_PER_BLOCK) or 1
    dealt = sharded.withColumn("slot_block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(blocks)))
    earlier = Window.partitionBy("shard").orderBy("slot_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(
        dealt.groupBy("shard", "slot_block")
        .count()
        .select("shard", "slot_block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("slot_start")),
        "slot-starts",
    )
    within = Window.partitionBy("shard", "slot_block").orderBy("doc_id", "text_crc32")
    return (
        dealt.withColumn("slot_row", F.row_number().over(within) - 1)
        .join(starts, ["shard", "slot_block"])
        .withColumn("slot", F.col("slot_start") + F.col("slot_row"))
        .drop("slot_block", "slot_start", "slot_row")
    )
