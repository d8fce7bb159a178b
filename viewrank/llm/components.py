"""Connected components of a large, possibly star-shaped graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.session import materialize


def component_roots(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``), one root for each connected component.

    Each pass ties every node to the smallest of its neighbours, first for its
    larger neighbours and then for its smaller ones, until only stars around each
    component's smallest node are left. The number of passes grows with the logarithm of
    the longest chain. Every pass is written to the checkpoint folder, so
    lost executors do not undo earlier passes, and a node with very many neighbours is
    reduced before the shuffle and never gathered.
    """
    stars = materialize(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .where("node != root")
        .distinct(),
        "links",
    )
    seen = _digest(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.min("root").alias("low"))
        smallest = smallest.select("node", F.least("node", "low").alias("low"))
        larger = both.join(smallest, "node").where("root > node").select(F.col("root").alias("node"), "low").distinct()
        lowest = larger.groupBy("node").agg(F.min("low").alias("root"))
        rest = larger.join(lowest, "node").select(F.col("low").alias("node"), "root").where("node != root")
        stars = materialize(lowest.unionByName(rest).distinct(), "links")
        now = _digest(stars)
        if now == seen:
            break
        seen = now
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())


def _digest(stars: DataFrame):
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
