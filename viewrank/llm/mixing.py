"""Mixing sources to target weights by thresholds on a hash of each document.

A document's hash places it in [0, 1). Taking every document of a source below
a threshold takes a fixed, repeatable sample of it, and a larger budget only
raises the threshold, so mixes of different sizes are nested. The thresholds come from
histograms of words by source and hash range (:mod:`viewrank.llm.cuts`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewrank.llm.columns import row_key, text_or_empty, whole_row, without, word_count
from viewrank.llm.cuts import KEY_BITS, TAKE_ALL, weighted_cuts
from viewrank.session import materialize

ADDED = ("size", "source_size", "target", "copies")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_copies: int) -> DataFrame:
    """Words wanted from each source: ``source, source_rank, source_size, target``.

    Sources in code-point order (null last) take the ``weights`` in turn and
    share the total of all sizes by them. A target stops at ``max_copies``
    times its source; what that frees is shared again by weight among the rest.
    The level at which this settles is found in one pass over the sources
    ordered by how soon they reach their limit. The table of sources has one
    row per source and is the only thing ordered as a whole.
    """
    everything = Window.partitionBy()
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_rank") % len(weights) + 1).cast("int")
    )
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn(
            "source_rank",
            (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1).cast("long"),
        )
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(max_copies)))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
    )
    from_here = Window.orderBy("full_at", "source_rank").rowsBetween(0, Window.unboundedFollowing)
    earlier = Window.orderBy("full_at", "source_rank").rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum(
        "weight"
    ).over(from_here)
    return (
        sources.withColumn("level", level)
        .withColumn("settled", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .select(
            "source",
            "source_rank",
            "source_size",
            F.least("limit", F.coalesce(F.col("settled") * F.col("weight"), F.col("limit"))).alias("target"),
        )
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_copies: int = 3) -> DataFrame:
    """``docs`` with how many copies of each document the mix takes.

    Adds ``size`` (words), ``source_size``, ``target`` (words wanted from the
    document's source) and ``copies`` (0 to ``max_copies``); input columns of
    those names are replaced. A source whose target is 1.4 times its size has
    every document once, and those below its hash threshold twice.

    A null source is a source of its own. Null and empty texts have size 0 and
    count for nothing. Repeated rows share a hash and are taken together. An
    empty table gives an empty result. The same input gives the same mix.
    """
    key = row_key(KEY_BITS, F.col("doc_id"), F.col("text")).alias("bucket_key")
    sized = docs.select(whole_row(without(docs, ADDED)), "source", word_count(text_or_empty()).alias("size"), key)
    narrow = materialize(sized.select("source", "size", "bucket_key"), "mix-sizes")
    targets = materialize(source_targets(narrow, weights, max_copies), "mix-targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.select(
        "source",
        F.col("source_rank").alias("bucket_group"),
        (F.col("target") - whole * F.col("source_size")).alias("budget"),
    )
    rows = narrow.alias("n").join(budgets.alias("b"), F.expr("n.source <=> b.source")).select(
        "bucket_group", "bucket_key", F.col("size").alias("weight")
    )
    cuts = weighted_cuts(rows, budgets)
    plan = materialize(
        targets.join(cuts, targets.source_rank == cuts.bucket_group, "left").select(
            F.col("source").alias("plan_source"),
            F.struct(
                "source_size", "target", whole.alias("whole"), F.coalesce("cut", F.lit(TAKE_ALL)).alias("cut")
            ).alias("plan"),
        ),
        "mix-plan",
    )
    # A target that is a whole number of copies leaves no budget, so the lowest hash must not slip in.
    extra = (F.col("bucket_key") < F.col("plan.cut")) & (F.col("plan.whole") < max_copies)
    return sized.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).select(
        "row.*",
        "size",
        F.col("plan.source_size").alias("source_size"),
        F.col("plan.target").alias("target"),
        (F.col("plan.whole") + F.when(extra, 1).otherwise(0)).cast("int").alias("copies"),
    )


def take_copies(mixed: DataFrame) -> DataFrame:
    """One row for each copy the mix takes, without the columns :func:`mix_sources` added."""
    repeated = mixed.where(F.col("copies") > 0).withColumn(
        "copies", F.explode(F.sequence(F.lit(1), F.col("copies")))
    )
    return repeated.drop(*ADDED)
