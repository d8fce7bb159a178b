"""Weighted quantiles of integer keys, found from histograms instead of a sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewrank.session import materialize

# Keys have 40 bits and are resolved ten bits at a time.
KEY_BITS = 40
DIGIT_BITS = 10
TAKE_ALL = 1 << KEY_BITS


def weighted_cuts(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each group, the key below which the weights come nearest to its budget.

    ``rows`` has ``bucket_group`` (long), ``bucket_key`` (long, below 2^40) and
    ``weight``; ``budgets`` has ``bucket_group`` and ``budget``. The result has
    ``bucket_group`` and ``cut``. A group whose budget covers all of its rows
    has no boundary and is left out.

    Each pass sums weights per group and 1,024 key ranges, finds the range in
    which the running sum crosses the budget, and only that range is refined
    by the next pass. No pass sorts rows, and a group's histogram has at most
    1,024 rows however many rows the group has.
    """
    state = budgets.select(
        "bucket_group", F.lit(0).cast("long").alias("prefix"), F.col("budget").cast("double").alias("left_over")
    )
    running = Window.partitionBy("bucket_group").orderBy("digit")
    for shift in range(KEY_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        histogram = (
            rows.join(state, "bucket_group")
            .where(F.shiftright("bucket_key", shift + DIGIT_BITS) == F.col("prefix"))
            .groupBy("bucket_group", "left_over", F.shiftright("bucket_key", shift).alias("digit"))
            .agg(F.sum("weight").alias("held"))
        )
        state = materialize(
            histogram.withColumn("upto", F.sum("held").over(running))
            .where((F.col("upto") > F.col("left_over")) & (F.col("upto") - F.col("held") <= F.col("left_over")))
            .select(
                "bucket_group",
                F.col("digit").alias("prefix"),
                (F.col("left_over") - (F.col("upto") - F.col("held"))).alias("left_over"),
                "held",
            ),
            "cuts",
        )
    # Whether the rows at the boundary key itself belong below depends on which side is nearer.
    nearer = F.when(F.col("left_over") * 2 >= F.col("held"), 1).otherwise(0)
    return state.select("bucket_group", (F.col("prefix") + nearer).alias("cut"))
