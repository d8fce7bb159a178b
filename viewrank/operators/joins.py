"""Join helpers that treat null keys as equal where a null is a real group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` with ``<=>`` so that null keys (a null gender) match each other.

    The result keeps the left copy of each key column.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    if how not in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        out = out.drop(*[f"__r_{k}" for k in keys])
    return out
