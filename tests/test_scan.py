"""The block-decomposed scans equal plain ordered scans, across many small blocks."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from viewrank.operators.scan import next_value, running_aggregate


def _frame(spark, n=400, seed=7):
    rnd = random.Random(seed)
    order = rnd.sample(range(10_000), n)
    rows = [(o, rnd.choice(["a", "b", None, ""]), rnd.randint(-50, 50)) for o in order]
    return spark.createDataFrame(rows, "o long, key string, v long"), pd.DataFrame(rows, columns=["o", "key", "v"])


def test_running_sum_and_max_match_pandas(spark):
    df, pdf = _frame(spark)
    got = running_aggregate(df, "o", {"s": "v"}, how="sum", partition_cols=["key"], block_size=37)
    got = got.join(running_aggregate(df, "o", {"m": "v"}, how="max", block_size=11).select("o", "m"), "o")
    pdf = pdf.sort_values("o")
    pdf["s"] = pdf.groupby(pdf["key"].fillna("<null>"))["v"].cumsum()
    pdf["m"] = pdf["v"].cummax()
    want = {r.o: (r.s, r.m) for r in pdf.itertuples()}
    assert {r["o"]: (r["s"], r["m"]) for r in got.collect()} == want


def test_next_value_matches_shift(spark):
    rnd = random.Random(3)
    base = dt.datetime(2025, 1, 1)
    rows = [(rnd.choice(["x", "y", "z"]), base + dt.timedelta(minutes=rnd.randint(0, 600)), i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, seq long")
    block = F.floor(F.unix_micros("ts") / F.lit(3_600_000_000))
    got = next_value(df, ["k"], ["ts", "seq"], "ts", "nxt", block)
    pdf = pd.DataFrame(rows, columns=["k", "ts", "seq"]).sort_values(["k", "ts", "seq"])
    pdf["nxt"] = pdf.groupby("k")["ts"].shift(-1)
    want = {r.seq: (None if pd.isna(r.nxt) else r.nxt.to_pydatetime()) for r in pdf.itertuples()}
    assert {r["seq"]: r["nxt"] for r in got.collect()} == want


def test_changelog_with_small_blocks_matches_default(spark, sf0001):
    from viewrank.operators import lateness, updates, windows
    from viewrank.plans import inputs

    timed = lateness.with_stream_time(inputs.enriched_views(spark, sf0001), block_size=97)
    default = lateness.with_stream_time(inputs.enriched_views(spark, sf0001))
    assert timed.select("seq", "stream_time").exceptAll(default.select("seq", "stream_time")).count() == 0
    counted, _ = lateness.split_late(windows.assign_windows(default))
    small = updates.page_stats_changelog(counted, block_size=53)
    full = updates.page_stats_changelog(counted)
    assert small.exceptAll(full).count() == 0 and full.exceptAll(small).count() == 0
