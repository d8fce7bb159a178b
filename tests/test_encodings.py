"""Ranking encodings and labels: arrays flatten back to rows, keys and labels print as specified."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from viewrank.functions.keys import group_label, output_key, top_page_value
from viewrank.operators import ranking, stats
from viewrank.plans import batch, inputs


def test_flattened_arrays_equal_the_ranking(spark, sf0001):
    ranked = batch.rank_pages(inputs.enriched_views(spark, sf0001))
    flat = ranking.flatten_rankings(ranking.ranking_arrays(ranked))
    assert flat.exceptAll(ranked).count() == 0 and ranked.exceptAll(flat).count() == 0


def test_empty_ranking_lists_emit_nothing(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1), "F", [])],
        "window_start timestamp, gender string, "
        "pages array<struct<pageid:string,total_viewtime:bigint,unique_users:bigint>>",
    )
    assert ranking.flatten_rankings(df).count() == 0


def test_labels_keys_and_values(spark):
    # Made-up rows: a null gender and a page id with a quote and non-ASCII text.
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0, 10), None, 'café "x"', 3_000_000_000, 2),
         (dt.datetime(2024, 1, 1), "a:b", "c", 1, 1)],
        "window_start timestamp, gender string, pageid string, total_viewtime bigint, unique_users bigint",
    )
    out = df.select(
        output_key().alias("k"), group_label().alias("g"), top_page_value().alias("v")
    ).collect()
    assert out[0]["k"] == "2024-01-01T00:00:10:null"
    assert out[0]["v"] == '{"gender":null,"pageid":"café \\"x\\"","total_viewtime":3000000000,"unique_users":2}'
    assert out[1]["g"] == "a:b:c" and out[1]["k"] == "2024-01-01T00:00:00:a:b"


def test_output_key_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 5),)], "window_start timestamp").withColumn(
        "gender", F.lit("F")
    )
    before = df.select(output_key()).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = spark.sql("select timestamp'2024-01-01 00:00:00 America/New_York' as window_start, 'F' as gender")
        assert shifted.select(output_key()).first()[0] == "2024-01-01T05:00:00:F"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == "2024-01-01T05:00:00:F"


def test_viewer_map_form(spark):
    df = spark.createDataFrame([(["a", "b"],)], "users array<string>")
    assert df.select(stats.viewer_map().alias("m")).first()["m"] == {"a": True, "b": True}


def test_gender_comes_back_out_of_a_label(spark):
    from viewrank.functions.keys import group_label, label_gender

    rows = spark.createDataFrame([("FEMALE", "/a:b"), ("", "/home"), ("OTHER", "")], "gender string, pageid string")
    got = rows.select("gender", label_gender(group_label()).alias("back")).collect()
    assert all(r.gender == r.back for r in got)
