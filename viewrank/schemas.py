"""Declared schemas of the input tables and the records the job derives."""

from __future__ import annotations

from pyspark.sql import types as T

PROFILE = T.StructType(
    [
        T.StructField("registertime", T.LongType()),
        T.StructField("userid", T.StringType()),
        T.StructField("regionid", T.StringType()),
        T.StructField("gender", T.StringType()),
    ]
)

# Typed page views as landed from the views topic, in arrival order.
PAGEVIEWS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("userid", T.StringType()),
        T.StructField("pageid", T.StringType()),
        T.StructField("viewtime", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
    ]
)

# View columns that always hold a value.
PAGEVIEWS_FILLED = ("seq", "ts", "pageid", "viewtime", "topic_partition", "topic_offset")

# Every write of a user profile; a null profile is a tombstone.
USER_CHANGES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("user_key", T.StringType()),
        T.StructField("profile", PROFILE),
    ]
)

# Raw topic records in the columns a Kafka source yields.
TOPIC_RECORDS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Registry of the JSON Schemas that encoded record values refer to by id.
SCHEMA_REGISTRY = T.StructType(
    [
        T.StructField("schema_id", T.IntegerType()),
        T.StructField("subject", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("schema_type", T.StringType()),
        T.StructField("schema", T.StringType()),
    ]
)

# Output of the ranking: one row per ranked page.
TOP_PAGES = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("gender", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("pageid", T.StringType()),
        T.StructField("total_viewtime", T.LongType()),
        T.StructField("unique_users", T.LongType()),
    ]
)

# Page statistics of one (window, gender, page).
PAGE_STATS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("gender", T.StringType()),
        T.StructField("pageid", T.StringType()),
        T.StructField("total_viewtime", T.LongType()),
        T.StructField("unique_users", T.LongType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_key", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("registertime", T.LongType()),
        T.StructField("userid", T.StringType()),
        T.StructField("regionid", T.StringType()),
        T.StructField("gender", T.StringType()),
    ]
)
