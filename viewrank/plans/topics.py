"""Jobs over raw topic records: decode by registry, quarantine, users table, the whole ranking.

Decoding checks every record once and writes one table, partitioned by
``status`` (``decoded`` or ``quarantined``), holding the typed fields of both
topics. Decoded rows and the quarantine list are then read from that table,
so the raw records are scanned and parsed a single time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank import config, session
from viewrank.functions.keys import output_key, top_page_value
from viewrank.operators import enrich
from viewrank.plans.batch import TOP_PAGE_COLUMNS, rank_pages
from viewrank.sinks.tables import write_keyed_records
from viewrank.sources import records as rec
from viewrank.sources import tables

STATUS = "status"
DECODED_COLUMNS = (
    "topic", "partition", "offset", "ts", "record_key", "schema_id", "deleted", "reason",
    "userid", "pageid", "viewtime", "registertime", "regionid", "gender",
)
# Registry subject of the encoded output records.
TOP_PAGES_SUBJECT = "top_pages-value"


def decode_topic_dump(
    spark: SparkSession,
    base_dir: str,
    out_dir: str,
    topics: Sequence[str] = ("pageviews", "users"),
) -> DataFrame:
    """Check and decode the raw records of ``topics``; write and return the status table."""
    raw = tables.read_topic_records(spark, base_dir).where(F.col("topic").isin(*topics))
    schemas = rec.load_registry(tables.read_schema_registry(spark, base_dir))
    checked = rec.check_records(rec.distinct_records(raw), schemas)
    parsed = F.col("parsed")
    fields = {}
    for name, t in (*rec.PAGEVIEW_FIELDS, *rec.USER_FIELDS):
        fields[name] = F.when(F.col("reason").isNull(), F.try_variant_get(parsed, f"$.{name}", t))
    out = checked.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("record_key"),
        "schema_id",
        F.col("tombstone").alias("deleted"),
        "reason",
        *[c.alias(n) for n, c in fields.items()],
        F.when(F.col("reason").isNull(), F.lit("decoded")).otherwise(F.lit("quarantined")).alias(STATUS),
    )
    out.write.mode("overwrite").partitionBy(STATUS).parquet(out_dir)
    return spark.read.option("basePath", out_dir).parquet(out_dir)


def _decoded(table: DataFrame, topic: str) -> DataFrame:
    return table.where((F.col(STATUS) == "decoded") & (F.col("topic") == topic))


def pageview_rows(table: DataFrame) -> DataFrame:
    return _decoded(table, "pageviews").select(
        "partition", "offset", "ts", "record_key", "userid", "pageid", "viewtime", "schema_id"
    )


def user_change_rows(table: DataFrame) -> DataFrame:
    return _decoded(table, "users").select(
        "partition", "offset", "ts", F.col("record_key").alias("user_key"), "deleted",
        "registertime", "userid", "regionid", "gender",
    )


def quarantine_rows(table: DataFrame) -> DataFrame:
    return table.where(F.col(STATUS) == "quarantined").select("topic", "partition", "offset", "reason")


def decode_pageview_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed view rows from the raw views topic; invalid records go to the quarantine partition."""
    table = decode_topic_dump(spark, base_dir, session.new_work_dir(spark, "decoded"), ["pageviews"])
    return pageview_rows(table)


def decode_user_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed user changes (tombstones included) from the raw users topic."""
    table = decode_topic_dump(spark, base_dir, session.new_work_dir(spark, "decoded"), ["users"])
    return user_change_rows(table)


def quarantine_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw records of both topics that cannot be decoded, with the first failing check."""
    table = decode_topic_dump(spark, base_dir, session.new_work_dir(spark, "decoded"))
    return quarantine_rows(table)


def users_latest_from_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current users table loaded straight from raw users topic records."""
    table = decode_topic_dump(spark, base_dir, session.new_work_dir(spark, "decoded"), ["users"])
    return rec.users_from_changes(user_change_rows(table))


def top_pages_from_topics(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole job on raw records: decode, users table, join, windows, ranking, keyed records.

    Writes the status table (with the quarantine), and the ranking as keyed
    records framed like the inputs: magic byte, the registry id of the
    output subject, JSON value.
    """
    work = output_dir or session.new_work_dir(spark, "top_pages_from_topics")
    table = decode_topic_dump(spark, base_dir, f"{work}/decoded")
    users = rec.users_from_changes(user_change_rows(table))
    views = pageview_rows(table).withColumn("seq", F.lit(None).cast("long"))
    ranked = rank_pages(enrich.lookup_join(views, users), config.DEFAULT_WINDOWS)
    registry = tables.read_schema_registry(spark, base_dir)
    out_id = (
        registry.where(F.col("subject") == TOP_PAGES_SUBJECT)
        .agg(F.max_by("schema_id", "version").alias("id"))
        .first()["id"]
    )
    with_key = ranked.withColumn("out_key", output_key())
    records = with_key.select(
        "out_key",
        (rec.encode_value(top_page_value(), out_id) if out_id is not None else top_page_value()).alias("value"),
        *TOP_PAGE_COLUMNS,
    )
    write_keyed_records(records, f"{work}/top_pages")
    stored = spark.read.parquet(f"{work}/top_pages")
    return stored.select(*TOP_PAGE_COLUMNS, "out_key")
