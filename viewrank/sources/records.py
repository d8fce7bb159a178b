"""Decoding raw topic records with a schema registry, and quarantining the rest.

An encoded value is one magic byte 0, a 4-byte big-endian schema id, then a
UTF-8 JSON body that must conform to the registered JSON Schema of that id
under the subject ``<topic>-value``. Checks run in a fixed order and the first
failing one names the record's quarantine reason:

``null_value`` (a null value on a topic where it is not a tombstone),
``too_short`` (under 5 bytes), ``bad_magic``, ``unknown_schema``, ``bad_body``.

The registry is a small, fixed table: its rows are read once on the driver and
compiled into column expressions, so validation runs inside the scan stage
with no join and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.functions.json_schema import RecordSchema, extract

# Check names, in the order they are applied.
REASONS = ("null_value", "too_short", "bad_magic", "unknown_schema", "bad_body")
# Topics whose null values are tombstones (deletes of the record key).
TABLE_TOPICS = ("users",)
RECORD_ID = ("topic", "partition", "offset")

# Typed fields of each topic's records.
PAGEVIEW_FIELDS = (("userid", "string"), ("pageid", "string"), ("viewtime", "bigint"))
USER_FIELDS = (("registertime", "bigint"), ("userid", "string"), ("regionid", "string"), ("gender", "string"))


def load_registry(registry: DataFrame) -> dict[tuple[str, int], RecordSchema]:
    """Compile every registered JSON schema, keyed by (subject, schema id)."""
    rows = registry.where(F.col("schema_type") == "JSON").select("subject", "schema_id", "schema").collect()
    return {(r["subject"], int(r["schema_id"])): RecordSchema.parse(r["schema"]) for r in rows}


def schema_id_of(value: Column) -> Column:
    """The big-endian schema id in bytes 2-5 of an encoded value, unsigned."""
    return F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long")


def body_of(value: Column) -> Column:
    return F.substr(value, F.lit(6))


def single_json_value(text: Column) -> Column:
    """``text`` parsed as JSON, or null unless it holds exactly one value.

    The parser ignores whatever follows a value. Inside an array that ends with a
    marker, anything between the value and the marker shows, as more or as other elements.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end of body"]')))
    elements = F.size(F.try_variant_get(wrapped, "$", "array<variant>"))
    alone = (elements == 2) & (F.try_variant_get(wrapped, "$[1]", "string") == "end of body")
    return F.when(alone, F.try_variant_get(wrapped, "$[0]", "variant"))


def check_records(
    records: DataFrame,
    schemas: dict[tuple[str, int], RecordSchema],
    table_topics: Iterable[str] = TABLE_TOPICS,
) -> DataFrame:
    """Add ``schema_id``, ``tombstone``, ``reason`` (null when valid) and ``parsed`` (the body)."""
    value = F.col("value")
    subject = F.concat(F.col("topic"), F.lit("-value"))
    sid = schema_id_of(value)
    text = body_of(value).cast("string")
    parsed = single_json_value(text)

    registered = F.lit(False)
    conforms = F.lit(False)
    for (subj, schema_id), schema in schemas.items():
        this = (subject == F.lit(subj)) & (F.col("schema_id") == F.lit(schema_id))
        registered = registered | this
        conforms = F.when(this, schema.is_valid(F.col("parsed"), F.col("__text"))).otherwise(conforms)

    tombstone_ok = F.col("topic").isin(*list(table_topics))
    out = records.withColumn("schema_id", F.when(F.length(value) >= 5, sid)).withColumn(
        "__text", text
    ).withColumn("parsed", F.when(F.is_valid_utf8(F.col("__text")), parsed))
    reason = (
        F.when(value.isNull(), F.when(tombstone_ok, F.lit(None)).otherwise(F.lit("null_value")))
        .when(F.length(value) < 5, F.lit("too_short"))
        .when(F.substring(value, 1, 1) != F.unhex(F.lit("00")), F.lit("bad_magic"))
        .when(~registered, F.lit("unknown_schema"))
        .when(~F.coalesce(conforms, F.lit(False)), F.lit("bad_body"))
    )
    return (
        out.withColumn("reason", reason.cast("string"))
        # Registered ids are INT; a larger one cannot be registered.
        .withColumn("schema_id", F.col("schema_id").try_cast("int"))
        .withColumn("tombstone", value.isNull() & F.col("reason").isNull())
        .drop("__text")
    )


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): repeated deliveries are one record.

    Repeats are exact copies, so a hash ``distinct`` (with a map-side step)
    removes them without sorting the record bodies.
    """
    return records.distinct()


def quarantined(checked: DataFrame) -> DataFrame:
    """Records that fail a check, with the first failing check's name."""
    return checked.where(F.col("reason").isNotNull()).select(*RECORD_ID, "reason")


def decoded_pageviews(checked: DataFrame) -> DataFrame:
    """Valid view records as typed rows."""
    valid = checked.where((F.col("topic") == "pageviews") & F.col("reason").isNull())
    return valid.select(
        "partition",
        "offset",
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("record_key"),
        *[extract(F.col("parsed"), n, t).alias(n) for n, t in PAGEVIEW_FIELDS],
        "schema_id",
    )


def decoded_user_changes(checked: DataFrame) -> DataFrame:
    """Valid user records as typed changes; tombstones have ``deleted`` true and null fields."""
    valid = checked.where((F.col("topic") == "users") & F.col("reason").isNull())
    return valid.select(
        "partition",
        "offset",
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("user_key"),
        F.col("tombstone").alias("deleted"),
        *[extract(F.col("parsed"), n, t).alias(n) for n, t in USER_FIELDS],
    )


def view_rows(checked: DataFrame) -> DataFrame:
    """Valid view records as rows of the views table.

    Arrival order across partitions, ``seq``, goes by offset first, then by partition.
    """
    seq = F.col("offset") * F.lit(1 << 16) + F.col("partition")
    return decoded_pageviews(checked).select(seq.alias("seq"), "ts", "userid", "pageid", "viewtime")


def change_rows(checked: DataFrame) -> DataFrame:
    """Valid user records as rows of the user changelog. A key's records share a partition, so offsets order them."""
    profile = F.when(~F.col("deleted"), F.struct(*[n for n, _ in USER_FIELDS]))
    return decoded_user_changes(checked).select(F.col("offset").alias("seq"), "ts", "user_key", profile.alias("profile"))


def users_from_changes(changes: DataFrame) -> DataFrame:
    """The users table a replicated table loads from the topic: latest valid record per key.

    Records with a null key are skipped; a key whose latest record is a
    tombstone is absent. All records of a key share a partition, so the
    offset orders them.
    """
    latest = (
        changes.where(F.col("user_key").isNotNull())
        .groupBy("user_key")
        .agg(F.max_by(F.struct("deleted", *[n for n, _ in USER_FIELDS]), "offset").alias("last"))
    )
    return latest.where(~F.col("last.deleted")).select(
        "user_key", *[F.col(f"last.{n}").alias(n) for n, _ in USER_FIELDS]
    )


def encode_value(json_text: Column, schema_id: int) -> Column:
    """Frame a JSON value as magic byte 0, the 4-byte big-endian schema id, then UTF-8 JSON."""
    header = F.unhex(F.lit("00" + format(schema_id, "08x")))
    return F.concat(header, F.encode(json_text, "UTF-8"))
