"""Streaming readers of the landed tables (file sources with declared schemas)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from viewrank import schemas
from viewrank.config import MAX_FILES_PER_TRIGGER
from viewrank.sources.tables import check_schema, table_path


def read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    table: str,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """A file stream over the Parquet table at ``path``, checked against ``schema``.

    ``path`` may be a folder of part files or a single file; a single file is
    streamed through its parent folder with a file-name filter.
    """
    batch = spark.read.parquet(path)
    check_schema(batch.schema, schema, table)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files_per_trigger))
    name = path.rstrip("/").rsplit("/", 1)[-1]
    is_folder = any(f"/{name}/" in f for f in batch.inputFiles())
    if is_folder:
        return reader.parquet(path)
    parent = path.rstrip("/").rsplit("/", 1)[0]
    return reader.option("pathGlobFilter", name).parquet(parent)


def pageview_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    return read_stream(
        spark, table_path(base_dir, "pageviews"), schemas.PAGEVIEWS, "pageviews", max_files_per_trigger
    )


def user_change_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    return read_stream(
        spark, table_path(base_dir, "user_changes"), schemas.USER_CHANGES, "user_changes", max_files_per_trigger
    )


def topic_record_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    return read_stream(
        spark, table_path(base_dir, "topic_dump"), schemas.TOPIC_RECORDS, "topic_dump", max_files_per_trigger
    )


def kafka_record_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str = "pageviews,users",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Raw records straight from Kafka, from the earliest offsets.

    The columns match the ``topic_dump`` table, so the record decoders and
    the topic jobs accept either. Needs Spark's Kafka connector on the
    classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", "earliest")
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
