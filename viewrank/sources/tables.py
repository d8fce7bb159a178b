"""Batch readers that enforce each table's declared schema.

A user-supplied schema alone would silently turn a missing column into nulls,
so every reader first compares the file schema with the declared one and
fails on a missing or mistyped column. Only the declared columns are read, and
Catalyst prunes further to what a query uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewrank import schemas


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def _compatible(declared: T.DataType, actual: T.DataType) -> bool:
    if isinstance(declared, T.StructType) and isinstance(actual, T.StructType):
        found = {f.name: f.dataType for f in actual.fields}
        return all(
            f.name in found and _compatible(f.dataType, found[f.name]) for f in declared.fields
        )
    return declared == actual


def check_schema(actual: T.StructType, declared: T.StructType, table: str) -> None:
    """Raise :class:`SchemaMismatch` unless ``actual`` holds every declared column."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _compatible(field.dataType, found[field.name]):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: T.StructType, table: str) -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after checking the files carry it."""
    check_schema(spark.read.parquet(path).schema, schema, table)
    return spark.read.schema(schema).parquet(path)


def require_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df``, failing on a null in ``columns``.

    Spark reads a column that some part files lack as null there. The check runs with the scan, so it
    covers every file without opening any twice.
    """
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.raise_error(F.lit(f"column {c} is null or missing in a part file"))) for c in columns}
    )


def check_part_files(df: DataFrame, schema: T.StructType, columns: Sequence[str], table: str) -> None:
    """Raise :class:`SchemaMismatch` if a part file of ``df`` lacks one of ``columns``, whose values may be null.

    Such a file reads as nulls throughout. One pass over the columns finds the files without a
    value, and only the schemas of these are looked at.
    """
    if len(df.inputFiles()) < 2:
        return
    per_file = df.groupBy(F.col("_metadata.file_path").alias("file")).agg(*[F.count(c).alias(c) for c in columns])
    declared = T.StructType([schema[c] for c in columns])
    for row in per_file.where(F.array_min(F.array(*columns)) == 0).toLocalIterator():
        check_schema(df.sparkSession.read.parquet(row["file"]).schema, declared, f"{table}, {row['file']}")


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_pageviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_declared(spark, table_path(base_dir, "pageviews"), schemas.PAGEVIEWS, "pageviews")


def read_user_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_declared(
        spark, table_path(base_dir, "user_changes"), schemas.USER_CHANGES, "user_changes"
    )


def read_topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_declared(
        spark, table_path(base_dir, "topic_dump"), schemas.TOPIC_RECORDS, "topic_dump"
    )


def read_schema_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_declared(
        spark, table_path(base_dir, "schema_registry"), schemas.SCHEMA_REGISTRY, "schema_registry"
    )
