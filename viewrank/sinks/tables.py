"""Table sinks.

Jobs write their results as Parquet tables and hand back a DataFrame over
what was written, so a caller sees exactly the stored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and return a DataFrame reading it back.

    By default an existing table at ``path`` is an error rather than replaced.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reader = df.sparkSession.read
    if partition_by:
        reader = reader.option("basePath", path)
    return reader.schema(df.schema).parquet(path)


def write_keyed_records(df: DataFrame, path: str, key_col: str = "out_key", value_col: str = "value",
                        fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Write ``(key, value)`` records to a folder (or, with ``fmt="kafka"``, to a topic).

    The folder form keeps the other columns too; the Kafka form sends only
    key and value, as the connector expects.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        out = df.selectExpr(f"CAST({key_col} AS STRING) AS key", f"CAST({value_col} AS STRING) AS value")
        out.write.format("kafka").options(**opts).save()
        return
    df.write.mode("errorifexists").options(**opts).format(fmt).save(path)
