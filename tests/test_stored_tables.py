"""Stored tables: merges are repeatable and incremental, backfills replace only their range."""

from __future__ import annotations

import datetime as dt
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from viewrank.operators import ranking
from viewrank.plans import batch, users
from viewrank.plans import expected_sql as sql
from viewrank.sources import tables


def _rows(df):
    return sorted(df.collect(), key=repr)


def test_users_merge_is_repeatable_and_incremental(spark, odd):
    changes = tables.read_user_changes(spark, odd)
    whole = tempfile.mkdtemp(prefix="users-whole-")
    users.merge_user_changes(changes, whole)
    once = _rows(users.read_users_table(spark, whole))
    users.merge_user_changes(changes, whole)
    assert _rows(users.read_users_table(spark, whole)) == once

    parts = tempfile.mkdtemp(prefix="users-parts-")
    bounds = changes.agg(F.max("seq")).first()[0] // 3
    # Later ranges first, so older changes arrive after newer ones.
    users.merge_user_changes(changes.where(F.col("seq") > 2 * bounds), parts)
    users.merge_user_changes(changes.where(F.col("seq") <= bounds), parts)
    users.merge_user_changes(changes.where((F.col("seq") > bounds) & (F.col("seq") <= 2 * bounds)), parts)
    assert _rows(users.read_users_table(spark, parts)) == once
    assert_same_rows(users.read_users_table(spark, parts), odd, sql.USERS_LATEST)


def _ranking(spark, *rows):
    rows = [(dt.datetime(2025, 3, 10, hour), gender, 1, page, 5, 1) for hour, gender, page in rows]
    return spark.createDataFrame(
        rows, "window_start timestamp, gender string, rank int, pageid string, total_viewtime long, unique_users long"
    )


def test_compacted_users_table_keeps_deletions(spark, odd, tmp_path):
    table, compacted = str(tmp_path / "users"), str(tmp_path / "compacted")
    changes = tables.read_user_changes(spark, odd)
    for _ in range(2):
        users.merge_user_changes(changes, table)
    users.compact_users(spark, table, compacted)
    users.merge_user_changes(changes.where(F.col("profile").isNotNull()), compacted)
    assert_same_rows(users.read_users_table(spark, compacted), odd, sql.USERS_LATEST)


def test_a_repeated_batch_reads_the_users_of_its_first_try(spark, odd, tmp_path):
    changes, table, record = tables.read_user_changes(spark, odd), str(tmp_path / "users"), str(tmp_path / "record")
    users.merge_user_changes(changes.where("seq % 2 = 0"), table)
    first = _rows(users.users_as_recorded(spark, table, record))
    users.merge_user_changes(changes, table)
    assert _rows(users.users_as_recorded(spark, table, record)) == first != _rows(users.read_users_table(spark, table))


def test_scan_reports_a_column_missing_from_one_part_file(spark, sf0001, tmp_path):
    views = pq.read_table(f"{sf0001}/pageviews.parquet").slice(0, 200)
    folder = tmp_path / "pageviews.parquet"
    folder.mkdir()
    pq.write_table(views.slice(0, 100), folder / "a.parquet")
    pq.write_table(views.slice(100).drop_columns(["viewtime"]), folder / "b.parquet")
    with pytest.raises(Exception, match="viewtime"):
        batch.pageview_scan(spark, str(tmp_path)).collect()


def test_scan_reports_a_missing_column_that_may_be_null(spark, sf0001, tmp_path):
    """A part file with the column but without a value in it is fine."""
    views = pq.read_table(f"{sf0001}/pageviews.parquet").slice(0, 30)
    folder = tmp_path / "pageviews.parquet"
    folder.mkdir()
    empty = views.set_column(views.schema.get_field_index("userid"), "userid", pa.nulls(30, pa.string()))
    pq.write_table(views, folder / "a.parquet")
    pq.write_table(empty, folder / "b.parquet")
    assert batch.pageview_scan(spark, str(tmp_path)).count() > 30
    pq.write_table(views.drop_columns(["userid"]), folder / "c.parquet")
    with pytest.raises(tables.SchemaMismatch, match="missing column userid"):
        batch.pageview_scan(spark, str(tmp_path))
