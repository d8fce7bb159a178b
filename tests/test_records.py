"""Decoding raw topic records against the registry, checked against a pure-Python decoder."""

from __future__ import annotations

import datetime as dt

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import normalise, spark_rows
from tests.record_oracle import decode
from viewrank import schemas
from viewrank.plans import expected_sql as sql
from viewrank.plans import topics
from viewrank.sources import records as rec


def _utc(ts):
    return normalise(ts)


def _int(v):
    return None if v is None else int(v)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def decoded(request, spark):
    base = request.getfixturevalue(request.param)
    table = topics.decode_topic_dump(spark, base, f"{spark.conf.get('spark.checkpoint.dir')}/dec-{request.param}")
    expected, _ = decode(base)
    return base, table, expected


def test_quarantine_reasons(decoded):
    _, table, expected = decoded
    got = sorted(spark_rows(topics.quarantine_rows(table)))
    want = sorted((r["topic"], r["partition"], r["offset"], r["reason"]) for r in expected if r["reason"])
    assert got == want


def test_decoded_pageviews(decoded):
    _, table, expected = decoded
    got = sorted(spark_rows(topics.pageview_rows(table)))
    want = sorted(
        (
            r["partition"], r["offset"], _utc(r["timestamp"]),
            r["key"].decode("utf-8") if r["key"] is not None else None,
            r["body"].get("userid"), r["body"]["pageid"], _int(r["body"]["viewtime"]), r["schema_id"],
        )
        for r in expected
        if r["topic"] == "pageviews" and r["reason"] is None
    )
    assert got == want


def test_decoded_users_and_table(decoded):
    _, table, expected = decoded
    got = sorted(spark_rows(topics.user_change_rows(table)), key=repr)
    want = []
    for r in expected:
        if r["topic"] != "users" or r["reason"] is not None:
            continue
        b = r["body"] or {}
        want.append((
            r["partition"], r["offset"], _utc(r["timestamp"]),
            r["key"].decode("utf-8") if r["key"] is not None else None,
            r["value"] is None, _int(b.get("registertime")), b.get("userid"), b.get("regionid"), b.get("gender"),
        ))
    assert got == sorted(want, key=repr)

    latest = {}
    for row in sorted(want, key=lambda w: w[1]):
        if row[3] is not None:
            latest[row[3]] = row
    want_users = sorted((k, *row[5:]) for k, row in latest.items() if not row[4])
    got_users = sorted(spark_rows(rec.users_from_changes(topics.user_change_rows(table))))
    assert got_users == want_users


def test_whole_job_from_topics(spark, decoded):
    base, _, expected = decoded
    views = pd.DataFrame(
        [
            dict(seq=None, ts=r["timestamp"], userid=r["body"].get("userid"), pageid=r["body"]["pageid"],
                 viewtime=int(r["body"]["viewtime"]), topic_partition=r["partition"], topic_offset=r["offset"])
            for r in expected if r["topic"] == "pageviews" and r["reason"] is None
        ]
    )
    views["seq"] = range(len(views))
    changes = pd.DataFrame(
        [
            dict(seq=r["offset"], ts=r["timestamp"], user_key=r["key"].decode("utf-8"),
                 profile=None if r["body"] is None else {k: r["body"].get(k) for k in
                                                         ("registertime", "userid", "regionid", "gender")})
            for r in expected if r["topic"] == "users" and r["reason"] is None and r["key"] is not None
        ]
    )
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("pageviews", views)
    con.register("user_changes", changes)
    want = sorted(tuple(normalise(v) for v in row) for row in con.execute(sql.TOP_PAGES_BY_GENDER).fetchall())
    got_df = topics.top_pages_from_topics(spark, base)
    got = sorted(tuple(r[:6]) for r in spark_rows(got_df))
    assert got == want
    keys = spark_rows(got_df.select("out_key", "window_start", "gender").limit(20))
    for key, start, gender in keys:
        assert key == f"{start:%Y-%m-%dT%H:%M:%S}:{gender if gender is not None else 'null'}"


def test_edge_records(spark):
    # Made-up records covering each quarantine reason and the integer rule.
    registry = spark.createDataFrame(
        [
            (7, "pageviews-value", 1, "JSON",
             '{"type": "object", "additionalProperties": false, "required": ["viewtime", "pageid"],'
             ' "properties": {"pageid": {"type": "string"}, "userid": {"type": ["string", "null"]},'
             ' "viewtime": {"type": "integer"}}}'),
            (8, "users-value", 1, "JSON",
             '{"type": "object", "required": ["userid"], "properties": {"userid": {"type": "string"}}}'),
        ],
        schemas.SCHEMA_REGISTRY,
    )
    ts = dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc)

    def frame(sid: int, body: bytes) -> bytes:
        return bytes([0]) + sid.to_bytes(4, "big") + body

    rows = [
        ("pageviews", 0, None, "null_value"),
        ("pageviews", 1, b"", "too_short"),
        ("pageviews", 2, b"\x00\x00\x00", "too_short"),
        ("pageviews", 3, b"\x01" + frame(7, b"{}")[1:], "bad_magic"),
        ("pageviews", 4, frame(8, b'{"pageid": "/a", "viewtime": 1}'), "unknown_schema"),
        ("pageviews", 5, frame(7, b'{"pageid": "/a", "viewtime": 1.0}'), None),
        ("pageviews", 6, frame(7, b'{"pageid": "/a", "viewtime": 1.5}'), "bad_body"),
        ("pageviews", 7, frame(7, b'{"pageid": "/a", "viewtime": "1"}'), "bad_body"),
        ("pageviews", 8, frame(7, b'{"pageid": "/a", "viewtime": 1, "x": 2}'), "bad_body"),
        ("pageviews", 9, frame(7, b'{"pageid": "/a"}'), "bad_body"),
        ("pageviews", 10, frame(7, b'{"pageid": "/a", "viewtime": 1} trailing'), "bad_body"),
        ("pageviews", 20, frame(7, b'{"pageid": "/a", "viewtime": 1},"end of body",{}'), "bad_body"),
        ("pageviews", 21, frame(7, b'{"pageid": "/a", "viewtime": 1},"end of body"'), "bad_body"),
        ("pageviews", 11, frame(7, b'{"pageid": "/\xff", "viewtime": 1}'), "bad_body"),
        ("pageviews", 12, frame(7, b'{"pageid": "/a", "viewtime": true}'), "bad_body"),
        ("pageviews", 13, frame(7, b'{"pageid": "/\xc3\xa9", "viewtime": -3, "userid": null}'), None),
        ("pageviews", 14, frame(7, b'[1, 2]'), "bad_body"),
        ("users", 0, None, None),
        ("users", 1, frame(8, b'{"userid": "u", "extra": 1}'), None),
        ("users", 2, frame(8, b'{"userid": 5}'), "bad_body"),
    ]
    df = spark.createDataFrame(
        [(b"k", v, t, 0, off, ts, 0) for t, off, v, _ in rows], schemas.TOPIC_RECORDS
    )
    checked = rec.check_records(df, rec.load_registry(registry))
    got = {(r["topic"], r["offset"]): r["reason"] for r in checked.select("topic", "offset", "reason").collect()}
    assert got == {(t, off): reason for t, off, _, reason in rows}
    views = {r["offset"]: r for r in rec.decoded_pageviews(checked).collect()}
    assert views[5]["viewtime"] == 1 and views[13]["pageid"] == "/é" and views[13]["userid"] is None
    assert checked.where(F.col("tombstone")).select("topic").collect() == [("users",)]


def test_topic_stream_matches_lateness_cut(spark, decoded):
    from viewrank.streaming import jobs

    base, _, expected = decoded
    views = pd.DataFrame(
        [
            dict(seq=r["offset"] * 65536 + r["partition"], ts=r["timestamp"], userid=r["body"].get("userid"),
                 pageid=r["body"]["pageid"], viewtime=int(r["body"]["viewtime"]),
                 topic_partition=r["partition"], topic_offset=r["offset"])
            for r in expected if r["topic"] == "pageviews" and r["reason"] is None
        ]
    )
    changes = pd.DataFrame(
        [
            dict(seq=r["offset"], ts=r["timestamp"], user_key=r["key"].decode("utf-8"),
                 profile=None if r["body"] is None else {k: r["body"].get(k) for k in
                                                         ("registertime", "userid", "regionid", "gender")})
            for r in expected if r["topic"] == "users" and r["reason"] is None and r["key"] is not None
        ]
    )
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("pageviews", views)
    con.register("user_changes", changes)
    want = sorted(tuple(normalise(v) for v in row) for row in con.execute(sql.TOP_PAGES_WITH_LATENESS_CUT).fetchall())
    got = sorted(spark_rows(jobs.top_pages_topic_stream(spark, base)))
    assert got == want


def test_any_bytes_get_a_reason(spark):
    """Made-up records: ids beyond INT, white space around the object, and text after it."""
    schema = rec.RecordSchema.parse('{"type":"object","properties":{"a":{"type":"integer"}},"required":["a"]}')
    values = {
        0: b"\x00\xff\xff\xff\xff{}",
        1: b"\x07\x80\x00\x00\x00{}",
        2: b'\x00\x00\x00\x00\x01\n {"a": 1}\r\n\t',
        3: b'\x00\x00\x00\x00\x01{"a": 1} {"a": 2}',
        4: b'\x00\x00\x00\x00\x01{"a": 1}, {"a": 2}',
        5: b"\x00\x00\x00\x00\x01",
    }
    rows = spark.createDataFrame(
        [("t", 0, k, bytearray(v)) for k, v in values.items()], "topic string, partition int, offset long, value binary"
    )
    checked = rec.check_records(rows, {("t-value", 1): schema})
    got = {r["offset"]: r["reason"] for r in checked.select("offset", "reason").collect()}
    assert got == {0: "unknown_schema", 1: "bad_magic", 2: None, 3: "bad_body", 4: "bad_body", 5: "bad_body"}
