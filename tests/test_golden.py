"""Small hand-built cases: window boundaries, ties, deletions, odd keys.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from viewrank import config, schemas
from viewrank.functions.keys import output_key
from viewrank.operators import changelog, enrich
from viewrank.plans.batch import rank_pages

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def profile(gender, userid=None, key=None):
    return (0, userid or key, "Region_1", gender)


def changes_df(spark, rows):
    """rows: (user_key, profile or None); seq and ts follow the order given."""
    data = [(i + 1, at(-1000 + i), key, prof) for i, (key, prof) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.USER_CHANGES)


def views_df(spark, rows):
    """rows: (t, userid, pageid, viewtime); seq follows the order given."""
    data = [(i + 1, at(t), u, p, v, 0, i) for i, (t, u, p, v) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.PAGEVIEWS)


def ranking(spark, views, changes, spec=config.DEFAULT_WINDOWS, k=config.TOP_K):
    users = changelog.latest_users(changes_df(spark, changes))
    enriched = enrich.lookup_join(changelog.distinct_views(views_df(spark, views)), users)
    return rank_pages(enriched, spec, k)


def as_rows(df):
    return sorted(
        (
            ((r["window_start"] - T0.replace(tzinfo=None)).total_seconds(), r["gender"], r["rank"], r["pageid"],
             r["total_viewtime"], r["unique_users"])
            for r in df.collect()
        ),
        key=lambda row: tuple((v is None, v if v is not None else 0) for v in row),
    )


GOLDEN_CHANGES = [
    ("User_1", profile("FEMALE", key="User_1")),
    ("User_2", profile("MALE", key="User_2")),
    ("User_3", profile("MALE", key="User_3")),
    ("User_3", profile("FEMALE", key="User_3")),
    ("User_4", profile("OTHER", key="User_4")),
    ("User_4", None),
]
GOLDEN_VIEWS = [
    (0, "User_1", "Page_A", 100),
    (5, "User_1", "Page_A", 50),
    (9.999, "User_3", "Page_A", 25),
    (10, "User_3", "Page_B", 175),
    (20, "User_2", "Page_A", 40),
    (30, "User_4", "Page_A", 999),
    (30, "User_9", "Page_A", 999),
    (30, None, "Page_A", 999),
    (60, "User_1", "Page_B", 1),
]


def test_golden_case(spark):
    df = ranking(spark, GOLDEN_VIEWS, GOLDEN_CHANGES)
    rows = as_rows(df)
    assert len(rows) == 23
    assert sorted({r[0] for r in rows}) == [float(s) for s in range(-50, 70, 10)]
    window = {(r[0], r[1], r[2]): r[3:] for r in rows}
    assert window[(0.0, "FEMALE", 1)] == ("Page_A", 175, 2)
    assert window[(0.0, "FEMALE", 2)] == ("Page_B", 175, 1)
    assert window[(0.0, "MALE", 1)] == ("Page_A", 40, 1)
    assert (0.0, "MALE", 2) not in window
    assert window[(10.0, "FEMALE", 1)] == ("Page_B", 176, 2)
    assert window[(10.0, "MALE", 1)] == ("Page_A", 40, 1)
    keys = {r[0] for r in df.where("window_start = '2024-01-01 00:00:00' and gender = 'FEMALE'")
            .select(output_key().alias("k")).collect()}
    assert keys == {"2024-01-01T00:00:00:FEMALE"}


def test_ties_at_the_cut_keep_lowest_ids(spark):
    views = [(1, "u", f"Page_{i:02d}", 5) for i in range(12, 0, -1)]
    df = ranking(spark, views, [("u", profile("F", key="u"))], config.MINUTE_WINDOWS)
    assert [r[3] for r in as_rows(df)] == [f"Page_{i:02d}" for i in range(1, 11)]


def test_large_totals_compare_as_longs(spark):
    views = [(1, "u", "Big", 3_000_000_000), (1, "u", "Small", 1)]
    df = ranking(spark, views, [("u", profile("F", key="u"))], config.MINUTE_WINDOWS)
    assert [(r[2], r[3]) for r in as_rows(df)] == [(1, "Big"), (2, "Small")]


def test_separator_in_values_does_not_merge_groups(spark):
    changes = [("k1", profile("a:b", userid="x")), ("k2", profile("a", userid="y"))]
    views = [(1, "k1", "c", 1), (1, "k2", "b:c", 2)]
    df = ranking(spark, views, changes, config.MINUTE_WINDOWS)
    assert {(r[1], r[3]) for r in as_rows(df)} == {("a:b", "c"), ("a", "b:c")}


def test_null_userid_joins_empty_key(spark):
    df = ranking(spark, [(1, None, "P", 7)], [("", profile("F", userid="anon"))], config.MINUTE_WINDOWS)
    assert [(r[3], r[4], r[5]) for r in as_rows(df)] == [("P", 7, 1)]


def test_two_keys_sharing_a_userid_count_once(spark):
    changes = [("k1", profile("F", userid="same")), ("k2", profile("F", userid="same"))]
    df = ranking(spark, [(1, "k1", "P", 1), (2, "k2", "P", 1)], changes, config.MINUTE_WINDOWS)
    assert [(r[4], r[5]) for r in as_rows(df)] == [(2, 1)]


def test_keys_compare_exactly(spark):
    changes = [("User_1", profile("F", key="User_1"))]
    views = [(1, "user_1", "P", 1), (1, " User_1", "P", 1), (1, "User_1 ", "P", 1), (1, "User_1", "P", 1)]
    df = ranking(spark, views, changes, config.MINUTE_WINDOWS)
    assert [(r[4], r[5]) for r in as_rows(df)] == [(1, 1)]


def test_null_gender_is_its_own_group(spark):
    changes = [("a", profile(None, key="a")), ("b", profile("F", key="b"))]
    df = ranking(spark, [(1, "a", "P", 1), (1, "b", "P", 2)], changes, config.MINUTE_WINDOWS)
    assert {(r[1], r[4]) for r in as_rows(df)} == {(None, 1), ("F", 2)}


def test_repeated_deliveries_count_once(spark):
    views = [(1, "u", "P", 5)]
    data = [(1, at(1), "u", "P", 5, 0, 0), (1, at(1), "u", "P", 5, 0, 0)]
    users = changelog.latest_users(changes_df(spark, [("u", profile("F", key="u"))]))
    enriched = enrich.lookup_join(changelog.distinct_views(spark.createDataFrame(data, schemas.PAGEVIEWS)), users)
    df = rank_pages(enriched, config.MINUTE_WINDOWS)
    assert [(r[4], r[5]) for r in as_rows(df)] == [(5, 1)]
    assert views


def test_empty_input_keeps_schema(spark):
    df = ranking(spark, [], [("u", profile("F", key="u"))])
    assert df.count() == 0
    assert df.columns == ["window_start", "gender", "rank", "pageid", "total_viewtime", "unique_users"]


def test_window_totals_are_six_times_the_joined_total(spark, sf0001):
    from pyspark.sql import functions as F

    from viewrank.operators import stats, windows
    from viewrank.plans import inputs

    enriched = inputs.enriched_views(spark, sf0001)
    total = enriched.agg(F.sum("viewtime")).first()[0]
    per_window = stats.window_viewtime(windows.assign_windows(enriched)).agg(F.sum("total_viewtime")).first()[0]
    assert per_window == 6 * total


def test_results_do_not_depend_on_session_time_zone(spark, sf0001):
    from tests.compare import assert_same_rows
    from viewrank.plans import batch
    from viewrank.plans import expected_sql as sql

    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same_rows(batch.top_page_records(spark, sf0001), sf0001, sql.TOP_PAGE_RECORDS)
        assert_same_rows(batch.join_misses_by_reason(spark, sf0001), sf0001, sql.JOIN_MISSES_BY_REASON)
        assert_same_rows(batch.top_pages_daily(spark, sf0001), sf0001, sql.TOP_PAGES_DAILY)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_input_order_does_not_change_the_ranking(spark, sf0001):
    from pyspark.sql import functions as F

    from viewrank.operators import changelog, enrich
    from viewrank.sources import tables

    users = changelog.latest_users(tables.read_user_changes(spark, sf0001))
    raw = tables.read_pageviews(spark, sf0001)
    shuffled = raw.orderBy(F.rand(11)).repartition(5)
    a = rank_pages(enrich.lookup_join(changelog.distinct_views(raw), users))
    b = rank_pages(enrich.lookup_join(changelog.distinct_views(shuffled), users))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_as_of_join_edges(spark):
    # Made-up history: equal time stamps, a deletion then re-creation, and a
    # version that stays in force across several days.
    day = 86_400
    changes = spark.createDataFrame(
        [
            (1, at(10), "u", profile("F", key="u")),
            (2, at(10), "u", profile("M", key="u")),
            (3, at(20), "u", None),
            (4, at(30), "u", profile("O", key="u")),
            (5, at(0), "w", profile("F", key="w")),
            (6, at(3 * day), "w", profile("M", key="w")),
        ],
        schemas.USER_CHANGES,
    )
    views = views_df(
        spark,
        [(5, "u", "P", 1), (10, "u", "P", 2), (15, "u", "P", 3), (20, "u", "P", 4), (25, "u", "P", 5),
         (30, "u", "P", 6), (40, "u", "P", 7), (1.5 * day, "w", "P", 8), (4 * day, "w", "P", 9)],
    )
    joined = enrich.as_of_join(views.union(views), changes.union(changes))
    got = sorted((r["viewtime"], r["gender"]) for r in joined.collect())
    assert got == [(2, "M"), (3, "M"), (6, "O"), (7, "O"), (8, "F"), (9, "M")]
    assert sorted(enrich.as_of_join(views, changes, block_seconds=7).collect()) == sorted(joined.collect())


def test_busy_viewers_are_looked_up_apart(spark, sf0001):
    from viewrank.plans import inputs

    views, users = inputs.views(spark, sf0001), inputs.users(spark, sf0001)
    plain = enrich.lookup_join(views, users)
    for share in (0.5, 0.01, 0.0005):
        spread = enrich.lookup_join_spread(views, users, hot_share=share)
        assert plain.exceptAll(spread).isEmpty() and spread.exceptAll(plain).isEmpty()
