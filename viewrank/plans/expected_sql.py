"""DuckDB SQL stating what each batch job returns, over the input tables as views.

Tests run these statements on the same Parquet tables and compare the rows
with the Spark jobs. They are plain, unoptimised statements of the result,
not how the jobs compute it.
"""

from __future__ import annotations

# Views with repeated deliveries removed, the current users table, and views
# joined to it (null userid looks up the key '').
_ENRICHED = """
views AS (SELECT DISTINCT * FROM pageviews),
changes AS (SELECT DISTINCT * FROM user_changes WHERE user_key IS NOT NULL),
latest AS (
  SELECT * FROM changes
  QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY seq DESC) = 1),
users AS (
  SELECT user_key, seq, ts, profile.registertime AS registertime, profile.userid AS userid,
         profile.regionid AS regionid, profile.gender AS gender
  FROM latest WHERE profile IS NOT NULL),
enriched AS (
  SELECT v.seq, v.ts, u.user_key, u.userid, u.gender, v.pageid, v.viewtime
  FROM views v JOIN users u ON coalesce(v.userid, '') = u.user_key)
"""

# Views joined to the profile version in force at the view's time.
_ENRICHED_AS_OF = """
views AS (SELECT DISTINCT * FROM pageviews),
changes AS (SELECT DISTINCT * FROM user_changes WHERE user_key IS NOT NULL),
candidates AS (
  SELECT v.seq, v.ts, c.user_key, c.profile, v.pageid, v.viewtime
  FROM views v JOIN changes c ON coalesce(v.userid, '') = c.user_key AND c.ts <= v.ts
  QUALIFY row_number() OVER (PARTITION BY v.seq ORDER BY c.ts DESC, c.seq DESC) = 1),
enriched AS (
  SELECT seq, ts, user_key, profile.userid AS userid, profile.gender AS gender, pageid, viewtime
  FROM candidates WHERE profile IS NOT NULL)
"""


# Views joined to the newest change, by seq, with a time not after the view's arrival: the largest event time of all
# views so far.
_ENRICHED_ON_ARRIVAL = """
views AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS arrival
  FROM (SELECT DISTINCT * FROM pageviews)),
changes AS (SELECT DISTINCT * FROM user_changes WHERE user_key IS NOT NULL),
candidates AS (
  SELECT v.seq, v.ts, c.user_key, c.profile, v.pageid, v.viewtime
  FROM views v JOIN changes c ON coalesce(v.userid, '') = c.user_key AND c.ts <= v.arrival
  QUALIFY row_number() OVER (PARTITION BY v.seq ORDER BY c.seq DESC) = 1),
enriched AS (
  SELECT seq, ts, user_key, profile.userid AS userid, profile.gender AS gender, pageid, viewtime
  FROM candidates WHERE profile IS NOT NULL)
"""


def _windowed(size: int, advance: int) -> str:
    # Each view in every window [start, start + size) with start a multiple of advance.
    n = size // advance
    return f"""
windowed AS (
  SELECT e.*, to_timestamp((epoch_us(e.ts) // {advance * 1_000_000} - i) * {advance}) AS window_start,
         to_timestamp((epoch_us(e.ts) // {advance * 1_000_000} - i) * {advance} + {size}) AS window_end
  FROM enriched e CROSS JOIN range({n}) AS r(i))
"""


_STATS = """
stats AS (
  SELECT window_start, window_end, gender, pageid, CAST(sum(viewtime) AS BIGINT) AS total_viewtime,
         count(DISTINCT userid) AS unique_users,
         list_sort(list_distinct(list(userid))) AS users
  FROM windowed GROUP BY ALL)
"""

_RANKED = """
ranked AS (
  SELECT window_start, gender,
         CAST(row_number() OVER (PARTITION BY window_start, gender
                                 ORDER BY total_viewtime DESC, pageid) AS INTEGER) AS rank,
         pageid, total_viewtime, unique_users
  FROM stats QUALIFY rank <= 10)
"""

# Stream time: the running maximum of ts over joined views in seq order. A
# (view, window) pair counts while window_end > stream_time - 86340 s.
_TIMED = """
timed AS (
  SELECT w.*, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time
  FROM windowed w)
"""

PAGEVIEWS_DEDUPLICATED = "SELECT DISTINCT * FROM pageviews"

USERS_LATEST = f"WITH {_ENRICHED} SELECT * FROM users"

USER_VERSIONS = """
WITH changes AS (SELECT DISTINCT * FROM user_changes WHERE user_key IS NOT NULL)
SELECT user_key, seq, ts AS valid_from,
       lead(ts) OVER (PARTITION BY user_key ORDER BY ts, seq) AS valid_to,
       profile IS NULL AS deleted,
       profile.userid AS userid, profile.regionid AS regionid, profile.gender AS gender
FROM changes
"""

LOOKUP_JOIN = f"WITH {_ENRICHED} SELECT * FROM enriched"

UNMATCHED_VIEWS = f"""
WITH {_ENRICHED}
SELECT seq, ts, userid, pageid, viewtime FROM views v
WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_key = coalesce(v.userid, ''))
"""

ENRICHED_ON_ARRIVAL = f"WITH {_ENRICHED_ON_ARRIVAL} SELECT * FROM enriched"

VERSIONED_LOOKUP_JOIN = f"WITH {_ENRICHED_AS_OF} SELECT * FROM enriched"

HOPPING_WINDOWS = f"""
WITH views AS (SELECT DISTINCT * FROM pageviews), enriched AS (SELECT * FROM views),
{_windowed(60, 10)}
SELECT seq, window_start, window_end FROM windowed
"""

WINDOW_VIEWTIME = f"""
WITH {_ENRICHED}, {_windowed(60, 10)}, {_STATS}
SELECT window_start, window_end, gender, pageid, total_viewtime FROM stats
"""

WINDOW_UNIQUE_USERS = f"""
WITH {_ENRICHED}, {_windowed(60, 10)}, {_STATS}
SELECT window_start, window_end, gender, pageid, unique_users FROM stats
"""

PAGE_STATS = f"""
WITH {_ENRICHED}, {_windowed(60, 10)}, {_STATS}
SELECT window_start, window_end, gender, pageid, total_viewtime, unique_users, users FROM stats
"""

TOP_PAGES_BY_GENDER = f"WITH {_ENRICHED}, {_windowed(60, 10)}, {_STATS}, {_RANKED} SELECT * FROM ranked"

TOP_PAGES_DAILY = f"WITH {_ENRICHED}, {_windowed(86400, 14400)}, {_STATS}, {_RANKED} SELECT * FROM ranked"

MINUTE_REPORT = f"WITH {_ENRICHED}, {_windowed(60, 60)}, {_STATS}, {_RANKED} SELECT * FROM ranked"

TOP_PAGES_AS_OF = f"WITH {_ENRICHED_AS_OF}, {_windowed(60, 10)}, {_STATS}, {_RANKED} SELECT * FROM ranked"

RANKING_ARRAYS = f"""
WITH {_ENRICHED}, {_windowed(60, 10)}, {_STATS}, {_RANKED}
SELECT window_start, gender,
       list({{'pageid': pageid, 'total_viewtime': total_viewtime, 'unique_users': unique_users}}
            ORDER BY rank) AS pages
FROM ranked GROUP BY window_start, gender
"""

# Keys print the UTC window start and the gender (a null gender prints as 'null').
TOP_PAGE_RECORDS = f"""
WITH {_ENRICHED}, {_windowed(60, 10)}, {_STATS}, {_RANKED}
SELECT strftime(timezone('UTC', window_start), '%Y-%m-%dT%H:%M:%S') || ':' || coalesce(gender, 'null') AS out_key,
       CAST(json_object('gender', gender, 'pageid', pageid, 'total_viewtime', total_viewtime,
                        'unique_users', unique_users) AS VARCHAR) AS value,
       window_start, rank
FROM ranked
"""

LATE_VIEWS = f"""
WITH {_ENRICHED}, {_windowed(60, 10)}, {_TIMED}
SELECT seq, ts, window_start, window_end, stream_time FROM timed
WHERE NOT (window_end > stream_time - INTERVAL 86340 SECOND)
"""

PAGE_STATS_UPDATES = f"""
WITH {_ENRICHED}, {_windowed(60, 10)}, {_TIMED},
counted AS (SELECT * FROM timed WHERE window_end > stream_time - INTERVAL 86340 SECOND),
flagged AS (
  SELECT *, CASE WHEN userid IS NOT NULL AND row_number() OVER (
                   PARTITION BY window_start, gender, pageid, userid ORDER BY seq) = 1
                 THEN 1 ELSE 0 END AS first_visit
  FROM counted)
SELECT seq, window_start, gender, pageid,
       CAST(sum(viewtime) OVER k AS BIGINT) AS total_viewtime,
       CAST(sum(first_visit) OVER k AS BIGINT) AS unique_users
FROM flagged
WINDOW k AS (PARTITION BY window_start, gender, pageid ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# The ranking with the lateness cut: what the streaming jobs converge to.
def _top_pages_with_lateness_cut(enriched: str) -> str:
    return f"""
WITH {enriched}, {_windowed(60, 10)}, {_TIMED},
counted AS (SELECT * FROM timed WHERE window_end > stream_time - INTERVAL 86340 SECOND),
stats AS (
  SELECT window_start, gender, pageid, CAST(sum(viewtime) AS BIGINT) AS total_viewtime,
         count(DISTINCT userid) AS unique_users
  FROM counted GROUP BY ALL),
{_RANKED}
SELECT * FROM ranked
"""


TOP_PAGES_WITH_LATENESS_CUT = _top_pages_with_lateness_cut(_ENRICHED)

# The same where each view sees the users as they stand when it arrives.
TOP_PAGES_LIVE = _top_pages_with_lateness_cut(_ENRICHED_ON_ARRIVAL)

# Page statistics with the lateness cut.
PAGE_STATS_WITH_LATENESS_CUT = f"""
WITH {_ENRICHED}, {_windowed(60, 10)}, {_TIMED},
counted AS (SELECT * FROM timed WHERE window_end > stream_time - INTERVAL 86340 SECOND)
SELECT window_start, window_end, gender, pageid, CAST(sum(viewtime) AS BIGINT) AS total_viewtime,
       count(DISTINCT userid) AS unique_users
FROM counted GROUP BY ALL
"""

# Page statistics of the windows that no later view can change once all views have arrived.
CLOSED_PAGE_STATS = f"""
WITH {_ENRICHED}, {_windowed(60, 10)}, {_TIMED},
counted AS (SELECT * FROM timed WHERE window_end > stream_time - INTERVAL 86340 SECOND)
SELECT to_timestamp(epoch_us(window_start) // 3600000000 * 3600) AS hour, window_start, gender, pageid,
       CAST(sum(viewtime) AS BIGINT) AS total_viewtime, count(DISTINCT userid) AS unique_users
FROM counted
WHERE window_end <= (SELECT max(ts) FROM enriched) - INTERVAL 86340 SECOND
GROUP BY ALL
"""

# Unmatched views per hour and cause: null id, empty id, deleted key, a case or
# white-space variant of a live key, or unknown.
JOIN_MISSES_BY_REASON = f"""
WITH {_ENRICHED},
deleted AS (SELECT DISTINCT user_key FROM latest WHERE profile IS NULL),
near AS (SELECT DISTINCT lower(trim(user_key)) AS k FROM users),
missed AS (
  SELECT * FROM views v
  WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_key = coalesce(v.userid, ''))),
classified AS (
  SELECT m.*, CASE
      WHEN m.userid IS NULL THEN 'null_userid'
      WHEN m.userid = '' THEN 'empty_userid'
      WHEN m.userid IN (SELECT user_key FROM deleted) THEN 'deleted_user'
      WHEN lower(trim(m.userid)) IN (SELECT k FROM near) THEN 'near_match'
      ELSE 'unknown_user' END AS reason
  FROM missed m)
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour, reason, count(*) AS views, CAST(sum(viewtime) AS BIGINT) AS viewtime
FROM classified GROUP BY ALL
"""

# Rank changes between successive minutes, the minute after the last view included.
TOP_PAGES_CHANGES = f"""
WITH {_ENRICHED}, {_windowed(60, 60)}, {_STATS}, {_RANKED},
earlier AS (SELECT window_start + INTERVAL 60 SECOND AS window_start, gender, pageid, rank FROM ranked)
SELECT coalesce(r.window_start, e.window_start) AS window_start, coalesce(r.gender, e.gender) AS gender,
       coalesce(r.pageid, e.pageid) AS pageid,
       coalesce(r.gender, e.gender, 'null') || ':' || coalesce(r.pageid, e.pageid) AS page_key,
       e.rank AS previous_rank, r.rank AS rank
FROM ranked r FULL JOIN earlier e
  ON r.window_start = e.window_start AND coalesce('=' || r.gender, '') = coalesce('=' || e.gender, '') AND r.pageid = e.pageid
WHERE r.rank IS DISTINCT FROM e.rank
"""

VIEW_AUDIT = f"""
WITH {_ENRICHED}, {_windowed(60, 10)}, {_TIMED},
per_view AS (
  SELECT seq, count(*) FILTER (window_end > stream_time - INTERVAL 86340 SECOND) AS counted, count(*) AS pairs
  FROM timed GROUP BY seq),
landed AS (SELECT seq, any_value(ts) AS ts, count(*) AS deliveries FROM pageviews GROUP BY seq)
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour, CAST(sum(deliveries) AS BIGINT) AS deliveries,
       CAST(sum(deliveries - 1) AS BIGINT) AS repeats, count(p.seq) AS joined, count(*) - count(p.seq) AS unmatched,
       CAST(coalesce(sum(counted), 0) AS BIGINT) AS counted, CAST(coalesce(sum(pairs - counted), 0) AS BIGINT) AS late
FROM landed l LEFT JOIN per_view p ON l.seq = p.seq GROUP BY ALL
"""

# Whole rankings over all views, where any of their rows is missing from those published without late views.
LATE_VIEW_CORRECTIONS = f"""
WITH published AS ({TOP_PAGES_WITH_LATENESS_CUT}), corrected AS ({TOP_PAGES_BY_GENDER}),
wrong AS (
  SELECT DISTINCT window_start, gender
  FROM ((SELECT * FROM published EXCEPT SELECT * FROM corrected) UNION ALL (SELECT * FROM corrected EXCEPT SELECT * FROM published)))
SELECT c.* FROM corrected c JOIN wrong w ON c.window_start = w.window_start AND c.gender IS NOT DISTINCT FROM w.gender
"""

VIEWER_VISITS = f"""
WITH {_ENRICHED},
flagged AS (
  SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER o) >= 1800000000, true) AS opens
  FROM views WHERE userid <> '' WINDOW o AS (PARTITION BY userid ORDER BY ts, seq)),
numbered AS (
  SELECT *, count_if(opens) OVER (PARTITION BY userid ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS visit FROM flagged),
visits AS (
  SELECT userid, min(ts) AS visit_start, max(ts) AS visit_end,
         first(pageid ORDER BY ts, seq) AS entry_page, last(pageid ORDER BY ts, seq) AS exit_page,
         count(*) AS views, count(DISTINCT pageid) AS pages, CAST(sum(viewtime) AS BIGINT) AS total_viewtime
  FROM numbered GROUP BY userid, visit)
SELECT v.userid, visit_start, visit_end, u.gender, entry_page, exit_page, views, pages, total_viewtime
FROM visits v LEFT JOIN users u ON v.userid = u.user_key
"""

RANKING_INFLUENCE = f"""
WITH {_ENRICHED}, {_windowed(60, 10)},
viewers AS (
  SELECT window_start, gender, pageid, userid, sum(viewtime) AS viewtime FROM windowed GROUP BY ALL),
pages AS (
  SELECT window_start, gender, pageid, sum(viewtime) AS total, count(*) AS viewers,
         first(userid ORDER BY viewtime DESC, userid ASC NULLS LAST) AS main_user, max(viewtime) AS main_viewtime
  FROM viewers GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start, gender ORDER BY total DESC, pageid) AS rank
  FROM pages QUALIFY rank <= 10)
SELECT r.window_start, r.gender, CAST(r.rank AS INT) AS rank, r.pageid, CAST(r.total AS BIGINT) AS total_viewtime,
       r.main_user, CAST(r.main_viewtime AS BIGINT) AS main_viewtime,
       CAST(CASE WHEN r.viewers > 1 THEN 1 + count_if(
         p.pageid <> r.pageid AND (p.total > r.total - r.main_viewtime
                                   OR p.total = r.total - r.main_viewtime AND p.pageid < r.pageid)) END AS INT) AS rank_without
FROM ranked r JOIN pages p ON p.window_start = r.window_start AND p.gender IS NOT DISTINCT FROM r.gender
GROUP BY r.window_start, r.gender, r.rank, r.pageid, r.total, r.main_user, r.main_viewtime, r.viewers
"""

VIEWS_WITHOUT_DELETED_USERS = """
SELECT DISTINCT seq, ts, userid, pageid, viewtime, topic_partition, topic_offset FROM pageviews v
WHERE NOT EXISTS (
  SELECT 1 FROM user_changes c WHERE c.profile IS NULL AND c.user_key = v.userid AND c.ts >= v.ts)
"""
