"""Every job of the library by name: a function of (Spark session, tables folder)."""

from __future__ import annotations

from viewrank.plans import audience, batch, erasure, reports, topics, users
from viewrank.streaming import jobs

JOBS = {
    "pageview_scan": batch.pageview_scan,
    "users_latest": batch.users_latest,
    "user_versions": batch.user_versions,
    "users_upsert": users.users_upsert,
    "lookup_join": batch.lookup_join,
    "unmatched_views": batch.unmatched_views,
    "join_misses_by_reason": batch.join_misses_by_reason,
    "versioned_lookup_join": batch.versioned_lookup_join,
    "hopping_windows": batch.hopping_windows,
    "window_viewtime": batch.window_viewtime,
    "window_unique_users": batch.window_unique_users,
    "page_stats": batch.page_stats,
    "approx_unique_users": batch.approx_unique_users,
    "ranking_arrays": batch.ranking_arrays,
    "top_pages_by_gender": batch.top_pages_by_gender,
    "top_pages_daily": batch.top_pages_daily,
    "minute_report": batch.minute_report,
    "top_pages_as_of": batch.top_pages_as_of,
    "approx_top_pages": batch.approx_top_pages,
    "top_page_records": batch.top_page_records,
    "audience_rollup": audience.audience_rollup,
    "top_pages_backfill": batch.top_pages_backfill,
    "late_views": batch.late_views,
    "page_stats_updates": batch.page_stats_updates,
    "top_pages_changes": reports.top_pages_changes,
    "view_audit": reports.view_audit,
    "late_view_corrections": reports.late_view_corrections,
    "viewer_visits": reports.viewer_visits,
    "ranking_influence": reports.ranking_influence,
    "erase_deleted_users": erasure.erase_deleted_users,
    "decode_pageview_records": topics.decode_pageview_records,
    "decode_user_records": topics.decode_user_records,
    "quarantine_records": topics.quarantine_records,
    "users_latest_from_topic": topics.users_latest_from_topic,
    "top_pages_from_topics": topics.top_pages_from_topics,
    "top_pages_stream": jobs.top_pages_stream,
    "top_pages_updates_stream": jobs.top_pages_updates_stream,
    "throttled_top_pages": jobs.throttled_top_pages,
    "top_pages_emissions": jobs.top_pages_emissions,
    "top_pages_live": jobs.top_pages_live,
    "page_stats_stream": jobs.page_stats_stream,
    "page_stats_merge": jobs.page_stats_merge,
    "page_stats_compaction": jobs.page_stats_compaction,
    "users_latest_stream": jobs.users_latest_stream,
    "enriched_views_stream": jobs.enriched_views_stream,
    "top_pages_topic_stream": jobs.top_pages_topic_stream,
}
