"""Physical plan checks: the flagship keeps its intended shape."""

from __future__ import annotations

import datetime as dt

from viewrank.plans import batch, inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_shape(spark, sf001):
    plan = _plan(batch.rank_pages(inputs.enriched_views(spark, sf001)))
    assert "BroadcastHashJoin" in plan
    # Views are dealt to their windows after the shuffle that brings them together, so it carries each of them once.
    assert plan.count("REPARTITION_BY_COL") == 1 and "Expand" not in plan
    assert plan.index("explode(sequence(first") < plan.index("REPARTITION_BY_COL")
    assert plan.count("WindowGroupLimit") == 2
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    # Only the five view columns the job uses are read.
    assert "topic_offset" not in plan and "topic_partition" not in plan


def test_backfill_range_reaches_the_scan(spark, sf001):
    start = dt.datetime(2025, 3, 10, 12, 0, 0)
    end = dt.datetime(2025, 3, 10, 13, 0, 0)
    from pyspark.sql import functions as F

    views = inputs.views(spark, sf001).where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))
    assert "GreaterThanOrEqual(ts" in _plan(views)


def test_no_python_in_record_validation(spark, sf001):
    from viewrank.sources import records as rec
    from viewrank.sources import tables

    schemas = rec.load_registry(tables.read_schema_registry(spark, sf001))
    checked = rec.check_records(tables.read_topic_records(spark, sf001), schemas)
    plan = _plan(checked)
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_as_of_join_shuffles_views_once(spark, sf001):
    """The scan, the join with what earlier blocks hand on, and the removal of copies share one shuffle."""
    plan = _plan(inputs.enriched_views_as_of(spark, sf001))
    wide = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(wide) <= 3 and plan.count("hashpartitioning(seq") == 0
    assert "BroadcastNestedLoopJoin" not in plan and "Generate" not in plan


def test_changelog_shuffles_views_before_they_are_dealt_to_windows(spark, sf001):
    plan = _plan(batch.page_stats_updates(spark, sf001))
    assert plan.count("REPARTITION_BY_COL") == 1 and "Expand" not in plan
    assert plan.index("explode(sequence(first") < plan.index("REPARTITION_BY_COL")
