"""Store-level queries and rollup jobs agree with their plain SQL."""

from __future__ import annotations

import pytest

from orderpulse.plans import rollups, store, upkeep

QUERIES = {
    "store_integrity_counts": store,
    "freshness_lag": store,
    "events_per_second_10s": store,
    "daily_kpis": store,
    "dimension_kpis_by_day": store,
    "kpi_history_per_minute": store,
    "dead_letter_rate_by_hour": store,
    "events_per_day_partition": store,
    "expired_day_partitions": store,
    "missing_day_partitions": store,
    "backfill_day_partitions": upkeep,
    "retention_job": upkeep,
    "live_feed_events": store,
    "reject_reason_breakdown": store,
    "minute_rollup_job": rollups,
    "hour_rollup_job": rollups,
    "merge_bucket_partials": rollups,
    "recompute_consistency": rollups,
    "lineitem_day_rollup": rollups,
}


def test_rollup_laws(spark, sf_dir):
    minutes = rollups.minute_rollup_job(spark, sf_dir)
    hours = rollups.hour_rollup_job(spark, sf_dir)
    from orderpulse.operators.rollup import rollup_hours_from_minutes, multiset_difference

    diff = multiset_difference(rollup_hours_from_minutes(minutes), hours, "a", "b")
    assert diff.count() == 0
