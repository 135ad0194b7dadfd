"""Dashboard queries agree with their plain SQL on the test tables."""

from __future__ import annotations

from datetime import datetime

import pytest

from orderpulse.plans import dashboard, store

QUERIES = [
    "kpis_window",
    "kpis_previous_window",
    "totals_by_event_type",
    "breakdown_window",
    "orders_by_status",
    "revenue_per_minute_dense",
    "revenue_per_hour_dense",
    "rank_categories",
    "rank_cities",
    "rank_payment_methods",
    "top_cities_share",
]


def test_empty_window_gives_one_row_with_nulls(spark, sf_dir):
    row = dashboard.kpis_window(spark, sf_dir, now="2020-01-01 00:00:00").collect()
    assert len(row) == 1
    r = row[0]
    assert r.orders == 0 and r.revenue_mad == 0.0
    assert r.average_order_value_mad is None and r.cancellation_rate is None


@pytest.mark.parametrize("now", ["2026-05-13 20:30:00", "2026-05-11 03:20:00", "2026-05-04 00:00:02", "2020-01-01 00:00:00"])
def test_snapshot_parts_agree_with_single_queries(spark, sf_dir, now):
    snap = dashboard.metrics_snapshot_document(spark, sf_dir, now).collect()[0]

    def rows(query, order: str) -> list[tuple]:
        found = query(spark, sf_dir, now).orderBy(order)
        return [tuple(r) for r in found.drop("rank", "position").collect()]

    assert [tuple(snap.kpis)] == [tuple(r) for r in dashboard.kpis_window(spark, sf_dir, now).collect()]
    assert [tuple(snap.previous_kpis)] == [tuple(r) for r in dashboard.kpis_previous_window(spark, sf_dir, now).collect()]
    parts = {
        "revenue_per_minute": (dashboard.revenue_per_minute_dense, "bucket"),
        "revenue_per_hour": (dashboard.revenue_per_hour_dense, "bucket"),
        "orders_by_status": (dashboard.orders_by_status, "position"),
        "top_categories": (dashboard.rank_categories, "rank"),
        "top_cities": (dashboard.rank_cities, "rank"),
        "payment_methods": (dashboard.rank_payment_methods, "rank"),
    }
    for name, (query, order) in parts.items():
        assert [tuple(r) for r in snap[name]] == rows(query, order), name
    rate = store.events_per_second_10s(spark, sf_dir, now, now).collect()[0]
    lag = store.freshness_lag(spark, sf_dir, now).collect()[0]
    assert snap.health.events_per_second == rate.events_per_second
    assert snap.health.freshness_lag_ms == lag.freshness_lag_ms
    assert (snap.generated_at, snap.window_minutes) == (datetime.fromisoformat(now), 60)


def test_relative_change_directions(spark, sf_dir):
    rows = {r.metric: r for r in dashboard.kpi_relative_change(spark, sf_dir).collect()}
    assert set(rows) == {"revenue_mad", "orders", "average_order_value_mad", "cancellation_rate"}
    assert rows["cancellation_rate"].higher_is_better is False
    for r in rows.values():
        if r.change is None or r.change == 0:
            assert r.trend is None
        else:
            good = (r.change > 0) == r.higher_is_better
            assert r.trend == ("good" if good else "bad")
