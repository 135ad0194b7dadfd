"""Order reports over a few orders whose results were worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from orderpulse.plans import reports
from orderpulse.schema import EVENT_STORE

DAY1 = datetime(2026, 3, 1, 10)
DAY2 = DAY1 + timedelta(days=1)


def event(seq: int, order: str, stage: str, at: datetime, amount: str, city: str = "Fes") -> tuple:
    return (seq, f"e{seq}", order, f"order_{stage}", at, at, Decimal(amount), "toys", city, "card", "c")


# Made up for the test.
EVENTS = [
    event(1, "a", "placed", DAY1, "10.00"),
    event(2, "a", "paid", DAY1, "10.00"),
    event(3, "a", "paid", DAY2, "10.00"),  # paid again
    event(4, "b", "placed", DAY1, "20.00"),
    event(5, "b", "paid", DAY2, "25.00"),  # not what was placed
    event(6, "c", "paid", DAY2, "7.00", city="fes"),  # never placed
    event(7, "c", "shipped", DAY1, "7.00", city="Fes"),
    event(8, "d", "cancelled", DAY2, "3.00"),
    event(9, "d", "placed", DAY2, "3.00"),
]


@pytest.fixture
def shop(spark, tmp_path) -> str:
    spark.createDataFrame(EVENTS, EVENT_STORE).repartition(3).write.parquet(f"{tmp_path}/event_store.parquet")
    return str(tmp_path)


def test_order_states(spark, shop):
    rows = {r.order_id: r for r in reports.order_state_table(spark, shop).collect()}
    assert {k: (r.status, r.events) for k, r in rows.items()} == {
        "a": ("order_paid", 3), "b": ("order_paid", 2), "c": ("order_paid", 2), "d": ("order_placed", 2)
    }
    assert (rows["a"].paid_at, rows["a"].last_event_at, rows["a"].shipped_at) == (DAY1, DAY2, None)
    assert (rows["c"].placed_at, rows["c"].city, rows["c"].amount_mad) == (None, "Fes", Decimal("7.00"))


def test_revenue_reconciliation(spark, shop):
    rows = {tuple(r) for r in reports.revenue_reconciliation_by_day(spark, shop).collect()}
    money = [Decimal(x) for x in ("10.00", "0.00", "42.00", "5.00")]
    assert rows == {
        (date(2026, 3, 1), money[0], 0, money[1], 0, money[1]),
        (date(2026, 3, 2), money[2], 1, money[0], 1, money[3]),
    }


def test_cancellation_baseline(spark, tmp_path):
    hours = {0: (2, 1), 1: (0, 3), 7: (4, 1), 8: (1, 0)}  # day: orders placed and cancelled at the same hour
    rows = [
        event(100 * day + i, f"{day}-{i}", "placed" if i < placed else "cancelled", DAY1 + timedelta(days=day), "1.00")
        for day, (placed, cancelled) in hours.items() for i in range(placed + cancelled)
    ]
    rows.append(event(9999, "x", "cancelled", DAY1 + timedelta(days=8, hours=-1), "1.00"))  # another hour
    spark.createDataFrame(rows, EVENT_STORE).write.parquet(f"{tmp_path}/event_store.parquet")
    found = reports.segment_cancellation_baseline(spark, str(tmp_path)).where("dimension = 'city'").orderBy("bucket")
    assert [tuple(r)[3:] for r in found.collect()] == [
        (2, 1, 0.5, 0, None), (4, 1, 0.25, 2, 4 / 2), (1, 0, 0.0, 4, 4 / 4)
    ]
