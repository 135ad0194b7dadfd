"""Dashboard queries over the event store: KPIs, series, rankings, snapshot.

Each query reads only the event-time range it needs (the range predicate
reaches the Parquet scan), rolls it into minute buckets once, and derives
its rows from those buckets, the way the live dashboard reads the bucket
tables instead of raw events.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from orderpulse.config import RATE_WINDOW_SECONDS, SERIES_HOURS, WINDOW_MINUTES
from orderpulse.functions.time import HOUR, as_utc, floor_instant
from orderpulse.operators import dashboard as dash
from orderpulse.operators.rollup import event_buckets
from orderpulse.operators.snapshot import SnapshotTimes, arrival_facts, bucket_rows, snapshot, window_parts
from orderpulse.sources.tables import dead_letters, event_store

DEFAULT_NOW = "2026-05-13 20:30:00"


def _minute_cube(
    spark: SparkSession, data_dir: str, start: datetime, end_exclusive: datetime, dims: tuple[str, ...] = ()
) -> DataFrame:
    """Minute buckets of the events in a range, for the overall row and `dims` only."""
    events = dash.events_between(event_store(spark, data_dir), start, end_exclusive)
    return event_buckets(events, 60, dims=dims)


def _window(now: str | datetime, n: int) -> dash.MinuteWindow:
    return dash.MinuteWindow(as_utc(now), n)


def kpis_window(spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW, n: int = WINDOW_MINUTES) -> DataFrame:
    """Headline KPIs of the rolling window ending at the minute of `now`."""
    w = _window(now, n)
    return dash.window_kpis(_minute_cube(spark, data_dir, w.start, w.end_exclusive), w)


def kpis_previous_window(
    spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW, n: int = WINDOW_MINUTES
) -> DataFrame:
    """The same KPIs for the equally long window just before the current one."""
    w = _window(now, n).previous()
    return dash.window_kpis(_minute_cube(spark, data_dir, w.start, w.end_exclusive), w)


def kpi_relative_change(
    spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW, n: int = WINDOW_MINUTES
) -> DataFrame:
    """Relative change of revenue, orders, AOV and cancellation rate vs the previous window."""
    w = _window(now, n)
    p = w.previous()
    cube = _minute_cube(spark, data_dir, p.start, w.end_exclusive)
    return dash.relative_change(spark, dash.window_kpis(cube, w), dash.window_kpis(cube, p))


def totals_by_event_type(
    spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW, n: int = WINDOW_MINUTES
) -> DataFrame:
    w = _window(now, n)
    return dash.totals_by_event_type(_minute_cube(spark, data_dir, w.start, w.end_exclusive), w)


def breakdown_window(spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW, n: int = WINDOW_MINUTES) -> DataFrame:
    w = _window(now, n)
    cube = _minute_cube(spark, data_dir, w.start, w.end_exclusive, ("category", "city", "payment_method"))
    return dash.breakdown(cube, w)


def orders_by_status(spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW, n: int = WINDOW_MINUTES) -> DataFrame:
    w = _window(now, n)
    return dash.orders_by_status(spark, _minute_cube(spark, data_dir, w.start, w.end_exclusive), w)


def revenue_per_minute_dense(
    spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW, n: int = WINDOW_MINUTES
) -> DataFrame:
    w = _window(now, n)
    cube = _minute_cube(spark, data_dir, w.start, w.end_exclusive)
    return dash.dense_series(spark, cube, w.start, w.current, timedelta(minutes=1))


def _hour_range(now: str | datetime, h: int) -> tuple[datetime, datetime]:
    top = floor_instant(as_utc(now), HOUR)
    return top - timedelta(hours=h - 1), top


def revenue_per_hour_dense(
    spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW, h: int = SERIES_HOURS
) -> DataFrame:
    first, last = _hour_range(now, h)
    cube = _minute_cube(spark, data_dir, first, last + timedelta(hours=1))
    return dash.dense_series(spark, cube, first, last, timedelta(hours=1))


def _rank(spark: SparkSession, data_dir: str, dimension: str, now: str, n: int) -> DataFrame:
    w = _window(now, n)
    return dash.ranking(_minute_cube(spark, data_dir, w.start, w.end_exclusive, (dimension,)), dimension, w)


def rank_categories(spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW, n: int = WINDOW_MINUTES) -> DataFrame:
    return _rank(spark, data_dir, "category", now, n)


def rank_cities(spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW, n: int = WINDOW_MINUTES) -> DataFrame:
    return _rank(spark, data_dir, "city", now, n)


def rank_payment_methods(
    spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW, n: int = WINDOW_MINUTES
) -> DataFrame:
    return _rank(spark, data_dir, "payment_method", now, n)


def top_cities_share(
    spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW, n: int = WINDOW_MINUTES, k: int = 6
) -> DataFrame:
    return dash.top_share(_rank(spark, data_dir, "city", now, n), k)


def metrics_snapshot_document(
    spark: SparkSession,
    data_dir: str,
    now: str = DEFAULT_NOW,
    n: int = WINDOW_MINUTES,
    h: int = SERIES_HOURS,
) -> DataFrame:
    """The whole dashboard snapshot as one nested row."""
    times = SnapshotTimes(as_utc(now), n, h)
    events = event_store(spark, data_dir)
    facts = arrival_facts(events, dead_letters(spark, data_dir), times)
    return snapshot(window_parts(bucket_rows(events, times), times), facts, times)


__all__ = [
    "DEFAULT_NOW",
    "RATE_WINDOW_SECONDS",
    "breakdown_window",
    "kpi_relative_change",
    "kpis_previous_window",
    "kpis_window",
    "metrics_snapshot_document",
    "orders_by_status",
    "rank_categories",
    "rank_cities",
    "rank_payment_methods",
    "revenue_per_hour_dense",
    "revenue_per_minute_dense",
    "top_cities_share",
    "totals_by_event_type",
]
