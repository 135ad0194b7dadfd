"""Queries over the committed event store: integrity, health, daily KPIs,
day partitions, backfill, retention and the live feed."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderpulse.config import (
    FEED_SIZE,
    WINDOW_MINUTES,
)
from orderpulse.functions.numbers import MONEY_SUM, ratio
from orderpulse.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    as_utc,
    calendar,
    day_start,
    floor_instant,
    floor_to,
    plus,
    ts_lit,
    utc_day,
)
from orderpulse.operators import dashboard as dash
from orderpulse.operators.health import events_per_second, freshness
from orderpulse.operators.rollup import grouping_sets_rollup
from orderpulse.operators.rows import one_row
from orderpulse.sources.tables import dead_letters, event_store

DEFAULT_NOW = "2026-05-13 20:30:00"
RETENTION_NOW = "2026-05-14 00:00:00"
HISTORY_FROM = "2026-05-04 00:00:00"
HISTORY_TO = "2026-05-13 23:59:00"


def store_integrity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, distinct keys, ids and sequence numbers, reused ids and max seq.

    Distinct counts are computed by grouping (event_id, occurred_at) then
    event_id, so each level is one shuffle with map-side combining instead
    of several expanded distinct aggregates.
    """
    store = event_store(spark, data_dir).select("event_id", "occurred_at", "seq")
    per_key = store.groupBy("event_id", "occurred_at").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_key.groupBy("event_id").agg(F.count(F.lit(1)).alias("times"), F.sum("n").alias("n"))
    ids = per_id.agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.sum("times").cast("bigint").alias("distinct_keys"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_event_ids"),
        F.count_if(F.col("times") > 1).cast("bigint").alias("reused_ids"),
    )
    seqs = store.groupBy("seq").agg(F.lit(1).alias("one")).agg(
        F.count("seq").cast("bigint").alias("distinct_seq"), F.max("seq").alias("max_seq")
    )
    one = one_row(ids, seqs)
    return one.select(
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
        F.coalesce("distinct_event_ids", F.lit(0)).cast("bigint").alias("distinct_event_ids"),
        F.coalesce("distinct_seq", F.lit(0)).cast("bigint").alias("distinct_seq"),
        F.coalesce("reused_ids", F.lit(0)).cast("bigint").alias("reused_ids"),
        F.col("max_seq").cast("bigint").alias("max_seq"),
    )


def freshness_lag(spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Newest committed event time and its lag behind `now` in milliseconds."""
    return freshness(event_store(spark, data_dir), now)


def events_per_second_10s(
    spark: SparkSession,
    data_dir: str,
    first: str = "2026-05-13 20:00:00",
    last: str = "2026-05-13 20:30:00",
) -> DataFrame:
    """Committed events per second over a sliding 10 s window at every second."""
    return events_per_second(spark, event_store(spark, data_dir), first, last)


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs per UTC day of event time over the whole store."""
    events = event_store(spark, data_dir).select(
        utc_day(F.col("occurred_at")).alias("day"),
        "event_type",
        F.lit(1).alias("event_count"),
        F.col("amount_mad").alias("amount_sum"),
    )
    return dash.finish_kpis(events.groupBy("day").agg(*dash.raw_kpi_measures()), "day")


def dimension_kpis_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, placed, cancelled and cancellation rate per day and dimension value."""
    events = event_store(spark, data_dir).select(
        utc_day(F.col("occurred_at")).alias("day"),
        "category",
        "city",
        "payment_method",
        F.when(F.col("event_type") == "order_paid", F.col("amount_mad")).alias("paid"),
        (F.col("event_type") == "order_placed").cast("int").alias("placed"),
        (F.col("event_type") == "order_cancelled").cast("int").alias("cancelled"),
    )
    rolled = grouping_sets_rollup(
        events,
        ["day"],
        ["category", "city", "payment_method"],
        {"_revenue": F.sum("paid"), "orders": F.sum("placed"), "cancelled": F.sum("cancelled")},
    ).where(F.col("dimension") != "all")
    return rolled.select(
        "day",
        "dimension",
        "dim_value",
        F.bround(F.coalesce(F.col("_revenue"), F.lit(0)), 2).cast("double").alias("revenue_mad"),
        F.col("orders").cast("bigint").alias("orders"),
        F.col("cancelled").cast("bigint").alias("cancelled"),
        ratio(F.col("cancelled"), F.col("orders"), 4).alias("cancellation_rate"),
    )


def kpi_history_per_minute(
    spark: SparkSession,
    data_dir: str,
    first: str = HISTORY_FROM,
    last: str = HISTORY_TO,
    n: int = WINDOW_MINUTES,
) -> DataFrame:
    """Rolling-window KPIs replayed at every minute of a period.

    Events are first reduced to one row per minute; a dense minute calendar
    (bounded by the period, not by the data) then carries an n-row sliding
    frame, so no raw row is ever ordered.
    """
    lo = floor_instant(as_utc(first), MINUTE) - timedelta(minutes=n - 1)
    hi = floor_instant(as_utc(last), MINUTE)
    events = dash.events_between(event_store(spark, data_dir), lo, hi + timedelta(minutes=1))
    per_minute = events.groupBy(floor_to(F.col("occurred_at"), MINUTE).alias("minute_start")).agg(
        F.sum(F.when(F.col("event_type") == "order_paid", F.col("amount_mad"))).alias("rev"),
        F.count_if(F.col("event_type") == "order_placed").alias("placed"),
        F.count_if(F.col("event_type") == "order_paid").alias("paid"),
        F.count_if(F.col("event_type") == "order_cancelled").alias("cancelled"),
    )
    frame = W.orderBy("minute_start").rowsBetween(-(n - 1), 0)
    dense = calendar(spark, lo, hi, timedelta(minutes=1), "minute_start").join(per_minute, "minute_start", "left")
    rolled = dense.select(
        "minute_start",
        F.sum(F.coalesce("rev", F.lit(0).cast("decimal(12,2)"))).over(frame).alias("_revenue"),
        F.sum(F.coalesce("placed", F.lit(0))).over(frame).alias("orders"),
        F.sum(F.coalesce("paid", F.lit(0))).over(frame).alias("paid_orders"),
        F.sum(F.coalesce("cancelled", F.lit(0))).over(frame).alias("cancelled_orders"),
    ).where(F.col("minute_start") >= ts_lit(floor_instant(as_utc(first), MINUTE)))
    return rolled.select(
        "minute_start",
        F.bround(F.col("_revenue"), 2).cast("double").alias("revenue_mad"),
        F.col("orders").cast("bigint").alias("orders"),
        F.col("paid_orders").cast("bigint").alias("paid_orders"),
        F.col("cancelled_orders").cast("bigint").alias("cancelled_orders"),
        ratio(F.col("cancelled_orders"), F.col("orders"), 4).alias("cancellation_rate"),
    )


def dead_letter_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of incoming events rejected per UTC hour of arrival."""
    accepted = event_store(spark, data_dir).select(
        floor_to(F.col("ingested_at"), HOUR).alias("hour_start"), F.lit(1).alias("a"), F.lit(0).alias("r")
    )
    rejected = dead_letters(spark, data_dir).select(
        floor_to(F.col("received_at"), HOUR).alias("hour_start"), F.lit(0).alias("a"), F.lit(1).alias("r")
    )
    per_hour = accepted.unionByName(rejected).groupBy("hour_start").agg(
        F.sum("a").cast("bigint").alias("accepted"), F.sum("r").cast("bigint").alias("rejected")
    )
    return per_hour.select(
        "hour_start",
        "accepted",
        "rejected",
        ratio(F.col("rejected"), F.col("accepted") + F.col("rejected"), 4).alias("dead_letter_rate"),
    )


def _with_day(store: DataFrame) -> DataFrame:
    return store.withColumn("day", utc_day(F.col("occurred_at")))


def events_per_day_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per UTC day partition: label, rows, seq range, event-time range, late rows."""
    late = F.col("ingested_at") > plus(F.col("occurred_at"), timedelta(hours=24))
    return (
        _with_day(event_store(spark, data_dir))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("seq").alias("min_seq"),
            F.max("seq").alias("max_seq"),
            F.min("occurred_at").alias("first_occurred_at"),
            F.max("occurred_at").alias("last_occurred_at"),
            F.count_if(late).alias("late_rows"),
        )
        .select(
            "day",
            F.date_format("day", "yyyyMMdd").alias("label"),
            "row_count",
            "min_seq",
            "max_seq",
            "first_occurred_at",
            "last_occurred_at",
            F.col("late_rows").cast("bigint"),
        )
    )


def _cutoff(now: str | datetime, retention: timedelta) -> datetime:
    return as_utc(now) - retention


def expired_day_flag(cutoff: datetime):
    """A day expires as a whole once its end is at or before the cutoff."""
    return plus(day_start(F.col("day")), timedelta(days=1)) <= ts_lit(cutoff)


def expired_day_partitions(
    spark: SparkSession, data_dir: str, now: str = RETENTION_NOW, r: int = 8
) -> DataFrame:
    """Each UTC day of stored events with its row count and whether retention expires it."""
    cutoff = _cutoff(now, timedelta(days=r))
    per_day = _with_day(event_store(spark, data_dir)).groupBy("day").agg(F.count(F.lit(1)).alias("row_count"))
    return per_day.select("day", "row_count", expired_day_flag(cutoff).alias("expired"))


def missing_day_partitions(spark: SparkSession, data_dir: str, now: str = RETENTION_NOW) -> DataFrame:
    """Days of the required calendar (a week back to two days ahead) without stored events."""
    today = floor_instant(as_utc(now), DAY)
    first, last = today - timedelta(days=7), today + timedelta(days=2)
    days = calendar(spark, first, last, timedelta(days=1), "t").select(utc_day(F.col("t")).alias("day"))
    present = _with_day(dash.events_between(event_store(spark, data_dir), first, last + timedelta(days=1))).select(
        "day"
    )
    return days.join(present, "day", "left_anti")


def live_feed_events(spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW, k: int = FEED_SIZE) -> DataFrame:
    """The k most recently committed events as of `now`, newest first, no customer data."""
    committed = event_store(spark, data_dir).where(F.col("ingested_at") <= ts_lit(as_utc(now)))
    newest = committed.orderBy(F.desc("seq")).limit(k)
    return newest.select(
        F.row_number().over(W.orderBy(F.desc("seq"))).cast("int").alias("position"),
        "event_id",
        "order_id",
        "event_type",
        "occurred_at",
        F.col("amount_mad").cast("double").alias("amount_mad"),
        "category",
        "city",
        "payment_method",
    )


__all__ = [
    "MONEY_SUM",
    "daily_kpis",
    "dead_letter_rate_by_hour",
    "dimension_kpis_by_day",
    "events_per_day_partition",
    "events_per_second_10s",
    "expired_day_partitions",
    "freshness_lag",
    "kpi_history_per_minute",
    "live_feed_events",
    "missing_day_partitions",
    "store_integrity_counts",
]


def reject_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored dead letters by reason, failing field (loc joined with '.') and error type.

    Dead letters with an empty error list form a row with field '' and type ''
    and no entries.
    """
    letters = dead_letters(spark, data_dir).select("id", "reason", F.explode_outer("errors").alias("e"))
    keyed = letters.select(
        "id",
        "reason",
        F.coalesce(F.array_join(F.col("e.loc"), "."), F.lit("")).alias("field"),
        F.coalesce(F.col("e.type"), F.lit("")).alias("error_type"),
        F.col("e").isNotNull().cast("int").alias("_entry"),
    )
    return keyed.groupBy("reason", "field", "error_type").agg(
        F.sum("_entry").cast("bigint").alias("error_count"),
        F.count_distinct("id").cast("bigint").alias("dead_letter_count"),
    )
