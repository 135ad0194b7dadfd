"""The dashboard snapshot from minute buckets, in one grouped pass.

Every bucket row belongs to a few parts of the snapshot: the current or previous
window, its minute, its hour, a name in a ranking.  Rows are handed to their parts and
summed once; what is left, one row for each point or name on the dashboard, is folded
into the arrays of a single row.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.config import DIMENSIONS, EVENT_TYPES, RATE_WINDOW_SECONDS
from orderpulse.functions.numbers import ratio
from orderpulse.functions.time import HOUR, MINUTE, diff_ms, epoch_micros, floor_instant, floor_to, ts_lit
from orderpulse.operators.dashboard import KPI_COLUMNS, MinuteWindow, events_between, finish_kpis, raw_kpi_measures
from orderpulse.operators.rows import one_row

RANKINGS = {"category": "top_categories", "city": "top_cities", "payment_method": "payment_methods"}


class SnapshotTimes:
    """The windows of a snapshot as of ``now``: two of ``n`` minutes, and ``h`` hours."""

    def __init__(self, now: datetime, n: int, h: int):
        self.now, self.n = now, n
        self.current = MinuteWindow(now, n)
        self.previous = self.current.previous()
        self.last_hour = floor_instant(now, HOUR)
        self.first_hour = self.last_hour - timedelta(hours=h - 1)
        self.start = min(self.previous.start, self.first_hour)
        self.end = max(self.current.end_exclusive, self.last_hour + timedelta(hours=1))


def bucket_rows(events: DataFrame, times: SnapshotTimes) -> DataFrame:
    """Events as bucket rows; only the current window needs them by name as well."""
    ranked = F.col("bucket").between(ts_lit(times.current.start), ts_lit(times.current.current))
    named = [F.struct(F.lit(d).alias("dimension"), F.col(d).alias("dim_value")) for d in DIMENSIONS]
    overall = F.struct(F.lit("all").alias("dimension"), F.lit("").alias("dim_value"))
    rows = events_between(events, times.start, times.end).withColumn("bucket", floor_to(F.col("occurred_at"), MINUTE))
    return rows.select(
        "bucket", "event_type", F.explode(F.when(ranked, F.array(overall, *named)).otherwise(F.array(overall))).alias("d"),
        F.lit(1).alias("event_count"), F.col("amount_mad").alias("amount_sum"),
    ).select("d.*", "bucket", "event_type", "event_count", "amount_sum")


def _part(condition: Column, name: Column | str, at: Column | None = None, value: Column | None = None) -> Column:
    """An entry for rows that belong to a part of the snapshot, else null."""
    return F.when(condition, F.struct(
        (F.lit(name) if isinstance(name, str) else name).alias("part"),
        (F.lit(None).cast("timestamp") if at is None else at).alias("at"),
        (F.lit(None).cast("string") if value is None else value).alias("name"),
    ))


def window_parts(rows: DataFrame, times: SnapshotTimes) -> DataFrame:
    """All parts that come from buckets, as one row."""
    bucket, overall = F.col("bucket"), F.col("dimension") == "all"
    current = bucket.between(ts_lit(times.current.start), ts_lit(times.current.current))
    previous = bucket.between(ts_lit(times.previous.start), ts_lit(times.previous.current))
    hours = (bucket >= ts_lit(times.first_hour)) & (bucket < ts_lit(times.last_hour + timedelta(hours=1)))
    parts = F.array_compact(F.array(
        _part(overall & current, "kpis"), _part(overall & previous, "previous_kpis"),
        _part(overall & current, "revenue_per_minute", bucket),
        _part(overall & hours, "revenue_per_hour", floor_to(bucket, HOUR)),
        _part(~overall & current, F.col("dimension"), None, F.col("dim_value")),
    ))
    summed = rows.select(F.explode(parts).alias("p"), "event_type", "event_count", "amount_sum").groupBy("p").agg(*raw_kpi_measures())
    kpis = finish_kpis(summed, "p", "_revenue")

    def collected(part: str, entry: Column) -> Column:
        return F.collect_list(F.when(F.col("p.part") == part, entry))

    point = F.struct(F.col("p.at").alias("at"), F.struct(
        F.col("p.at").alias("bucket"), "revenue_mad", "orders", F.col("cancelled_orders").alias("cancelled")
    ).alias("v"))
    ranked = F.when((F.col("orders") > 0) | (F.col("paid_orders") > 0), F.struct(
        (-F.col("_revenue")).alias("r"), (-F.col("orders")).alias("o"), F.col("p.name").alias("n"),
        F.struct(F.col("p.name").alias("name"), "revenue_mad", "orders").alias("v"),
    ))
    lists = kpis.agg(
        *[F.first(F.when(F.col("p.part") == p, F.struct(*KPI_COLUMNS)), True).alias(p) for p in ("kpis", "previous_kpis")],
        *[F.map_from_entries(collected(p, point)).alias(p) for p in ("revenue_per_minute", "revenue_per_hour")],
        *[F.array_sort(collected(d, ranked)).alias(name) for d, name in RANKINGS.items()],
    )

    def dense(name: str, first: datetime, last: datetime, seconds: int) -> Column:
        """The points of a series in order, with zeros where nothing happened."""
        at = F.sequence(F.lit(epoch_micros(first)), F.lit(epoch_micros(last)), F.lit(seconds * 1_000_000))

        def value(us: Column) -> Column:
            t = F.timestamp_micros(us)
            nothing = F.struct(
                t.alias("bucket"), F.lit(0.0).alias("revenue_mad"), F.lit(0).cast("long").alias("orders"),
                F.lit(0).cast("long").alias("cancelled"),
            )
            return F.coalesce(F.try_element_at(F.col(name), t), nothing)

        return F.transform(at, value).alias(name)

    zero = F.lit(0).cast("long")
    no_kpis = F.struct(*[
        (F.lit(0.0) if c == "revenue_mad" else F.lit(None).cast("double") if c in KPI_COLUMNS[-2:] else zero).alias(c)
        for c in KPI_COLUMNS
    ])
    with_kpis = lists.withColumns({p: F.coalesce(p, no_kpis) for p in ("kpis", "previous_kpis")})
    counts = dict(zip(("order_placed", "order_paid", "order_shipped", "order_cancelled"), KPI_COLUMNS[1:5]))
    statuses = [F.struct(F.lit(t).alias("status"), F.col(f"kpis.{counts[t]}").alias("event_count")) for t in EVENT_TYPES]
    return with_kpis.select(
        "kpis", "previous_kpis", dense("revenue_per_minute", times.current.start, times.current.current, MINUTE),
        dense("revenue_per_hour", times.first_hour, times.last_hour, HOUR), F.array(*statuses).alias("orders_by_status"),
        *[F.transform(name, lambda x: x["v"]).alias(name) for name in RANKINGS.values()],
    )


def arrival_facts(events: DataFrame, letters: DataFrame, times: SnapshotTimes) -> DataFrame:
    """What the snapshot says about ingest, as one row, from one pass over each table."""
    known, at = events.where(F.col("ingested_at") <= ts_lit(times.now)), F.col("ingested_at")
    recent = at > ts_lit(times.now - timedelta(seconds=RATE_WINDOW_SECONDS))
    return one_row(
        known.agg(
            F.max("seq").alias("through_seq"), F.count_if(at >= ts_lit(times.current.start)).alias("accepted"),
            F.count_if(recent).alias("recent"), F.min("ingested_at").alias("first_commit"), F.max("occurred_at").alias("newest_event_at"),
        ),
        letters.where(F.col("received_at").between(ts_lit(times.current.start), ts_lit(times.now))).agg(
            F.count(F.lit(1)).alias("rejected")
        ),
    )


def snapshot(parts: DataFrame, facts: DataFrame, times: SnapshotTimes) -> DataFrame:
    """The snapshot row from the parts that come from buckets and what is known about ingest."""
    running = (F.lit(epoch_micros(times.now)) - F.unix_micros("first_commit")) / 1e6
    rate = F.col("recent") / F.least(F.lit(float(RATE_WINDOW_SECONDS)), F.greatest(running, F.lit(1.0)))
    return one_row(parts, facts).select(
        ts_lit(times.now).alias("generated_at"), F.col("through_seq").cast("bigint").alias("through_seq"),
        F.lit(times.n).cast("int").alias("window_minutes"), *parts.columns,
        F.struct(
            F.coalesce(F.bround(rate, 1), F.lit(0.0)).alias("events_per_second"),
            ratio(F.col("rejected"), F.col("accepted") + F.col("rejected"), 4).alias("dead_letter_rate"),
            F.bround(diff_ms(ts_lit(times.now), F.col("newest_event_at")), 1).alias("freshness_lag_ms"),
        ).alias("health"),
    )


def snapshot_json(snapshot: DataFrame) -> DataFrame:
    """Serialise a snapshot row as one JSON document (money already DOUBLE)."""
    return snapshot.select(
        F.col("generated_at"), F.col("through_seq"), F.to_json(F.struct(*snapshot.columns)).alias("document")
    )
