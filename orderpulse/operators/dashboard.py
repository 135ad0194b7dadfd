"""Rolling-window dashboard metrics computed from minute buckets.

Every function here reads a *bucket cube*: rows of (dimension, bucket,
dim_value, event_type, event_count, amount_sum) as produced by
:func:`orderpulse.operators.rollup.event_buckets` or read from the stored
bucket tables.  Windows are closed ranges of bucket starts, so the current
partial minute is included, as on the live dashboard.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderpulse.config import EVENT_TYPES
from orderpulse.functions.numbers import MONEY_SUM, money_double, money_ratio, ratio
from orderpulse.functions.time import MINUTE, calendar, floor_instant, floor_to, ts_lit

PAID, PLACED, SHIPPED, CANCELLED = "order_paid", "order_placed", "order_shipped", "order_cancelled"

KPI_TYPE = T.StructType(
    [
        T.StructField("revenue_mad", T.DoubleType()),
        T.StructField("orders", T.LongType()),
        T.StructField("paid_orders", T.LongType()),
        T.StructField("shipped_orders", T.LongType()),
        T.StructField("cancelled_orders", T.LongType()),
        T.StructField("average_order_value_mad", T.DoubleType()),
        T.StructField("cancellation_rate", T.DoubleType()),
    ]
)
KPI_COLUMNS = [f.name for f in KPI_TYPE.fields]


class MinuteWindow:
    """A closed range of minute buckets ending at the minute of `now`."""

    def __init__(self, now: datetime, minutes: int):
        self.now = now
        self.minutes = minutes
        self.current = floor_instant(now, MINUTE)
        self.start = self.current - timedelta(minutes=minutes - 1)

    def previous(self) -> MinuteWindow:
        """The window of equal length right before this one."""
        return MinuteWindow(self.start - timedelta(minutes=1), self.minutes)

    @property
    def end_exclusive(self) -> datetime:
        return self.current + timedelta(minutes=1)


def events_between(events: DataFrame, start: datetime, end_exclusive: datetime) -> DataFrame:
    """Stored events with occurred_at in [start, end_exclusive); a plain range on
    the raw column so the predicate reaches the Parquet scan."""
    return events.where(
        (F.col("occurred_at") >= ts_lit(start)) & (F.col("occurred_at") < ts_lit(end_exclusive))
    )


def buckets_between(cube: DataFrame, start: datetime, end: datetime) -> DataFrame:
    return cube.where(F.col("bucket").between(ts_lit(start), ts_lit(end)))


def _count_of(event_type: str) -> Column:
    return F.sum(F.when(F.col("event_type") == event_type, F.col("event_count")).otherwise(0)).cast("bigint")


def _amount_of(event_type: str) -> Column:
    return F.sum(F.when(F.col("event_type") == event_type, F.col("amount_sum"))).cast("decimal(28,2)")


def raw_kpi_measures() -> list[Column]:
    """Exact per-type totals of a set of bucket rows (one aggregation pass)."""
    return [
        F.coalesce(_amount_of(PAID), F.lit(0).cast("decimal(28,2)")).alias("_revenue"),
        _count_of(PLACED).alias("orders"),
        _count_of(PAID).alias("paid_orders"),
        _count_of(SHIPPED).alias("shipped_orders"),
        _count_of(CANCELLED).alias("cancelled_orders"),
    ]


def finish_kpis(df: DataFrame, *keys: str) -> DataFrame:
    """Round exact totals into the KPI columns (revenue, AOV half-even to 2,
    cancellation rate half-even to 4, NULL on a zero denominator)."""
    return df.select(
        *keys,
        money_double(F.col("_revenue")).alias("revenue_mad"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("paid_orders", F.lit(0)).cast("bigint").alias("paid_orders"),
        F.coalesce("shipped_orders", F.lit(0)).cast("bigint").alias("shipped_orders"),
        F.coalesce("cancelled_orders", F.lit(0)).cast("bigint").alias("cancelled_orders"),
        money_ratio(F.col("_revenue"), F.col("paid_orders")).alias("average_order_value_mad"),
        ratio(F.col("cancelled_orders"), F.col("orders"), 4).alias("cancellation_rate"),
    )


def window_kpis(cube: DataFrame, window: MinuteWindow) -> DataFrame:
    """Headline KPIs of one window: always exactly one row (global aggregate)."""
    rows = buckets_between(cube.where(F.col("dimension") == "all"), window.start, window.current)
    return finish_kpis(rows.agg(*raw_kpi_measures()))


def totals_by_event_type(cube: DataFrame, window: MinuteWindow) -> DataFrame:
    rows = buckets_between(cube.where(F.col("dimension") == "all"), window.start, window.current)
    return rows.groupBy("event_type").agg(
        F.sum("event_count").cast("bigint").alias("event_count"),
        F.sum("amount_sum").cast(MONEY_SUM).alias("amount_sum"),
    )


def breakdown(cube: DataFrame, window: MinuteWindow) -> DataFrame:
    rows = buckets_between(cube.where(F.col("dimension") != "all"), window.start, window.current)
    return rows.groupBy("dimension", "dim_value", "event_type").agg(
        F.sum("event_count").cast("bigint").alias("event_count"),
        F.sum("amount_sum").cast(MONEY_SUM).alias("amount_sum"),
    )


def status_calendar(spark: SparkSession) -> DataFrame:
    """The four statuses with their fixed display positions."""
    return spark.createDataFrame(
        [(i + 1, t) for i, t in enumerate(EVENT_TYPES)], "position int, status string"
    )


def orders_by_status(spark: SparkSession, cube: DataFrame, window: MinuteWindow) -> DataFrame:
    """Event counts per status, always four rows in fixed order (zeros included)."""
    counts = (
        buckets_between(cube.where(F.col("dimension") == "all"), window.start, window.current)
        .groupBy(F.col("event_type").alias("status"))
        .agg(F.sum("event_count").cast("bigint").alias("event_count"))
    )
    return (
        status_calendar(spark)
        .join(F.broadcast(counts), "status", "left")
        .select("position", "status", F.coalesce("event_count", F.lit(0)).cast("bigint").alias("event_count"))
    )


def dense_series(
    spark: SparkSession, cube: DataFrame, start: datetime, end: datetime, step: timedelta
) -> DataFrame:
    """Gap-free series of revenue, placed and cancelled counts per step.

    The calendar comes from ``spark.range`` and is left-joined with the
    aggregated buckets, so missing steps give zeros.
    """
    seconds = int(step.total_seconds())
    rows = cube.where(F.col("dimension") == "all").where(
        (F.col("bucket") >= ts_lit(start)) & (F.col("bucket") < ts_lit(end + step))
    )
    per_step = rows.groupBy(floor_to(F.col("bucket"), seconds).alias("bucket")).agg(
        F.coalesce(_amount_of(PAID), F.lit(0).cast("decimal(28,2)")).alias("_revenue"),
        _count_of(PLACED).alias("orders"),
        _count_of(CANCELLED).alias("cancelled"),
    )
    return (
        calendar(spark, start, end, step, "bucket")
        .join(per_step, "bucket", "left")
        .select(
            "bucket",
            money_double(F.coalesce("_revenue", F.lit(0).cast("decimal(28,2)"))).alias("revenue_mad"),
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce("cancelled", F.lit(0)).cast("bigint").alias("cancelled"),
        )
    )


def ranking(cube: DataFrame, dimension: str, window: MinuteWindow) -> DataFrame:
    """Rank the values of one dimension by exact paid revenue desc, placed desc, name asc.

    Only values with a paid or placed event in the window appear.  The ranked
    set is one row per dimension value, so the final ordering window is
    small whatever the event volume.
    """
    rows = buckets_between(
        cube.where((F.col("dimension") == dimension) & F.col("event_type").isin(PAID, PLACED)),
        window.start,
        window.current,
    )
    per_name = rows.groupBy(F.col("dim_value").alias("name")).agg(
        F.coalesce(_amount_of(PAID), F.lit(0).cast("decimal(28,2)")).alias("_revenue"),
        _count_of(PLACED).alias("orders"),
    )
    order = W.orderBy(F.desc("_revenue"), F.desc("orders"), F.asc("name"))
    return per_name.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "name",
        money_double(F.col("_revenue")).alias("revenue_mad"),
        F.col("orders").cast("bigint").alias("orders"),
    )


def top_share(ranked: DataFrame, k: int) -> DataFrame:
    """First k ranked rows with revenue as a share of max(1, leader's revenue)."""
    top = ranked.where(F.col("rank") <= k)
    return top.select(
        "rank",
        "name",
        "revenue_mad",
        "orders",
        (F.col("revenue_mad") / F.greatest(F.lit(1.0), F.max("revenue_mad").over(W.partitionBy()))).alias(
            "bar_share"
        ),
    )


def relative_change(spark: SparkSession, current: DataFrame, previous: DataFrame) -> DataFrame:
    """Relative change of four KPIs, with a good/bad trend by direction."""
    metrics = [
        ("revenue_mad", True),
        ("orders", True),
        ("average_order_value_mad", True),
        ("cancellation_rate", False),
    ]

    def long(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias(name))
                        for m, _ in metrics
                    ]
                )
            ).alias("s")
        ).select("s.*")

    directions = spark.createDataFrame(metrics, "metric string, higher_is_better boolean")
    joined = long(current, "current").join(long(previous, "previous"), "metric").join(
        F.broadcast(directions), "metric"
    )
    change = F.when(
        F.col("current").isNotNull() & F.col("previous").isNotNull() & (F.col("previous") != 0),
        (F.col("current") - F.col("previous")) / F.col("previous"),
    )
    trend = (
        F.when(change.isNull() | (change == 0), F.lit(None).cast("string"))
        .when((change > 0) == F.col("higher_is_better"), F.lit("good"))
        .otherwise(F.lit("bad"))
    )
    return joined.select(
        "metric", "current", "previous", change.alias("change"), "higher_is_better", trend.alias("trend")
    )


__all__ = [
    "KPI_COLUMNS",
    "KPI_TYPE",
    "MinuteWindow",
    "breakdown",
    "buckets_between",
    "dense_series",
    "events_between",
    "finish_kpis",
    "orders_by_status",
    "ranking",
    "raw_kpi_measures",
    "relative_change",
    "status_calendar",
    "top_share",
    "totals_by_event_type",
    "window_kpis",
]
