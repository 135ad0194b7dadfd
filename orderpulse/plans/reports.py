"""Data checks and profiles over the store: lifecycles, order mix, traffic profile,
amount distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderpulse.functions.numbers import plain_ratio
from orderpulse.functions.time import utc_day, utc_hour_of_day
from orderpulse.operators.quantiles import approx_quantiles, exact_quantiles
from orderpulse.operators.rollup import hour_buckets
from orderpulse.sources.tables import event_store

COD = "cash_on_delivery"


def _order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_store(spark, data_dir)


def _types(*names: str):
    return F.array(*[F.lit(f"order_{n}") for n in names])


# Details that stay the same over all events of an order.
DETAILS = ["amount_mad", "category", "city", "payment_method"]


def lifecycle_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order's event sequence against the allowed lifecycles.

    Orders hold a handful of events, so the per-order sorted list is small;
    it is built with one grouping on order_id.
    """
    events = _order_events(spark, data_dir)
    per_order = events.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("int").alias("events"),
        F.array_sort(F.collect_list(F.struct("occurred_at", "seq", "event_type", "payment_method"))).alias("_s"),
        (F.min(F.struct(*DETAILS)) == F.max(F.struct(*DETAILS))).alias("consistent"),
    )
    types = F.transform("_s", lambda x: x["event_type"])
    method = F.col("_s")[0]["payment_method"]
    is_cod = method == COD
    path = (
        F.when(types == _types("placed", "cancelled"), "cancelled")
        .when((types == _types("placed", "shipped", "paid")) & is_cod, "cash_on_delivery")
        .when((types == _types("placed", "paid", "shipped")) & ~is_cod, "prepaid")
        .when(types == _types("placed"), "incomplete")
        .when((types == _types("placed", "shipped")) & is_cod, "incomplete")
        .when((types == _types("placed", "paid")) & ~is_cod, "incomplete")
        .otherwise("violation")
    )
    return per_order.select("order_id", "events", types.alias("types"), path.alias("path"), "consistent")


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order: its method (first event by time, then seq), events, cancelled flag."""
    return (
        _order_events(spark, data_dir)
        .groupBy("order_id")
        .agg(
            F.min_by("payment_method", F.struct("occurred_at", "seq")).alias("payment_method"),
            F.count(F.lit(1)).alias("events"),
            F.max((F.col("event_type") == "order_cancelled").cast("int")).alias("cancelled"),
        )
    )


def events_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average events per order and share of orders cancelled over the whole store."""
    totals = _orders(spark, data_dir).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("events"), F.lit(0)).alias("events"),
        F.coalesce(F.sum("cancelled"), F.lit(0)).alias("cancelled_orders"),
    )
    return totals.select(
        F.col("orders").cast("bigint"),
        F.col("events").cast("bigint"),
        plain_ratio(F.col("events"), F.col("orders")).alias("events_per_order"),
        F.col("cancelled_orders").cast("bigint"),
        plain_ratio(F.col("cancelled_orders"), F.col("orders")).alias("cancelled_share"),
    )


def cancellation_share_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders cancelled per payment method (the method of the order's first event)."""
    per_method = _orders(spark, data_dir).groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("cancelled").alias("cancelled_orders"),
        F.sum("events").alias("events"),
    )
    return per_method.select(
        "payment_method",
        F.col("orders").cast("bigint"),
        F.col("cancelled_orders").cast("bigint"),
        plain_ratio(F.col("cancelled_orders"), F.col("orders")).alias("cancelled_share"),
        plain_ratio(F.col("events"), F.col("orders")).alias("events_per_order"),
    )


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placed orders per UTC hour of day, normalised so the 24 values average to one."""
    placed = _order_events(spark, data_dir).where(F.col("event_type") == "order_placed")
    per_hour = placed.groupBy(utc_hour_of_day(F.col("occurred_at")).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour_of_day"))
    dense = hours.join(per_hour, "hour_of_day", "left").select(
        "hour_of_day", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")
    )
    mean = F.avg("orders").over(W.partitionBy())
    return dense.select("hour_of_day", "orders", F.when(mean > 0, F.col("orders") / mean).alias("relative"))


def category_amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: share of placed orders, exact median amount, sample sd of log amounts."""
    placed = _order_events(spark, data_dir).where(F.col("event_type") == "order_placed")
    stats = placed.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.stddev_samp(F.ln(F.col("amount_mad").cast("double"))).alias("log_sd"),
    )
    medians = exact_quantiles(placed, ["category"], "amount_mad", {"median_mad": 0.5})
    total = F.sum("orders").over(W.partitionBy())
    return stats.join(medians, "category").select(
        "category",
        F.col("orders").cast("bigint"),
        (F.col("orders") / total).alias("share"),
        "median_mad",
        F.when(F.col("orders") >= 2, F.col("log_sd")).alias("log_sd"),
    )


def approx_category_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 placed amounts per category with bounded rank error."""
    placed = _order_events(spark, data_dir).where(F.col("event_type") == "order_placed")
    q = approx_quantiles(placed, ["category"], "amount_mad", {"p50_mad": 0.5, "p90_mad": 0.9, "p99_mad": 0.99})
    return q.select("category", F.col("samples").alias("orders"), "p50_mad", "p90_mad", "p99_mad")


def order_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order: its status, when it reached each stage, and details of its first event."""
    place = F.struct("occurred_at", "seq")
    details = [*DETAILS, "customer_id"]

    def reached(stage: str) -> Column:
        return F.min(F.when(F.col("event_type") == f"order_{stage}", F.col("occurred_at"))).alias(f"{stage}_at")

    orders = event_store(spark, data_dir).groupBy("order_id").agg(
        F.max_by("event_type", place).alias("status"),
        *[reached(stage) for stage in ("placed", "paid", "shipped", "cancelled")],
        F.min_by(F.struct(*details), place).alias("first"),
        F.count(F.lit(1)).alias("events"),
        F.max("occurred_at").alias("last_event_at"),
    )
    return orders.select(
        "order_id", "status", "placed_at", "paid_at", "shipped_at", "cancelled_at", *[f"first.{c}" for c in details],
        "events", "last_event_at",
    )


def revenue_reconciliation_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, reported revenue, what of it was counted twice, and payments unlike the placed amount.

    An order's first payment counts.  It is found by one aggregation per order; what a
    day reported beyond the first payments that fall on it was paid repeatedly.
    """
    events = event_store(spark, data_dir)
    paid = events.where("event_type = 'order_paid'")
    zero, money = F.lit(0).cast("decimal(18,2)"), "decimal(18,2)"
    reported = paid.select(
        utc_day(F.col("occurred_at")).alias("day"), F.col("amount_mad").alias("reported"), F.lit(1).alias("repeats"),
        F.col("amount_mad").alias("repeated"), F.lit(0).alias("mismatches"), zero.alias("mismatch"),
    )

    def first(event_type: str) -> Column:
        rows = F.when(F.col("event_type") == event_type, F.struct("occurred_at", "seq", "amount_mad"))
        return F.min(rows)

    orders = events.where(F.col("event_type").isin("order_paid", "order_placed")).groupBy("order_id").agg(
        first("order_paid").alias("paid"), first("order_placed").alias("placed")
    ).where("paid IS NOT NULL")
    differs = F.coalesce(F.col("paid.amount_mad") != F.col("placed.amount_mad"), F.lit(False))
    firsts = orders.select(
        utc_day(F.col("paid.occurred_at")).alias("day"), zero.alias("reported"), F.lit(-1).alias("repeats"),
        (-F.col("paid.amount_mad")).alias("repeated"), differs.cast("int").alias("mismatches"),
        F.when(differs, F.col("paid.amount_mad") - F.col("placed.amount_mad")).otherwise(zero).alias("mismatch"),
    )
    return reported.unionByName(firsts).groupBy("day").agg(
        F.sum("reported").cast(money).alias("reported_mad"), F.sum("repeats").alias("repeated_payments"),
        F.sum("repeated").cast(money).alias("repeated_mad"), F.sum("mismatches").alias("mismatched_payments"),
        F.sum("mismatch").cast(money).alias("mismatch_mad"),
    )


def segment_cancellation_baseline(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Hourly cancellation rate of every segment beside its own rate at that hour on the days before."""

    def count(event_type: str) -> Column:
        return F.sum(F.when(F.col("event_type") == event_type, F.col("event_count")).otherwise(0))

    hours = hour_buckets(event_store(spark, data_dir)).groupBy("dimension", "dim_value", "bucket").agg(
        count("order_placed").alias("placed"), count("order_cancelled").alias("cancelled")
    )
    day = F.unix_date(utc_day(F.col("bucket")))
    before = W.partitionBy("dimension", "dim_value", utc_hour_of_day(F.col("bucket"))).orderBy(day).rangeBetween(-days, -1)
    placed = F.coalesce(F.sum("placed").over(before), F.lit(0))
    return hours.select(
        "*", placed.alias("baseline_placed"), plain_ratio(F.sum("cancelled").over(before), placed).alias("baseline_rate")
    ).where("placed > 0").select(
        "dimension", "dim_value", "bucket", "placed", "cancelled",
        plain_ratio(F.col("cancelled"), F.col("placed")).alias("cancellation_rate"), "baseline_placed", "baseline_rate",
    )
