"""Bucket rollup jobs over stored events and their consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.functions.time import HOUR, MINUTE, floor_to, utc_day
from orderpulse.operators.rollup import (
    event_buckets,
    grouping_sets_rollup,
    merge_partials,
    multiset_difference,
)
from orderpulse.session import run_dir
from orderpulse.sources import store as tables
from orderpulse.sources.tables import event_store, read_table


def _rollup_job(spark: SparkSession, data_dir: str, unit: int, table: str) -> DataFrame:
    """Roll the whole store into buckets as one commit, append the partials to
    the bucket table (partitioned by dimension and bucket day) and return the
    merged buckets as readers see them."""
    root = run_dir(spark, f"{table}_job")
    partials = event_buckets(event_store(spark, data_dir), unit)
    tables.write_rows(partials, root, table, batch_id=0)
    tables.write_commit(spark, root, 0)
    return tables.read_buckets(spark, root, table)


def minute_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute buckets of stored events for all, category, city, payment method."""
    return _rollup_job(spark, data_dir, MINUTE, tables.MINUTE_BUCKETS)


def hour_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-hour buckets of stored events for all, category, city, payment method."""
    return _rollup_job(spark, data_dir, HOUR, tables.HOUR_BUCKETS)


def commit_partials(events: DataFrame, unit: int) -> DataFrame:
    """Per-commit partial buckets, taking each UTC minute of ingest time as one commit."""
    with_commit = events.withColumn("commit", floor_to(F.col("ingested_at"), MINUTE))
    return event_buckets(with_commit, unit, extra_keys=["commit"])


def merge_bucket_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final hour buckets obtained by adding per-commit partials."""
    return merge_partials(commit_partials(event_store(spark, data_dir), HOUR))


def recompute_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every difference between incrementally merged minute buckets and a full recompute."""
    events = event_store(spark, data_dir)
    incremental = merge_partials(commit_partials(events, MINUTE))
    recompute = event_buckets(events, MINUTE)
    return multiset_difference(incremental, recompute, "incremental_only", "recompute_only")


def lineitem_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bucket rollup applied to line items: daily rows overall, by return flag, by status."""
    items = read_table(spark, data_dir, "lineitem").where(F.col("l_shipdate").isNotNull())
    base = items.select(
        F.to_date("l_shipdate").alias("bucket"),
        F.col("l_returnflag").alias("returnflag"),
        F.col("l_linestatus").alias("linestatus"),
        "l_extendedprice",
    )
    return grouping_sets_rollup(
        base,
        ["bucket"],
        ["returnflag", "linestatus"],
        {"line_count": F.count(F.lit(1)), "amount_sum": F.sum("l_extendedprice")},
    ).select("dimension", "bucket", "dim_value", F.col("line_count").cast("bigint"), "amount_sum")


__all__ = [
    "commit_partials",
    "hour_rollup_job",
    "lineitem_day_rollup",
    "merge_bucket_partials",
    "minute_rollup_job",
    "recompute_consistency",
    "utc_day",
]
