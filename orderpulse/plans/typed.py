"""Queries over typed event deliveries: validation, dedup, counters, routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderpulse.functions import checks
from orderpulse.functions.numbers import ratio
from orderpulse.functions.time import diff_seconds, floor_to
from orderpulse.operators import typed
from orderpulse.sources.tables import event_store, order_events


def validate_typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stream offset: valid flag, sorted failing fields and dead-letter reason."""
    checked = typed.with_validation(typed.per_offset(order_events(spark, data_dir)))
    return checked.select("stream_offset", "valid", "failed_fields", "reason")


def ingest_typed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of the typed stream computed in one batch (first arrival per key)."""
    return typed.typed_store_rows(order_events(spark, data_dir))


def dedup_first_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per exact (event_id, occurred_at): first arrival, delivery counts."""
    rows = order_events(spark, data_dir).where(F.col("occurred_at").isNotNull())
    first = F.min(F.struct("ingested_at", "stream_offset"))
    return rows.groupBy("event_id", "occurred_at").agg(
        first["stream_offset"].alias("first_offset"),
        first["ingested_at"].alias("first_ingested_at"),
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("stream_offset").alias("distinct_offsets"),
    )


def delivery_duplicate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingest minute: deliveries received, first arrivals and duplicates."""
    rows = order_events(spark, data_dir).where(F.col("occurred_at").isNotNull())
    received = rows.groupBy(floor_to(F.col("ingested_at"), 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("received")
    )
    firsts = rows.groupBy("event_id", "occurred_at").agg(F.min("ingested_at").alias("first_at"))
    inserted = firsts.groupBy(floor_to(F.col("first_at"), 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("inserted")
    )
    joined = received.join(inserted, "minute_start", "left")
    ins = F.coalesce("inserted", F.lit(0)).cast("bigint")
    return joined.select(
        "minute_start", F.col("received").cast("bigint"), ins.alias("inserted"), (F.col("received") - ins).alias(
            "duplicates"
        )
    )


def new_rows_against_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, deduplicated stream events that the store does not hold yet."""
    candidates = ingest_typed_batch(spark, data_dir).select("event_id", "occurred_at", "stream_offset")
    stored = event_store(spark, data_dir).select("event_id", "occurred_at")
    return candidates.join(stored, ["event_id", "occurred_at"], "left_anti")


def commit_sequence_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """A commit sequence that grows with each stored row's first arrival.

    The rows are range-partitioned and sorted by (ingested_at, stream_offset),
    then numbered with monotonically_increasing_id: increasing within and
    across the ordered partitions, with gaps between partitions, and no
    single-partition ranking.
    """
    rows = ingest_typed_batch(spark, data_dir).select("event_id", "occurred_at", "ingested_at", "stream_offset")
    ordered = rows.orderBy("ingested_at", "stream_offset")
    return ordered.select("event_id", "occurred_at", F.monotonically_increasing_id().alias("seq"))


def ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, valid, inserted, duplicates and rejected over the whole stream."""
    deliveries = order_events(spark, data_dir)
    checked = typed.with_validation(deliveries)
    totals = checked.agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_if(F.col("valid")).alias("valid")
    )
    inserted = typed.typed_store_rows(deliveries).agg(F.count(F.lit(1)).alias("inserted"))
    both = totals.unionByName(inserted, allowMissingColumns=True).agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in ("deliveries", "valid", "inserted")]
    )
    return both.select(
        F.col("deliveries").cast("bigint"),
        F.col("valid").cast("bigint"),
        F.col("inserted").cast("bigint"),
        (F.col("valid") - F.col("inserted")).cast("bigint").alias("duplicates"),
        (F.col("deliveries") - F.col("valid")).cast("bigint").alias("rejected"),
    )


def ingest_health_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingest minute: deliveries, inserted, duplicates, rejected, dead-letter
    rate and the running newest event time of inserted rows."""
    deliveries = order_events(spark, data_dir)
    checked = typed.with_validation(deliveries)
    per_minute = checked.groupBy(floor_to(F.col("ingested_at"), 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_if(~F.col("valid")).alias("rejected")
    )
    stored = typed.typed_store_rows(deliveries)
    inserted = stored.groupBy(floor_to(F.col("ingested_at"), 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("inserted"), F.max("occurred_at").alias("_newest")
    )
    joined = per_minute.join(inserted, "minute_start", "left")
    ins = F.coalesce("inserted", F.lit(0)).cast("bigint")
    running = W.orderBy("minute_start").rowsBetween(W.unboundedPreceding, 0)
    return joined.select(
        "minute_start",
        F.col("deliveries").cast("bigint"),
        ins.alias("inserted"),
        (F.col("deliveries") - F.col("rejected") - ins).cast("bigint").alias("duplicates"),
        F.col("rejected").cast("bigint"),
        ratio(F.col("rejected"), ins + F.col("rejected"), 4).alias("dead_letter_rate"),
        F.max("_newest").over(running).alias("newest_event_at"),
    )


def late_event_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each delivery with an event time by its lag: too old, too far ahead or accepted."""
    rows = typed.per_offset(order_events(spark, data_dir)).where(F.col("occurred_at").isNotNull())
    occ, ing = F.col("occurred_at"), F.col("ingested_at")
    route = (
        F.when(checks.too_old(occ, ing), "too_old").when(checks.too_far_ahead(occ, ing), "too_far_ahead").otherwise(
            "accepted"
        )
    )
    return rows.select(
        "stream_offset",
        diff_seconds(ing, occ).alias("lag_seconds"),
        route.alias("route"),
        F.when(route == "accepted", floor_to(occ, 60)).alias("bucket"),
    )


def storage_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries that break a storage constraint, flagged so the rest of a batch survives."""
    return typed.storage_violations(order_events(spark, data_dir))
