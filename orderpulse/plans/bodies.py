"""Queries over raw request bodies: envelopes, items, validation, dead letters,
ingest counters and the per-body reply."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.config import FEED_SAMPLE_PER_BATCH
from orderpulse.functions.numbers import ratio
from orderpulse.functions.time import floor_to, utc_day
from orderpulse.operators import bodies as ops
from orderpulse.sources.tables import request_bodies


def _enveloped(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.with_envelope(request_bodies(spark, data_dir))


def _checked(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.with_item_checks(ops.items(_enveloped(spark, data_dir)))


def body_envelope_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every body before item validation, with its item count."""
    return _enveloped(spark, data_dir).select("body_id", "endpoint", "outcome", "item_count")


def explode_body_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item of usable bodies with its position and JSON kind."""
    return ops.items(_enveloped(spark, data_dir)).select("body_id", "item_index", "received_at", "item_kind")


def validate_json_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity and sorted failing fields of every item; input values are never echoed."""
    return _checked(spark, data_dir).select("body_id", "item_index", "valid", "failed_fields")


def ingest_reply_per_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected counts, errors echoed and first bad index per usable body."""
    enveloped = ops.with_envelope(request_bodies(spark, data_dir))
    return ops.reply(enveloped, ops.with_item_checks(ops.items(enveloped)))


def ingest_json_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events of all bodies computed in one batch (first arrival per key)."""
    stored = ops.stored_rows(_checked(spark, data_dir))
    return stored.drop("body_id", "item_index")


def dead_letter_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter rows: unusable bodies and invalid items, with bounded payload text."""
    enveloped = ops.with_envelope(request_bodies(spark, data_dir))
    checked = ops.with_item_checks(ops.items(enveloped, with_text=True))
    return ops.body_dead_letters(enveloped).unionByName(ops.item_dead_letters(checked))


def dead_letter_payload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printable, bounded payload text of every body."""
    text = ops.body_text(F.col("body"))
    return request_bodies(spark, data_dir).select(
        "body_id", ops.bounded_text(text).alias("payload"), ops.truncated_chars(text).alias("truncated_chars")
    )


def ingest_stats_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted, duplicate and rejected events per minute of body arrival."""
    enveloped = _enveloped(spark, data_dir)
    checked = ops.with_item_checks(ops.items(enveloped))
    stored = ops.stored_rows(checked)
    valid = ops.item_stats(checked, stored).select(
        "received_at",
        F.col("first_arrival").cast("int").alias("a"),
        (~F.col("first_arrival")).cast("int").alias("d"),
        F.lit(0).alias("r"),
    )
    bad_items = checked.where(~F.col("valid")).select("received_at", F.lit(0).alias("a"), F.lit(0).alias("d"), F.lit(1).alias("r"))
    bad_bodies = enveloped.where(F.col("outcome").isin("malformed_json", "invalid_body")).select(
        "received_at", F.lit(0).alias("a"), F.lit(0).alias("d"), F.lit(1).alias("r")
    )
    rows = valid.unionByName(bad_items).unionByName(bad_bodies)
    return rows.groupBy(floor_to(F.col("received_at"), 60).alias("bucket")).agg(
        F.sum("a").cast("bigint").alias("accepted"),
        F.sum("d").cast("bigint").alias("duplicates"),
        F.sum("r").cast("bigint").alias("rejected"),
    )


def rejects_by_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per producer and day of arrival: bodies, unusable and refused bodies, items, invalid items."""
    enveloped = _enveloped(spark, data_dir)
    per_body = enveloped.select(
        "producer",
        utc_day(F.col("received_at")).alias("day"),
        F.col("outcome").isin("malformed_json", "invalid_body").cast("int").alias("u"),
        F.col("outcome").isin("too_large", "too_many_events").cast("int").alias("f"),
    ).groupBy("producer", "day").agg(
        F.count(F.lit(1)).alias("bodies"), F.sum("u").alias("unusable_bodies"), F.sum("f").alias("refused_bodies")
    )
    checked = ops.with_item_checks(ops.items(enveloped))
    per_items = checked.groupBy("producer", utc_day(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("items"), F.count_if(~F.col("valid")).alias("invalid_items")
    )
    joined = per_body.join(per_items, ["producer", "day"], "left")
    items = F.coalesce("items", F.lit(0)).cast("bigint")
    invalid = F.coalesce("invalid_items", F.lit(0)).cast("bigint")
    return joined.select(
        "producer",
        "day",
        F.col("bodies").cast("bigint"),
        F.col("unusable_bodies").cast("bigint"),
        F.col("refused_bodies").cast("bigint"),
        items.alias("items"),
        invalid.alias("invalid_items"),
        ratio(invalid, items, 4).alias("invalid_share"),
    )


def feed_sample_per_batch(spark: SparkSession, data_dir: str, k: int = FEED_SAMPLE_PER_BATCH) -> DataFrame:
    """Per body, the last k newly stored events (largest item index first)."""
    return ops.feed_sample(ops.stored_rows(_checked(spark, data_dir)), k)


def pack_micro_batches(arrivals: Iterator[pa.RecordBatch], cap: int) -> Iterator[pa.RecordBatch]:
    """Greedy packing of whole bodies in arrival order: a micro-batch takes bodies while
    its event total stays within `cap`, and always at least one body.

    Rows have interval, body_id and events, and come ordered by interval and arrival; only
    the state of the current interval is kept from one row to the next.
    """
    current, number, total = (), 0, 0
    for rows in arrivals:
        numbers = []
        for interval, events in zip(rows.column("interval").to_pylist(), rows.column("events").to_pylist()):
            if interval != current:
                current, number, total = interval, 0, 0
            elif total + events > cap:
                number, total = number + 1, 0
            total += events
            numbers.append(number)
        yield rows.append_column("batch_in_interval", pa.array(numbers, pa.int64()))


def micro_batch_ingest_sizes(spark: SparkSession, data_dir: str, cap: int = 5_000, drain_seconds: int = 1) -> DataFrame:
    """Group bodies into ingest micro-batches of whole bodies capped at `cap` events.

    Bodies that arrive within the same drain interval wait together; inside
    an interval they are packed greedily in arrival order.  Each task packs many
    intervals, one after another, so neither their number nor their size matters.
    """
    checked = _checked(spark, data_dir)
    valid = checked.groupBy("body_id").agg(F.count_if("valid").cast("long").alias("events"))
    arrivals = (
        request_bodies(spark, data_dir)
        .select("body_id", "received_at")
        .join(valid, "body_id")
        .withColumn("interval", floor_to(F.col("received_at"), drain_seconds))
    )
    packed = (
        arrivals.repartition("interval")
        .sortWithinPartitions("interval", "received_at", "body_id")
        .select("interval", "body_id", "events")
        .mapInArrow(
            lambda rows: pack_micro_batches(rows, cap),
            "interval timestamp, body_id long, events long, batch_in_interval long",
        )
    )
    return packed.groupBy("interval", "batch_in_interval").agg(
        F.count(F.lit(1)).alias("bodies"),
        F.sum("events").cast("bigint").alias("events"),
        F.min("body_id").alias("first_body_id"),
    )
