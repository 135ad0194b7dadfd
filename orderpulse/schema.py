"""Fixed schemas of the pipeline's tables.  Nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

ERROR_ENTRY = T.StructType(
    [
        T.StructField("loc", T.ArrayType(T.StringType())),
        T.StructField("type", T.StringType()),
        T.StructField("msg", T.StringType()),
    ]
)

REQUEST_BODIES = T.StructType(
    [
        T.StructField("body_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("producer", T.StringType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.BinaryType()),
    ]
)

ORDER_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("occurred_at", T.TimestampType()),
        T.StructField("amount_mad", T.DecimalType(12, 2)),
        T.StructField("category", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("stream_offset", T.LongType()),
    ]
)

EVENT_STORE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("occurred_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("amount_mad", T.DecimalType(12, 2)),
        T.StructField("category", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("customer_id", T.StringType()),
    ]
)

DEAD_LETTERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("errors", T.ArrayType(ERROR_ENTRY)),
        T.StructField("payload", T.StringType()),
    ]
)

ALERT_LOG = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("rule", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("fired_at", T.TimestampType()),
        T.StructField("resolved_at", T.TimestampType()),
    ]
)

BATCH_ACKS = T.StructType(
    [
        T.StructField("ack_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("acked_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("event_count", T.IntegerType()),
        T.StructField("accepted", T.IntegerType()),
        T.StructField("through_seq", T.LongType()),
    ]
)

SNAPSHOT_FRAMES = T.StructType(
    [
        T.StructField("frame_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("generated_at", T.TimestampType()),
        T.StructField("through_seq", T.LongType()),
    ]
)

# Stored event as written by the ingest jobs (day-partitioned).
STORED_EVENT = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("occurred_at", T.TimestampType()),
        T.StructField("amount_mad", T.DecimalType(12, 2)),
        T.StructField("category", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("day", T.DateType()),
    ]
)

BUCKET = T.StructType(
    [
        T.StructField("dimension", T.StringType()),
        T.StructField("bucket", T.TimestampType()),
        T.StructField("dim_value", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("amount_sum", T.DecimalType(18, 2)),
    ]
)

TABLES = {
    "request_bodies": REQUEST_BODIES,
    "order_events": ORDER_EVENTS,
    "event_store": EVENT_STORE,
    "dead_letter_archive": DEAD_LETTERS,
    "alert_log": ALERT_LOG,
    "batch_acks": BATCH_ACKS,
    "snapshot_frames": SNAPSHOT_FRAMES,
}
