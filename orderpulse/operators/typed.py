"""Typed event deliveries: validation, first-arrival dedup and ingest counters.

Deduplication never ranks rows inside a key with a window: the first
arrival of each key is the minimum of (ingested_at, stream_offset, row) per
key, an aggregation that Spark combines map-side, so a key delivered many
times (or a hot producer) is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.config import EVENT_FIELDS, REASON_DATABASE
from orderpulse.functions import checks
from orderpulse.functions.time import floor_to, utc_day

STORED_COLUMNS = [*EVENT_FIELDS, "ingested_at", "day"]


def field_checks(df_cols: dict[str, Column] | None = None) -> dict[str, Column]:
    c = df_cols or {n: F.col(n) for n in [*EVENT_FIELDS, "ingested_at"]}
    return {
        "event_id": checks.is_uuid(c["event_id"]),
        "order_id": checks.is_uuid(c["order_id"]),
        "event_type": checks.is_event_type(c["event_type"]),
        "occurred_at": c["occurred_at"].isNotNull() & checks.in_time_bounds(c["occurred_at"], c["ingested_at"]),
        "amount_mad": checks.is_amount(c["amount_mad"]),
        "category": checks.is_category(c["category"]),
        "city": checks.is_bounded_text(c["city"]),
        "payment_method": checks.is_payment_method(c["payment_method"]),
        "customer_id": checks.is_bounded_text(c["customer_id"]),
    }


def with_validation(deliveries: DataFrame) -> DataFrame:
    """Add failed_fields (sorted), valid, and reason (NULL when valid; too_old /
    too_far_ahead when the event time is the only failing field)."""
    failed = checks.failed_fields(field_checks())
    occ, ing = F.col("occurred_at"), F.col("ingested_at")
    only_time = (F.size("failed_fields") == 1) & (F.col("failed_fields")[0] == "occurred_at") & occ.isNotNull()
    reason = (
        F.when(F.size("failed_fields") == 0, F.lit(None).cast("string"))
        .when(only_time & checks.too_old(occ, ing), "too_old")
        .when(only_time & checks.too_far_ahead(occ, ing), "too_far_ahead")
        .otherwise("validation_error")
    )
    return deliveries.withColumn("failed_fields", failed).select(
        "*", (F.size("failed_fields") == 0).alias("valid"), reason.alias("reason")
    )


def normalised(valid: DataFrame) -> DataFrame:
    """Stored form of a valid delivery: ids lower-cased, texts stripped, day added."""
    return valid.select(
        F.lower("event_id").alias("event_id"),
        F.lower("order_id").alias("order_id"),
        "event_type",
        "occurred_at",
        "amount_mad",
        "category",
        checks.strip_space(F.col("city")).alias("city"),
        "payment_method",
        checks.strip_space(F.col("customer_id")).alias("customer_id"),
        "ingested_at",
        utc_day(F.col("occurred_at")).alias("day"),
        "stream_offset",
    )


def first_arrivals(stored_form: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the smallest `order` tuple (ties: any, as
    tied rows are exact copies).  Implemented as min(struct) per key."""
    payload = [c for c in stored_form.columns if c not in keys]
    packed = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*payload).alias("r"))
    first = stored_form.groupBy(*keys).agg(F.min(packed).alias("_m"))
    return first.select(*keys, "_m.r.*")


def typed_store_rows(deliveries: DataFrame) -> DataFrame:
    """Valid deliveries reduced to one stored row per (lower-cased id, occurred_at),
    first arrival by ingested_at then stream_offset; keeps the offset of that arrival."""
    valid = with_validation(deliveries).where("valid")
    rows = first_arrivals(normalised(valid), ["event_id", "occurred_at"], ["ingested_at", "stream_offset"])
    return rows.select(*STORED_COLUMNS, "stream_offset")


def per_offset(deliveries: DataFrame) -> DataFrame:
    """One row per stream offset (rows sharing an offset are exact copies)."""
    return deliveries.dropDuplicates(["stream_offset"])


def _broken(columns: dict[str, Column]) -> Column:
    """Sorted names of the columns whose condition holds."""
    return F.filter(F.array(*[F.when(b, F.lit(c)) for c, b in sorted(columns.items())]), lambda x: x.isNotNull())


def _constraints(columns: list[str]) -> dict[str, Column]:
    """For each column, whether a row breaks the store's own constraints: NULLs, unknown type, amount <= 0."""
    broken = {c: F.col(c).isNull() for c in columns}
    broken["event_type"] = broken["event_type"] | ~checks.is_event_type(F.col("event_type"))
    broken["amount_mad"] = broken["amount_mad"] | F.coalesce(F.col("amount_mad") <= 0, F.lit(False))
    return broken


def storage_violations(deliveries: DataFrame) -> DataFrame:
    """Deliveries that would break storage constraints."""
    return (
        per_offset(deliveries)
        .select("stream_offset", _broken(_constraints(deliveries.columns)).alias("violated"))
        .where(F.size("violated") > 0)
        .select("stream_offset", "violated", F.lit(REASON_DATABASE).alias("reason"))
    )


def with_storage_checks(deliveries: DataFrame) -> DataFrame:
    """Like ``with_validation``, for history: only the store's constraints and the form of ids count."""
    broken = _constraints(deliveries.columns)
    for id_ in ("event_id", "order_id"):
        broken[id_] = broken[id_] | ~F.coalesce(checks.is_uuid(F.col(id_)), F.lit(False))
    valid = F.size("failed_fields") == 0
    return deliveries.withColumn("failed_fields", _broken(broken)).select(
        "*", valid.alias("valid"), F.when(~valid, F.lit(REASON_DATABASE)).alias("reason")
    )


def as_delivered(valid: DataFrame) -> DataFrame:
    """Stored form of a delivery from history: ids lower-cased, all other values as they are."""
    return valid.select(
        F.lower("event_id").alias("event_id"), F.lower("order_id").alias("order_id"), *EVENT_FIELDS[2:], "ingested_at",
        utc_day(F.col("occurred_at")).alias("day"), "stream_offset",
    )


def minute_of_ingest(df: DataFrame) -> Column:
    return floor_to(F.col("ingested_at"), 60)
