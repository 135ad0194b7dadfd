"""Raw request bodies: envelope checks, item extraction, item validation,
first-arrival dedup and dead-letter rows.

Bodies are parsed once into Spark's VARIANT type, which keeps the JSON kind
of every value (a number and a numeric string differ, null differs from a
missing field), so validation is a set of Column expressions with no Python
in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderpulse.config import (
    BATCH_ENDPOINT,
    EVENT_FIELDS,
    MAX_BODY_BYTES,
    MAX_EVENTS_PER_BODY,
    MAX_PAYLOAD_CHARS,
    MAX_REPORTED_ERRORS,
    REASON_INVALID_BODY,
    REASON_MALFORMED,
    REASON_VALIDATION,
    SINGLE_ENDPOINT,
)
from orderpulse.functions import checks
from orderpulse.functions.time import utc_day

# ISO-8601 date-time with a mandatory Z or +-hh:mm offset (seconds and fraction optional).
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})\z"
_NO_SECONDS = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(Z|[+-])"
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
# A digit other than 0 after the second decimal; casts would round it away if it is far enough right.
_THIRD_DECIMAL = r"^[^eE]*\.\d{2}\d*[1-9]"
TRUNCATION_MARK = "…[truncated %d chars]"


# ---------------------------------------------------------------- payload text


def bounded_text(text: Column, limit: int = MAX_PAYLOAD_CHARS) -> Column:
    """NUL written as the six characters \\u0000, then cut to `limit` code points
    with a '…[truncated N chars]' suffix."""
    clean = F.replace(text, F.lit("\u0000"), F.lit("\\u0000"))
    n = F.char_length(clean)
    return F.when(
        n > limit,
        F.concat(F.substring(clean, 1, limit), F.format_string(TRUNCATION_MARK, n - F.lit(limit))),
    ).otherwise(clean)


def truncated_chars(text: Column, limit: int = MAX_PAYLOAD_CHARS) -> Column:
    clean = F.replace(text, F.lit("\u0000"), F.lit("\\u0000"))
    return F.greatest(F.char_length(clean) - F.lit(limit), F.lit(0)).cast("int")


def body_text(body: Column) -> Column:
    """The body decoded as UTF-8, each maximal invalid subsequence replaced by U+FFFD."""
    return F.make_valid_utf8(body.cast("string"))


# ---------------------------------------------------------------- envelope


def _kind(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return (
        F.when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .otherwise("number")
    )


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let the session parse objects that repeat a key."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_envelope(bodies: DataFrame) -> DataFrame:
    """Add outcome (too_large, malformed_json, invalid_body, too_many_events, ok),
    item_count, the parsed value ``_v`` and its elements ``_items`` when it is an array.

    The parser stops at the end of the first complete value.  To notice what
    follows, the body is parsed as the first element of an array whose second is
    a marker: any closing bracket, comma or text too many hides or moves it.
    An object may repeat a key; its last value counts.
    """
    allow_repeated_keys(bodies.sparkSession)
    text = F.col("body").cast("string")
    utf8 = F.is_valid_utf8(text)
    marker = F.hex(F.xxhash64("body"))
    wrapped = F.when(utf8, F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), marker, F.lit('"]'))))
    elements = F.try_variant_get(wrapped, "$", "array<variant>")
    marked = (F.size(elements) == 2) & (F.try_variant_get(F.get(elements, F.lit(1)), "$", "string") == marker)
    value = F.when(marked, F.get(elements, F.lit(0)))
    parsed = bodies.select("*", value.alias("_v"))
    staged = parsed.select("*", F.try_variant_get(F.col("_v"), "$", "array<variant>").alias("_items"))
    is_batch = F.col("endpoint") == BATCH_ENDPOINT
    outcome = (
        F.when(F.octet_length("body") > MAX_BODY_BYTES, "too_large")
        .when(F.col("_v").isNull(), "malformed_json")
        .when(is_batch & F.col("_items").isNull(), "invalid_body")
        .when(is_batch & (F.size("_items") > MAX_EVENTS_PER_BODY), "too_many_events")
        .otherwise("ok")
    )
    count = F.when(outcome.isin("ok", "too_many_events"), F.when(is_batch, F.size("_items")).otherwise(F.lit(1)))
    return staged.select("*", outcome.alias("outcome"), count.cast("int").alias("item_count"))


# ---------------------------------------------------------------- items


def items(enveloped: DataFrame, with_text: bool = False) -> DataFrame:
    """One row per item of usable bodies: body columns, item_index, item (VARIANT), item_kind.

    With `with_text`, each item also carries ``item_text``, its JSON text as
    sent (key order and spelling kept; a string item is its characters),
    read in the same pass so dead letters need no join back to the bodies.
    """
    ok = enveloped.where(F.col("outcome") == "ok")
    is_batch = F.col("endpoint") == BATCH_ENDPOINT
    elements = F.when(is_batch, F.col("_items")).otherwise(F.array(F.col("_v")))
    extra = []
    if with_text:
        text = F.col("body").cast("string")
        texts = F.from_json(F.when(is_batch, text).otherwise(F.concat(F.lit("["), text, F.lit("]"))), "array<string>")
        elements = F.arrays_zip(elements.alias("v"), texts.alias("t"))
    exploded = ok.select(
        "body_id", "received_at", "endpoint", "producer", F.posexplode(elements).alias("item_index", "item")
    )
    if with_text:
        exploded = exploded.select(
            "body_id", "received_at", "endpoint", "producer", "item_index",
            F.col("item.v").alias("item"), F.coalesce(F.col("item.t"), F.lit("null")).alias("item_text"),
        )
        extra = ["item_text"]
    return exploded.select(
        "body_id",
        F.col("item_index").cast("int"),
        "received_at",
        "endpoint",
        "producer",
        "item",
        _kind(F.col("item")).alias("item_kind"),
        *extra,
    )


def _field(name: str) -> Column:
    return F.try_variant_get(F.col("item"), f"$.{name}", "variant")


def _is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def _string(v: Column) -> Column:
    return F.when(_is_string(v), F.variant_get(v, "$", "string"))


def _amount_text(v: Column) -> Column:
    t = F.schema_of_variant(v)
    numeric = t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")
    return F.when(t == "STRING", F.variant_get(v, "$", "string")).when(numeric, v.cast("string"))


def _parsed_time(text: Column) -> Column:
    ok = F.coalesce(text.rlike(TIMESTAMP_PATTERN), F.lit(False))
    full = F.regexp_replace(text, _NO_SECONDS, "$1:00$2")
    return F.when(ok, full.try_cast("timestamp"))


def with_item_checks(item_rows: DataFrame) -> DataFrame:
    """Add valid, failed_fields and the typed values of every item.

    Non-objects are invalid with no failed fields; a missing field and a JSON
    null both fail that field; values are never echoed.
    """
    f = {n: _field(n) for n in EVENT_FIELDS}
    s = {n: _string(f[n]) for n in ("event_id", "order_id", "event_type", "category", "payment_method", "city", "customer_id", "occurred_at")}
    amount_text = _amount_text(f["amount_mad"])
    amount = amount_text.try_cast("decimal(38,18)")
    when = _parsed_time(s["occurred_at"])
    received = F.col("received_at")
    field_ok = {
        "event_id": checks.is_uuid(s["event_id"]),
        "order_id": checks.is_uuid(s["order_id"]),
        "event_type": checks.is_event_type(s["event_type"]),
        "occurred_at": F.coalesce(when.isNotNull() & checks.in_time_bounds(when, received), F.lit(False)),
        "amount_mad": F.coalesce(
            checks.is_amount(amount) & (amount == F.bround(amount, 2)) & ~amount_text.rlike(_THIRD_DECIMAL), F.lit(False)
        ),
        "category": checks.is_category(s["category"]),
        "city": checks.is_bounded_text(s["city"]),
        "payment_method": checks.is_payment_method(s["payment_method"]),
        "customer_id": checks.is_bounded_text(s["customer_id"]),
    }
    is_object = F.col("item_kind") == "object"
    failed = F.when(is_object, checks.failed_fields(field_ok)).otherwise(F.array().cast("array<string>"))
    staged = item_rows.select(
        "*",
        failed.alias("failed_fields"),
        F.lower(s["event_id"]).alias("_event_id"),
        F.lower(s["order_id"]).alias("_order_id"),
        s["event_type"].alias("_event_type"),
        when.alias("_occurred_at"),
        amount.cast("decimal(12,2)").alias("_amount_mad"),
        s["category"].alias("_category"),
        checks.strip_space(s["city"]).alias("_city"),
        s["payment_method"].alias("_payment_method"),
        checks.strip_space(s["customer_id"]).alias("_customer_id"),
    )
    return staged.withColumn("valid", is_object & (F.size("failed_fields") == 0))


def stored_rows(checked_items: DataFrame) -> DataFrame:
    """Stored events: one per (event_id, occurred_at) among valid items, taken from
    the first arrival by (received_at, body_id, item_index); also returns the
    body and index of that arrival."""
    valid = checked_items.where("valid").select(
        F.col("_event_id").alias("event_id"),
        F.col("_occurred_at").alias("occurred_at"),
        F.struct(
            "received_at",
            "body_id",
            "item_index",
            F.col("_order_id").alias("order_id"),
            F.col("_event_type").alias("event_type"),
            F.col("_amount_mad").alias("amount_mad"),
            F.col("_category").alias("category"),
            F.col("_city").alias("city"),
            F.col("_payment_method").alias("payment_method"),
            F.col("_customer_id").alias("customer_id"),
        ).alias("_a"),
    )
    first = valid.groupBy("event_id", "occurred_at").agg(F.min("_a").alias("_a"))
    return first.select(
        "event_id",
        F.col("_a.order_id").alias("order_id"),
        F.col("_a.event_type").alias("event_type"),
        "occurred_at",
        F.col("_a.amount_mad").alias("amount_mad"),
        F.col("_a.category").alias("category"),
        F.col("_a.city").alias("city"),
        F.col("_a.payment_method").alias("payment_method"),
        F.col("_a.customer_id").alias("customer_id"),
        F.col("_a.received_at").alias("ingested_at"),
        utc_day(F.col("occurred_at")).alias("day"),
        F.col("_a.body_id").alias("body_id"),
        F.col("_a.item_index").alias("item_index"),
    )


def item_stats(checked_items: DataFrame, stored: DataFrame) -> DataFrame:
    """Per valid item: whether it is the stored first arrival of its key."""
    firsts = stored.select("body_id", "item_index", F.lit(True).alias("_first"))
    return (
        checked_items.where("valid")
        .select("body_id", "item_index", "received_at")
        .join(firsts, ["body_id", "item_index"], "left")
        .select("body_id", "item_index", "received_at", F.coalesce("_first", F.lit(False)).alias("first_arrival"))
    )


# ---------------------------------------------------------------- dead letters


def body_dead_letters(enveloped: DataFrame) -> DataFrame:
    """Whole-body rejects: not UTF-8 JSON, or not an array on the batch endpoint."""
    rejected = enveloped.where(F.col("outcome").isin(REASON_MALFORMED, REASON_INVALID_BODY))
    return rejected.select(
        "body_id",
        F.lit(-1).cast("int").alias("item_index"),
        "received_at",
        F.col("outcome").alias("reason"),
        F.array().cast("array<string>").alias("failed_fields"),
        bounded_text(body_text(F.col("body"))).alias("payload"),
    )


def item_dead_letters(checked_items: DataFrame) -> DataFrame:
    """Invalid items with their failed fields and the item's JSON text as payload
    (items read with ``with_text=True``)."""
    return checked_items.where(~F.col("valid")).select(
        "body_id",
        "item_index",
        "received_at",
        F.lit(REASON_VALIDATION).alias("reason"),
        "failed_fields",
        bounded_text(F.col("item_text")).alias("payload"),
    )


# Error type of a reject that no single field explains, by reason.
WHOLE_ERRORS = {
    REASON_MALFORMED: ("json_invalid", "the body isn't valid JSON"),
    REASON_INVALID_BODY: ("invalid_body", "the body isn't an array of events"),
    REASON_VALIDATION: ("object_type", "the item isn't an object"),
}


def error_entries(reason: Column, failed_fields: Column) -> Column:
    """Stored error list of a reject: a {loc, type, msg} entry per failed field, or one
    entry with an empty loc where the whole body or item is at fault."""

    def entry(loc: Column, kind: Column, message: Column) -> Column:
        return F.struct(loc.cast("array<string>").alias("loc"), kind.alias("type"), message.alias("msg"))

    known = F.create_map(*[
        x for name, (kind, message) in WHOLE_ERRORS.items()
        for x in (F.lit(name), entry(F.array(), F.lit(kind), F.lit(message)))
    ])
    by_field = F.transform(
        failed_fields, lambda f: entry(F.array(f), F.lit("value_error"), F.concat(F.lit("invalid "), f))
    )
    return F.when(F.size(failed_fields) > 0, by_field).otherwise(F.array(known[reason]))


def reply(enveloped: DataFrame, checked_items: DataFrame) -> DataFrame:
    """The ingest reply per usable body: accepted, rejected, errors echoed, first bad index.

    A body without items gets a reply as well, with counts of 0.
    """
    counts = checked_items.groupBy("body_id").agg(
        F.count_if("valid").cast("int").alias("accepted"),
        F.count_if(~F.col("valid")).cast("int").alias("rejected"),
        F.least(F.count_if(~F.col("valid")), F.lit(MAX_REPORTED_ERRORS)).cast("int").alias("reported_errors"),
        F.min(F.when(~F.col("valid"), F.col("item_index"))).cast("int").alias("first_bad_index"),
    )
    usable = enveloped.where("outcome = 'ok'").select("body_id")
    return usable.join(counts, "body_id", "left").na.fill(0, ["accepted", "rejected", "reported_errors"])


def feed_sample(stored: DataFrame, k: int) -> DataFrame:
    """Per body, its k stored items with the largest item_index (bodies hold at most 5,000 items)."""
    by_body = W.partitionBy("body_id").orderBy(F.desc("item_index"))
    ranked = stored.select(
        "body_id", "item_index", "event_id", "event_type", "amount_mad", F.row_number().over(by_body).alias("position")
    )
    return ranked.where(F.col("position") <= k).select(
        "body_id",
        F.col("position").cast("int"),
        "item_index",
        "event_id",
        "event_type",
        F.col("amount_mad").cast("double").alias("amount_mad"),
    )


__all__ = [
    "SINGLE_ENDPOINT",
    "allow_repeated_keys",
    "body_dead_letters",
    "body_text",
    "bounded_text",
    "error_entries",
    "feed_sample",
    "item_dead_letters",
    "item_stats",
    "items",
    "reply",
    "stored_rows",
    "truncated_chars",
    "with_envelope",
    "with_item_checks",
]
