"""Fixed vocabulary and default settings of the order-event pipeline.

Everything that must agree between ingest, rollups, dashboards and alerts lives
here, so a job never hard-codes a threshold or an enumeration of its own.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

# Lifecycle steps of an order, in the fixed display order of the status table.
EVENT_TYPES = ("order_placed", "order_paid", "order_shipped", "order_cancelled")

# Product categories accepted by validation.
CATEGORIES = ("electronics", "fashion", "home", "beauty", "grocery", "sports", "books", "toys")

# Payment methods accepted by validation.
PAYMENT_METHODS = ("card", "cash_on_delivery", "bank_transfer", "wallet")

# The nine fields every event carries, in storage order.
EVENT_FIELDS = (
    "event_id",
    "order_id",
    "event_type",
    "occurred_at",
    "amount_mad",
    "category",
    "city",
    "payment_method",
    "customer_id",
)

# Dimensions of the bucket tables besides the overall row ('all').
DIMENSIONS = ("category", "city", "payment_method")

# Reasons a reject is stored with.
REASON_VALIDATION = "validation_error"
REASON_MALFORMED = "malformed_json"
REASON_INVALID_BODY = "invalid_body"
REASON_DATABASE = "database_rejected"

BATCH_ENDPOINT = "/api/events/batch"
SINGLE_ENDPOINT = "/api/events"

MAX_AMOUNT_MAD = 1_000_000
MAX_TEXT_CHARS = 64
MAX_BODY_BYTES = 10 * 1024 * 1024
MAX_EVENTS_PER_BODY = 5_000
MAX_REPORTED_ERRORS = 50
MAX_PAYLOAD_CHARS = 16_000

MAX_EVENT_AGE = timedelta(days=7)
MAX_FUTURE_SKEW = timedelta(seconds=300)

# Retention: raw events and dead letters by day, buckets by their own horizon.
RAW_RETENTION = timedelta(days=8)
DEAD_LETTER_RETENTION = timedelta(days=8)
MINUTE_BUCKET_RETENTION = timedelta(days=8)
STATS_RETENTION = timedelta(days=8)
HOUR_BUCKET_RETENTION = timedelta(days=400)

# Dashboard windows.
WINDOW_MINUTES = 60
SERIES_HOURS = 24
RATE_WINDOW_SECONDS = 10
FEED_SIZE = 30
FEED_SAMPLE_PER_BATCH = 12
FEED_MERGED = 50

# Alert evaluation.
ALERT_WINDOW_MINUTES = 5
ALERT_TICK_SECONDS = 5
SNAPSHOT_MIN_INTERVAL_MS = 250
SNAPSHOT_IDLE_REFRESH_S = 2


@dataclass(frozen=True)
class RuleSpec:
    """Thresholds of one alert rule; values at or above `fire` breach,
    values below `resolve` recover, and `minimum` guards against thin data."""

    name: str
    severity: str
    fire: float
    resolve: float
    minimum: float
    fire_after: int = 2
    resolve_after: int = 2


# The four rules with their wired thresholds (resolve = 0.8 x fire, the stall
# rule uses one threshold both ways).
RULES = (
    RuleSpec("cancellation_rate", "warning", 0.25, 0.20, 30),
    RuleSpec("revenue_drop", "critical", 0.5, 0.4, 2000),
    RuleSpec("dead_letter_rate", "warning", 0.05, 0.04, 100),
    RuleSpec("ingestion_stalled", "critical", 30.0, 30.0, 0),
)
RULES_BY_NAME = {r.name: r for r in RULES}
