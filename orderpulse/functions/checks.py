"""Field checks shared by both ingest paths, as Column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderpulse.config import (
    CATEGORIES,
    EVENT_TYPES,
    MAX_AMOUNT_MAD,
    MAX_EVENT_AGE,
    MAX_FUTURE_SKEW,
    MAX_TEXT_CHARS,
    PAYMENT_METHODS,
)
from orderpulse.functions.time import plus

# Hyphenated 8-4-4-4-12 hexadecimal UUID text, any case, nothing around it.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# Surrounding white space as Python's str.strip() sees it: Unicode White_Space
# plus the four information separators U+001C..U+001F.
_EDGE_SPACE = r"^[\p{IsWhite_Space}\x{1C}-\x{1F}]+|[\p{IsWhite_Space}\x{1C}-\x{1F}]+$"


def strip_space(text: Column) -> Column:
    return F.regexp_replace(text, _EDGE_SPACE, "")


def is_uuid(text: Column) -> Column:
    return F.coalesce(text.rlike(UUID_PATTERN), F.lit(False))


def one_of(text: Column, values: Iterable[str]) -> Column:
    return F.coalesce(text.isin(*values), F.lit(False))


def is_event_type(text: Column) -> Column:
    return one_of(text, EVENT_TYPES)


def is_category(text: Column) -> Column:
    return one_of(text, CATEGORIES)


def is_payment_method(text: Column) -> Column:
    return one_of(text, PAYMENT_METHODS)


def is_bounded_text(text: Column) -> Column:
    """1..64 characters (code points) after stripping surrounding white space."""
    n = F.char_length(strip_space(text))
    return F.coalesce((n >= 1) & (n <= MAX_TEXT_CHARS), F.lit(False))


def is_amount(amount: Column) -> Column:
    return F.coalesce((amount > 0) & (amount <= F.lit(MAX_AMOUNT_MAD)), F.lit(False))


def too_old(occurred_at: Column, clock: Column) -> Column:
    return occurred_at < plus(clock, -MAX_EVENT_AGE)


def too_far_ahead(occurred_at: Column, clock: Column) -> Column:
    return occurred_at > plus(clock, MAX_FUTURE_SKEW)


def in_time_bounds(occurred_at: Column, clock: Column) -> Column:
    return F.coalesce(~too_old(occurred_at, clock) & ~too_far_ahead(occurred_at, clock), F.lit(False))


def failed_fields(checks: dict[str, Column]) -> Column:
    """Sorted names of the fields whose check is false."""
    names = [F.when(~ok, F.lit(name)) for name, ok in sorted(checks.items())]
    return F.filter(F.array(*names), lambda x: x.isNotNull())
