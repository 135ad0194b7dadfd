"""A direct, row-at-a-time statement of the body and item rules, used as the
brute-force side of the body tests."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

EVENT_TYPES = {"order_placed", "order_paid", "order_shipped", "order_cancelled"}
CATEGORIES = {"electronics", "fashion", "home", "beauty", "grocery", "sports", "books", "toys"}
METHODS = {"card", "cash_on_delivery", "bank_transfer", "wallet"}
UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
TS = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})")
FIELDS = ["event_id", "order_id", "event_type", "occurred_at", "amount_mad", "category", "city",
          "payment_method", "customer_id"]


def _reject_constant(name):
    raise ValueError(name)


def parse(body: bytes):
    """(ok, value): strict UTF-8 JSON, no NaN/Infinity, nothing after the value."""
    try:
        text = body.decode("utf-8")
        return True, json.loads(text, parse_float=decimal.Decimal, parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return False, None


def outcome(endpoint: str, body: bytes):
    if len(body) > 10 * 1024 * 1024:
        return "too_large", None, None
    ok, value = parse(body)
    if not ok:
        return "malformed_json", None, None
    if endpoint == "/api/events/batch":
        if not isinstance(value, list):
            return "invalid_body", None, None
        if len(value) > 5000:
            return "too_many_events", len(value), None
        return "ok", len(value), value
    return "ok", 1, [value]


def kind(v):
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


def _text_ok(v):
    return isinstance(v, str) and 1 <= len(v.strip()) <= 64


def _time(v):
    if not isinstance(v, str) or not TS.fullmatch(v):
        return None
    s = v.replace(" ", "T").replace("Z", "+00:00")
    m = re.match(r"(.*T\d{2}:\d{2})([+-].*)$", s)
    if m:
        s = m.group(1) + ":00" + m.group(2)
    m = re.match(r"(.*\.\d{6})\d+(.*)$", s)
    if m:
        s = m.group(1) + m.group(2)
    try:
        return dt.datetime.fromisoformat(s)
    except ValueError:
        return None


def _amount_ok(v):
    if isinstance(v, bool) or v is None or isinstance(v, (dict, list)):
        return False
    try:
        d = decimal.Decimal(str(v).strip()) if isinstance(v, str) else decimal.Decimal(str(v))
    except decimal.InvalidOperation:
        return False
    if not d.is_finite():
        return False
    return d > 0 and d <= 1_000_000 and d == d.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_DOWN)


def failed_fields(item, received_at: dt.datetime):
    if not isinstance(item, dict):
        return None
    bad = []
    for f in FIELDS:
        v = item.get(f)
        if f in ("event_id", "order_id"):
            ok = isinstance(v, str) and UUID.fullmatch(v) is not None
        elif f == "event_type":
            ok = isinstance(v, str) and v in EVENT_TYPES
        elif f == "category":
            ok = isinstance(v, str) and v in CATEGORIES
        elif f == "payment_method":
            ok = isinstance(v, str) and v in METHODS
        elif f in ("city", "customer_id"):
            ok = _text_ok(v)
        elif f == "amount_mad":
            ok = _amount_ok(v)
        else:
            t = _time(v)
            ok = t is not None and received_at - dt.timedelta(days=7) <= t <= received_at + dt.timedelta(seconds=300)
        if not ok:
            bad.append(f)
    return sorted(bad)
