"""Raw body handling checked against a row-at-a-time statement of the rules."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
from pyspark.sql import functions as F

from orderpulse.operators import bodies as ops
from orderpulse.plans import bodies
from orderpulse.schema import REQUEST_BODIES
from orderpulse.sources.tables import request_bodies
from tests import bodycheck


def _expected(spark, sf_dir):
    rows = request_bodies(spark, sf_dir).select("body_id", "endpoint", "received_at", "body").collect()
    outcomes, items = {}, {}
    for r in rows:
        received = r.received_at.replace(tzinfo=dt.UTC)
        out, count, values = bodycheck.outcome(r.endpoint, bytes(r.body))
        outcomes[r.body_id] = (out, count)
        for i, v in enumerate(values or []):
            items[(r.body_id, i)] = (bodycheck.kind(v), bodycheck.failed_fields(v, received))
    return outcomes, items


def test_envelopes_items_and_fields(spark, sf_dir):
    outcomes, items = _expected(spark, sf_dir)
    got = {r.body_id: (r.outcome, r.item_count) for r in bodies.body_envelope_outcomes(spark, sf_dir).collect()}
    assert got == outcomes
    kinds = {(r.body_id, r.item_index): r.item_kind for r in bodies.explode_body_items(spark, sf_dir).collect()}
    assert kinds == {k: v[0] for k, v in items.items()}
    checked = {
        (r.body_id, r.item_index): (r.valid, list(r.failed_fields))
        for r in bodies.validate_json_items(spark, sf_dir).collect()
    }
    expected = {k: (f == [], f or []) if f is not None else (False, []) for k, (_, f) in items.items()}
    assert checked == expected


def test_reply_counts(spark, sf_dir):
    outcomes, items = _expected(spark, sf_dir)
    replies = bodies.ingest_reply_per_body(spark, sf_dir).collect()
    assert {r.body_id for r in replies} == {b for b, (outcome, _) in outcomes.items() if outcome == "ok"}
    for r in replies:
        mine = [(i, f) for (b, i), (_, f) in items.items() if b == r.body_id]
        bad = sorted(i for i, f in mine if f is None or f)
        assert r.accepted + r.rejected == outcomes[r.body_id][1]
        assert r.rejected == len(bad)
        assert r.reported_errors == min(len(bad), 50)
        assert r.first_bad_index == (bad[0] if bad else None)


def test_stats_law_and_dead_letters(spark, sf_dir):
    stored = bodies.ingest_json_batch(spark, sf_dir)
    stats = bodies.ingest_stats_minute(spark, sf_dir).agg(F.sum("accepted"), F.sum("rejected")).collect()[0]
    assert stats[0] == stored.count()
    letters = bodies.dead_letter_routing(spark, sf_dir)
    assert stats[1] == letters.count()
    assert letters.where(F.col("payload").contains("\u0000")).count() == 0
    keys = stored.groupBy("event_id", "occurred_at").count().where("count > 1").count()
    assert keys == 0


def test_payload_text_rules(spark):
    # made-up bodies: invalid UTF-8 with a NUL, and an over-long text
    rows = [(1, bytes([0x61, 0xF0, 0x9F, 0x98, 0x00, 0x62])), (2, b"x" * 16005)]
    df = spark.createDataFrame(rows, "body_id long, body binary")
    text = ops.body_text(F.col("body"))
    got = {
        r.body_id: (r.p, r.n)
        for r in df.select("body_id", ops.bounded_text(text).alias("p"), ops.truncated_chars(text).alias("n")).collect()
    }
    assert got[1] == ("a�\\u0000b", 0)
    assert got[2] == ("x" * 16000 + "…[truncated 5 chars]", 5)


def test_feed_sample_takes_last_items(spark, sf_dir):
    rows = bodies.feed_sample_per_batch(spark, sf_dir).collect()
    per_body = {}
    for r in rows:
        per_body.setdefault(r.body_id, []).append(r)
    for rs in per_body.values():
        rs.sort(key=lambda r: r.position)
        assert len(rs) <= 12
        idx = [r.item_index for r in rs]
        assert idx == sorted(idx, reverse=True)


def _made_up_event(**changes):
    """An event invented for these tests."""
    event = {
        "event_id": "00000000-0000-4000-8000-000000000001", "order_id": "00000000-0000-4000-8000-000000000002",
        "event_type": "order_placed", "occurred_at": "2026-05-05T10:00:00Z", "amount_mad": "10.00", "category": "books",
        "city": "Town", "payment_method": "card", "customer_id": "cust-0000001",
    }
    return json.dumps(event | changes)


def test_bodies_written_by_hand(spark):
    good = _made_up_event()
    texts = {
        f"[{good}]": ("ok", [[]]),
        f"[{good}]]": ("malformed_json", []),
        f"[{good}] more": ("malformed_json", []),
        f"[{good}],[{good}]": ("malformed_json", []),
        "": ("malformed_json", []),
        "[]": ("ok", []),
        "{}": ("invalid_body", []),
        f'[{good[:-1]}, "city": "Other"}}]': ("ok", [[]]),  # a repeated key
        f"[{_made_up_event(event_id='00000000-0000-4000-8000-000000000001' + chr(10))}]": ("ok", [["event_id"]]),
        f"[{_made_up_event(occurred_at='2026-05-05T10:00:00Z' + chr(10))}]": ("ok", [["occurred_at"]]),
        f"[{_made_up_event(amount_mad='10.0000000000000000001')}]": ("ok", [["amount_mad"]]),
        f"[{_made_up_event(amount_mad='10.5000000000000000000')}]": ("ok", [[]]),
    }
    at = dt.datetime(2026, 5, 5, 11)
    rows = [(i, at, "/api/events/batch", "test", None, bytearray(t.encode())) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, REQUEST_BODIES)
    enveloped = ops.with_envelope(table)
    assert [r.outcome for r in enveloped.orderBy("body_id").collect()] == [outcome for outcome, _ in texts.values()]
    checked = ops.with_item_checks(ops.items(enveloped))
    failed = {}
    for r in checked.orderBy("body_id", "item_index").collect():
        failed.setdefault(r.body_id, []).append(list(r.failed_fields))
    assert [failed.get(i, []) for i in range(len(texts))] == [fields for _, fields in texts.values()]
    replies = {r.body_id: (r.accepted, r.rejected) for r in ops.reply(enveloped, checked).collect()}
    assert replies[list(texts).index("[]")] == (0, 0)


def test_micro_batches_hold_whole_bodies_up_to_the_cap(spark, small_dir):
    cap = 40
    events = dict(
        bodies.validate_json_items(spark, small_dir).groupBy("body_id").agg(F.count_if("valid")).collect()
    )
    arrivals = request_bodies(spark, small_dir).select("received_at", "body_id").collect()
    expected, current = [], None
    for at, body in sorted(r for r in arrivals if r.body_id in events):
        interval = at.replace(minute=0, second=0, microsecond=0)
        if interval != current or expected[-1][2] + events[body] > cap:
            expected.append([interval, 0, 0, body])
        current = interval
        expected[-1][1] += 1
        expected[-1][2] += events[body]
    got = bodies.micro_batch_ingest_sizes(spark, small_dir, cap, drain_seconds=3600)
    found = got.orderBy("interval", "batch_in_interval").select("interval", "bodies", "events", "first_body_id").collect()
    assert [list(r) for r in found] == expected


def test_packing_goes_on_across_rows_that_come_in_parts():
    def rows(*pairs):
        return pa.RecordBatch.from_pylist([{"interval": i, "body_id": 0, "events": n} for i, n in pairs])

    packed = bodies.pack_micro_batches(iter([rows((1, 3), (1, 2)), rows((1, 1), (2, 9), (2, 1)), rows((None, 5), (None, 1))]), 5)
    assert [n for r in packed for n in r.column("batch_in_interval").to_pylist()] == [0, 0, 1, 0, 1, 0, 1]
