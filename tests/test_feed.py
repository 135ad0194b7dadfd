"""The live feed equals merging its messages one after the other."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from orderpulse.operators.feed import feed_messages, merge_feed, positioned
from orderpulse.schema import EVENT_STORE

START = datetime(2026, 3, 1)


def test_feed_equals_merging_message_by_message(spark):
    chance = random.Random(9)
    # made up for the test: ids repeat, at other times, in the same and in later messages
    rows = [
        (seq, f"e{chance.randrange(60)}", "o", "order_paid", START, START + timedelta(minutes=seq // 17),
         Decimal("1.50"), "toys", f"c{seq}", "card", "hidden")
        for seq in range(400)
    ]
    events = spark.createDataFrame(rows, EVENT_STORE).withColumnRenamed("ingested_at", "minute")
    feed: list[tuple] = []
    for minute in sorted({r[5] for r in rows}):
        message = [r for r in reversed(rows) if r[5] == minute][:12]
        merged = {}
        for row in [*message, *feed]:
            merged.setdefault(row[1], row)
        feed = list(merged.values())[:20]
    found = positioned(merge_feed(feed_messages(events, "minute"), 20)).orderBy("position").collect()
    assert [(r.event_id, r.city) for r in found] == [(r[1], r[8]) for r in feed]
    assert [r.position for r in found] == list(range(1, 21)) and "customer_id" not in found[0]
