"""Typed delivery validation, dedup and counters agree with their plain SQL."""

from __future__ import annotations

import pytest

from orderpulse.plans import typed

QUERIES = [
    "validate_typed_events",
    "dedup_first_arrival",
    "delivery_duplicate_stats",
    "new_rows_against_store",
    "ingest_counters",
    "ingest_health_by_minute",
    "late_event_routing",
    "storage_constraint_check",
]


def test_commit_sequence_follows_first_arrival(spark, sf_dir):
    seq = typed.commit_sequence_numbers(spark, sf_dir)
    rows = typed.ingest_typed_batch(spark, sf_dir).join(seq, ["event_id", "occurred_at"]).collect()
    assert len({r.seq for r in rows}) == len(rows)
    by_seq = [(r.ingested_at, r.stream_offset) for r in sorted(rows, key=lambda r: r.seq)]
    assert by_seq == sorted(by_seq)
