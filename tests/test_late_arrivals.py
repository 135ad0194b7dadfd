"""Deliveries that come in out of order, in several files, or more than once."""

from __future__ import annotations

import itertools
import json
import os
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest
from orderpulse.schema import ORDER_EVENTS
from orderpulse.session import run_dir
from orderpulse.streaming.dedup import DedupJob

NOON = datetime(2026, 3, 1, 12)


def delivery(event: int, minute: int, city: str, offset: int, amount: str = "10.00", occurred: datetime = NOON) -> tuple:
    """Made up for the test: one delivery that arrives some minutes after noon."""
    id_ = f"00000000-0000-4000-8000-{event:012d}"
    at = NOON + timedelta(minutes=minute)
    return (id_, id_, "order_placed", occurred, Decimal(amount), "books", city, "card", "c", at, offset)


FILES = {
    "early": [delivery(1, 0, "Rabat", 1), delivery(2, 1, "Fes", 2), delivery(3, 1, "Fes", 3, amount="-1")],
    "late": [delivery(1, 5, "Agadir", 11, amount="99.00"), delivery(1, 0, "Safi", 12), delivery(4, 6, "Fes", 13)],
    "again": [delivery(2, 1, "Fes", 2), delivery(2, 0, "Taza", 1, amount="7.00"), delivery(4, 7, "Taza", 21)],
}


def run_files(spark, job, source: str, names) -> None:
    """One file after the other, as separate runs of the same job."""
    for name in names:
        rows = spark.createDataFrame(FILES[name], ORDER_EVENTS)
        rows.coalesce(1).write.mode("append").parquet(source)
        job.run(source)


@pytest.mark.parametrize("order", list(itertools.permutations(FILES))[::2])
def test_streaming_state_keeps_the_first_arrival(spark, order):
    root = run_dir(spark, "test_dedup")
    for name in order:  # a new job each time, going on from the checkpoints of the last
        run_files(spark, DedupJob(spark, root), f"{root}/in", [name])
    stored = {(int(r.event_id[-2:]), r.city) for r in DedupJob(spark, root).events().collect()}
    assert stored == {(1, "Rabat"), (2, "Taza"), (4, "Fes")}
    assert [r.failed_fields for r in DedupJob(spark, root).rejected().collect()] == [["amount_mad"]]


def test_state_outlives_the_accepted_age(spark, monkeypatch):
    root = run_dir(spark, "test_age")
    job = DedupJob(spark, root)
    week = 7 * 24 * 60
    monkeypatch.setitem(FILES, "old", [delivery(5, 0, "Rabat", 1)])
    monkeypatch.setitem(FILES, "new", [delivery(6, week, "Fes", 2, occurred=NOON + timedelta(days=7, minutes=5))])
    monkeypatch.setitem(FILES, "resent", [delivery(5, week, "Agadir", 3)])
    run_files(spark, job, f"{root}/in", ["old", "new", "resent"])
    assert {r.city for r in job.events().collect()} == {"Rabat", "Fes"}
