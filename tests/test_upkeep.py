"""Taking over, compacting and expiring a written store."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from orderpulse.operators.rollup import minute_buckets
from orderpulse.plans import upkeep as plans
from orderpulse.plans.typed import ingest_typed_batch, new_rows_against_store
from orderpulse.schema import DEAD_LETTERS, EVENT_STORE
from orderpulse.session import run_dir
from orderpulse.sources import store as tables
from orderpulse.sources import upkeep
from orderpulse.sources.tables import event_store

NOW = datetime(2026, 3, 20, 6)


def event(seq: int, day: int, hour: int = 12, city: str = "Fes") -> tuple:
    """Made up for the test: an event of some day in March."""
    at = datetime(2026, 3, day, hour)
    id_ = f"00000000-0000-4000-8000-{seq:012d}"
    return (seq, id_, id_, "order_paid", at, at, Decimal("5.00"), "books", city, "card", "c")


def stored(spark, *events: tuple):
    return spark.createDataFrame(list(events), EVENT_STORE)


def files(root: str, table: str) -> dict[str, float]:
    """Data files of a table by path, with the time they were written."""
    return {
        os.path.join(at, name): os.path.getmtime(os.path.join(at, name))
        for at, _, names in os.walk(f"{root}/{table}") for name in names if name.endswith(".parquet")
    }


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_ingest_goes_on_after_taking_over(spark, small_dir):
    after = plans.ingest_after_backfill(spark, small_dir).persist()
    old = event_store(spark, small_dir)
    assert same(after.where("origin = 'backfill'").select(*old.columns), old)
    new = ingest_typed_batch(spark, small_dir).join(new_rows_against_store(spark, small_dir), ["event_id", "occurred_at", "stream_offset"])
    streamed = after.where("origin = 'stream'")
    columns = [c for c in after.columns if c not in ("seq", "origin")]
    assert same(streamed.select(*columns), new.select(*columns))
    rows = streamed.select("seq", "ingested_at").orderBy("seq").collect()
    assert rows[0].seq > old.agg({"seq": "max"}).first()[0] and len({r.seq for r in rows}) == len(rows)
    assert [r.ingested_at for r in rows] == sorted(r.ingested_at for r in rows)


def write_partials(spark, root: str, batch_id: int, *events: tuple) -> None:
    partials = minute_buckets(stored(spark, *events))
    for table in (tables.MINUTE_BUCKETS, tables.HOUR_BUCKETS):
        tables.write_rows(partials, root, table, batch_id)
    tables.write_commit(spark, root, batch_id)


def test_compaction_changes_no_bucket(spark, monkeypatch):
    root = run_dir(spark, "test_upkeep")
    for batch_id in range(3):
        write_partials(spark, root, batch_id, event(batch_id, 3), event(10 + batch_id, 4 + batch_id), event(20, 19))

    def buckets() -> list:
        return sorted(tables.read_buckets(spark, root, tables.MINUTE_BUCKETS).collect())

    def partials(day: int) -> int:
        return tables.read_committed(spark, root, tables.MINUTE_BUCKETS).where(f"day = '2026-03-{day:02}'").count()

    before = buckets()
    with monkeypatch.context() as stopped:  # everything is written, but the job stops before its marker
        stopped.setattr(tables, "write_commit", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upkeep.compact_buckets(spark, root, NOW)
    assert buckets() == before and partials(3) == 12
    upkeep.compact_buckets(spark, root, NOW)
    assert buckets() == before and partials(3) == 4 and partials(19) == 12
    once = files(root, "")
    upkeep.compact_buckets(spark, root, NOW)
    assert files(root, "") == once
    write_partials(spark, root, 3, event(30, 3))
    assert {r.event_count for r in tables.read_buckets(spark, root, tables.MINUTE_BUCKETS).where("day(bucket) = 3").collect()} == {4}
    upkeep.compact_buckets(spark, root, NOW)
    assert partials(3) == 4


def test_expiry_drops_old_days_and_leaves_the_rest_alone(spark):
    root = run_dir(spark, "test_upkeep")
    # with 8 days kept, rows before 6 o'clock on the 12th expire, and events of whole days up to the 11th
    days = [event(1, 1), event(2, 11), event(3, 12, hour=5), event(4, 12, hour=6), event(5, 19)]
    letters = [(i, datetime(2026, 3, d), "invalid_body", [], "x") for i, d in ((1, 11), (2, 12), (3, 13))]
    upkeep.take_over(stored(spark, *days), root, spark.createDataFrame(letters, DEAD_LETTERS))
    before = files(root, "")
    names = list(plans.REPORTED)
    report = {r.table_name: tuple(r)[1:] for r in plans.expiry_report(spark, root, NOW, names).collect()}
    assert report["event_store"] == (2, 3, datetime(2026, 3, 12, 5))
    assert report["dead_letter_archive"] == (2, 1, datetime(2026, 3, 13))
    assert report["minute_buckets"] == (12, 8, datetime(2026, 3, 12, 6))
    assert report["ingest_counters"] == (5, 3, datetime(2026, 3, 12, 6))
    assert report["hour_buckets"] == (0, 20, datetime(2026, 3, 1, 12))
    after = files(root, "")
    kept = {f: t for f, t in before.items() if f in after}
    assert all(after[f] == t for f, t in kept.items())
    gone = {date.fromisoformat(f.split("day=")[1][:10]) for f in set(before) - set(after)}
    assert gone == {date(2026, 3, d) for d in (1, 11, 12)}
    again = plans.expiry_report(spark, root, NOW, names).collect()
    assert {r.rows_removed for r in again} == {0} and files(root, "") == after


def test_folders_of_other_runs_are_not_deleted(spark, monkeypatch):
    root = run_dir(spark, "test_upkeep")
    upkeep.take_over(stored(spark, event(1, 1), event(2, 19)), root)
    before = files(root, tables.EVENTS)
    monkeypatch.setattr(tables, "made_here", lambda path: False)
    upkeep.expire(spark, root, NOW)
    assert [r.seq for r in tables.read_events(spark, root).collect()] == [2]
    assert files(root, tables.EVENTS) == before


def test_raw_events_outlive_the_accepted_age():
    with pytest.raises(ValueError):
        upkeep.check_retention_settings(timedelta(days=7))
