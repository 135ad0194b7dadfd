"""Upkeep of the written tables: taking over an existing store, compaction and expiry.

Each job is one maintenance batch (see :mod:`.store`).  It changes what readers see in
one step, with its commit marker; if it is stopped before, nothing has changed, and it
can simply be run again.  A job that finds nothing to do commits nothing.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.config import (
    DEAD_LETTER_RETENTION,
    HOUR_BUCKET_RETENTION,
    MAX_EVENT_AGE,
    MAX_FUTURE_SKEW,
    MINUTE_BUCKET_RETENTION,
    RAW_RETENTION,
    STATS_RETENTION,
)
from orderpulse.functions.time import MINUTE, as_utc, floor_to, ts_lit
from orderpulse.operators.rollup import hour_buckets, merge_partials, minute_buckets
from orderpulse.sources import store as tables
from orderpulse.sources.store import DAY_OF, FIRST_DAY, Replaced

# How long rows of each table are kept.  Raw events go by whole days, the others by row.
RETENTION = {
    tables.EVENTS: RAW_RETENTION,
    tables.WITHDRAWN: RAW_RETENTION,
    tables.DEAD_LETTERS: DEAD_LETTER_RETENTION,
    tables.MINUTE_BUCKETS: MINUTE_BUCKET_RETENTION,
    tables.STATS: STATS_RETENTION,
    tables.HOUR_BUCKETS: HOUR_BUCKET_RETENTION,
}
WHOLE_DAYS = (tables.EVENTS, tables.WITHDRAWN)


def take_over(events: DataFrame, root: str, letters: DataFrame | None = None) -> None:
    """Start a store at ``root`` with the events of another one, sequence numbers included.

    Buckets and counters are worked out anew; ``letters`` are the other store's dead
    letters.  An ingest job at the same root goes on numbering above the largest ``seq``
    and doesn't store these events again.  Taking over twice changes nothing.
    """
    spark = events.sparkSession
    if tables.is_committed(spark, root, tables.TAKEN_OVER):
        return
    arrivals = events.select(F.col("ingested_at").alias("at"), F.lit(1).alias("a"), F.lit(0).alias("r"))
    if letters is not None:
        tables.write_rows(letters, root, tables.DEAD_LETTERS, tables.TAKEN_OVER)
        arrivals = arrivals.unionByName(letters.select(F.col("received_at").alias("at"), F.lit(0).alias("a"), F.lit(1).alias("r")))
    stats = arrivals.groupBy(floor_to(F.col("at"), MINUTE).alias("bucket")).agg(
        F.sum("a").alias("accepted"), F.lit(0).cast("long").alias("duplicates"), F.sum("r").alias("rejected")
    )
    unplaced = events.withColumns({"arrived_by": F.lit(None).cast("long"), "arrived_item": F.lit(None).cast("int")})
    for table, rows in (
        (tables.EVENTS, unplaced), (tables.MINUTE_BUCKETS, minute_buckets(events)),
        (tables.HOUR_BUCKETS, hour_buckets(events)), (tables.STATS, stats),
    ):
        tables.write_rows(rows, root, table, tables.TAKEN_OVER)
    tables.write_commit(spark, root, tables.TAKEN_OVER, events)


def _ranges(days: Iterable[date]) -> list[tuple[date, date]]:
    """First and last day of each run of consecutive days."""
    found: list[tuple[date, date]] = []
    for day in sorted(days):
        if found and day - found[-1][1] == timedelta(days=1):
            found[-1] = (found[-1][0], day)
        else:
            found.append((day, day))
    return found


def _last_ingest_batch(spark: SparkSession, root: str) -> int:
    newest = tables.last_committed(spark, root).first()["batch_id"]
    return -1 if newest is None else newest


def closed_before(now: str | datetime) -> date:
    """Days before this one get no more events: they ended longer ago than the accepted age."""
    return (as_utc(now) - MAX_EVENT_AGE).date()


def compact_buckets(spark: SparkSession, root: str, now: str | datetime) -> None:
    """Add up the partials that commits left for closed days: one partition for each dimension and day.

    Days that were compacted before and got nothing new stay as they are.  Partials that
    still come in for a compacted day count as well, and the next run adds them.
    """
    upto, by = _last_ingest_batch(spark, root), tables.new_maintenance_batch()
    replaced = []
    for table in (tables.MINUTE_BUCKETS, tables.HOUR_BUCKETS):
        closed = tables.read_committed(spark, root, table).where(F.col("day") < F.lit(closed_before(now)))
        wrote = closed.groupBy("day").agg(F.min("batch_id").alias("first"), F.max("batch_id").alias("last"))
        # one row a day: those that anything but a single compaction has written
        due = [r.day for r in wrote.where((F.col("first") != F.col("last")) | (F.col("last") >= tables.TAKEN_OVER)).collect()]
        if due:
            tables.write_rows(merge_partials(closed.where(F.col("day").isin(due))), root, table, by)
            replaced += [Replaced(table, first, last, upto) for first, last in _ranges(due)]
    _commit(spark, root, by, replaced)


def _commit(spark: SparkSession, root: str, by: int, replaced: list[Replaced]) -> None:
    if replaced:
        tables.write_commit(spark, root, by, replaces=replaced)
        for table in {r.table for r in replaced}:
            tables.delete_replaced(spark, root, table)


def cutoff(table: str, now: str | datetime) -> datetime:
    """Rows before this time have expired; of events, all of a day once the whole day has."""
    kept_from = as_utc(now) - RETENTION[table]
    return kept_from.replace(hour=0, minute=0, second=0, microsecond=0) if table in WHOLE_DAYS else kept_from


def check_retention_settings(raw_retention: timedelta = RAW_RETENTION) -> None:
    """Raw events must outlive the accepted event age, or dedup could accept a re-delivery."""
    if raw_retention <= MAX_EVENT_AGE + MAX_FUTURE_SKEW:
        raise ValueError(f"raw retention {raw_retention} must exceed the accepted event age {MAX_EVENT_AGE}")


def expire(spark: SparkSession, root: str, now: str | datetime, names: Iterable[str] = tuple(RETENTION)) -> None:
    """Remove expired rows from the written tables, each by its own age.

    Partitions of expired days are dropped without being read.  Only the day on which
    the cutoff falls is written again, without its expired rows.
    """
    check_retention_settings()
    upto, by = _last_ingest_batch(spark, root), tables.new_maintenance_batch()
    replaced = []
    for table in names:
        if not tables.table_exists(spark, root, table):
            continue
        limit = cutoff(table, now)
        rows = tables.read_committed(spark, root, table)
        day, at = F.col("day"), F.col(DAY_OF[table])
        last = limit.date() - timedelta(days=1)
        split = rows.where(day == F.lit(limit.date()))
        if not split.where(at < ts_lit(limit)).isEmpty():
            last = limit.date()
            tables.write_rows(split.where(at >= ts_lit(limit)), root, table, by)
        elif rows.where(day <= F.lit(last)).isEmpty():
            continue
        replaced.append(Replaced(table, FIRST_DAY, last, upto))
    _commit(spark, root, by, replaced)
