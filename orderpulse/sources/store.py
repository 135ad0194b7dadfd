"""Written tables of the pipeline: stored events, bucket partials, counters,
dead letters and commit markers.

Every table is partitioned by a UTC day and by the batch that wrote the rows.  A
batch writes its tables first and its commit marker last, in one file, so readers,
who accept marked batches only, see all of a batch or nothing.  Batches from the
ingest stream are numbered from 0 and add rows.  Maintenance batches have negative
numbers and put their rows in place of older ones: their marker names a table, a
range of days and the last ingest batch that they replace.  Compaction, expiry and
the take-over of an existing store all work this way.  Partitions that were replaced
are no longer read; those that this process wrote itself are also deleted.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderpulse.config import RATE_WINDOW_SECONDS
from orderpulse.functions.time import utc_day
from orderpulse.operators.rollup import merge_partials
from orderpulse.operators.rows import one_row
from orderpulse.schema import BUCKET
from orderpulse.session import made_here

EVENTS = "events"
WITHDRAWN = "withdrawn_events"
MINUTE_BUCKETS = "agg_minute"
HOUR_BUCKETS = "agg_hour"
STATS = "ingest_stats_minute"
DEAD_LETTERS = "dead_letters"
COMMITS = "_commits"

# The time column that gives each table's day, and the partition columns before the batch.
DAY_OF = {
    EVENTS: "occurred_at", WITHDRAWN: "occurred_at", MINUTE_BUCKETS: "bucket", HOUR_BUCKETS: "bucket",
    STATS: "bucket", DEAD_LETTERS: "received_at",
}
PARTITIONS = {t: ("dimension", "day") if t in (MINUTE_BUCKETS, HOUR_BUCKETS) else ("day",) for t in DAY_OF}

MAX_RECORDS_PER_FILE = 5_000_000
# A day before all others.
FIRST_DAY = date(1900, 1, 1)

#: The batch that takes over an existing store; other maintenance batches have smaller numbers, newer ones the smallest.
TAKEN_OVER = -1

COMMIT_SCHEMA = (
    "max_seq long, inserted long, committed_at timestamp, first_arrival timestamp, newest_event_at timestamp,"
    " arrivals array<struct<second: timestamp, events: long>>,"
    " replaces array<struct<table: string, first: date, last: date, upto: long>>, batch_id long"
)


@dataclass(frozen=True)
class Replaced:
    """Days of a table, first to last, whose rows up to an ingest batch gave way to those of a maintenance batch."""

    table: str
    first: date
    last: date
    upto: int


def _overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    (
        df.write.mode("overwrite")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def write_rows(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    """Rows of one batch.  A batch that runs again replaces what it wrote before."""
    out = df.withColumn("day", utc_day(F.col(DAY_OF[table]))).withColumn("batch_id", F.lit(batch_id).cast("long"))
    if batch_id < 0 or table in (MINUTE_BUCKETS, HOUR_BUCKETS):
        # few files for each partition; adaptive execution splits large partitions over tasks
        out = out.hint("rebalance", *[F.col(c) for c in PARTITIONS[table]])
    _overwrite_partitions(out, f"{root}/{table}", *PARTITIONS[table], "batch_id")


def write_commit(
    spark: SparkSession, root: str, batch_id: int, events: DataFrame | None = None, withdrawn: int = 0,
    replaces: Sequence[Replaced] = (),
) -> None:
    """Commit marker of one batch, written after all of its tables.

    It sums up the new ``events``, so that readers who want to know how far the store has
    come needn't read them: their number less ``withdrawn`` ones, the largest sequence
    number, the first arrival, the newest event time, and the arrivals of the last seconds.
    """
    events = spark.createDataFrame([], "seq long, occurred_at timestamp, ingested_at timestamp") if events is None else events
    second = F.timestamp_seconds(F.ceil(F.unix_micros("ingested_at") / 1_000_000))
    per_second = events.groupBy(second.alias("second")).agg(
        F.count(F.lit(1)).alias("events"), F.max("seq").alias("max_seq"), F.min("ingested_at").alias("first_arrival"),
        F.max("occurred_at").alias("newest_event_at"),
    )
    newest = per_second.orderBy(F.desc("second")).limit(RATE_WINDOW_SECONDS)
    places = F.array(*[
        F.struct(F.lit(r.table).alias("table"), F.lit(r.first).alias("first"), F.lit(r.last).alias("last"), F.lit(r.upto).cast("long").alias("upto"))
        for r in replaces
    ]) if replaces else F.array().cast("array<struct<table: string, first: date, last: date, upto: long>>")
    marker = one_row(
        per_second.agg(
            F.max("max_seq").alias("max_seq"), (F.coalesce(F.sum("events"), F.lit(0)) - withdrawn).alias("inserted"),
            F.current_timestamp().alias("committed_at"), F.min("first_arrival").alias("first_arrival"),
            F.max("newest_event_at").alias("newest_event_at"),
        ),
        newest.agg(F.collect_list(F.struct("second", "events")).alias("arrivals")),
    ).select("*", places.alias("replaces"), F.lit(batch_id).cast("long").alias("batch_id"))
    _overwrite_partitions(marker.coalesce(1), f"{root}/{COMMITS}", "batch_id")


def file_system(spark: SparkSession, path: str):
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def table_exists(spark: SparkSession, root: str, table: str) -> bool:
    files, at = file_system(spark, f"{root}/{table}")
    return files.exists(at)


def commits(spark: SparkSession, root: str) -> DataFrame:
    if not table_exists(spark, root, COMMITS):
        return spark.createDataFrame([], COMMIT_SCHEMA)
    return spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/{COMMITS}")


def is_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    return not commits(spark, root).where(F.col("batch_id") == batch_id).isEmpty()


def last_committed(spark: SparkSession, root: str) -> DataFrame:
    """One row: the newest ingest batch (TAKEN_OVER if there is none yet) and the largest committed sequence number."""
    return commits(spark, root).agg(F.max("batch_id").alias("batch_id"), F.max("max_seq").alias("max_seq"))


def new_maintenance_batch() -> int:
    """A number below those of all earlier maintenance batches, also of ones that were stopped."""
    return -time.time_ns() // 1000


def replacements(spark: SparkSession, root: str, table: str) -> list[tuple[int, Replaced]]:
    """What maintenance batches replaced in a table; one entry for each run and range of days.

    Entries that lie within a newer one are left out, so there are about as many as days
    since the last expiry.
    """
    rows = commits(spark, root).where("batch_id < 0").select("batch_id", F.explode("replaces").alias("r"))
    found: list[tuple[int, Replaced]] = []
    for r in rows.where(F.col("r.table") == table).select("batch_id", "r.*").orderBy("batch_id").collect():
        if not any(f.first <= r.first and r.last <= f.last and r.upto <= f.upto for _, f in found):
            found.append((r.batch_id, Replaced(r.table, r.first, r.last, r.upto)))
    return found


def live(replaced: list[tuple[int, Replaced]]) -> Column:
    """Condition for rows that no maintenance batch replaced.

    It reads partition columns only, so Spark doesn't open the files of other partitions.
    """
    batch, kept = F.col("batch_id"), F.lit(True)
    for by, r in replaced:
        newer = F.when(batch >= 0, batch > r.upto).otherwise(batch <= by)
        kept = kept & (~F.col("day").between(F.lit(r.first), F.lit(r.last)) | newer)
    return kept


def _read(spark: SparkSession, path: str) -> DataFrame:
    """A written table.  Batch numbers are long, also where all that exist would fit into an int."""
    found = spark.read.parquet(path).schema
    long_ = [T.StructField(f.name, T.LongType()) if f.name == "batch_id" else f for f in found]
    return spark.read.schema(T.StructType(long_)).parquet(path)


def read_committed(
    spark: SparkSession, root: str, table: str, schema=None, upto: int | None = None
) -> DataFrame:
    """Rows of a written table that count: committed, not replaced, and from ingest
    batches up to ``upto`` if given.  The markers are one small row for each batch."""
    if not table_exists(spark, root, table):
        if schema is None:
            raise FileNotFoundError(f"{root}/{table}")
        return spark.createDataFrame([], schema)
    rows = _read(spark, f"{root}/{table}").where(live(replacements(spark, root, table)))
    marked = commits(spark, root).select("batch_id")
    if upto is not None:
        rows, marked = rows.where(F.col("batch_id") <= upto), marked.where(F.col("batch_id") <= upto)
    return rows.join(marked, "batch_id", "left_semi")


def read_events(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    """Stored events without those withdrawn because an earlier arrival came in later."""
    events = read_committed(spark, root, EVENTS, upto=upto)
    if not table_exists(spark, root, WITHDRAWN):
        return events
    gone = read_committed(spark, root, WITHDRAWN, upto=upto).select("day", "seq")
    return events.join(gone, ["day", "seq"], "left_anti")


def read_buckets(spark: SparkSession, root: str, table: str, upto: int | None = None) -> DataFrame:
    """Final buckets: committed partials summed per key."""
    return merge_partials(read_committed(spark, root, table, BUCKET, upto))


def read_stats(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    """Accepted, duplicate and rejected events of each ingest minute."""
    return read_committed(spark, root, STATS, upto=upto).groupBy("bucket").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("accepted", "duplicates", "rejected")]
    )


def delete_replaced(spark: SparkSession, root: str, table: str) -> int:
    """Delete partition folders that are no longer read; returns how many.

    Only folders that this process wrote itself are deleted.  Those of an older store
    stay, unread, until whoever owns the storage removes them.
    """
    if not made_here(root):
        return 0
    replaced = replacements(spark, root, table)
    pattern = "/".join(f"{c}=*" for c in (*PARTITIONS[table], "batch_id"))
    files, at = file_system(spark, f"{root}/{table}/{pattern}")
    gone = 0
    for status in files.globStatus(at) or []:
        folder = status.getPath()
        batch, day = int(folder.getName().split("=")[1]), date.fromisoformat(folder.getParent().getName().split("=")[1])
        if any(r.first <= day <= r.last and (batch <= r.upto if batch >= 0 else batch > by) for by, r in replaced):
            files.delete(folder, True)
            gone += 1
    return gone
