"""Queries that write a store, keep it up and report on it: backfill, expiry, compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.functions.time import ts_lit
from orderpulse.operators.rollup import BUCKET_KEY
from orderpulse.schema import EVENT_STORE
from orderpulse.session import run_dir
from orderpulse.sources import store as tables
from orderpulse.sources import upkeep
from orderpulse.sources.tables import dead_letters, event_store, table_path
from orderpulse.streaming.ingest import EVENT_COLUMNS, IngestJob

RETENTION_NOW = "2026-05-14 00:00:00"
# Names under which the expiry reports list the written tables.
REPORTED = {
    tables.EVENTS: "event_store",
    tables.DEAD_LETTERS: "dead_letter_archive",
    tables.MINUTE_BUCKETS: "minute_buckets",
    tables.STATS: "ingest_counters",
    tables.HOUR_BUCKETS: "hour_buckets",
}


def backfill_day_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event store copied into a table partitioned by UTC day, with its sequence numbers."""
    root = run_dir(spark, "backfill")
    upkeep.take_over(event_store(spark, data_dir), root)
    return tables.read_events(spark, root).select(*EVENT_STORE.fieldNames(), "day")


def ingest_after_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole store after taking over the event store and streaming the typed deliveries into it."""
    job = IngestJob(spark, run_dir(spark, "ingest_after_backfill"), "typed")
    upkeep.take_over(event_store(spark, data_dir), job.root)
    job.run(table_path(data_dir, "order_events"))
    origin = F.when(F.col("batch_id") == tables.TAKEN_OVER, "backfill").otherwise("stream")
    return tables.read_events(spark, job.root).select(
        "seq", origin.alias("origin"), *[c for c in EVENT_COLUMNS if c != "seq"]
    )


def _rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Rows of a written table as readers see them."""
    if table in (tables.MINUTE_BUCKETS, tables.HOUR_BUCKETS):
        return tables.read_buckets(spark, root, table)
    if table == tables.STATS:
        return tables.read_stats(spark, root)
    return tables.read_events(spark, root) if table == tables.EVENTS else tables.read_committed(spark, root, table)


def expiry_report(spark: SparkSession, root: str, now: str, names: list[str]) -> DataFrame:
    """Expire written tables; per table the rows removed and kept and the oldest row kept.

    Rows are counted before, by the cutoff, and the kept ones once more afterwards.
    """
    before = {}
    for table in names:
        expired = F.col(tables.DAY_OF[table]) < ts_lit(upkeep.cutoff(table, now))
        before[table] = _rows(spark, root, table).agg(F.count_if(expired), F.count(F.lit(1))).first()
    upkeep.expire(spark, root, now)
    reports = []
    for table in names:
        kept = _rows(spark, root, table).agg(F.count(F.lit(1)).alias("rows_kept"), F.min(tables.DAY_OF[table]).alias("oldest_kept"))
        removed = before[table][1] - F.col("rows_kept")
        reports.append(kept.select(F.lit(REPORTED[table]).alias("table_name"), removed.alias("rows_removed"), "rows_kept", "oldest_kept"))
    report = reports[0]
    for other in reports[1:]:
        report = report.unionByName(other)
    return report


def _store_to_expire(spark: SparkSession, data_dir: str) -> str:
    root = run_dir(spark, "retention")
    upkeep.take_over(event_store(spark, data_dir), root, dead_letters(spark, data_dir))
    return root


def retention_job(spark: SparkSession, data_dir: str, now: str = RETENTION_NOW) -> DataFrame:
    """Expire stored events by whole day and dead letters by row; counts per table.

    Buckets and counters of the same store expire as well, each by its own age.
    """
    upkeep.check_retention_settings()
    root = _store_to_expire(spark, data_dir)
    return expiry_report(spark, root, now, [tables.EVENTS, tables.DEAD_LETTERS]).drop("oldest_kept")


def aggregate_retention_job(spark: SparkSession, data_dir: str, now: str = RETENTION_NOW) -> DataFrame:
    """Expire minute buckets, ingest counters and hour buckets, while the raw events behind them expire too."""
    root = _store_to_expire(spark, data_dir)
    return expiry_report(spark, root, now, [tables.MINUTE_BUCKETS, tables.STATS, tables.HOUR_BUCKETS])


def compaction_report(spark: SparkSession, root: str, now: str) -> DataFrame:
    """Compact the buckets at ``root``; per grain, dimension and day the partial rows before and after.

    Raises an error if any bucket reads differently afterwards.
    """
    grains = {"minute": tables.MINUTE_BUCKETS, "hour": tables.HOUR_BUCKETS}

    def partials(count: str) -> DataFrame:
        found = [
            tables.read_committed(spark, root, table).groupBy(F.lit(grain).alias("grain"), "dimension", "day").agg(
                F.count(F.lit(1)).alias(count), F.sum("event_count").alias("event_count"),
                F.sum("amount_sum").cast("decimal(18,2)").alias("amount_sum"),
            )
            for grain, table in grains.items()
        ]
        return found[0].unionByName(found[1])

    def buckets(copy: str) -> DataFrame:
        found = [tables.read_buckets(spark, root, table).withColumn("grain", F.lit(g)) for g, table in grains.items()]
        found[0].unionByName(found[1]).write.parquet(f"{copies}/{copy}")
        return spark.read.parquet(f"{copies}/{copy}")

    copies = run_dir(spark, "compaction")
    partials("rows_before").drop("event_count", "amount_sum").write.parquet(f"{copies}/counts")
    before = buckets("before")
    upkeep.compact_buckets(spark, root, now)
    signed = before.withColumn("side", F.lit(1)).unionByName(buckets("after").withColumn("side", F.lit(-1)))
    differing = signed.groupBy("grain", *BUCKET_KEY, "event_count", "amount_sum").agg(F.sum("side").alias("side"))
    if not differing.where("side <> 0").isEmpty():
        raise RuntimeError(f"buckets under {root} changed while they were compacted")
    return partials("rows_after").join(spark.read.parquet(f"{copies}/counts"), ["grain", "dimension", "day"]).select(
        "grain", "dimension", "day", (F.col("day") < F.lit(upkeep.closed_before(now))).alias("closed"),
        "rows_before", "rows_after", "event_count", "amount_sum",
    )
