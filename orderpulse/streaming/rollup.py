"""Streaming minute rollup over committed events.

Each commit of an ingest job is published as one small file: its minute partials,
which already count every event once, withdrawn ones with a minus.  A file appears in
one step and only after its commit, and a commit that was published isn't published
again, so a micro-batch of the ingest job that runs twice counts once.  Spark's
streaming aggregation adds the partials up per bucket, with a watermark longer than the
accepted event age: late events still update their own bucket, older state is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderpulse.functions.numbers import MONEY_SUM
from orderpulse.operators.rollup import BUCKET_KEY
from orderpulse.schema import BUCKET
from orderpulse.sources import store as tables
from orderpulse.streaming.updates import STATE_DELAY, newest_rows, run_updates

CHANGE = T.StructType([*BUCKET.fields, T.StructField("batch_id", T.LongType())])


def publish_commits(spark: SparkSession, root: str, changes: str) -> None:
    """Write the minute partials of every ingest commit that isn't in ``changes`` yet, one file for each.

    To be called before the days of a commit are compacted.
    """
    published = spark.createDataFrame([], "batch_id long")
    if tables.table_exists(spark, changes, ""):
        published = spark.read.schema(CHANGE).parquet(changes).select("batch_id").distinct()
    due = tables.commits(spark, root).where("batch_id >= 0").join(published, "batch_id", "left_anti")
    partials = tables.read_committed(spark, root, tables.MINUTE_BUCKETS, BUCKET)
    for (batch_id,) in due.select("batch_id").orderBy("batch_id").collect():
        rows = partials.where(F.col("batch_id") == batch_id).select(*CHANGE.fieldNames())
        rows.coalesce(1).write.mode("append").parquet(changes)


def streaming_buckets(changes: DataFrame) -> DataFrame:
    """Sums per bucket, for output in update mode.  A bucket that lost all its events comes out with a count of 0."""
    return changes.withWatermark("bucket", STATE_DELAY).groupBy(*BUCKET_KEY).agg(
        F.sum("event_count").cast("bigint").alias("event_count"),
        F.sum("amount_sum").cast(MONEY_SUM).alias("amount_sum"),
    )


def run_rollup_stream(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Bring the buckets under ``out`` up to the last commit of the ingest job at ``root``; returns them."""
    publish_commits(spark, root, f"{out}/changes")
    changes = spark.readStream.schema(CHANGE).parquet(f"{out}/changes")
    run_updates(streaming_buckets(changes), f"{out}/buckets", f"{out}/_checkpoint")
    return newest_rows(spark, f"{out}/buckets", BUCKET_KEY).where("event_count <> 0")
