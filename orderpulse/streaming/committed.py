"""Reads bounded by the last committed micro-batch.

A reader fixes the newest committed batch once, then every table it reads
(events, buckets, counters, dead letters) is restricted to batches up to
that bound, so a snapshot never claims a sequence number whose rows or
buckets it does not show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.operators.rows import one_row
from orderpulse.sources import store as tables


class CommittedReader:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        bound = tables.last_committed(spark, root).first()
        self.batch_id = bound["batch_id"]
        self.through_seq = bound["max_seq"]

    def events(self) -> DataFrame:
        return tables.read_events(self.spark, self.root, self.batch_id)

    def minute_buckets(self) -> DataFrame:
        return tables.read_buckets(self.spark, self.root, tables.MINUTE_BUCKETS, self.batch_id)

    def hour_buckets(self) -> DataFrame:
        return tables.read_buckets(self.spark, self.root, tables.HOUR_BUCKETS, self.batch_id)

    def stats(self) -> DataFrame:
        return tables.read_stats(self.spark, self.root, self.batch_id)

    def dead_letters(self) -> DataFrame:
        return tables.read_committed(self.spark, self.root, tables.DEAD_LETTERS, upto=self.batch_id)

    def summary(self) -> DataFrame:
        """One row tying the committed bound to what each table shows."""
        parts = [
            self.events().agg(F.count(F.lit(1)).alias("stored_events"), F.max("seq").alias("max_seq_seen")),
            self.minute_buckets().where(F.col("dimension") == "all").agg(
                F.sum("event_count").cast("bigint").alias("bucket_events")
            ),
            self.hour_buckets().where(F.col("dimension") == "all").agg(
                F.sum("event_count").cast("bigint").alias("hour_bucket_events")
            ),
            self.stats().agg(
                F.sum("accepted").cast("bigint").alias("accepted"), F.sum("rejected").cast("bigint").alias("rejected")
            ),
            self.dead_letters().agg(F.count(F.lit(1)).alias("dead_letters")),
        ]
        return one_row(*parts).select(
            F.lit(self.batch_id).cast("bigint").alias("committed_batch_id"),
            F.lit(self.through_seq).cast("bigint").alias("through_seq"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in (
                "stored_events", "bucket_events", "hour_bucket_events", "accepted", "rejected", "dead_letters"
            )],
            F.col("max_seq_seen").cast("bigint"),
        )
