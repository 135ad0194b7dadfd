"""Deduplication of typed deliveries in the state of a streaming query.

The state holds the first arrival of each (event_id, occurred_at).  An event that is
delivered again changes nothing; one whose earlier delivery comes in later is emitted
again with the values of that delivery.  State is dropped once no valid delivery of
its key can arrive any more, so its size depends on the rate of events and not on the
length of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.operators import typed
from orderpulse.schema import ORDER_EVENTS
from orderpulse.streaming.ingest import parquet_stream
from orderpulse.streaming.updates import STATE_DELAY, newest_rows, run_updates

KEYS = ("event_id", "occurred_at")


def first_arrival_stream(deliveries: DataFrame) -> DataFrame:
    """First arrivals of valid deliveries, for output in update mode."""
    valid = typed.with_validation(deliveries).where("valid")
    rows = typed.normalised(valid).withWatermark("occurred_at", STATE_DELAY)
    return typed.first_arrivals(rows, list(KEYS), ["ingested_at", "stream_offset"]).select(*typed.STORED_COLUMNS)


class DedupJob:
    """Reads deliveries as a stream; keeps first arrivals, and rejected deliveries apart, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def run(self, source_path: str, max_files_per_trigger: int | None = None) -> None:
        """Take in what has come since the last run; a job that was stopped goes on from its checkpoints."""

        def source() -> DataFrame:
            return parquet_stream(self.spark, source_path, ORDER_EVENTS, max_files_per_trigger)

        rejected = typed.with_validation(source()).where(~F.col("valid")).drop("valid")
        rejects = rejected.writeStream.option("checkpointLocation", f"{self.root}/_rejects").trigger(availableNow=True)
        rejects.start(f"{self.root}/rejected", format="parquet").awaitTermination()
        run_updates(first_arrival_stream(source()), f"{self.root}/events", f"{self.root}/_events")

    def events(self) -> DataFrame:
        return newest_rows(self.spark, f"{self.root}/events", KEYS).select(*typed.STORED_COLUMNS)

    def rejected(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/rejected")
