"""Sending dead letters again: rejected items may have become acceptable since.

An event whose time lay too far ahead of the clock is valid some hours later.  Items
are taken from the request bodies, because a dead letter keeps only the start of a long
one, and are checked as if they arrived now.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.time import as_utc, ts_lit
from orderpulse.operators import bodies as ops
from orderpulse.session import run_dir
from orderpulse.sources import store as tables
from orderpulse.streaming.ingest import BatchParts, IngestJob

KEY = ["event_id", "occurred_at"]
PLACE = ["body_id", "item_index"]


def replay_dead_letters(job: IngestJob, bodies: DataFrame, now: str | datetime) -> DataFrame:
    """Check every dead letter of ``bodies`` again and add what has become valid to the job's store.

    Returns one row per dead letter: its ``outcome`` (unusable, invalid, duplicate or
    stored), the fields that still fail, and the key of the event if it is valid now.
    Events that the store holds, or that an earlier dead letter brings, are duplicates; a
    second run stores nothing.
    """
    spark = job.spark
    enveloped = ops.with_envelope(bodies)
    first_check = ops.with_item_checks(ops.items(enveloped))
    item_columns = ops.items(enveloped).columns
    again = ops.with_item_checks(
        first_check.where(~F.col("valid")).select(
            *[ts_lit(as_utc(now)).alias(c) if c == "received_at" else F.col(c) for c in item_columns],
            F.col("received_at").alias("first_received_at"),
        )
    )
    root = run_dir(spark, "dead_letter_replay")
    again.drop("item").write.parquet(f"{root}/checked")
    checked = spark.read.parquet(f"{root}/checked")
    passing = checked.where("valid")

    # the earliest dead letter of each event stands for it
    stand_in = passing.withColumn("received_at", F.col("first_received_at"))
    firsts = ops.stored_rows(stand_in).withColumn("ingested_at", ts_lit(as_utc(now)))
    known = tables.read_events(spark, job.root).select(*KEY)
    firsts.join(known, KEY, "left_anti").write.parquet(f"{root}/new")
    new = spark.read.parquet(f"{root}/new")

    candidates = new.withColumnsRenamed({"body_id": "arrived_by", "item_index": "arrived_item"})
    arrivals = new.select(F.col("ingested_at").alias("at"), *KEY)
    letters = ops.item_dead_letters(checked.where(F.lit(False)).withColumn("item_text", F.lit("")))
    if not new.isEmpty():
        job.store(lambda keep: BatchParts(candidates, arrivals, letters), tables.new_maintenance_batch())

    stored = new.select(*PLACE, F.lit(True).alias("stored"))
    items = checked.join(stored, PLACE, "left").select(
        *PLACE, F.when(~F.col("valid"), "invalid").when(F.col("stored"), "stored").otherwise("duplicate").alias("outcome"),
        "failed_fields", *[F.when(F.col("valid"), F.col(f"_{c}")).alias(c) for c in KEY],
    )
    unusable = ops.body_dead_letters(enveloped).select(
        *PLACE, F.lit("unusable").alias("outcome"), "failed_fields",
        F.lit(None).cast("string").alias("event_id"), F.lit(None).cast("timestamp").alias("occurred_at"),
    )
    return items.unionByName(unusable)
