"""Load-test reports: first covering snapshot per batch, latency percentiles, throughput."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.functions.time import diff_ms, diff_seconds
from orderpulse.operators.quantiles import approx_quantiles, exact_quantiles
from orderpulse.operators.running import MIN, running
from orderpulse.sources.tables import batch_acks, snapshot_frames

# Sequence numbers whose batches and frames one task orders; by time it orders a second.
SLICE_NUMBERS = 100_000

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def _acknowledged(acks: DataFrame) -> DataFrame:
    return acks.where((F.col("http_status") == 202) & F.col("through_seq").isNotNull())


def covering_frames(acks: DataFrame, frames: DataFrame) -> DataFrame:
    """For each acknowledged batch, the first frame received after the ack whose
    through_seq covers the batch's commit.

    No pairing of acks with frames: acks and frames of a run are unioned and
    a running minimum over frames ordered by through_seq (descending) gives,
    per ack, the earliest frame covering its sequence; a second running
    minimum ordered by receive time gives the earliest frame after the ack.
    Because through_seq never decreases within a run, the later of the two
    is the first frame meeting both conditions.
    """
    a = _acknowledged(acks).select(
        "ack_id", "run_id", "sent_at", "acked_at", F.col("through_seq").alias("seq")
    )
    f = frames.select("run_id", "frame_id", "received_at", "through_seq")
    frame_key = F.struct(F.col("received_at").alias("r"), F.col("frame_id").alias("f"))

    def earliest_frame(ack_value: str, frame_value: str, slice_: Column, name: str) -> DataFrame:
        rows = a.select(
            "run_id", "ack_id", F.col(ack_value).alias("_k"), F.lit(1).alias("_is_ack"),
            F.lit(None).cast("struct<r:timestamp,f:bigint>").alias("_fk"),
        ).unionByName(
            f.select(
                "run_id", F.lit(None).cast("bigint").alias("ack_id"), F.col(frame_value).alias("_k"),
                F.lit(0).alias("_is_ack"), frame_key.alias("_fk"),
            )
        )
        found = running(rows, ["run_id"], -slice_, [F.desc("_k"), F.asc("_is_ack")], "_fk", MIN, name)
        return found.where("_is_ack = 1").select("ack_id", name)

    by_seq = earliest_frame("seq", "through_seq", F.floor(F.col("_k") / SLICE_NUMBERS), "_by_seq")
    by_time = earliest_frame("acked_at", "received_at", F.unix_seconds("_k"), "_by_time")
    chosen = F.when(F.col("_by_seq").isNull(), F.lit(None)).when(
        F.col("_by_seq")["r"] >= F.col("acked_at"), F.col("_by_seq")
    ).otherwise(F.col("_by_time"))
    joined = a.join(by_seq, "ack_id", "left").join(by_time, "ack_id", "left").select("*", chosen.alias("_c"))
    return joined.select(
        "ack_id",
        "run_id",
        F.col("_c")["f"].alias("frame_id"),
        F.col("_c")["r"].alias("covered_at"),
        diff_ms(F.col("_c")["r"], F.col("sent_at")).alias("end_to_end_ms"),
    )


def first_covering_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return covering_frames(batch_acks(spark, data_dir), snapshot_frames(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, ack and end-to-end latency p50/p95/p99/max in ms (linear interpolation)."""
    acks = batch_acks(spark, data_dir)
    ack_samples = acks.where((F.col("http_status") == 202) & F.col("acked_at").isNotNull()).select(
        "run_id", F.lit("ack_ms").alias("metric"), diff_ms(F.col("acked_at"), F.col("sent_at")).alias("ms")
    )
    e2e = covering_frames(acks, snapshot_frames(spark, data_dir)).select(
        "run_id", F.lit("end_to_end_ms").alias("metric"), F.col("end_to_end_ms").alias("ms")
    )
    samples = ack_samples.unionByName(e2e)
    q = exact_quantiles(samples, ["run_id", "metric"], "ms", PERCENTILES)
    mx = samples.groupBy("run_id", "metric").agg(F.max("ms").alias("max_ms"))
    grid = acks.select("run_id").distinct().select(
        "run_id", F.explode(F.array(F.lit("ack_ms"), F.lit("end_to_end_ms"))).alias("metric")
    )
    out = grid.join(q, ["run_id", "metric"], "left").join(mx, ["run_id", "metric"], "left")
    return out.select(
        "run_id",
        "metric",
        F.coalesce("samples", F.lit(0)).cast("bigint").alias("samples"),
        *[F.bround(F.col(c), 1).alias(c) for c in ("p50", "p95", "p99", "max_ms")],
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ack latency percentiles over all runs at once, rank error well under 1 %."""
    acks = batch_acks(spark, data_dir).where((F.col("http_status") == 202) & F.col("acked_at").isNotNull())
    samples = acks.select(diff_ms(F.col("acked_at"), F.col("sent_at")).alias("ms"))
    q = approx_quantiles(samples, [], "ms", PERCENTILES)
    mx = samples.agg(F.max("ms").alias("max_ms"))
    return q.unionByName(mx, allowMissingColumns=True).agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in ("samples", "p50", "p95", "p99", "max_ms")]
    ).select(F.coalesce("samples", F.lit(0)).cast("bigint").alias("samples"), "p50", "p95", "p99", "max_ms")


def load_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: accepted events per second, batch outcomes, batches never seen in a snapshot."""
    acks = batch_acks(spark, data_dir)
    per_run = acks.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.coalesce(F.sum(F.when(F.col("http_status") == 202, F.col("accepted"))), F.lit(0)).alias("accepted_events"),
        diff_seconds(F.max("acked_at"), F.min("sent_at")).alias(
            "duration_s"
        ),
        F.count_if(F.col("http_status") == 429).alias("throttled"),
        F.count_if((F.col("http_status") == 503) | F.col("http_status").isNull()).alias("errors"),
    )
    never = (
        covering_frames(acks, snapshot_frames(spark, data_dir))
        .groupBy("run_id")
        .agg(F.count_if(F.col("frame_id").isNull()).alias("never_seen"))
    )
    out = per_run.join(never, "run_id", "left")
    return out.select(
        "run_id",
        F.col("batches").cast("bigint"),
        F.col("accepted_events").cast("bigint"),
        "duration_s",
        F.when(F.col("duration_s") > 0, F.bround(F.col("accepted_events") / F.col("duration_s"), 1)).alias(
            "events_per_second"
        ),
        F.col("throttled").cast("bigint"),
        F.col("errors").cast("bigint"),
        F.coalesce("never_seen", F.lit(0)).cast("bigint").alias("never_seen"),
    )
