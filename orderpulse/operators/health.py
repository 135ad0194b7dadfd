"""Pipeline health measures: commit rate, freshness, dead-letter rate."""

from __future__ import annotations

from datetime import datetime
from datetime import timedelta as _td

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.config import RATE_WINDOW_SECONDS
from orderpulse.functions.numbers import ratio
from orderpulse.functions.time import as_utc, calendar, ceil_to, diff_ms, epoch_micros, ts_lit


def events_per_second(
    spark: SparkSession,
    store: DataFrame,
    first: datetime | str,
    last: datetime | str,
    window_s: int = RATE_WINDOW_SECONDS,
) -> DataFrame:
    """Committed events per second over a sliding window, at every whole second.

    A commit at instant i is inside (t - w, t] exactly for the whole seconds
    t = ceil(i) .. ceil(i) + w - 1, so per-second counts are spread over
    their w target seconds and summed: a distributed aggregation with no
    ordered window.  The divisor is min(w, max(t - first commit, 1)).
    """
    first = as_utc(first)
    last = as_utc(last)
    lo = ts_lit(first - _td(seconds=window_s))
    recent = store.where((F.col("ingested_at") > lo) & (F.col("ingested_at") <= ts_lit(last)))
    per_second = recent.groupBy(F.unix_seconds(ceil_to(F.col("ingested_at"), 1)).alias("k")).agg(
        F.count(F.lit(1)).alias("n")
    )
    spread = per_second.select(
        F.explode(F.sequence(F.col("k"), F.col("k") + (window_s - 1))).alias("sec"), "n"
    ).where(F.col("sec").between(epoch_micros(first) // 1_000_000, epoch_micros(last) // 1_000_000))
    counts = spread.groupBy("sec").agg(F.sum("n").cast("bigint").alias("events"))
    start_us = store.select(F.min(F.unix_micros("ingested_at"))).scalar()
    seconds = calendar(spark, first, last, _td(seconds=1), "t").withColumn("sec", F.unix_seconds("t"))
    since = (F.col("sec") * 1_000_000 - start_us).cast("double") / 1_000_000.0
    divisor = F.least(F.lit(float(window_s)), F.greatest(since, F.lit(1.0)))
    events = F.coalesce(F.col("events"), F.lit(0)).cast("bigint")
    return seconds.join(counts, "sec", "left").select(
        "t",
        events.alias("events"),
        F.when(events == 0, F.lit(0.0))
        .otherwise(F.bround(events.cast("double") / divisor, 1))
        .alias("events_per_second"),
    )


def freshness(store: DataFrame, now: datetime | str) -> DataFrame:
    """Newest committed event time and how far it lags `now` in milliseconds."""
    t = as_utc(now)
    newest = store.where(F.col("ingested_at") <= ts_lit(t)).agg(F.max("occurred_at").alias("newest_event_at"))
    return newest.select(
        "newest_event_at",
        F.bround(diff_ms(ts_lit(t), F.col("newest_event_at")), 1).alias("freshness_lag_ms"),
    )


def dead_letter_rate(accepted, rejected):
    """rejected / (accepted + rejected), half-even to 4 decimals, NULL on 0."""
    return ratio(rejected, accepted + rejected, 4)
