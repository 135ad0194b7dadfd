"""Time-bucket rollups ("long" cubes) and their incremental maintenance.

One pass computes the overall row and one row per dimension value with
GROUPING SETS; Spark expands each input row once per set and aggregates
map-side before the shuffle, so the shuffle carries partial groups only.
Partials written per commit are merged by adding counts and sums, which is
what keeps the bucket tables incremental.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.config import DIMENSIONS
from orderpulse.functions.numbers import MONEY_SUM
from orderpulse.functions.time import floor_to

BUCKET_KEY = ("dimension", "bucket", "dim_value", "event_type")


def grouping_sets_rollup(
    df: DataFrame,
    keys: Sequence[str],
    dims: Sequence[str],
    measures: dict[str, Column],
    all_value: str | None = "",
) -> DataFrame:
    """Aggregate `df` over ``keys`` alone and over ``keys + [d]`` for each d.

    Returns ``dimension`` ('all' or the dimension column name), the key
    columns, ``dim_value`` and the measures.  Which set a row belongs to is
    read with ``grouping()``, never from NULLs, so NULL dimension values
    form groups of their own.
    """
    sets = [[F.col(k) for k in keys]] + [[F.col(k) for k in keys] + [F.col(d)] for d in dims]
    grouped = df.groupingSets(sets, *[F.col(k) for k in keys], *[F.col(d) for d in dims])
    flags = [F.grouping(d).alias(f"_g_{d}") for d in dims]
    out = grouped.agg(*[m.alias(n) for n, m in measures.items()], *flags)
    dimension = F.lit("all")
    dim_value = F.lit(all_value).cast("string")
    for d in reversed(dims):
        dimension = F.when(F.col(f"_g_{d}") == 0, F.lit(d)).otherwise(dimension)
        dim_value = F.when(F.col(f"_g_{d}") == 0, F.col(d).cast("string")).otherwise(dim_value)
    return out.select(
        dimension.alias("dimension"),
        *[F.col(k) for k in keys],
        dim_value.alias("dim_value"),
        *[F.col(n) for n in measures],
    )


def event_buckets(
    events: DataFrame,
    unit_seconds: int,
    time_col: str = "occurred_at",
    extra_keys: Sequence[str] = (),
    dims: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Bucket rows of stored events for the overall set and one set per dimension.

    `extra_keys` (e.g. a commit id) are kept as leading keys so the same
    function produces per-commit partials.  `dims` narrows the dimensions
    when a reader needs fewer, so unused columns are never read.
    """
    base = events.select(
        *[F.col(k) for k in extra_keys],
        floor_to(F.col(time_col), unit_seconds).alias("bucket"),
        "event_type",
        "amount_mad",
        *dims,
    )
    out = grouping_sets_rollup(
        base,
        [*extra_keys, "bucket", "event_type"],
        dims,
        {"event_count": F.count(F.lit(1)), "amount_sum": F.sum("amount_mad").cast(MONEY_SUM)},
    )
    return out.select(
        *extra_keys, "dimension", "bucket", "dim_value", "event_type", "event_count", "amount_sum"
    )


def minute_buckets(events: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    return event_buckets(events, 60, extra_keys=extra_keys)


def hour_buckets(events: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    return event_buckets(events, 3600, extra_keys=extra_keys)


def merge_partials(partials: DataFrame) -> DataFrame:
    """Final buckets from additive partials: counts and sums add up per key.

    Partials that take events out again have negative counts; a bucket left without
    events is dropped.
    """
    return partials.groupBy(*BUCKET_KEY).agg(
        F.sum("event_count").cast("bigint").alias("event_count"),
        F.sum("amount_sum").cast(MONEY_SUM).alias("amount_sum"),
    ).where("event_count <> 0")


def negated(partials: DataFrame) -> DataFrame:
    """Partials that take the same events out of their buckets."""
    return partials.withColumns({"event_count": -F.col("event_count"), "amount_sum": (-F.col("amount_sum")).cast(MONEY_SUM)})


def rollup_hours_from_minutes(minutes: DataFrame) -> DataFrame:
    """Hour buckets derived from minute buckets by summing the minutes of each hour."""
    return merge_partials(minutes.withColumn("bucket", floor_to(F.col("bucket"), 3600)))


def multiset_difference(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Rows of either side not matched one-for-one on the other (EXCEPT ALL both ways)."""
    cols = left.columns
    sides = left.withColumn("_n", F.lit(1)).unionByName(right.select(*cols).withColumn("_n", F.lit(-1)))
    over = sides.groupBy(*cols).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    side = F.when(F.col("_n") > 0, left_name).otherwise(right_name)
    return over.select(side.alias("side"), *cols, F.explode(F.sequence(F.lit(1), F.abs("_n"))).alias("_i")).drop("_i")


__all__ = [
    "BUCKET_KEY",
    "event_buckets",
    "grouping_sets_rollup",
    "hour_buckets",
    "merge_partials",
    "minute_buckets",
    "multiset_difference",
    "negated",
    "rollup_hours_from_minutes",
]
