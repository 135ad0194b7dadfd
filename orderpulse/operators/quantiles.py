"""Exact and approximate quantiles per group without collecting a group.

The exact form first counts each distinct (group, value) pair, so a hot
group is reduced map-side to its distinct values before anything is
ordered; cumulative counts over those values locate the two ranks around
q * (n - 1), and the answer interpolates linearly between them.  Values are ordered
in slices one unit wide, so that no task needs all values of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.operators.running import SUM, running


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, qs: dict[str, float]
) -> DataFrame:
    """Linear-interpolation quantiles of `value` per group of `keys`.

    Returns the keys, ``samples`` and one column per entry of `qs`.  Groups
    without non-null values do not appear.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    upto = running(counts, keys, F.floor("_v"), [F.col("_v")], "_c", SUM, "_to")
    ranked = upto.withColumn("_from", F.col("_to") - F.col("_c")).join(
        counts.groupBy(*keys).agg(F.sum("_c").alias("_n")), list(keys)
    )
    picks = []
    for name, q in qs.items():
        pos = F.lit(q) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        picks += [
            F.max(F.when((F.col("_from") <= lo) & (lo < F.col("_to")), F.col("_v"))).alias(f"_{name}_lo"),
            F.max(F.when((F.col("_from") <= hi) & (hi < F.col("_to")), F.col("_v"))).alias(f"_{name}_hi"),
            F.max(pos - lo).alias(f"_{name}_frac"),
        ]
    agg = ranked.groupBy(*keys).agg(F.max("_n").alias("samples"), *picks)
    out = [*keys, F.col("samples").cast("bigint").alias("samples")]
    for name in qs:
        lo_v = F.col(f"_{name}_lo").cast("double")
        hi_v = F.col(f"_{name}_hi").cast("double")
        out.append((lo_v + F.col(f"_{name}_frac") * (hi_v - lo_v)).alias(name))
    return agg.select(*out)


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, qs: dict[str, float], accuracy: int = 10_000):
    """Greenwald-Khanna style approximate quantiles (rank error about 1/accuracy),
    each an actual sample; one streaming aggregate per group."""
    names = list(qs)
    grouped = df.where(F.col(value).isNotNull())
    grouped = grouped.groupBy(*keys) if keys else grouped.groupBy()
    agg = grouped.agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx(value, [qs[n] for n in names], accuracy).alias("_p"),
    )
    return agg.select(
        *keys, F.col("samples").cast("bigint"), *[F.col("_p")[i].cast("double").alias(n) for i, n in enumerate(names)]
    )
