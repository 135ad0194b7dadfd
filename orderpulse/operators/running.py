"""Running sums and minima over groups too large for one task.

A group is cut into slices that follow its order.  Each slice is ordered on its own,
by whichever task has it; only one row a slice is then ordered for the whole group, and
what has come up to a slice is added to its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# How rows are summed up, and how two results become one; either may be null.
SUM = (F.sum, lambda a, b: F.coalesce(a + b, a, b))
MIN = (F.min, F.least)


def running(
    rows: DataFrame, keys: Sequence[str], slice_: Column, order: Sequence[Column], value: str, how: tuple, name: str
) -> DataFrame:
    """Add ``name``: ``value`` summed up over the rows of a group up to and including each row.

    ``slice_`` is a whole number that never falls along ``order``.
    """
    total, joined = how
    sliced = rows.withColumn("_slice", slice_)
    within = W.partitionBy(*keys, "_slice").orderBy(*order).rowsBetween(W.unboundedPreceding, 0)
    before = W.partitionBy(*keys).orderBy("_slice").rowsBetween(W.unboundedPreceding, -1)
    slices = sliced.groupBy(*keys, "_slice").agg(total(value).alias("_total")).select(
        *keys, "_slice", total("_total").over(before).alias("_before")
    )
    placed = sliced.withColumn("_within", total(value).over(within)).join(slices, [*keys, "_slice"])
    return placed.select(*rows.columns, joined(F.col("_within"), F.col("_before")).alias(name))
