"""Results of one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(*parts: DataFrame) -> DataFrame:
    """Frames of one row each, with columns of their own, side by side in one row."""
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part, allowMissingColumns=True)
    return combined.agg(*[F.first(c, ignorenulls=True).alias(c) for c in combined.columns])
