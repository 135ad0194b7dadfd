"""Shared steps of vector searches: usable vectors, blocks, and merged results."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, key: str, vector: str, zero: bool = True) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can be searched.

    Rows without an id, null vectors, and vectors with null or non-finite
    components take no part; with ``zero=False`` neither do zero vectors.
    """
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: F.coalesce(F.abs(x) < F.lit(math.inf), F.lit(False)))
    rows = table.select(F.col(key).cast("long").alias("id"), values.alias("vector"), finite.alias("finite"))
    rows = rows.where("id IS NOT NULL AND finite").drop("finite")
    return rows if zero else rows.where(F.exists("vector", lambda x: x != 0))


def block_count(rows: int, per_root: int, least: int, most: int) -> int:
    """Blocks for so many rows.

    A block's size grows with the root of the row count, which keeps copies of
    the queries (one for each block) and the work in a block in balance.
    """
    size = min(most, max(least, per_root * math.isqrt(max(rows, 1))))
    return max(1, -(-rows // size))


def dealt(rows: DataFrame, blocks: int) -> DataFrame:
    """Each row in one block, chosen by its id."""
    return rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))


def in_every_block(queries: DataFrame, blocks: int) -> DataFrame:
    """A copy of each query for every block; ids that repeat are asked once."""
    once = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    return once.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of one array; shorter ones count as zero in what they lack."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def widest(*columns: pd.Series) -> int:
    return max((len(v) for c in columns for v in c), default=0)


def merged(found: DataFrame, k: int, best: Column) -> DataFrame:
    """The ``k`` best rows of each query over all blocks, ranked from 1; ties go to smaller ids."""
    order = Window.partitionBy("query_id").orderBy(best, "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int"), "vec_id", "score")
