"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("a", "b"), 24))).head()
    return row[0], row[1]


def components(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all nodes but the roots.

    ``edges`` has columns ``a`` and ``b``.  Each round hangs the neighbours of
    every node on the smallest of them, first among larger ones, then among
    smaller ones, until only stars are left; a chain of n nodes takes about
    log(n) rounds.  Every round's edges are written to ``folder``, so a lost
    executor costs one round.
    """
    spark, done = edges.sparkSession, None
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    for i in range(1000):
        path = f"{folder}/round-{i}"
        edges.write.parquet(path)
        edges = spark.read.schema(edges.schema).parquet(path)
        state = _state(edges)
        if state == done:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        done = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        hung = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = hung.union(least).distinct()
    raise RuntimeError("components did not settle")
