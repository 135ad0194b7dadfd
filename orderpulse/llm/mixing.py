"""Mix sources to target weights by balanced sampling (the cube method).

Each source gets a share of all words by its weight, but no more than three times
its own size; what that leaves over goes to the other sources by weight.  A
document of a source is then taken a whole number of times plus, with some
probability, once more.  Independent draws would miss the totals by chance.  The
cube method moves all probabilities of a source at once along directions that
change neither the expected number of documents nor that of words, until each is
0 or 1, save two at most.

Large sources are cut into blocks that are balanced on their own.  The few
undecided documents of all blocks meet again in the next pass.  The last pass of a source
lands: it tries all outcomes for the final two and a dozen documents kept back.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.session import run_dir

WEIGHTS = (1.0, 2.0, 3.0)
MOST_TIMES = 3
BLOCK_DOCS = 1024
#: Documents of a source kept for the landing, whose outcomes are all tried.
LANDING_DOCS = 12
#: Sources up to which their table is sent to all executors.
BROADCAST_SOURCES = 10_000


def text_size(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """``source``, ``docs``, ``source_size`` and ``target``, one row per source.

    Weights are given in turn to the sources in code point order, null last.  All
    sources that don't reach their limit get the same number of words for each
    unit of weight, ``level``.  It is the largest of the levels that result if the
    first 0, 1, 2 ... sources by limit per weight stand at their limits.
    """
    in_turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    everything = Window.partitionBy()
    totals = sized.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"))
    full = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (
        totals.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
        .withColumn("weight", in_turn.cast("double"))
        .withColumn("limit", (MOST_TIMES * F.col("source_size")).cast("double"))
        .withColumn("level", (F.sum("source_size").over(everything) - full) / rest)
        .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
        .select("source", "docs", "source_size", "target")
    )


def fly(sizes: np.ndarray, chances: np.ndarray, seed: int) -> np.ndarray:
    """Move the chances to 0 or 1, all but two at most, keeping their sum and that of size times chance."""
    draw = np.random.default_rng(seed).random
    chance, size = chances.tolist(), sizes.tolist()
    waiting, held = iter(range(len(size))), []
    while True:
        while len(held) < 3 and (i := next(waiting, None)) is not None:
            held.append(i)
        if len(held) == 3:
            a, b, c = (size[i] for i in held)
            way = (c - b, a - c, b - a) if a != b or b != c else (1, -1, 0)
        elif len(held) == 2 and size[held[0]] == size[held[1]]:
            way = (1, -1)
        else:
            return np.array(chance)
        up = min(((1 - chance[i]) / w if w > 0 else -chance[i] / w) for i, w in zip(held, way) if w)
        down = min((chance[i] / w if w > 0 else (chance[i] - 1) / w) for i, w in zip(held, way) if w)
        step = up if draw() * (up + down) < down else -down
        for i, w in zip(held, way):
            moved = chance[i] + step * w
            chance[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        held = [i for i in held if 0 < chance[i] < 1]


def land(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Settle what is left: of all outcomes the one nearest to the expected words, then documents."""
    open_ = np.flatnonzero((chances > 0) & (chances < 1))
    outcomes = (np.arange(1 << len(open_))[:, None] >> np.arange(len(open_))) & 1
    off = outcomes - chances[open_]
    cost = np.abs(off @ sizes[open_]) + 0.05 * sizes.mean() * np.abs(off.sum(1))
    settled = chances.copy()
    settled[open_] = outcomes[cost.argmin()]
    return settled


def _pass(number: int, last: bool):
    def decide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "key", "print"])
        sizes, chances = rows["size"].to_numpy(float), rows["chance"].to_numpy(float)
        seed = zlib.crc32(f"{rows['source'].iloc[0]}/{rows['block'].iloc[0]}/{number}".encode())
        # The last pass keeps a few documents of all sizes back, so that landing has something to choose from.
        flying = np.ones(len(rows), bool)
        if last:
            flying[np.linspace(0, len(rows) - 1, LANDING_DOCS).astype(int)] = False
        chances[flying] = fly(sizes[flying], chances[flying], seed)
        return rows.assign(chance=land(sizes, chances) if last else chances)

    return decide


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, text: str = "text", key: str = "doc_id", source: str = "source"
) -> DataFrame:
    """How often each row of ``docs`` is taken.

    Returns the key, ``print`` (a fingerprint of the text), ``source``, ``size``
    (words), ``source_size``, ``target`` (words for the whole source) and
    ``copies``, 0 to 3.  The same rows give the same result in every run.  A null
    source is a source of its own; null and empty texts have size 0; repeated
    rows are decided one by one; other columns are left out.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "mixing")
    docs.select(
        F.col(key).alias("key"), F.xxhash64(text).alias("print"), F.col(source).alias("source"),
        text_size(F.col(text)).alias("size"),
    ).write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")
    source_targets(sized, weights).write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")
    n_sources, most = targets.agg(F.count("*"), F.coalesce(F.max("docs"), F.lit(0))).head()

    few = F.broadcast(targets) if n_sources <= BROADCAST_SOURCES else targets
    times = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    planned = (
        sized.join(few.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .drop("name")
        .withColumn("whole", F.floor(times + 1e-9).cast("int"))
        .withColumn("chance", F.greatest(times - F.col("whole"), F.lit(0.0)))
        .withColumn("blocks", F.ceil(F.col("docs") / BLOCK_DOCS))
    )
    settled = planned.where("chance = 0")
    open_rows, number = planned.where("chance > 0"), 0
    blocks = -(-most // BLOCK_DOCS)
    while True:
        dealt = open_rows.withColumn("block", F.pmod(F.xxhash64("key", "print", F.lit(number)), "blocks"))
        decided = dealt.groupBy("source", "block").applyInPandas(_pass(number, blocks <= 1), dealt.schema)
        decided.write.parquet(f"{folder}/pass-{number}")
        decided = spark.read.schema(decided.schema).parquet(f"{folder}/pass-{number}").drop("block")
        settled = settled.unionByName(decided.where("chance IN (0, 1)"))
        if blocks <= 1:
            break
        # Two rows of each block at most are still open.
        open_rows = decided.where("chance NOT IN (0, 1)").withColumn("blocks", F.ceil(2 * F.col("blocks") / BLOCK_DOCS))
        blocks, number = -(-2 * blocks // BLOCK_DOCS), number + 1
    return settled.select(
        F.col("key").alias(key), "print", F.col("source").alias(source), "size", "source_size", "target",
        (F.col("whole") + F.col("chance")).cast("int").alias("copies"),
    )


def mixed_documents(docs: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source") -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, with all its columns."""
    mine = ["mix_key", "mix_print", "mix_source", "mix_copies", "mix_rows"]
    decided = (
        mix_sources(docs, text=text, key=key, source=source)
        .groupBy(F.col(key).alias("mix_key"), F.col("print").alias("mix_print"), F.col(source).alias("mix_source"))
        .agg(F.sum("copies").alias("mix_copies"), F.count("*").alias("mix_rows"))
    )
    same = (
        F.col(key).eqNullSafe(F.col("mix_key"))
        & (F.xxhash64(text) == F.col("mix_print"))
        & F.col(source).eqNullSafe(F.col("mix_source"))
    )
    # Rows that repeat share their copies out among themselves.
    alike = Window.partitionBy("mix_key", "mix_print", "mix_source").orderBy(F.lit(0))
    place = F.when(F.col("mix_rows") > 1, F.row_number().over(alike)).otherwise(1)
    times = F.floor(F.col("mix_copies") / F.col("mix_rows")) + (place <= F.col("mix_copies") % F.col("mix_rows")).cast("int")
    return (
        docs.join(decided, same)
        .withColumn("mix_times", times)
        .where("mix_times > 0")
        .withColumn("mix_time", F.explode(F.sequence(F.lit(1), "mix_times")))
        .drop(*mine, "mix_times", "mix_time")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of each document so that every source comes near its target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
