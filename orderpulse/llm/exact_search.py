"""Exact top-k search by inner product, term at a time.

Vectors are integer term weights.  Candidates are dealt to blocks; in a block
each term has a posting list of the candidates that carry it.  Every query
scatters its weighted postings into a dense array of scores, one term after the
other, and the best k are picked by partition selection.  The block winners are
merged by rank.  Nothing is approximated or left out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.vectors import block_count, dealt, in_every_block, matrix, merged, usable_vectors, widest

_OUT = np.iinfo(np.int64).min


def accumulate(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Scores of all candidates for all queries, added up term by term."""
    scores = np.zeros((len(queries), len(candidates)), np.int64)
    for term in range(queries.shape[1]):
        asking = np.flatnonzero(queries[:, term])
        posting = np.flatnonzero(candidates[:, term])
        if len(asking) and len(posting):
            added = np.multiply.outer(queries[asking, term], candidates[posting, term])
            if added.size == scores.size:
                scores += added
            else:
                scores[np.ix_(asking, posting)] += added
    return scores


def select_top(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, the earlier position first among equals."""
    if k < len(scores):
        least = np.partition(scores, -k)[-k]
        above = np.flatnonzero(scores > least)
        best = np.append(above, np.flatnonzero(scores == least)[: k - len(above)])
    else:
        best = np.arange(len(scores))
    return best[np.lexsort((best, -scores[best]))]


def exact_top_k(
    table: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """For every row that ``is_query`` picks, its ``k`` best rows of the whole table.

    Components become ``floor(scale * x)``; the score is the integer inner
    product.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``;
    ties go to the smaller id.  Rows with the query's own id are not compared
    with it.  Vectors that are null or hold null or non-finite components take
    no part; an empty table gives an empty result.
    """
    blocks = block_count(table.count(), per_root=4, least=256, most=65_536)
    rows = usable_vectors(table, key, vector).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale))
    )
    asked = table.where(is_query)
    queries = usable_vectors(asked, key, vector).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale))
    )

    def search(asking: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        block = block.sort_values("id")
        width = widest(asking["vector"], block["vector"])
        candidates, ids = matrix(block["vector"], width).astype(np.int64), block["id"].to_numpy()
        for start in range(0, len(asking), 256):
            some = asking.iloc[start : start + 256]
            scores = accumulate(matrix(some["vector"], width).astype(np.int64), candidates)
            for query, row in zip(some["id"], scores):
                row[ids == query] = _OUT
                top = [i for i in select_top(row, k) if row[i] != _OUT]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[top], "score": row[top]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    found = (
        in_every_block(queries, blocks)
        .groupBy("block")
        .cogroup(dealt(rows, blocks).groupBy("block"))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    return merged(found, k, F.desc("score"))


def nearest_by_integer_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all embeddings."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return exact_top_k(table, F.col("vec_id") % 100 == 0)
