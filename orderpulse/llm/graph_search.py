"""Approximate nearest neighbours by inner product over robust-pruned graphs.

Vectors are dealt to shards by id.  Each shard builds a directed graph: a greedy
search from the middle proposes neighbours for every vector, and robust pruning
keeps those that no closer neighbour already stands for, with a slack ``alpha``
that leaves some long edges.  A query walks the graph of every shard with a beam
and the shards' results are merged.

For inner products the vectors get one more component that makes all of them
equally long; the nearest by distance is then the largest by inner product.
Equal vectors share one node, so a vector that occurs very often neither crowds
a shard nor fills the edges of its neighbours.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.llm.vectors import block_count, in_every_block, matrix, merged, usable_vectors, widest

DEGREE = 24
BUILD_BEAM = 48
SEARCH_BEAM = 96
ALPHA = 1.2
_AT_ONCE = 256


class PrunedGraph:
    """A graph over the rows of ``points`` in which greedy walks find near rows."""

    def __init__(self, points: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM, alpha: float = ALPHA) -> None:
        self.points = points.astype(np.float32)
        self.squares = (self.points**2).sum(1)
        n = len(points)
        self.degree = min(degree, max(1, n - 1))
        rng = np.random.default_rng(n)
        self.edges = rng.integers(0, n, (n, self.degree))
        self.start = int(self._distances(self.points.mean(0)[None], np.arange(n)[None])[0].argmin())
        for slack in (1.0, alpha):
            order = rng.permutation(n)
            for a in range(0, n, _AT_ONCE):
                self._insert(order[a : a + _AT_ONCE], beam, slack)

    def _distances(self, asked: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Squared distances, less the constant square of what is asked."""
        return self.squares[rows] - 2 * np.einsum("brd,bd->br", self.points[rows], asked)

    def search(self, asked: np.ndarray, beam: int, spread: int = 4) -> np.ndarray:
        """The ``beam`` nearest rows that a walk finds for each asked point, nearest first; -1 fills up."""
        n, asked = len(asked), asked.astype(np.float32)
        seen = np.zeros((n, len(self.points) + 1), bool)
        rows = np.full((n, beam), -1)
        rows[:, 0] = self.start
        seen[:, [self.start, -1]] = True
        near = np.full((n, beam), np.inf, np.float32)
        near[:, 0] = self._distances(asked, rows[:, :1])[:, 0]
        done = np.isinf(near)
        active = np.arange(n)
        while len(active):
            here, lines = done[active], np.arange(len(active))[:, None]
            nodes = np.argsort(here, axis=1, kind="stable")[:, :spread]
            ready = here[lines, nodes]
            done[active[:, None], nodes] = True
            nexts = self.edges[rows[active[:, None], nodes]]
            nexts[ready] = -1
            nexts = np.sort(nexts.reshape(len(active), -1), axis=1)
            nexts[:, 1:][nexts[:, 1:] == nexts[:, :-1]] = -1
            nexts[seen[active[:, None], nexts]] = -1
            seen[active[:, None], nexts] = True
            far = self._distances(asked[active], nexts)
            far[nexts < 0] = np.inf
            all_rows = np.concatenate([rows[active], nexts], 1)
            all_near = np.concatenate([near[active], far], 1)
            all_done = np.concatenate([done[active], nexts < 0], 1)
            best = np.argsort(all_near, axis=1, kind="stable")[:, :beam]
            rows[active], near[active], done[active] = all_rows[lines, best], all_near[lines, best], all_done[lines, best]
            active = active[~done[active].all(1)]
        return np.where(np.isinf(near), -1, rows)

    def _prune(self, nodes: np.ndarray, proposed: np.ndarray, alpha: float) -> np.ndarray:
        """For each node the proposed neighbours that no kept one stands for; -1 fills up."""
        proposed = np.sort(proposed, axis=1)
        proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = -1
        proposed[proposed == nodes[:, None]] = -1
        points, own = self.points[proposed], self.squares[proposed]
        far = self._distances(self.points[nodes], proposed) + self.squares[nodes][:, None]
        between = own[:, :, None] + own[:, None] - 2 * points @ points.transpose(0, 2, 1)
        open_, kept = proposed >= 0, np.full((len(nodes), self.degree), -1)
        lines = np.arange(len(nodes))
        for i in range(self.degree):
            pick = np.where(open_, far, np.inf).argmin(1)
            some = open_[lines, pick]
            if not some.any():
                break
            kept[some, i] = proposed[lines, pick][some]
            open_ &= alpha**2 * between[lines, pick] > far
            open_[lines, pick] = False
        return kept

    def _insert(self, nodes: np.ndarray, beam: int, alpha: float) -> None:
        found = self.search(self.points[nodes], beam)
        kept = self._prune(nodes, np.concatenate([found, self.edges[nodes]], 1), alpha)
        self.edges[nodes] = kept
        # Edges back; a node with too many neighbours is pruned again.
        to, back = kept.reshape(-1), np.repeat(nodes, kept.shape[1])
        back, to = back[to >= 0], to[to >= 0]
        order = np.argsort(to, kind="stable")
        to, back = to[order], back[order]
        targets, first, counts = np.unique(to, return_index=True, return_counts=True)
        for a in range(0, len(targets), _AT_ONCE):
            t, c, f = targets[a : a + _AT_ONCE], counts[a : a + _AT_ONCE], first[a : a + _AT_ONCE]
            width = min(int(c.max(initial=0)), 2 * self.degree)
            at = f[:, None] + np.arange(width)
            more = np.where(np.arange(width) < c[:, None], back[np.minimum(at, len(back) - 1)], -1)
            self.edges[t] = self._prune(t, np.concatenate([self.edges[t], more], 1), alpha)


def equally_long(points: np.ndarray, longest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(longest**2 - (points**2).sum(1), 0))
    return np.concatenate([points, rest[:, None]], 1)


def approximate_top_k(
    table: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """For every row that ``is_query`` picks, about its ``k`` largest inner products.

    Every usable row is in the index.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the inner product of the original vectors in double
    precision; ties go to the smaller id.  Rows with the query's own id are left
    out.  Vectors that are null, zero, or hold null or non-finite components
    take no part; an empty table gives an empty result.
    """
    shards = block_count(table.count(), per_root=16, least=1024, most=100_000)
    rows = usable_vectors(table, key, vector, zero=False)
    # One node for equal vectors.  Only their k + 1 smallest ids can be in a result.
    order = Window.partitionBy("vector").orderBy("id")
    nodes = (
        rows.withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .withColumn("block", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    )
    queries = usable_vectors(table.where(is_query), key, vector, zero=False)

    def search(asking: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(asking) and len(shard):
            width = widest(asking["vector"], shard["vector"])
            points, asked = matrix(shard["vector"], width), matrix(asking["vector"], width)
            graph = PrunedGraph(equally_long(points, float(np.sqrt((points**2).sum(1).max()))))
            ids, beam = shard["ids"].tolist(), max(SEARCH_BEAM, 2 * k)
            for a in range(0, len(asked), _AT_ONCE):
                some = asked[a : a + _AT_ONCE]
                near = graph.search(np.pad(some, ((0, 0), (0, 1))), beam)
                for query, point, at in zip(asking["id"].iloc[a : a + _AT_ONCE], some, near):
                    at = at[at >= 0]
                    scores = points[at] @ point
                    best = np.argsort(-scores, kind="stable")[: k + 1]
                    own = sorted((-scores[i], x) for i in best for x in ids[at[i]] if x != query)[:k]
                    found["query_id"] += [query] * len(own)
                    found["vec_id"] += [x for _, x in own]
                    found["score"] += [-s for s, _ in own]
        return pd.DataFrame(found).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    found = (
        in_every_block(queries, shards)
        .groupBy("block")
        .cogroup(nodes.groupBy("block"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    return merged(found, k, F.desc("score"))


def nearest_by_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the twenty nearest embeddings of every twentieth one, among all embeddings."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return approximate_top_k(table, F.col("vec_id") % 20 == 0)
