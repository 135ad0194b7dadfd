"""Vector searches on small made-up vectors, against brute force."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from orderpulse.llm.exact_search import exact_top_k
from orderpulse.llm.graph_search import approximate_top_k

SCHEMA = "vec_id long, embedding array<float>, id int, vector string"


def table(spark, vectors):
    odd = [None, [1.0, None], [math.nan] * 8, [math.inf] * 8]
    rows = [(i, [float(x) for x in v], 1, "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + [(100_000 + i, v, 1, "x") for i, v in enumerate(odd)], SCHEMA)


def test_exact_search(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 8)).round(1).astype(np.float32)
    vectors[300:600] = vectors[0]  # ties
    got = {}
    for r in exact_top_k(table(spark, vectors), F.col("vec_id") % 100 == 0).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = np.floor(1024 * vectors.astype(float)).astype(int)
    assert set(got) == set(range(0, 900, 100))
    for query, found in got.items():
        scores = whole @ whole[query]
        best = sorted((i for i in range(900) if i != query), key=lambda i: (-scores[i], i))[:10]
        assert sorted(found) == [(n + 1, i, scores[i]) for n, i in enumerate(best)]


def test_graph_search_finds_nearly_all(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 8)).astype(np.float32)
    vectors[1000:2000] = vectors[0]  # one vector holds a third of all rows
    vectors[5] = 0
    got = {}
    for r in approximate_top_k(table(spark, vectors), F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, {})[r.vec_id] = r.score
    assert set(got) == set(range(0, 3000, 20))
    exact, hits = vectors.astype(float), 0
    for query, found in got.items():
        scores = exact @ exact[query]
        best = sorted((i for i in range(3000) if i not in (query, 5)), key=lambda i: (-scores[i], i))[:20]
        assert len(found) == 20 and query not in found and 5 not in found
        assert all(math.isclose(scores[i], s, abs_tol=1e-9) for i, s in found.items())
        hits += len(found.keys() & set(best))
    assert hits >= 0.95 * 20 * len(got)


def test_searches_of_few_or_no_rows(spark):
    few = table(spark, np.eye(8)[:3])
    for search in (exact_top_k, approximate_top_k):
        assert {(r.rank, r.vec_id) for r in search(few, F.col("vec_id") == 0).collect()} == {(1, 1), (2, 2)}
        assert search(few.limit(0), F.col("vec_id") == 0).count() == 0
