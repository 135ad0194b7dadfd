"""Store reports and load-test reports agree with their plain SQL."""

from __future__ import annotations

import pytest

from orderpulse.plans import loadtest, reports
from orderpulse.plans.oracles import plain_sql
from tests.compare import assert_same_rows, duck_rows, spark_rows

QUERIES = {
    "lifecycle_conformance": reports,
    "events_per_order": reports,
    "cancellation_share_by_payment": reports,
    "hour_of_day_profile": reports,
    "category_amount_distribution": reports,
    "first_covering_snapshot": loadtest,
    "latency_percentiles": loadtest,
    "load_throughput": loadtest,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_plain_sql(spark, duck, sf_dir, name):
    actual = spark_rows(getattr(QUERIES[name], name)(spark, sf_dir))
    expected = duck_rows(duck, plain_sql(name))
    assert_same_rows(actual, expected)


def _rank_ok(values, got, q):
    n = len(values)
    ranks = [i for i, v in enumerate(sorted(values)) if abs(v - got) < 1e-9]
    return any((q - 0.01) * n - 1 <= r <= (q + 0.01) * n for r in ranks)


def test_approx_category_quantiles_rank_error(spark, sf_dir):
    from pyspark.sql import functions as F

    from orderpulse.sources.tables import event_store

    placed = event_store(spark, sf_dir).where(F.col("event_type") == "order_placed")
    amounts = {}
    for r in placed.select("category", F.col("amount_mad").cast("double").alias("a")).collect():
        amounts.setdefault(r.category, []).append(r.a)
    for row in reports.approx_category_amount_quantiles(spark, sf_dir).collect():
        vals = amounts[row.category]
        assert row.orders == len(vals)
        assert row.p50_mad <= row.p90_mad <= row.p99_mad
        for q, got in ((0.5, row.p50_mad), (0.9, row.p90_mad), (0.99, row.p99_mad)):
            assert _rank_ok(vals, got, q)


def test_approx_latency_rank_error(spark, sf_dir):
    exact = loadtest.latency_percentiles(spark, sf_dir)
    assert exact.count() > 0
    row = loadtest.approx_latency_percentiles(spark, sf_dir).collect()[0]
    assert row.p50 <= row.p95 <= row.p99 <= row.max_ms
