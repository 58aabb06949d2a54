"""Approximate aggregates stay within their stated error bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from staylake import jobs
from staylake.operators.sketches import approx_distinct_per_key, heavy_hitters


def test_price_quantiles_rank_error(spark, sf001):
    prices = sorted(r.price for r in jobs.dim_listings(spark, sf001).where("price is not null").collect())
    n = len(prices)
    got = jobs.approx_price_quantiles(spark, sf001).orderBy("quantile").collect()
    assert [r.quantile for r in got] == [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
    for r in got:
        ranks = [i + 1 for i, v in enumerate(prices) if v == r.price]
        assert ranks and min(abs(k - r.quantile * n) for k in ranks) <= 0.01 * n
    assert [r.price for r in got] == sorted(r.price for r in got)


def test_room_type_quartiles(spark, sf001):
    rows = jobs.dim_listings(spark, sf001).where("price is not null").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.room_type, []).append(r.price)
    for r in jobs.approx_room_type_price_quantiles(spark, sf001).collect():
        vals = sorted(groups[r.room_type])
        n = len(vals)
        assert r.listings == n and r.q1 <= r.median <= r.q3
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_distinct_reviewers_error(spark, sf001):
    exact = {r.listing_id: (r.n, r.d) for r in jobs.fact_reviews(spark, sf001).groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("reviewer_name").alias("d")).collect()}
    got = jobs.approx_distinct_reviewers(spark, sf001).collect()
    assert len(got) == len(exact)
    close = 0
    for r in got:
        n, e = exact[r.listing_id]
        assert r.reviews == n
        assert abs(r.distinct_reviewers - e) <= 0.15 * e + 2
        close += abs(r.distinct_reviewers - e) <= max(2, 0.05 * e)
    assert close >= math.ceil(0.99 * len(got))


def test_heavy_listings(spark, sf001):
    reviews = jobs.silver_reviews(spark, sf001)
    total = reviews.count()
    exact = {r.listing_id: r["count"] for r in reviews.groupBy("listing_id").count().collect()}
    got = {r.listing_id: r.reviews_estimate for r in jobs.approx_heavy_listings(spark, sf001).collect()}
    for lid, c in exact.items():
        if c >= 0.01 * total:
            assert lid in got
        if c < 0.005 * total:
            assert lid not in got
    for lid, est in got.items():
        assert abs(est - exact[lid]) <= 0.005 * total


def test_heavy_hitters_with_one_hot_key(spark):
    # A key holding a third of all rows, next to many rare keys.
    df = spark.range(30000).select(F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.col("id")).alias("k"))
    got = heavy_hitters(df, "k", 0.01).collect()
    assert [(r.k, r.rows) for r in got] == [(-1, 10000)]


def test_distinct_values_count_the_empty_text_but_not_null(spark):
    df = spark.createDataFrame([("a", ""), ("a", "x"), ("a", None), ("b", None)], "k string, v string")
    assert {tuple(r) for r in approx_distinct_per_key(df, "k", "v").collect()} == {("a", 3, 2), ("b", 1, 0)}
