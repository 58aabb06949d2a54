"""Samples and previews: row counts, eligibility and repeatability."""

from collections import Counter

from staylake import jobs
from staylake.plans.reports import price_rating_sample


def test_price_rating_sample_draws_eligible_rows_without_replacement(spark):
    rows = [(i // 2, float(i // 2 * 10), 4.5 if i % 5 else None, "Private room") for i in range(200)]
    listings = spark.createDataFrame(rows, "listing_id long, price double, review_scores_rating double, room_type string")
    eligible = Counter(r for r in rows if r[2] is not None and r[1] <= 500)
    draw = lambda n, seed=42: Counter(map(tuple, price_rating_sample(listings, n, seed).collect()))
    sample = draw(30)
    assert sample.total() == 30 and sample <= eligible
    assert draw(30) == sample and draw(30, seed=7) != sample
    assert draw(1000) == eligible


def test_raw_table_preview_shows_rows_of_the_table(spark, sf0001):
    table = {tuple(r) for r in spark.read.parquet(f"{sf0001}/raw_listings.parquet").collect()}
    shown = jobs.raw_table_preview(spark, sf0001, n=5).collect()
    assert len(shown) == 5 and {tuple(r) for r in shown} <= table
