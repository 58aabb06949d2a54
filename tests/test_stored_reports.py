"""Newest reviews and price quartiles from stored tables equal, or come near, those from all rows."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylake import jobs
from staylake.plans.price_sketches import RANK_ERROR, add_price_sketches, price_quartiles, stored_sketches
from staylake.sources.store import TableStore

COLUMNS = ["review_date", "listing_id", "reviewer_name", "sentiment", "review_text"]


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_merged_price_sketches_keep_ranks(spark):
    store, rng = _store(spark), np.random.default_rng(2)
    prices = np.round(rng.lognormal(4, 1, 60_000), 2)
    rows = [(i % 12, ["Private room", "Shared room"][i % 3 == 0], float(p)) for i, p in enumerate(prices)]
    made_up = spark.createDataFrame(rows, "load int, room_type string, price double")
    add_price_sketches(store, made_up.where("load < 8"))
    add_price_sketches(store, made_up.where("load >= 6"))  # two loads come again
    sketches = stored_sketches(store)
    assert sketches.count() == sketches.select("load", "room_type").distinct().count()

    def check(found, chosen, exact=True):
        chosen = np.sort(chosen)
        assert found.prices == len(chosen) if exact else abs(found.prices - len(chosen)) <= 2 * RANK_ERROR * len(prices)
        for share, value in zip((0.25, 0.5, 0.75), (found.q1, found.median, found.q3)):
            allowed = 2 * RANK_ERROR * len(prices) / len(chosen)
            assert np.mean(chosen < value) - allowed <= share <= np.mean(chosen <= value) + allowed

    check(price_quartiles(sketches).first(), prices)
    private = np.array([p for _, room, p in rows if room == "Private room"])
    only = sketches.where("room_type = 'Private room'")
    check(price_quartiles(only).first(), private)
    check(price_quartiles(only, price_range=(40, 120)).first(), private[(private >= 40) & (private <= 120)], exact=False)
    outside = price_quartiles(only, price_range=(1e7, 2e7)).first()
    assert (outside.prices, outside.median) == (0, None)
    add_price_sketches(store, made_up.withColumn("price", F.lit(None).cast("double")))
    assert stored_sketches(store).count() == 0


def test_asked_prices_by_year(spark, sf0001):
    store = _store(spark)
    found = jobs.asked_price_quartiles(spark, sf0001, store).collect()
    versions = jobs.listing_version_history(spark, sf0001).where("room_type is not null")
    assert {(r.year, r.room_type) for r in found if r.room_type} <= {
        (r.year, r.room_type) for r in versions.select(F.year("valid_from").alias("year"), "room_type").distinct().collect()}
    for r in found:
        assert r.q1 <= r.median <= r.q3 and r.prices > 0
        if r.room_type is None:
            assert r.prices == sum(o.prices for o in found if o.year == r.year and o.room_type)
    again = jobs.asked_price_quartiles(spark, sf0001, store).collect()
    assert sorted(r.prices for r in again) == pytest.approx(sorted(r.prices for r in found))
