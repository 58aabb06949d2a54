"""Intervals of the event effect hold a planted effect about as often as they claim."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylake import jobs
from staylake.plans.event_effect import event_effect, times_drawn

SCHEMA = "room_type string, review_date date, sentiment_score int"


def test_days_are_drawn_once_on_average(spark):
    drawn = spark.range(200_000).select(times_drawn("id").alias("n"))
    counts = {r.n: r["count"] / 200_000 for r in drawn.groupBy("n").count().collect()}
    for n, chance in enumerate([0.3679, 0.3679, 0.1839, 0.0613]):
        assert counts[n] == pytest.approx(chance, abs=0.005)


def test_intervals_hold_a_planted_effect(spark):
    """Made-up reviews: 200 samples, each under a room type of its own, whose days differ in mood."""
    rng, first = np.random.default_rng(3), dt.date(2020, 1, 1)
    days = [first + dt.timedelta(i) for i in range(240)]
    events, rows = days[::8], []  # an event day and the day after it
    for sample in range(200):
        for i, day in enumerate(days):
            chance = 0.5 + 0.1 * (i % 8 < 2) + rng.uniform(-0.2, 0.2)
            rows += [(f"sample {sample}", day, int(x)) for x in rng.random(4) < chance]
    reviews = spark.createDataFrame(rows, SCHEMA)
    found = event_effect(reviews, spark.createDataFrame([(d,) for d in events], "full_moon_date date")).collect()
    own = [r for r in found if r.scope == "room type"]
    assert len(own) == 200 and len(found) == 201
    assert 0.89 <= np.mean([r.low <= 0.1 <= r.high for r in own]) <= 0.99
    everything = next(r for r in found if r.scope == "all")
    assert everything.clear and everything.lift == pytest.approx(0.1, abs=0.03)


def test_effect_agrees_with_the_plain_report(spark, odd):
    found = jobs.event_effect_interval(spark, odd).where("scope = 'all'").first()
    plain = {r.period: r for r in jobs.event_vs_other_sentiment(spark, odd).collect()}
    assert (found.event_reviews, found.other_reviews) == (plain["event"].reviews, plain["other"].reviews)
    assert found.lift == pytest.approx(plain["event"].avg_sentiment - plain["other"].avg_sentiment)
    assert found.low <= found.lift <= found.high


def test_effect_without_scores_or_reviews(spark):
    calendar = spark.createDataFrame([(dt.date(2020, 1, 1),)], "full_moon_date date")
    unscored = spark.createDataFrame([(None, dt.date(2020, 1, 1), None), (None, None, 1)], SCHEMA)
    for row in event_effect(unscored, calendar, resamples=5).collect():
        assert (row.event_reviews, row.other_reviews) == (1, 1)
        assert row.lift is row.low is row.high is row.clear is None
    assert event_effect(unscored.where(F.lit(False)), calendar, resamples=5).count() == 0
