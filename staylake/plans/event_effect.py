"""How sure the difference in guest sentiment between event days and other days is.

The difference comes with an interval from a Poisson bootstrap: in each
resample every day counts a random number of times, one on average.  Days are
drawn whole, because reviews of one day are not independent and an event
concerns all of them.  Reviews are therefore summed per day first, and what is
repeated for each resample is a table that grows with the calendar, not with
the reviews.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.plans.reports import flag_event_days

RESAMPLES = 500

CONFIDENCE = 0.95

#: Chance that a Poisson number of mean one is at most 0, 1, 2, ...; beyond the last it is below 1e-10.
AT_MOST = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(13)))


def times_drawn(*keys: str) -> Column:
    """A Poisson number of mean one, always the same for the same keys, wherever it is worked out."""
    chance = F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(2.0**53)
    return sum(((chance >= limit).cast("int") for limit in AT_MOST), F.lit(0))


def event_effect(reviews: DataFrame, calendar: DataFrame, resamples: int = RESAMPLES,
                 confidence: float = CONFIDENCE) -> DataFrame:
    """Mean score on event days less that on other days, with its interval, for all reviews and per room type.

    Columns: ``scope`` (``all`` or ``room type``), ``room_type`` (NULL for all),
    ``event_reviews``, ``other_reviews``, ``lift``, ``low``, ``high`` and
    ``clear``, which says whether the interval leaves out zero.  Without scored
    reviews on both kinds of days the last four are NULL.
    """
    score = F.col("sentiment_score")
    days = reviews.groupBy("review_date", "room_type").agg(
        F.count("*").alias("reviews"), F.sum(score).alias("total"), F.count(score).alias("scored"))
    scopes = F.array(F.struct(F.lit("room type").alias("scope"), "room_type"),
                     F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("room_type")))
    days = days.select("review_date", "reviews", "total", "scored", F.inline(scopes)).groupBy(
        "scope", "room_type", "review_date").agg(*[F.sum(c).alias(c) for c in ("reviews", "total", "scored")])
    flagged = flag_event_days(days, calendar)

    # The days are few, so Spark would put them into one task, and all resamples with them.
    spread = flagged.repartition(reviews.sparkSession.sparkContext.defaultParallelism, "review_date", "room_type")
    drawn = spread.select("*", F.explode(F.sequence(F.lit(0), F.lit(resamples))).alias("resample")).withColumn(
        "times", F.when(F.col("resample") == 0, 1).otherwise(times_drawn("review_date", "resample")))
    event, times = F.col("is_event"), F.col("times")

    def mean(of: Column) -> Column:
        return F.try_divide(F.sum(F.when(of, times * F.col("total"))).cast("double"),
                            F.sum(F.when(of, times * F.col("scored"))))

    def counted(of: Column) -> Column:
        return F.coalesce(F.sum(F.when(of, times * F.col("reviews"))), F.lit(0))

    lifts = drawn.groupBy("scope", "room_type", "resample").agg(
        counted(event).alias("events"), counted(~event).alias("others"), (mean(event) - mean(~event)).alias("lift"))
    real, tail = F.col("resample") == 0, (1 - confidence) / 2
    found = lifts.groupBy("scope", "room_type").agg(
        F.max(F.when(real, F.col("events"))).alias("event_reviews"),
        F.max(F.when(real, F.col("others"))).alias("other_reviews"), F.max(F.when(real, F.col("lift"))).alias("lift"),
        F.percentile(F.when(~real, F.col("lift")), F.array(F.lit(tail), F.lit(1 - tail))).alias("ends"))
    low, high = (F.when(F.col("lift").isNotNull(), F.col("ends")[i]) for i in (0, 1))
    return found.select("scope", "room_type", "event_reviews", "other_reviews", "lift", low.alias("low"),
                        high.alias("high"), ((low > 0) | (high < 0)).alias("clear"))
