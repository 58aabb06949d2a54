"""Pre-aggregated figures that answer every price and room-type filter of the report page.

What a filter selects depends only on the offers under a listing id: the room
types and price steps of its rows.  Figures are therefore summed over all ids
with the same offers, and a filter sums those of the offers it selects.  Ids with several
rows thus count once, as in the direct reports, although no id is stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.columns import NEGATIVE, NEUTRAL, POSITIVE, safe_percent, score_to_rating
from staylake.plans.reports import with_event_count

#: Distance of the price limits that can be asked for, and the highest one on the report page.
STEP, HIGHEST = 5, 1000

SUMS = ["listings", "price_sum", "rated", "rating_sum", "reviews", "event_reviews", "labelled", "positive", "neutral", "negative"]


def _price_step(price: Column) -> Column:
    """Even numbers for prices on a limit, odd ones for those between two limits, so both ends can be included."""
    below = F.floor(price / STEP)
    return below * 2 + (price > below * STEP).cast("long")


def filter_figures(silver_listings: DataFrame, silver_reviews: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sums per set of ``offers`` (room type and price step of each row under an id) and ``room_type``.

    Listings and reviews carry the room type of their own row.  Event reviews
    carry none, as they are selected by listing id alone.  Reviews are rolled up to one row per
    listing before anything is joined.
    """
    s = F.col("sentiment")
    reviews = with_event_count(silver_reviews, calendar).groupBy("listing_id").agg(
        F.count("*").alias("reviews"), F.sum("event_windows").alias("event_reviews"), F.count(s).alias("labelled"),
        F.count_if(s == POSITIVE).alias("positive"), F.count_if(s == NEUTRAL).alias("neutral"),
        F.count_if(s == NEGATIVE).alias("negative"), score_to_rating(F.avg("sentiment_score")).alias("rating"))
    rows = silver_listings.groupBy("listing_id", "room_type", _price_step(F.col("price")).alias("step")).agg(
        F.count("*").alias("rows"), F.count("price").alias("priced"), F.sum("price").alias("price_sum"))
    offer = F.struct("room_type", "step")
    offers = F.array_sort(F.collect_set(offer).over(Window.partitionBy("listing_id")))  # an unreadable price has no step
    rows = rows.withColumn("offers", offers).join(reviews, "listing_id", "left")
    n, none = F.col("rows"), F.lit(0)
    rated = F.when(F.col("rating").isNotNull(), F.col("priced")).otherwise(0)
    listing = F.struct(F.array(offer).alias("offers"), "room_type", F.col("priced").alias("listings"),
                       F.coalesce("price_sum", F.lit(0.0)).alias("price_sum"),
                       rated.alias("rated"), (rated * F.coalesce("rating", none)).alias("rating_sum"),
                       *[F.lit(0).cast("long").alias(c) for c in SUMS[4:]])
    zeros = [none.cast("long").alias("listings"), F.lit(0.0).alias("price_sum"), none.cast("long").alias("rated"), F.lit(0.0).alias("rating_sum")]
    times = lambda c, used=True: (F.coalesce(c, none) * n if used else none).cast("long").alias(c)
    own = F.struct("offers", "room_type", *zeros, *[times(c, c != "event_reviews") for c in SUMS[4:]])
    events = F.struct("offers", F.lit(None).cast("string").alias("room_type"), *zeros, *[times(c, c == "event_reviews") for c in SUMS[4:]])
    parts = rows.select(F.inline(F.array(listing, own, events)))
    return parts.groupBy("offers", "room_type").agg(*[F.sum(c).alias(c) for c in SUMS])


def _reported(sums: DataFrame, *keys: str) -> DataFrame:
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("listings", "reviews", "event_reviews")]
    return sums.select(
        *keys, *counts, safe_percent("event_reviews", "reviews").alias("event_pct"),
        F.try_divide("price_sum", "listings").alias("avg_price"), F.try_divide("rating_sum", "rated").alias("avg_rating"),
        F.coalesce("labelled", F.lit(0)).cast("bigint").alias("labelled"),
        *[safe_percent(c, "labelled").alias(f"{c}_pct") for c in ("positive", "neutral", "negative")])


def figures_for(figures: DataFrame, room_types: Sequence[str] = (), price_range: tuple[int, int] = (0, HIGHEST)) -> DataFrame:
    """The figures of one filter: a price range between multiples of 5, both included, and any room types (none: all)."""
    low, high = price_range
    if low % STEP or high % STEP:
        raise ValueError(f"price limits must be multiples of {STEP}")
    chosen = lambda t: t.isin(list(room_types)) if room_types else F.lit(True)
    selects = F.exists("offers", lambda o: o["step"].between(low // STEP * 2, high // STEP * 2) & chosen(o["room_type"]))
    own = F.col("room_type").isNull() | chosen(F.col("room_type"))
    return _reported(figures.where(selects & own).agg(*[F.sum(c).alias(c) for c in SUMS]))


def figures_by_limit(figures: DataFrame, highest: int = HIGHEST) -> DataFrame:
    """The figures for each highest price (5, 10, ... ``highest``) from 0 on, for each room type alone and for all (NULL).

    As the limit rises, offers are only ever added, so each sum enters at its
    first selected price step and a running total gives every limit.
    """
    types = F.array_distinct(F.transform("offers", lambda o: o["room_type"]))
    entries = figures.select("*", F.explode(F.concat(types, F.array(F.lit(None).cast("string")))).alias("choice"))
    mine = lambda t: F.col("choice").isNull() | (t == F.col("choice"))
    first = F.array_min(F.transform(F.filter("offers", lambda o: mine(o["room_type"]) & (o["step"] >= 0)), lambda o: o["step"]))
    entries = entries.where(F.col("room_type").isNull() | mine(F.col("room_type"))).withColumn("step", first)
    entries = entries.groupBy("choice", "step").agg(*[F.sum(c).alias(c) for c in SUMS])
    every = figures.sparkSession.range(1).select(F.lit(None).cast("string").alias("choice"))
    limits = entries.select("choice").union(every).distinct().select(
        "choice", F.explode(F.sequence(F.lit(STEP), F.lit(highest), F.lit(STEP))).alias("max_price"))
    limits = limits.withColumn("step", (F.col("max_price") / STEP * 2).cast("long"))
    so_far = Window.partitionBy("choice").orderBy("step").rangeBetween(Window.unboundedPreceding, 0)
    both = entries.where("step is not null").unionByName(limits, allowMissingColumns=True)
    sums = both.select("choice", "max_price", *[F.sum(c).over(so_far).alias(c) for c in SUMS]).where("max_price is not null")
    return _reported(sums.withColumnRenamed("choice", "room_type"), "room_type", "max_price")
