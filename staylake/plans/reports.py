"""Report tables behind the dashboard, computed from the gold tables.

Reports never collect data to the driver.  A figure that needs a total of
another table (a share, a percentage) reads it as a scalar subquery, which
Spark evaluates once as a global aggregate with partial aggregation in every
task; no report uses a cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.columns import (
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    month_key,
    round_half_even,
    safe_percent,
    year_key,
)
from staylake.operators.relational import (
    broadcast_if_small,
    event_window_days,
    filter_optional_in,
    filter_outlier_cap,
    hashed_side,
    join_date_window,
    join_semi_selection,
    last_n_periods,
    ordered_top,
    semi_join_date_window,
)

def _rows() -> Column:
    """Row count, NULLs included."""
    return F.count(F.lit(1))


def _scalar(df: DataFrame, expr: Column) -> Column:
    """A one-value aggregate of ``df`` usable as a Column elsewhere (a scalar subquery)."""
    return df.select(expr).scalar()


# -- the report selection ----------------------------------------------------

def price_bounds(dim_listings: DataFrame, cap: float = 1000.0) -> DataFrame:
    """Lowest price, and highest price limited to ``cap``; both NULL when there is no price."""
    hi = F.max("price")
    return dim_listings.agg(
        F.min("price").alias("price_min"),
        F.when(hi > cap, F.lit(float(cap))).otherwise(hi).alias("price_max"),
    )


def selected_listings(
    dim_listings: DataFrame,
    room_types: Sequence[str] = (),
    price_range: tuple[float, float] | None = None,
    cap: float = 1000.0,
) -> DataFrame:
    """Listings with ``lo <= price <= hi`` (NULL never passes) and, if given, one of ``room_types``.

    The default range is :func:`price_bounds`, read as a scalar subquery.
    """
    if price_range is None:
        bounds = _scalar(price_bounds(dim_listings, cap), F.struct("price_min", "price_max"))
        lo, hi = bounds.getField("price_min"), bounds.getField("price_max")
    else:
        lo, hi = F.lit(float(price_range[0])), F.lit(float(price_range[1]))
    sel = dim_listings.where(F.col("price").between(lo, hi))
    return filter_optional_in(sel, "room_type", room_types)


def selected_reviews(fact_reviews: DataFrame, selected: DataFrame, room_types: Sequence[str] = ()) -> DataFrame:
    """Review facts of selected listings, each fact row once, filtered on their own room type too."""
    keys = hashed_side(selected.select("listing_id"))
    return filter_optional_in(join_semi_selection(fact_reviews, keys, "listing_id"), "room_type", room_types)


def selected_event_reviews(
    full_moon_reviews: DataFrame, selected: DataFrame, room_types: Sequence[str] = ()
) -> DataFrame:
    """Event-review facts of selected listings, each event-review row once."""
    keys = hashed_side(selected.select("listing_id"))
    return filter_optional_in(join_semi_selection(full_moon_reviews, keys, "listing_id"), "room_type", room_types)


# -- headline figures --------------------------------------------------------

def headline_kpis(dim_listings: DataFrame, fact_reviews: DataFrame) -> DataFrame:
    """Unfiltered listing count, mean price, mean of the (rounded) ratings, and review count."""
    return dim_listings.agg(
        _rows().alias("total_listings"),
        F.avg("price").alias("avg_price"),
        F.avg("review_scores_rating").alias("avg_rating"),
    ).withColumn("total_reviews", _scalar(fact_reviews, _rows()))


def host_flag_shares(dim_hosts: DataFrame) -> DataFrame:
    """Percent superhosts and percent multi-listing hosts over all hosts; NULL with no hosts."""
    return dim_hosts.agg(
        (F.avg(F.col("is_superhost").cast("int")) * 100.0).alias("superhost_pct"),
        (F.avg(F.col("is_multi_host").cast("int")) * 100.0).alias("multi_host_pct"),
    )


def event_review_share(full_moon_reviews: DataFrame, fact_reviews: DataFrame) -> DataFrame:
    """Event reviews, all reviews, and the event percentage (0 with no reviews)."""
    out = full_moon_reviews.agg(_rows().alias("event_reviews")).withColumn(
        "total_reviews", _scalar(fact_reviews, _rows())
    )
    return out.withColumn("event_pct", safe_percent("event_reviews", "total_reviews"))


def room_type_domain(dim_listings: DataFrame) -> DataFrame:
    """Distinct non-NULL room types, in code-point order."""
    return dim_listings.select("room_type").where(F.col("room_type").isNotNull()).distinct().orderBy("room_type")


def with_event_count(reviews: DataFrame, calendar: DataFrame, before: int = 0, after: int = 1,
                     out: str = "event_windows") -> DataFrame:
    """Add how many event windows contain each review's date (0 for none).

    The selected event reviews are exactly the selected reviews repeated once
    per window holding their date, so event figures can be computed from the
    reviews in the same pass, weighted by this count, instead of from a
    second scan of the event facts.
    """
    per_day = event_window_days(calendar, "full_moon_date", before, after, "_day").groupBy("_day").agg(
        _rows().alias("_n"))
    joined = reviews.join(broadcast_if_small(per_day), F.col("review_date") == F.col("_day"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")).drop("_day", "_n")


def selection_summary(selected: DataFrame, sel_reviews: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row: selected listings, reviews, event reviews and share, mean price and rating."""
    out = selected.agg(
        _rows().alias("listings"),
        F.avg("price").alias("avg_price"),
        F.avg("review_scores_rating").alias("avg_rating"),
    )
    counts = with_event_count(sel_reviews, calendar).agg(
        _rows().alias("reviews"), F.coalesce(F.sum("event_windows"), F.lit(0)).cast("bigint").alias("event_reviews"))
    both = _scalar(counts, F.struct("reviews", "event_reviews"))
    out = out.withColumn("reviews", both.getField("reviews")).withColumn("event_reviews", both.getField("event_reviews"))
    return out.select(
        "listings", "reviews", "event_reviews", safe_percent("event_reviews", "reviews").alias("event_pct"),
        "avg_price", "avg_rating",
    )


# -- listings and prices -----------------------------------------------------

def room_type_mix(selected: DataFrame) -> DataFrame:
    """Count and share of each room type in the selection."""
    counts = selected.groupBy("room_type").agg(_rows().alias("listings"))
    # The total is summed from the grouped counts, so Spark reuses their shuffle instead of rescanning.
    counts = counts.withColumn("selection_size", _scalar(counts, F.sum("listings")).cast("bigint"))
    return counts.withColumn("share_pct", safe_percent("listings", "selection_size"))


def room_type_stats(selected: DataFrame, digits: int = 2) -> DataFrame:
    """Per room type: listings, mean and median price, mean rating, reviews, mean minimum nights.

    The median is exact (Spark keeps one counter per distinct price, merged
    across tasks).  Doubles are rounded half to even.
    """
    agg = selected.groupBy("room_type").agg(
        _rows().alias("listings"),
        F.avg("price").alias("avg_price"),
        F.median("price").alias("median_price"),
        F.avg("review_scores_rating").alias("avg_rating"),
        F.sum("number_of_reviews").cast("bigint").alias("total_reviews"),
        F.avg("minimum_nights").alias("avg_minimum_nights"),
    )
    return agg.select(
        "room_type", "listings",
        round_half_even("avg_price", digits).alias("avg_price"),
        round_half_even("median_price", digits).alias("median_price"),
        round_half_even("avg_rating", digits).alias("avg_rating"),
        "total_reviews",
        round_half_even("avg_minimum_nights", digits).alias("avg_minimum_nights"),
    )


def top_hosts(dim_hosts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts with most listings (ties: smaller host id); ignores the selection."""
    hosts = dim_hosts.where(F.col("total_listings") > 0).select(
        "host_id", "host_name", "total_listings", F.rint("avg_price").alias("avg_price"), "total_reviews",
        "is_superhost",
    )
    top = ordered_top(hosts, [F.col("total_listings").desc(), F.col("host_id").asc()], k)
    return top.select(
        "rank", "host_id", "host_name", "total_listings", "avg_price", "total_reviews", "is_superhost"
    )


def price_histogram(selected: DataFrame, bins: int = 50, cap: float = 500.0) -> DataFrame:
    """Listing count per equal-width price bin over ``[0, cap]``; ``cap`` itself falls in the last bin."""
    width = float(cap) / bins
    priced = selected.where(F.col("price").between(0.0, float(cap)))
    b = F.least(F.floor(F.col("price") / width).cast("int") + 1, F.lit(bins))
    counts = priced.groupBy(b.alias("bin")).agg(_rows().alias("listings"))
    return counts.select(
        "bin",
        ((F.col("bin") - 1) * width).cast("double").alias("bin_low"),
        (F.col("bin") * width).cast("double").alias("bin_high"),
        "listings",
    )


def price_box_stats(selected: DataFrame, cap: float = 500.0) -> DataFrame:
    """Per room type, over prices up to ``cap``: quartiles, whiskers at 1.5 IQR, outlier count.

    Quartiles interpolate linearly between order statistics.  The per-type
    quartiles (one row per room type) are joined back to the rows once; no
    price lies between a fence and its whisker, so a price is an outlier
    exactly when it lies outside the fences, and whiskers and outliers come
    from the same aggregation.
    """
    priced = filter_outlier_cap(selected, "price", cap).select("room_type", "price")
    q = priced.groupBy("room_type").agg(
        _rows().alias("listings"),
        F.percentile("price", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
    ).select(
        "room_type", "listings",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    fences = q.select("room_type", (F.col("q1") - 1.5 * iqr).alias("_lo"), (F.col("q3") + 1.5 * iqr).alias("_hi"))
    p, lo, hi = F.col("price"), F.col("_lo"), F.col("_hi")
    whiskers = priced.join(broadcast_if_small(fences), "room_type").groupBy("room_type").agg(
        F.min(F.when(p >= lo, p)).alias("lower_whisker"),
        F.max(F.when(p <= hi, p)).alias("upper_whisker"),
        F.count_if((p < lo) | (p > hi)).alias("outliers"),
    )
    return q.join(whiskers, "room_type").select(
        "room_type", "listings", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def price_five_number(selected: DataFrame) -> DataFrame:
    """Count, minimum, interpolated quartiles and maximum of the selected prices (no cap)."""
    q = F.percentile("price", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    out = selected.agg(_rows().alias("listings"), F.min("price").alias("min_price"), q.alias("_q"),
                       F.max("price").alias("max_price"))
    return out.select(
        "listings", "min_price", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"), "max_price",
    )


def _rated_upto(selected: DataFrame, cap: float) -> DataFrame:
    return selected.where(F.col("review_scores_rating").isNotNull() & (F.col("price") <= cap))


def price_rating_sample(selected: DataFrame, n: int = 3000, seed: int = 42, cap: float = 500.0) -> DataFrame:
    """Exactly ``min(n, eligible)`` rated listings priced up to ``cap``, drawn without replacement.

    Rows are ordered by a seeded 64-bit hash of their contents, which gives
    every row the same chance and the same draw for the same seed and input;
    the top ``n`` are kept by a per-task top-n merge, never a full sort.
    """
    cols = ["listing_id", "price", "review_scores_rating", "room_type"]
    eligible = _rated_upto(selected, cap).select(*cols)
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    order = [key] + [F.col(c).asc_nulls_last() for c in cols]
    return eligible.orderBy(*order).limit(n)


def price_rating_correlation(selected: DataFrame, cap: float = 500.0) -> DataFrame:
    """Pearson correlation of price and rating over all rated listings priced up to ``cap``.

    NULL with fewer than two pairs or a constant column.
    """
    eligible = _rated_upto(selected, cap)
    x, y = F.col("price"), F.col("review_scores_rating")
    return eligible.agg(
        _rows().alias("pairs"),
        F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias("correlation"),
    ).select("pairs", F.when(F.col("pairs") >= 2, F.col("correlation")).alias("correlation"))


def superhost_vs_other(selected: DataFrame) -> DataFrame:
    """Selected listings of superhosts against those of other known hosts."""
    return selected.where(F.col("is_superhost").isNotNull()).groupBy("is_superhost").agg(
        _rows().alias("listings"),
        F.avg("price").alias("avg_price"),
        F.avg("review_scores_rating").alias("avg_rating"),
        F.sum("number_of_reviews").cast("bigint").alias("total_reviews"),
    )


def occupancy_proxy(dim_listings: DataFrame, min_reviews: int = 10) -> DataFrame:
    """Percent of listing rows with at least ``min_reviews`` reviews; 0 with no rows."""
    share = F.avg((F.col("number_of_reviews") >= min_reviews).cast("int")) * 100.0
    return dim_listings.agg(F.coalesce(share, F.lit(0.0)).alias("occupancy_pct"))


def price_quality_ratio(dim_listings: DataFrame) -> DataFrame:
    """Mean price divided by mean rating, each over its own non-NULL values."""
    return dim_listings.agg(
        F.try_divide(F.avg("price"), F.avg("review_scores_rating")).alias("price_per_rating_point")
    )


def mean_minimum_nights(dim_listings: DataFrame) -> DataFrame:
    """Mean of the clamped minimum nights over all listing rows."""
    return dim_listings.agg(F.avg("minimum_nights").alias("mean_minimum_nights"))


# -- reviews -------------------------------------------------------------------

def sentiment_distribution(reviews: DataFrame) -> DataFrame:
    """Count and share of each non-NULL cleaned label, unknown labels included, largest first."""
    labelled = reviews.where(F.col("sentiment").isNotNull())
    counts = labelled.groupBy("sentiment").agg(_rows().alias("reviews"))
    # The total is summed from the grouped counts, so Spark reuses their shuffle instead of rescanning.
    counts = counts.withColumn("share_pct", safe_percent("reviews", _scalar(counts, F.sum("reviews"))))
    return counts.orderBy(F.col("reviews").desc(), "sentiment")


def sentiment_kpis(reviews: DataFrame) -> DataFrame:
    """Labelled review count and percent positive, neutral and negative among them."""
    s = F.col("sentiment")
    agg = reviews.agg(
        F.count(s).alias("labelled"),
        F.count_if(s == POSITIVE).alias("_pos"),
        F.count_if(s == NEUTRAL).alias("_neu"),
        F.count_if(s == NEGATIVE).alias("_neg"),
    )
    return agg.select(
        "labelled",
        safe_percent("_pos", "labelled").alias("positive_pct"),
        safe_percent("_neu", "labelled").alias("neutral_pct"),
        safe_percent("_neg", "labelled").alias("negative_pct"),
    )


def monthly_review_volume(reviews: DataFrame) -> DataFrame:
    """Review count per ``yyyy-MM`` month that has reviews."""
    return reviews.groupBy(month_key("review_date").alias("month")).agg(_rows().alias("reviews"))


def recent_monthly_review_volume(reviews: DataFrame, n: int = 60) -> DataFrame:
    """The latest ``n`` months present in :func:`monthly_review_volume`, oldest first."""
    return last_n_periods(monthly_review_volume(reviews), "month", n)


def monthly_sentiment_trend(reviews: DataFrame) -> DataFrame:
    """Per month: reviews, labelled reviews, mean score and percent positive among labelled."""
    s = F.col("sentiment")
    agg = reviews.groupBy(month_key("review_date").alias("month")).agg(
        _rows().alias("reviews"),
        F.count(s).alias("labelled"),
        F.avg("sentiment_score").alias("avg_sentiment"),
        F.count_if(s == POSITIVE).alias("_pos"),
    )
    return agg.select("month", "reviews", "labelled", "avg_sentiment",
                      safe_percent("_pos", "labelled").alias("positive_pct"))


def sentiment_by_room_type(reviews: DataFrame) -> DataFrame:
    """Mean score per room type, one vote per review, best first with missing means last."""
    agg = reviews.groupBy("room_type").agg(F.avg("sentiment_score").alias("avg_sentiment"))
    return agg.orderBy(F.col("avg_sentiment").desc_nulls_last(), F.col("room_type").asc_nulls_last())


def latest_reviews(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest reviews; ties by room type, label and text, in code-point order, NULL last."""
    order = [F.col("review_date").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("room_type", "sentiment", "review_text")
    ]
    top = ordered_top(reviews.select("review_date", "room_type", "sentiment", "review_text"), order, k)
    return top.select("rank", "review_date", "room_type", "sentiment", "review_text")


def review_coverage(fact_reviews: DataFrame) -> DataFrame:
    """First and last calendar year of the review fact."""
    return fact_reviews.agg(
        F.year(F.min("review_date")).alias("first_year"), F.year(F.max("review_date")).alias("last_year")
    )


# -- event reviews -------------------------------------------------------------

def full_moon_reviews_by_room_type(full_moon_reviews: DataFrame) -> DataFrame:
    """Event reviews and mean score per room type, over all event-review rows."""
    return full_moon_reviews.groupBy("room_type").agg(
        _rows().alias("event_reviews"), F.avg("sentiment_score").alias("avg_sentiment")
    )


def event_vs_overall_sentiment(sel_reviews: DataFrame, calendar: DataFrame) -> DataFrame:
    """Mean score of selected event reviews beside that of all selected reviews, in one pass.

    Event rows are the selected reviews weighted by the number of windows
    holding their date.  Each mean is 0 when its input has no rows and NULL
    when all its scores are NULL.
    """
    s, w = F.col("sentiment_score"), F.col("event_windows")
    agg = with_event_count(sel_reviews, calendar).agg(
        F.coalesce(F.sum(w), F.lit(0)).cast("bigint").alias("event_reviews"),
        F.sum(F.when(s.isNotNull(), w * s)).alias("_event_sum"),
        F.sum(F.when(s.isNotNull(), w)).alias("_event_scored"),
        _rows().alias("reviews"),
        F.avg(s).alias("_avg"),
    )
    event_avg = F.when(F.col("event_reviews") == 0, F.lit(0.0)).otherwise(
        F.try_divide(F.col("_event_sum").cast("double"), F.when(F.col("_event_scored") > 0, F.col("_event_scored"))))
    overall = F.when(F.col("reviews") == 0, F.lit(0.0)).otherwise(F.col("_avg"))
    return agg.select("event_reviews", event_avg.alias("event_avg"), "reviews", overall.alias("overall_avg"))


def event_reviews_by_room_type(sel_events: DataFrame) -> DataFrame:
    return sel_events.groupBy("room_type").agg(_rows().alias("event_reviews"))


def event_sentiment_distribution(sel_events: DataFrame) -> DataFrame:
    return sentiment_distribution(sel_events)


def event_reviews_by_year(sel_events: DataFrame) -> DataFrame:
    """Event review count per calendar year of the review date."""
    return sel_events.groupBy(year_key("review_date").cast("int").alias("year")).agg(_rows().alias("event_reviews"))


def latest_event_reviews(sel_events: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` newest selected event reviews with their event date."""
    order = [F.col("review_date").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("full_moon_date", "room_type", "sentiment", "review_text")
    ]
    cols = ["review_date", "full_moon_date", "room_type", "sentiment", "review_text"]
    top = ordered_top(sel_events.select(*cols), order, k)
    return top.select("rank", *cols)


def event_only_reviews(sel_reviews: DataFrame, calendar: DataFrame, before: int = 0, after: int = 1) -> DataFrame:
    """Selected reviews dated inside at least one event window, each once."""
    return semi_join_date_window(sel_reviews, calendar, "review_date", "full_moon_date", before, after)


def flag_event_days(reviews: DataFrame, calendar: DataFrame, before: int = 0, after: int = 1,
                    flag: str = "is_event") -> DataFrame:
    """Add a boolean: is the review dated inside at least one event window?"""
    days = event_window_days(calendar, "full_moon_date", before, after, "_event_day").select("_event_day").distinct()
    joined = reviews.join(days, F.col("review_date") == F.col("_event_day"), "left")
    return joined.withColumn(flag, F.col("_event_day").isNotNull()).drop("_event_day")


def event_vs_other_sentiment(sel_reviews: DataFrame, calendar: DataFrame) -> DataFrame:
    """Two rows, 'event' and 'other': review count and mean score per period (one pass)."""
    flagged = flag_event_days(sel_reviews, calendar)
    e, s = F.col("is_event"), F.col("sentiment_score")
    one = flagged.agg(
        F.count_if(e).alias("event_reviews"),
        F.avg(F.when(e, s)).alias("event_avg"),
        F.count_if(~e).alias("other_reviews"),
        F.avg(F.when(~e, s)).alias("other_avg"),
    )
    rows = F.array(
        F.struct(F.lit("event").alias("period"), F.col("event_reviews").alias("reviews"),
                 F.col("event_avg").alias("avg_sentiment")),
        F.struct(F.lit("other").alias("period"), F.col("other_reviews").alias("reviews"),
                 F.col("other_avg").alias("avg_sentiment")),
    )
    return one.select(F.inline(rows))


def event_lift_by_room_type(sel_reviews: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per room type: mean score on event days minus that on other days."""
    flagged = flag_event_days(sel_reviews, calendar)
    e, s = F.col("is_event"), F.col("sentiment_score")
    agg = flagged.groupBy("room_type").agg(
        F.count_if(e).alias("event_reviews"),
        F.count_if(~e).alias("other_reviews"),
        F.avg(F.when(e, s)).alias("event_avg"),
        F.avg(F.when(~e, s)).alias("other_avg"),
    )
    return agg.withColumn("lift", F.col("event_avg") - F.col("other_avg"))


def placebo_test(sel_reviews: DataFrame, calendar: DataFrame, shifts: Sequence[int] = (0, *range(2, 28))) -> DataFrame:
    """Event figures for the calendar moved by each number of days in ``shifts``, 0 being the real one.

    If calendars that miss the real event days show as large a difference in
    sentiment between event days and others, the effect looks like chance.
    Reviews are summed per date first, so what is repeated per shift is a table
    with one row per calendar day.
    """
    s = F.col("sentiment_score")
    days = sel_reviews.groupBy("review_date").agg(
        _rows().alias("_n"), F.sum(s).alias("_sum"), F.count(s).alias("_scored"))
    every = F.array(*[F.lit(int(k)) for k in shifts])
    event_days = event_window_days(calendar, day_col="_day").select(
        F.explode(F.transform(every, lambda k: F.struct(k.alias("shift"), F.date_add("_day", k).alias("day")))).alias("_e"))
    hits = event_days.groupBy(F.col("_e.day").alias("review_date")).agg(F.collect_set("_e.shift").alias("_hits"))
    dated = days.join(hits, "review_date", "left").select("*", F.explode(every).alias("shift_days"))
    e = F.coalesce(F.array_contains("_hits", F.col("shift_days")), F.lit(False))

    def mean(of: Column) -> Column:
        return F.try_divide(F.sum(F.when(of, F.col("_sum"))).cast("double"), F.sum(F.when(of, F.col("_scored"))))

    figures = dated.groupBy("shift_days").agg(
        F.sum(F.when(e, F.col("_n"))).alias("_events"), F.sum("_n").alias("_all"),
        mean(e).alias("event_avg"), mean(~e).alias("other_avg"))
    out = sel_reviews.sparkSession.range(1).select(F.explode(every).alias("shift_days")).join(
        figures, "shift_days", "left").withColumn("lift", F.col("event_avg") - F.col("other_avg"))
    real = F.max(F.when(F.col("shift_days") == 0, F.abs("lift"))).over(Window.partitionBy(F.lit(0)))
    return out.select(
        "shift_days", F.coalesce("_events", F.lit(0)).cast("bigint").alias("event_reviews"),
        safe_percent("_events", "_all").alias("event_pct"), "event_avg", "other_avg", "lift",
        (F.abs("lift") >= real - 1e-9).alias("as_strong"))


def event_window_reviews(fact_reviews: DataFrame, calendar: DataFrame, before: int = 0, after: int = 1,
                         event_col: str = "full_moon_date") -> DataFrame:
    """Each review paired with every event whose window ``[d - before, d + after]`` holds its date."""
    pairs = join_date_window(fact_reviews.select("listing_id", "review_date", "sentiment_score"),
                             calendar.select(event_col), "review_date", event_col, before, after)
    return pairs.select(
        "listing_id", "review_date", "sentiment_score", F.col(event_col).alias("full_moon_date"),
        F.datediff("review_date", event_col).cast("int").alias("day_offset"),
    )


def listing_recent_activity(listings: DataFrame, silver_reviews: DataFrame, days: int = 365) -> DataFrame:
    """Per listing row: reviews in the ``days`` up to the latest review date in the data, and recency.

    Lifetime review counts cannot tell an active listing from a dormant one;
    the as-of date is the newest clean review, so the report is reproducible
    for a fixed input.  All figures come from the counts per listing and date,
    for which the reviews are read once.
    """
    daily = silver_reviews.groupBy("listing_id", "review_date").agg(_rows().alias("n"))
    # Asking for the counts too keeps this the same aggregation as below, whose shuffle Spark then reuses.
    as_of = _scalar(daily, F.max(F.when(F.col("n") > 0, F.col("review_date"))))
    per_listing = daily.groupBy("listing_id").agg(
        F.sum("n").alias("number_of_reviews"),
        F.sum(F.when(F.col("review_date") > F.date_sub(as_of, days), F.col("n"))).alias("reviews_last_12m"),
        F.max("review_date").alias("last_review"))
    out = listings.select("listing_id", "room_type").join(per_listing, "listing_id", "left")
    n = F.coalesce(F.col("reviews_last_12m"), F.lit(0)).cast("bigint")
    return out.select(
        "listing_id", "room_type", F.coalesce("number_of_reviews", F.lit(0)).cast("bigint").alias("number_of_reviews"),
        n.alias("reviews_last_12m"), "last_review",
        F.datediff(as_of, F.col("last_review")).cast("int").alias("days_since_last_review"),
        (n > 0).alias("is_active"),
    )


def host_portfolio_concentration(dim_hosts: DataFrame, pro_min: int = 10) -> DataFrame:
    """Share of all listings held by the largest 1% and 10% of hosts (with listings), and by hosts
    with at least ``pro_min`` listings.

    The listings of the k largest hosts depend only on the histogram of
    per-host listing counts.  That histogram has at most sqrt(2 * listings)
    rows (d distinct counts need 1 + 2 + ... + d listings), so its cumulative
    sums from the top are computed over a provably small table, without
    ranking the hosts themselves.
    """
    active = dim_hosts.where(F.col("total_listings") > 0).select(F.col("total_listings").alias("c"))
    hist = active.groupBy("c").agg(_rows().alias("h"))
    top_first = Window.orderBy(F.col("c").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("cum_h", F.sum("h").over(top_first)).withColumn(
        "cum_l", F.sum(F.col("h") * F.col("c")).over(top_first))
    totals = hist.agg(F.coalesce(F.sum("h"), F.lit(0)).alias("hosts"),
                      F.coalesce(F.sum(F.col("h") * F.col("c")), F.lit(0)).alias("listings"),
                      F.sum(F.when(F.col("c") >= pro_min, F.col("h") * F.col("c"))).alias("pro_l"))
    tot = _scalar(totals, F.struct("hosts", "listings", "pro_l"))
    hosts, listings = tot.getField("hosts"), tot.getField("listings")

    def top_listings(share: float) -> Column:
        k = F.ceil(hosts * share)
        # Listings of the k largest hosts: all count levels above the one where k is reached, plus
        # the needed part of that level.
        value = (F.col("cum_l") - F.col("h") * F.col("c")) + (k - (F.col("cum_h") - F.col("h"))) * F.col("c")
        return F.min_by(value, F.when(F.col("cum_h") >= k, F.col("cum_h")))

    picked = hist.agg(top_listings(0.01).alias("_t1"), top_listings(0.10).alias("_t10"))
    return picked.select(
        hosts.cast("bigint").alias("hosts"), listings.cast("bigint").alias("listings"),
        F.ceil(hosts * 0.01).cast("bigint").alias("top1pct_hosts"),
        safe_percent("_t1", listings).alias("top1pct_listing_share"),
        F.ceil(hosts * 0.10).cast("bigint").alias("top10pct_hosts"),
        safe_percent("_t10", listings).alias("top10pct_listing_share"),
        safe_percent(F.coalesce(tot.getField("pro_l"), F.lit(0)), listings).alias("pro_host_listing_share"),
    )
