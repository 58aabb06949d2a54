"""The twelve bronze, silver and gold table models.

Each model is a pure function from DataFrames to a DataFrame; calling them
in argument order gives the build order (bronze -> silver -> dim_listings,
fact_reviews, full_moon_reviews -> dim_hosts).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.columns import (
    clamp,
    date_plus_days,
    fill_default,
    flag_to_boolean,
    is_nonblank,
    label_to_score,
    normalize_label,
    parse_money,
    score_to_rating,
    threshold_flag,
)
from staylake.operators.relational import hashed_side, join_date_window
from staylake.operators.rollups import host_listing_rollup, listing_review_rollup

ANONYMOUS = "Anonymous"

REVIEW_COLUMNS = ["listing_id", "review_date", "reviewer_name", "review_text", "sentiment", "sentiment_score"]
FACT_COLUMNS = REVIEW_COLUMNS + ["listing_name", "room_type", "price", "host_name", "is_superhost"]
EVENT_FACT_COLUMNS = REVIEW_COLUMNS + ["listing_name", "room_type", "price", "full_moon_date", "is_full_moon_review"]
DIM_LISTING_COLUMNS = [
    "listing_id", "listing_name", "listing_url", "host_id", "host_name", "is_superhost", "room_type",
    "price", "minimum_nights", "number_of_reviews", "avg_sentiment", "positive_reviews",
    "negative_reviews", "neutral_reviews", "review_scores_rating", "first_review", "last_review",
    "created_at", "updated_at",
]


# -- bronze: fixed names and order, no change to rows ------------------------

def bronze_hosts(raw: DataFrame) -> DataFrame:
    return raw.select("id", "name", "is_superhost", "created_at", "updated_at")


def bronze_listings(raw: DataFrame) -> DataFrame:
    return raw.select(
        "id", "listing_url", "name", "room_type", "minimum_nights", "host_id", "price", "created_at", "updated_at"
    )


def bronze_reviews(raw: DataFrame) -> DataFrame:
    return raw.select("listing_id", "date", "reviewer_name", "comments", "sentiment")


def bronze_full_moon_dates(seed: DataFrame, date_col: str = "full_moon_date") -> DataFrame:
    return seed.select(F.col(date_col).cast("date").alias("full_moon_date"))


# -- silver: typed and cleaned ------------------------------------------------

def silver_hosts(bronze: DataFrame) -> DataFrame:
    """One row per host: default name, decoded flag, calendar dates of the timestamps."""
    return bronze.select(
        F.col("id").cast("bigint").alias("host_id"),
        fill_default(F.col("name").cast("string"), ANONYMOUS).alias("host_name"),
        flag_to_boolean("is_superhost").alias("is_superhost"),
        F.col("created_at").cast("date").alias("host_since"),
        F.col("updated_at").cast("date").alias("updated_at"),
    )


def silver_listings(bronze: DataFrame) -> DataFrame:
    """Listings with a raw price and room type; price parsed, minimum nights clamped to [1, 30].

    The filter looks at the raw price text, so an unreadable price survives
    as NULL and is reported by the quality checks instead of vanishing.
    """
    kept = bronze.where(F.col("price").isNotNull() & F.col("room_type").isNotNull())
    return kept.select(
        F.col("id").cast("bigint").alias("listing_id"),
        F.col("listing_url").cast("string").alias("listing_url"),
        F.col("name").cast("string").alias("listing_name"),
        F.col("host_id").cast("bigint").alias("host_id"),
        F.col("room_type").cast("string").alias("room_type"),
        parse_money("price").alias("price"),
        clamp(F.col("minimum_nights").cast("int")).alias("minimum_nights"),
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        F.col("updated_at").cast("timestamp_ntz").alias("updated_at"),
    )


def silver_reviews(bronze: DataFrame) -> DataFrame:
    """Dated, non-blank reviews with a cleaned label and its score; repeats are kept."""
    kept = bronze.where(F.col("date").isNotNull() & is_nonblank("comments"))
    cleaned = normalize_label("sentiment")
    return kept.select(
        F.col("listing_id").cast("bigint").alias("listing_id"),
        F.col("date").cast("date").alias("review_date"),
        F.col("reviewer_name").cast("string").alias("reviewer_name"),
        F.col("comments").cast("string").alias("review_text"),
        cleaned.alias("sentiment"),
    ).withColumn("sentiment_score", label_to_score("sentiment"))


def silver_full_moon_dates(bronze: DataFrame) -> DataFrame:
    """Each event date with the last day of its two-day window."""
    return bronze.select("full_moon_date", date_plus_days("full_moon_date", 1).alias("full_moon_date_plus_1"))


# -- gold ----------------------------------------------------------------------

def _host_lookup(silver_hosts_df: DataFrame) -> DataFrame:
    return silver_hosts_df.select("host_id", "host_name", "is_superhost")


def listings_with_hosts(silver_listings_df: DataFrame, silver_hosts_df: DataFrame) -> DataFrame:
    """Silver listings with the host's name and flag; NULL when the host is unknown."""
    return silver_listings_df.join(hashed_side(_host_lookup(silver_hosts_df)), "host_id", "left")


def dim_listings(silver_listings_df: DataFrame, silver_hosts_df: DataFrame, silver_reviews_df: DataFrame) -> DataFrame:
    """Every clean listing with its host, review totals and 1-to-5 rating.

    Reviews are rolled up to one row per listing before the join.  Without
    reviews, every figure but ``number_of_reviews`` (0) stays NULL.
    """
    rollup = listing_review_rollup(silver_reviews_df)
    joined = listings_with_hosts(silver_listings_df, silver_hosts_df).join(rollup, "listing_id", "left")
    return joined.select(
        "listing_id", "listing_name", "listing_url", "host_id", "host_name", "is_superhost", "room_type",
        "price", "minimum_nights",
        fill_default("number_of_reviews", 0).cast("bigint").alias("number_of_reviews"),
        "avg_sentiment", "positive_reviews", "negative_reviews", "neutral_reviews",
        score_to_rating("avg_sentiment").alias("review_scores_rating"),
        "first_review", "last_review", "created_at", "updated_at",
    )


def dim_hosts(silver_hosts_df: DataFrame, dim_listings_df: DataFrame) -> DataFrame:
    """Every host with listing count, mean price, review total and multi-listing flag."""
    rollup = host_listing_rollup(dim_listings_df)
    joined = silver_hosts_df.join(rollup, "host_id", "left")
    return joined.select(
        "host_id",
        "host_name",
        "is_superhost",
        "host_since",
        "updated_at",
        fill_default("total_listings", 0).cast("bigint").alias("total_listings"),
        "avg_price",
        "total_reviews",
        threshold_flag("total_listings", 1).alias("is_multi_host"),
    )


def fact_reviews(silver_reviews_df: DataFrame, silver_listings_df: DataFrame, silver_hosts_df: DataFrame) -> DataFrame:
    """Each clean review of a known listing with listing and host attributes.

    Hosts are joined to the (smaller) listings first, so the large review side
    is shuffled once, on ``listing_id``, and not sorted, so a listing that holds
    a big share of all reviews takes no more memory than others.
    """
    listings = listings_with_hosts(
        silver_listings_df.select("listing_id", "listing_name", "room_type", "price", "host_id"), silver_hosts_df
    ).drop("host_id")
    return silver_reviews_df.join(hashed_side(listings), "listing_id", "inner").select(*FACT_COLUMNS)


def full_moon_reviews(
    silver_reviews_df: DataFrame,
    silver_full_moon_dates_df: DataFrame,
    silver_listings_df: DataFrame,
    before: int = 0,
    after: int = 1,
) -> DataFrame:
    """Reviews dated inside an event window, once per matching event, with listing attributes.

    The selective calendar join runs first, on the review date, so only
    event reviews reach the shuffle on ``listing_id``.
    """
    calendar = silver_full_moon_dates_df.select("full_moon_date")
    events = join_date_window(silver_reviews_df, calendar, "review_date", "full_moon_date", before, after)
    listings = silver_listings_df.select("listing_id", "listing_name", "room_type", "price")
    return events.join(hashed_side(listings), "listing_id", "inner").select(
        *REVIEW_COLUMNS, "listing_name", "room_type", "price", "full_moon_date",
        F.lit(True).alias("is_full_moon_review"),
    )


class Layers:
    """All twelve models over the four raw inputs, each built on first use.

    Building a DataFrame costs an analysis round trip, so a report that needs
    only silver reviews never constructs the gold plans.
    """

    def __init__(self, raw_hosts: DataFrame, raw_listings: DataFrame, raw_reviews: DataFrame, calendar: DataFrame):
        self._raw = (raw_hosts, raw_listings, raw_reviews, calendar)

    @classmethod
    def from_raw(cls, raw_hosts: DataFrame, raw_listings: DataFrame, raw_reviews: DataFrame,
                 calendar: DataFrame) -> Layers:
        return cls(raw_hosts, raw_listings, raw_reviews, calendar)

    @cached_property
    def bronze_hosts(self) -> DataFrame:
        return bronze_hosts(self._raw[0])

    @cached_property
    def bronze_listings(self) -> DataFrame:
        return bronze_listings(self._raw[1])

    @cached_property
    def bronze_reviews(self) -> DataFrame:
        return bronze_reviews(self._raw[2])

    @cached_property
    def bronze_full_moon_dates(self) -> DataFrame:
        return bronze_full_moon_dates(self._raw[3])

    @cached_property
    def silver_hosts(self) -> DataFrame:
        return silver_hosts(self.bronze_hosts)

    @cached_property
    def silver_listings(self) -> DataFrame:
        return silver_listings(self.bronze_listings)

    @property
    def listing_prices(self) -> DataFrame:
        """The cheapest table with each listing's id, room type and price."""
        return self.silver_listings

    @cached_property
    def silver_reviews(self) -> DataFrame:
        return silver_reviews(self.bronze_reviews)

    @cached_property
    def silver_full_moon_dates(self) -> DataFrame:
        return silver_full_moon_dates(self.bronze_full_moon_dates)

    @cached_property
    def dim_listings(self) -> DataFrame:
        return dim_listings(self.silver_listings, self.silver_hosts, self.silver_reviews)

    @cached_property
    def dim_hosts(self) -> DataFrame:
        return dim_hosts(self.silver_hosts, self.dim_listings)

    @cached_property
    def fact_reviews(self) -> DataFrame:
        return fact_reviews(self.silver_reviews, self.silver_listings, self.silver_hosts)

    @cached_property
    def full_moon_reviews(self) -> DataFrame:
        return full_moon_reviews(self.silver_reviews, self.silver_full_moon_dates, self.silver_listings)


TABLE_ORDER = [
    "bronze_hosts", "bronze_listings", "bronze_reviews", "bronze_full_moon_dates",
    "silver_hosts", "silver_listings", "silver_reviews", "silver_full_moon_dates",
    "dim_listings", "fact_reviews", "full_moon_reviews", "dim_hosts",
]
