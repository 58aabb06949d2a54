"""Per-key rollups that feed the gold tables.

Both are hash aggregations: Spark combines partial counts inside each map
task before the shuffle, so a listing or host holding a large share of all
rows costs one partial row per task, not one shuffled row per review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.columns import NEGATIVE, NEUTRAL, POSITIVE


def listing_review_rollup(silver_reviews: DataFrame) -> DataFrame:
    """Per listing id in clean reviews: count, mean score, count per label, first and last date.

    Unknown labels count in the total but not in the mean or the label counts.
    """
    s = F.col("sentiment")
    return silver_reviews.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("number_of_reviews"),
        F.avg("sentiment_score").alias("avg_sentiment"),
        F.count_if(s == POSITIVE).alias("positive_reviews"),
        F.count_if(s == NEGATIVE).alias("negative_reviews"),
        F.count_if(s == NEUTRAL).alias("neutral_reviews"),
        F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"),
    )


def host_listing_rollup(dim_listings: DataFrame) -> DataFrame:
    """Per host id on listing rows (NULL and unknown hosts included): listings, mean price, reviews."""
    return dim_listings.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.avg("price").alias("avg_price"),
        F.sum("number_of_reviews").cast("bigint").alias("total_reviews"),
    )
