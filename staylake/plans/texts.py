"""Reports on the words of review texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.columns import NEGATIVE, POSITIVE, is_nonblank, letter_words, month_key, safe_percent
from staylake.operators.relational import broadcast_if_small

UNDETERMINED = "und"


def language_mix(reviews: DataFrame, language_words: DataFrame) -> DataFrame:
    """Per month and text language: dated, non-blank reviews and their share of the month.

    A review's language is the one with most of its words in ``language_words``,
    or ``und`` if none or several lead.  ``reviews`` has columns date and
    comments.  Words are counted per review and language inside each task, so
    only a few short rows per review are shuffled.
    """
    kept = reviews.where(F.col("date").isNotNull() & is_nonblank("comments"))
    words = kept.select(F.monotonically_increasing_id().alias("review"), month_key("date").alias("month"), "comments")
    words = words.select("review", "month", F.explode_outer(letter_words("comments")).alias("word"))
    listed = language_words.select(F.lower("word").alias("word"), "language").distinct()
    scores = words.join(broadcast_if_small(listed), "word", "left").groupBy("review", "month", "language").agg(
        F.count("language").alias("n"))
    # The leading score with the last and with the first of its languages; they differ if it is shared.
    known = F.col("language").isNotNull()
    best = scores.groupBy("review", "month").agg(
        F.max(F.when(known, F.struct("n", "language")))["language"].alias("last"),
        F.min(F.when(known, F.struct(-F.col("n"), "language")))["language"].alias("first"))
    language = F.when(F.col("first") == F.col("last"), F.col("first")).otherwise(UNDETERMINED)
    counts = best.groupBy("month", language.alias("language")).agg(F.count(F.lit(1)).alias("reviews"))
    in_month = F.sum("reviews").over(Window.partitionBy("month"))
    return counts.select("month", "language", "reviews", safe_percent("reviews", in_month).alias("share_pct"))


def sentiment_terms(silver_reviews: DataFrame) -> DataFrame:
    """Per word: positive and negative reviews that use it, as counts and percent, and how far it leans to negative."""
    labelled = silver_reviews.where(F.col("sentiment").isin(POSITIVE, NEGATIVE))
    positive = F.col("sentiment") == POSITIVE
    both = [F.count_if(positive).alias("positive_reviews"), F.count_if(~positive).alias("negative_reviews")]
    all_reviews = labelled.agg(*both).select(F.struct("*")).scalar()
    words = labelled.select("sentiment", F.explode(F.array_distinct(letter_words("review_text"))).alias("word"))
    share = lambda c: safe_percent(c, all_reviews.getField(c))
    out = words.groupBy("word").agg(*both).select(
        "*", share("positive_reviews").alias("positive_pct"), share("negative_reviews").alias("negative_pct"))
    return out.withColumn("lean", F.col("negative_pct") - F.col("positive_pct"))
