"""Properties of the cleaning functions and layers, checked on generated and given data."""

import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylake import jobs
from staylake.functions import columns as C

SPACES = [" ", " ", " ", "　", "\t", "\n", ""]
PIECES = ["$", ",", ".", "-", "+", "1", "25", "0", "ask", "€", "Positive", "NEGATIVE", "neutral", "mixed", "é"]


def py_parse_money(text):
    if text is None:
        return None
    rest = text.replace("$", "").replace(",", "")
    return float(rest) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", rest) else None


def py_strip_zs(text):
    chars = list(text)
    while chars and unicodedata.category(chars[0]) == "Zs":
        chars.pop(0)
    while chars and unicodedata.category(chars[-1]) == "Zs":
        chars.pop()
    return "".join(chars)


def py_nonblank(text):
    return text is not None and any(unicodedata.category(ch) != "Zs" for ch in text)


texts = st.lists(st.sampled_from(SPACES + PIECES), max_size=6).map("".join)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), texts), min_size=1, max_size=40))
def test_cleaning_matches_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select("t", C.parse_money("t").alias("p"), C.normalize_label("t").alias("n"),
                     C.is_nonblank("t").alias("b")).collect()
    for r in rows:
        assert r.p == py_parse_money(r.t)
        assert r.n == (None if r.t is None else py_strip_zs(r.t).lower())
        assert r.b == py_nonblank(r.t)


def test_ratings_lie_between_one_and_five(spark, sf001):
    dim = jobs.build_layers(spark, sf001).dim_listings
    assert dim.where("review_scores_rating < 1 or review_scores_rating > 5").count() == 0


def test_review_counts_add_up_to_the_fact_table(spark, sf001):
    g = jobs.build_layers(spark, sf001)
    # With repeated listing ids the fact table repeats reviews; restrict to ids that occur once.
    once = g.silver_listings.groupBy("listing_id").count().where("count = 1").select("listing_id")
    dim_total = g.dim_listings.join(once, "listing_id", "left_semi").agg(F.sum("number_of_reviews")).first()[0]
    fact_total = g.fact_reviews.join(once, "listing_id", "left_semi").count()
    assert dim_total == fact_total
