"""Homes that a host entered more than once under different listing ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.operators.groups import linked_groups

NOT_IN_TITLES = r"[^\p{L}\p{Nd}]"


def relisted_homes(raw_listings: DataFrame) -> DataFrame:
    """Listing ids whose rows have one host, one room type and titles that differ by at most one letter.

    Titles are compared by their letters and digits in lower case.  Each title is filed under itself, under
    itself without one of its letters, and under that remainder with the place
    of the missing letter.  Titles filed under one remainder and place differ in
    that letter at most; titles filed under a title that exists have one letter
    more.  So alike titles meet in a group and no pairs are compared, however
    many listings a host has.  Digits are never left out, as they tell homes apart.
    """
    title = F.regexp_replace(F.lower("name"), NOT_IN_TITLES, "")
    rows = raw_listings.select("id", "host_id", "room_type", title.alias("title")).where(
        "id is not null and host_id is not null and room_type is not null and title <> ''").distinct()
    places = F.sequence(F.lit(1), F.length("title"))
    letters = F.filter(places, lambda i: F.substring(F.col("title"), i, F.lit(1)).rlike(r"\p{L}"))
    without = lambda i: F.concat(F.substring(F.col("title"), F.lit(1), i - 1), F.substring(F.col("title"), i + 1, F.length("title")))
    filed = F.flatten(F.array(
        F.array(F.struct(F.col("title").alias("text"), F.lit(0).alias("place"), F.lit(True).alias("whole"))),
        F.transform(letters, lambda i: F.struct(without(i).alias("text"), F.lit(0).alias("place"), F.lit(False).alias("whole"))),
        F.transform(letters, lambda i: F.struct(without(i).alias("text"), i.alias("place"), F.lit(False).alias("whole")))))
    keys = rows.select("id", "host_id", "room_type", F.inline(filed)).select(
        "id", "place", "whole", F.xxhash64("host_id", "room_type", "text").alias("one"), F.xxhash64("text", "room_type", "host_id").alias("two"))
    # Under place 0, longer titles are alike only if the shorter one exists.
    groups = keys.groupBy("one", "two", "place").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.max("whole").alias("whole"))
    shared = groups.where("first < last and (place > 0 or whole)").select("one", "two", "place", "first")
    links = keys.join(shared, ["one", "two", "place"]).select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = linked_groups(links)
    sizes = groups.groupBy("root").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "root").select(F.col("node").alias("listing_id"), F.col("root").alias("group_id"), "group_size")
