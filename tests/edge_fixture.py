"""A tiny rental dataset built by hand, with one row per cleaning corner case.

All names, ids and texts are made up for the tests.
"""

import datetime as dt

T = dt.datetime(2020, 1, 1, 12, 0, 0)


def tables(spark):
    hosts = spark.createDataFrame(
        [(1, "Ada", "t", T, T), (2, None, "f", T, T), (3, "Cy", None, T, T), (4, "Di", "f", T, T)],
        "id bigint, name string, is_superhost string, created_at timestamp_ntz, updated_at timestamp_ntz",
    )
    listings = spark.createDataFrame(
        [
            (10, "u10", "n10", "Entire home/apt", 0, 1, "$100.00", T, T),
            (11, "u11", "n11", "Private room", 365, 1, "$1,250.00", T, T),
            (12, "u12", "n12", "Private room", None, 2, "ask", T, T),
            (13, "u13", "n13", "Shared room", 2, 99, "$40.00", T, T),
            (14, "u14", "n14", None, 3, 2, "$70.00", T, T),
            (15, "u15", "n15", "Hotel room", 3, 2, None, T, T),
            (16, "u16", "n16", "Boat", 30, 4, "$500.00", T, T),
        ],
        "id bigint, listing_url string, name string, room_type string, minimum_nights int, host_id bigint, "
        "price string, created_at timestamp_ntz, updated_at timestamp_ntz",
    )
    d = dt.date
    reviews = spark.createDataFrame(
        [
            (10, d(2020, 1, 10), "r", "good", " Positive "),
            (10, d(2020, 1, 11), "r", "fine", "neutral"),
            (10, d(2020, 1, 12), "r", "great", "positive"),
            (11, d(2020, 1, 9), "r", "bad", "NEGATIVE"),
            (12, d(2020, 2, 9), "r", "hm", "mixed"),
            (13, d(2020, 3, 1), "r", "\t", None),
            (14, d(2020, 2, 10), "r", "ok", "positive"),
            (10, d(2020, 2, 9), "r", "  ", "positive"),
            (10, d(2020, 2, 9), "r", " ", "positive"),
            (10, d(2020, 2, 9), "r", None, "positive"),
            (10, None, "r", "late", "positive"),
        ],
        "listing_id bigint, date date, reviewer_name string, comments string, sentiment string",
    )
    calendar = spark.createDataFrame([(d(2020, 1, 10),), (d(2020, 2, 9),)], "full_moon_date date")
    return hosts, listings, reviews, calendar
