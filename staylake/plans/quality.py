"""Declared data checks over the built tables, and violation listings.

Every check returns its violations; a check passes when there are none.
The report evaluates all checks and never stops at the first failure.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.columns import parse_money

# The four accepted room types, compared exactly.
ACCEPTED_ROOM_TYPES = ("Entire home/apt", "Private room", "Shared room", "Hotel room")

# The 33 declared checks: table -> (not-null columns, unique columns, accepted-value columns).
RULES: dict[str, tuple[tuple[str, ...], tuple[str, ...], tuple[str, ...]]] = {
    "bronze_hosts": (("id",), ("id",), ()),
    "bronze_listings": (("id",), ("id",), ()),
    "bronze_reviews": (("listing_id",), (), ()),
    "bronze_full_moon_dates": (("full_moon_date",), ("full_moon_date",), ()),
    "silver_hosts": (("host_id", "host_name"), ("host_id",), ()),
    "silver_listings": (
        ("listing_id", "host_id", "room_type", "price", "minimum_nights"), ("listing_id",), ("room_type",)
    ),
    "silver_reviews": (("listing_id", "review_date", "review_text"), (), ()),
    "silver_full_moon_dates": (("full_moon_date",), ("full_moon_date",), ()),
    "dim_hosts": (("host_id", "host_name"), ("host_id",), ()),
    "dim_listings": (("listing_id", "host_id", "room_type"), ("listing_id",), ()),
    "fact_reviews": (("listing_id", "review_date"), (), ()),
    "full_moon_reviews": (("listing_id", "full_moon_date"), (), ()),
}
ACCEPTED_VALUES = {("silver_listings", "room_type"): ACCEPTED_ROOM_TYPES}

CHECK_COLUMNS = ["table_name", "column_name", "check_name", "failures", "passed"]


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One violation per non-NULL value occurring more than once, with its count."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("occurrences")).where(
        F.col("occurrences") > 1
    )


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """One violation per distinct non-NULL value outside ``values``, with its row count."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values))).groupBy(col).agg(
        F.count(F.lit(1)).alias("rows")
    )


def _check_rows(table: str, df: DataFrame, not_null: Sequence[str], unique: Sequence[str],
                accepted: Sequence[str]) -> list[DataFrame]:
    parts = []
    if not_null:
        # All not-null checks of a table in a single scan.
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
        rows = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("check_name"),
                     F.col(c).cast("bigint").alias("failures"))
            for c in not_null
        ])
        parts.append(counts.select(F.inline(rows)).select(F.lit(table).alias("table_name"), "*"))
    for c in unique:
        v = check_unique(df, c).agg(F.count(F.lit(1)).alias("failures"))
        parts.append(v.select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                              F.lit("unique").alias("check_name"), "failures"))
    for c in accepted:
        values = ACCEPTED_VALUES[(table, c)]
        v = check_accepted_values(df, c, values).agg(F.count(F.lit(1)).alias("failures"))
        parts.append(v.select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                              F.lit("accepted_values").alias("check_name"), "failures"))
    return parts


def quality_report(tables: Mapping[str, DataFrame], rules: Mapping = RULES) -> DataFrame:
    """Evaluate every declared check; one row per check with its failure count and verdict."""
    parts: list[DataFrame] = []
    for table, (not_null, unique, accepted) in rules.items():
        parts.extend(_check_rows(table, tables[table], not_null, unique, accepted))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "column_name", "check_name", F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def null_violations(silver_listings: DataFrame,
                    cols: Sequence[str] = ("listing_id", "host_id", "room_type", "price", "minimum_nights")
                    ) -> DataFrame:
    """One row per clean listing and not-null rule it breaks (a narrow map, no shuffle)."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    broken = F.filter(names, lambda x: x.isNotNull())
    return silver_listings.select("listing_id", F.explode(broken).alias("column_name"))


def duplicate_key_violations(raw_listings: DataFrame, key: str = "id") -> DataFrame:
    """Ids occurring in two or more raw listing rows, with their number of rows."""
    return check_unique(raw_listings, key).select(F.col(key).alias("id"), "occurrences")


def room_type_violations(silver_listings: DataFrame, accepted: Sequence[str] = ACCEPTED_ROOM_TYPES) -> DataFrame:
    """Non-NULL room types outside the accepted ones, with their listing counts."""
    return check_accepted_values(silver_listings, "room_type", accepted).select(
        "room_type", F.col("rows").alias("listings")
    )


def check_relationship(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-NULL child keys with no parent row, with the number of child rows carrying each.

    The child is counted per key before the anti-join, so a key held by a
    large share of child rows is combined inside each task, not shuffled row
    by row.
    """
    counts = child.where(F.col(child_key).isNotNull()).groupBy(F.col(child_key).alias("key_value")).agg(
        F.count(F.lit(1)).alias("child_rows")
    )
    parents = parent.select(F.col(parent_key).alias("key_value"))
    return counts.join(parents, "key_value", "left_anti")


def orphan_references(raw_hosts: DataFrame, raw_listings: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Listing host ids without a host, and review listing ids without a listing."""
    hosts = check_relationship(raw_listings, "host_id", raw_hosts, "id").select(
        F.lit("listing_host").alias("relation"), "key_value", "child_rows")
    listings = check_relationship(raw_reviews, "listing_id", raw_listings, "id").select(
        F.lit("review_listing").alias("relation"), "key_value", "child_rows")
    return hosts.unionByName(listings)


def unparsed_price_audit(raw_listings: DataFrame) -> DataFrame:
    """Price texts kept by cleaning but unreadable as a number, with their listing counts."""
    kept = raw_listings.where(F.col("price").isNotNull() & F.col("room_type").isNotNull())
    return kept.where(parse_money("price").isNull()).groupBy(F.col("price").alias("price_text")).agg(
        F.count(F.lit(1)).alias("listings")
    )
