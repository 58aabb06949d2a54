"""A daily history of the declared listing checks, kept up as the change feed comes in.

Each version of a listing adds to the counts from the day it begins and takes
away again on the day it ends.  These steps add up over any listings, so they
are stored per part of the listings, and a delivery replaces the steps of the
parts it has changes for.  Running totals over the days give the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.columns import parse_money
from staylake.operators.changes import history_entries, versions_of
from staylake.operators.relational import estimated_bytes
from staylake.plans.quality import ACCEPTED_ROOM_TYPES
from staylake.sources.parts import PART, PartedTable, in_parts
from staylake.sources.store import TableStore

ENTRIES, STEPS, HISTORY = "listing_history_entries", "listing_check_steps", "listing_check_history"

#: Stored entries per part, about, and the fewest parts.
PART_BYTES = 256 << 20
MIN_PARTS = 8

CHECKS = {
    ("host_id", "not_null"): lambda: F.col("host_id").isNull(),
    ("price", "not_null"): lambda: parse_money("price").isNull(),
    ("minimum_nights", "not_null"): lambda: F.col("minimum_nights").isNull(),
    ("room_type", "accepted_values"): lambda: ~F.col("room_type").isin(list(ACCEPTED_ROOM_TYPES)),
}


def check_steps(versions: DataFrame, *by: str) -> DataFrame:
    """Per day and check (and ``by``), by how much the number of listings and of failures rises or falls."""
    kept = versions.where("price is not null and room_type is not null and valid_from is not null")
    checks = F.array(*[F.struct(F.lit(column).alias("column_name"), F.lit(check).alias("check_name"), failed().cast("long").alias("failed"))
                       for (column, check), failed in CHECKS.items()])
    # A version counts at the end of each day from its first to the one before its last.
    turns = F.array(*[F.struct(F.col(at).cast("date").alias("day"), F.lit(sign).alias("sign")) for at, sign in (("valid_from", 1), ("valid_to", -1))])
    steps = kept.select(*by, F.explode(turns).alias("turn"), checks.alias("checks")).where("turn.day is not null")
    return steps.select(*by, "turn.*", F.inline("checks")).groupBy(*by, "day", "column_name", "check_name").agg(
        F.sum("sign").alias("listings"), F.sum(F.col("sign") * F.col("failed")).alias("failures"))


def history_of(steps: DataFrame, days: DataFrame) -> DataFrame:
    """The history of the checks on ``days`` (column ``day``), with the change in failures since the day listed before."""
    checks = F.array(*[F.struct(F.lit(column).alias("column_name"), F.lit(check).alias("check_name")) for column, check in CHECKS])
    listed = days.where("day is not null").distinct().select("day", F.lit(True).alias("listed"), F.inline(checks))
    by_day = Window.partitionBy("column_name", "check_name").orderBy("day")
    totals = steps.unionByName(listed, allowMissingColumns=True).groupBy("day", "column_name", "check_name").agg(
        F.max("listed").alias("listed"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("listings", "failures")])
    totals = totals.select("day", "column_name", "check_name", "listed", *[F.sum(c).over(by_day).alias(c) for c in ("listings", "failures")])
    return totals.where("listed").select("day", "column_name", "check_name", "listings", "failures",
                                         (F.col("failures") - F.lag("failures").over(by_day)).alias("change"))


def update_check_history(store: TableStore, listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Take in change events and bring the stored history up to date; returns it.

    ``listings`` are the base rows, read at the first run only.  Events may come
    late, again, or in any number of runs: a change counts from the day it was
    made, and the days it belongs to are corrected.
    """
    entries = PartedTable(store, ENTRIES)
    if not entries.exists():
        parts = max(MIN_PARTS, estimated_bytes(listings) // PART_BYTES)
        entries.change(in_parts(history_entries(listings, changes.limit(0)), "id", parts), notes={"parts": parts})
    parts = entries.notes["parts"]
    events = in_parts(history_entries(listings.limit(0), changes), "id", parts)
    touched = [r[0] for r in events.select(PART).distinct().collect()]
    known = entries.read(touched).where("change_id is not null").select("change_id")
    entries.change(events.join(known, "change_id", "left_anti"))

    steps = PartedTable(store, STEPS)
    files = {p: " ".join(folders) for p, folders in entries.folders.items()}
    stale = [p for p, made_from in files.items() if steps.made_from.get(p) != made_from]
    if stale:
        old = entries.read_with_part(stale)
        days = old.where("change_id is not null").select(F.col("updated_at").cast("date").alias("day"), PART).distinct()
        # Versions are computed over all stale parts at once; a listing's part follows from its id.
        versions = in_parts(versions_of(old.drop(PART)), "id", parts)
        new = check_steps(versions, PART).unionByName(days.withColumn("changed", F.lit(True)), allowMissingColumns=True)
        steps.change(new, stale, {p: files[p] for p in stale})
        stored = steps.read()
        store.replace(HISTORY, history_of(stored.where("changed is null").drop("changed"), stored.where("changed").select("day")))
    return store.read(HISTORY)
