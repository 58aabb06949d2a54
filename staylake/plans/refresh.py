"""Keeping stored gold tables up to date with the listing change feed and the review exports.

All tables are kept in parts by listing id.  A refresh finds the parts whose
listings or reviews have changed and writes only these anew; each is computed
from the same part of two source tables, since gold rows of a listing depend
on nothing but its own entry, its reviews and the hosts.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.operators.changes import STATE_COLUMNS, base_entries, event_entries, latest_entries
from staylake.operators.exports import CLEAN_TABLE, append_review_exports
from staylake.operators.relational import estimated_bytes
from staylake.plans import layers as L
from staylake.sources.parts import PART, PartedTable, in_parts
from staylake.sources.store import TableStore

#: The latest entry of each listing id, deletes included, and all clean reviews, also of unknown listings.
LISTINGS, REVIEWS = "listing_entries", "current_reviews"

#: Stored reviews per part, about, and the fewest parts.
PART_BYTES = 256 << 20
MIN_PARTS = 16


def refresh_gold(store: TableStore, base: L.Layers, changes: DataFrame, exports: DataFrame, parts: int | None = None) -> bool:
    """Apply change events and export records to the gold tables in ``store``; say whether anything was new.

    The latest entry of a listing wins and each record text counts once, so
    deliveries may be late, repeated or cut into any number of runs.  Every part
    of a gold table notes the source files it was made from.  A refresh that
    fails half-way is thus made up for by the next one.  The first refresh
    fixes the number of ``parts``, by default by the size of the base reviews,
    and takes in the base tables, which must stay the same for a store.
    """
    listings, reviews = PartedTable(store, LISTINGS), PartedTable(store, REVIEWS)
    if not reviews.exists():
        count = parts or max(MIN_PARTS, estimated_bytes(base.silver_reviews) // PART_BYTES)
        reviews.change(in_parts(base.silver_reviews, "listing_id", count), notes={"parts": count, "loaded": []})
    count = reviews.notes["parts"]
    if not listings.exists():
        listings.change(in_parts(latest_entries(base_entries(base.bronze_listings)), "id", count))
    _apply_changes(listings, latest_entries(event_entries(changes)), count)
    append_review_exports(exports, store)
    _add_loaded_reviews(reviews, store.read(CLEAN_TABLE), count)
    if not store.exists("bronze_full_moon_dates"):
        store.replace("bronze_full_moon_dates", base.bronze_full_moon_dates)
    return _write_gold(store, listings, reviews, base.silver_hosts, count)


def _apply_changes(listings: PartedTable, newest: DataFrame, count: int) -> None:
    """Write anew the parts with listings that are unknown or have an earlier entry than in ``newest``."""
    newest = in_parts(newest, "id", count)
    order = F.struct("updated_at", "_rank", "last_change_id")
    held = listings.read(_parts_in(newest)).select("id", order.alias("_held"))
    later = newest.withColumn("_order", order).join(held, "id", "left").where(
        F.col("_held").isNull() | (F.col("_order") > F.col("_held"))).drop("_order", "_held")
    touched = _parts_in(later)
    if touched:
        kept = listings.read(touched).join(later.select("id"), "id", "left_anti")
        listings.change(later.unionByName(in_parts(kept, "id", count)), touched)


def _parts_in(rows: DataFrame) -> list[int]:
    return [r[0] for r in rows.select(PART).distinct().collect()]


def _add_loaded_reviews(reviews: PartedTable, clean: DataFrame, count: int) -> None:
    """Add what was loaded into the clean review table since the last time, by its files."""
    files = sorted(set(clean.inputFiles()) - set(reviews.notes["loaded"]))
    if files:
        new = clean.sparkSession.read.schema(clean.schema).parquet(*files).select(*L.REVIEW_COLUMNS)
        reviews.change(in_parts(new, "listing_id", count), notes={"loaded": [*reviews.notes["loaded"], *files]})


def _write_gold(store: TableStore, listings: PartedTable, reviews: PartedTable, hosts: DataFrame, count: int) -> bool:
    """Write the parts of the gold tables whose sources have changed since they were made."""
    sources = {p: hashlib.sha256(repr((listings.folders.get(p), reviews.folders.get(p))).encode()).hexdigest()
               for p in listings.folders.keys() | reviews.folders.keys()}

    def write(name: str) -> bool:
        table = PartedTable(store, name)
        touched = [p for p, files in sources.items() if table.made_from.get(p) != files]
        if touched:
            # The feed does not say when a listing was created.
            entries = listings.read(touched).where(~F.col("_deleted")).select(*STATE_COLUMNS)
            known = L.silver_listings(entries.withColumn("created_at", F.lit(None).cast("timestamp_ntz")))
            written = reviews.read(touched)
            rows = {
                "dim_listings": lambda: L.dim_listings(known, hosts, written),
                "fact_reviews": lambda: L.fact_reviews(written, known, hosts),
                "full_moon_reviews": lambda: L.full_moon_reviews(written, store.read("bronze_full_moon_dates"), known),
            }[name]()
            table.change(in_parts(rows, "listing_id", count), touched, {p: sources[p] for p in touched})
        return bool(touched)

    with ThreadPoolExecutor(max_workers=3) as pool:
        changed = list(pool.map(write, ["dim_listings", "fact_reviews", "full_moon_reviews"]))
    return _write_hosts(store, hosts, count) or any(changed)


def _write_hosts(store: TableStore, hosts: DataFrame, count: int) -> bool:
    """Write the parts of the host dimension in which a host's row has changed.

    A host's listings may lie in any part, so all hosts are computed again, from three columns of the listing dimension.
    """
    table, made_from = PartedTable(store, "dim_hosts"), store.current_path("dim_listings").removeprefix(store.root)
    if table.notes.get("made_from") == made_from:
        return False
    now = in_parts(L.dim_hosts(hosts, store.read("dim_listings")), "host_id", count)
    touched: list[int] = []
    if table.exists():
        touched = _parts_in(now.exceptAll(in_parts(table.read(), "host_id", count)))
        now = now.where(F.col(PART).isin(touched))
    table.change(now, touched, notes={"made_from": made_from})
    return True
