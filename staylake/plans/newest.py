"""The newest reviews, read from a few files only.

The clean review table grows at the end with each load, in the order of the
exports, so its newest reviews can be anywhere.  A second table keeps them by
month of review, with the number of reviews of each day.  These numbers give
the day from which on there are enough reviews; earlier months aren't opened,
and of the others Spark skips what the files' statistics rule out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.operators.exports import CLEAN_COLUMNS, CLEAN_TABLE
from staylake.operators.relational import ordered_top
from staylake.sources.parts import PART, PartedTable
from staylake.sources.store import TableStore


def reviews_by_month(store: TableStore, clean_table: str = CLEAN_TABLE) -> PartedTable:
    """The clean reviews in parts by month, after taking up the files added since the last time.

    Where earlier files are gone, the clean table was replaced, and all of it is taken anew.
    Reviews without a date are left out.
    """
    table = PartedTable(store, f"{clean_table}_by_month")
    files, known = set(store.read(clean_table).inputFiles()), set(table.notes.get("files", []))
    anew = not known <= files
    new = files if anew else files - known
    if new:
        rows = store.spark.read.parquet(*sorted(new)).where("review_date is not null").select(*CLEAN_COLUMNS)
        per_day = {} if anew else dict(table.notes.get("reviews", {}))
        for day in rows.groupBy(F.col("review_date").cast("string").alias("day")).count().collect():
            per_day[day.day] = per_day.get(day.day, 0) + day["count"]
        month = F.year("review_date") * 12 + F.month("review_date") - 1
        table.change(rows.withColumn(PART, month.cast("long")), replaced=table.folders if anew else (),
                     notes={"files": sorted(files), "reviews": per_day})
    return table


def newest_reviews(store: TableStore, k: int = 10, clean_table: str = CLEAN_TABLE) -> DataFrame:
    """The ``k`` newest reviews; those of one day by listing, reviewer, text and place in the exports, NULL last."""
    table = reviews_by_month(store, clean_table)
    held, since = 0, None
    for since in sorted(table.notes.get("reviews", {}), reverse=True):
        held += table.notes["reviews"][since]
        if held >= k:
            break
    first = 0 if since is None else int(since[:4]) * 12 + int(since[5:7]) - 1
    recent = table.read([month for month in table.folders if month >= first]).where(
        F.col("review_date") >= F.lit(since).cast("date"))
    ties = ["listing_id", "reviewer_name", "review_text", "export_file", "record_no"]
    order = [F.col("review_date").desc(), *[F.col(c).asc_nulls_last() for c in ties]]
    return ordered_top(recent, order, k).select(
        "rank", "review_date", "listing_id", "reviewer_name", "sentiment", "review_text")
