"""Alerts on listings that collect several negative reviews within a short time, raised while review exports arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.operators.exports import with_lateness
from staylake.sources.parts import PartedTable, in_parts
from staylake.sources.store import TableStore
from staylake.streaming.review_exports import clean_stream

COMPLAINTS, ALERTS = "complaint_days", "complaint_alerts"
PARTS = 16


def complaint_episodes(daily: DataFrame, gap: int = 7, threshold: int = 3) -> DataFrame:
    """Runs of complaints at most ``gap`` days apart, with ``threshold`` or more of them.

    ``daily`` has listing_id, review_date and complaints, possibly several rows a day.
    """
    days = daily.groupBy("listing_id", "review_date").agg(F.sum("complaints").alias("complaints"))
    order = Window.partitionBy("listing_id").orderBy("review_date")
    begins = F.coalesce(F.datediff("review_date", F.lag("review_date").over(order)) > gap, F.lit(True))
    numbered = days.withColumn("begins", begins).withColumn("episode", F.count_if("begins").over(order))
    return numbered.groupBy("listing_id", "episode").agg(
        F.min("review_date").alias("first_date"), F.max("review_date").alias("last_date"),
        F.sum("complaints").alias("complaints")).where(F.col("complaints") >= threshold).drop("episode")


def run_complaint_alerts_stream(spark: SparkSession, store: TableStore, checkpoint: str, gap: int = 7, threshold: int = 3,
                                max_days: int = 30) -> DataFrame:
    """Take in what the clean review table has received and return the alerts so far.

    Complaints are negative reviews that arrived at most ``max_days`` late.  They
    are counted per listing and day, and each batch judges the parts of the
    listings anew that it adds to, so a complaint that arrives later can join
    two episodes into one.  The counts name the last batch in them: a batch that comes again after a
    crash adds nothing, but alerts that it left undone are still made.
    """
    flagged = with_lateness(clean_stream(spark, store), max_days)
    complaints = flagged.where("sentiment_score = -1 and listing_id is not null and not is_late")

    def judge(batch: DataFrame, batch_id: int) -> None:
        days, alerts = PartedTable(store, COMPLAINTS), PartedTable(store, ALERTS)
        if batch_id > days.notes.get("batch", -1):
            counts = batch.groupBy("listing_id", "review_date").agg(F.count("*").alias("complaints"))
            days.change(in_parts(counts, "listing_id", PARTS), notes={"batch": batch_id})
        files = {p: " ".join(folders) for p, folders in days.folders.items()}
        stale = [p for p, made_from in files.items() if alerts.made_from.get(p) != made_from]
        found = complaint_episodes(days.read(stale), gap, threshold)
        alerts.change(in_parts(found, "listing_id", PARTS), stale, {p: files[p] for p in stale})

    query = (
        complaints.writeStream.foreachBatch(judge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.read(ALERTS)
