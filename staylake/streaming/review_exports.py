"""Review export files as a stream.

Files land in a folder (Parquet files of ``export_file, record_no,
record`` rows, each of one or several whole export files).  The ingest stream hands each micro-batch of
whole files to :func:`append_review_exports`, which is idempotent, so a batch
replayed after a crash adds nothing; the stream's checkpoint records which
files were consumed, so a restart resumes after the last committed batch.

The running counts are a second stream that reads the clean review table as
it grows and keeps per-day and per-event state in Spark's state store.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.operators.exports import (
    CLEAN_TABLE,
    append_review_exports,
    stored_clean_reviews,
    with_lateness,
)
from staylake.operators.relational import event_window_days
from staylake.sources.raw import RAW_SCHEMAS
from staylake.sources.store import TableStore

CLEAN_SCHEMA = (
    "export_file string, record_no bigint, listing_id bigint, review_date date, reviewer_name string, "
    "review_text string, sentiment string, record_key binary, sentiment_score int"
)

#: Batches that a backlog of files is taken in with, at most.
BACKLOG_BATCHES = 4


def landed_files(spark: SparkSession, landing_dir: str) -> int:
    """Number of export files in a folder, or in those that a pattern names."""
    try:
        return len(spark.read.schema(RAW_SCHEMAS["review_exports"]).parquet(landing_dir).inputFiles())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def ingest_export_stream(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str,
                         files_per_batch: int = 10) -> DataFrame:
    """Consume every export file in ``landing_dir`` (oldest first) into the store; returns the clean table.

    A batch takes ``files_per_batch`` files, or more where very many have
    landed: each batch looks up what is stored already, so the number of
    batches must not grow with the number of files.
    """
    share = -(-landed_files(spark, landing_dir) // BACKLOG_BATCHES)
    source = (
        spark.readStream.schema(RAW_SCHEMAS["review_exports"])
        .option("maxFilesPerTrigger", max(files_per_batch, share))
        .parquet(landing_dir)
    )
    query = (
        source.writeStream.foreachBatch(lambda batch, _batch_id: append_review_exports(batch, store))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stored_clean_reviews(store)


def clean_stream(spark: SparkSession, store: TableStore) -> DataFrame:
    """The clean review table as a stream of the rows added to it."""
    path = store.current_path(CLEAN_TABLE)
    if path is None:
        raise FileNotFoundError("the clean review table has not been created yet")
    return spark.readStream.schema(CLEAN_SCHEMA).parquet(path)


def _replace_each_batch(store: TableStore, name: str):
    return lambda batch, _batch_id: store.replace(name, batch)


def run_daily_counts_stream(spark: SparkSession, store: TableStore, checkpoint: str, max_days: int = 30,
                            counts_table: str = "daily_review_counts", late_table: str = "late_review_records"
                            ) -> DataFrame:
    """Running per-day counts of on-time rows; rows more than ``max_days`` late go to a late table.

    The counts are a stateful aggregation written in complete mode (the whole,
    small, per-day result replaces the table each batch).  Late rows are
    appended once per position, so a replayed batch adds nothing.
    """
    flagged = with_lateness(clean_stream(spark, store), max_days)
    s = F.col("sentiment_score")
    counts = flagged.where(~F.col("is_late")).groupBy("review_date").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(s == 1).alias("positive"),
        F.count_if(s == 0).alias("neutral"),
        F.count_if(s == -1).alias("negative"),
    )
    q_counts = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_replace_each_batch(store, counts_table))
        .option("checkpointLocation", f"{checkpoint}/counts")
        .trigger(availableNow=True)
        .start()
    )
    late = flagged.where("is_late").select(
        "export_file", "record_no", "listing_id", "review_date", "export_date", "days_late"
    )

    def append_late(batch: DataFrame, _batch_id: int) -> None:
        if store.exists(late_table):
            batch = batch.join(store.read(late_table).select("export_file", "record_no"),
                               ["export_file", "record_no"], "left_anti")
        store.append(late_table, batch)

    q_late = (
        late.writeStream.foreachBatch(append_late)
        .option("checkpointLocation", f"{checkpoint}/late")
        .trigger(availableNow=True)
        .start()
    )
    q_counts.awaitTermination()
    q_late.awaitTermination()
    return store.read(counts_table)


def run_event_counts_stream(spark: SparkSession, store: TableStore, listings: DataFrame, calendar: DataFrame,
                            checkpoint: str, max_days: int = 30, before: int = 0, after: int = 1,
                            counts_table: str = "event_review_counts") -> DataFrame:
    """Running count and mean score of on-time reviews of known listings per event window.

    ``listings`` (a static table with ``listing_id``) and the expanded calendar
    are joined to the stream; the per-event state lives in the state store.
    """
    on_time = with_lateness(clean_stream(spark, store), max_days).where(~F.col("is_late"))
    known = on_time.join(listings.select("listing_id").where(F.col("listing_id").isNotNull()).distinct(),
                         "listing_id", "left_semi")
    days = event_window_days(calendar, "full_moon_date", before, after, "_day")
    events = known.join(days, F.col("review_date") == F.col("_day"))
    counts = events.groupBy("full_moon_date").agg(
        F.count(F.lit(1)).alias("event_reviews"), F.avg("sentiment_score").alias("avg_sentiment")
    )
    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_replace_each_batch(store, counts_table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.read(counts_table)
