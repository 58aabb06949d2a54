"""Applying the listing change feed continuously to a stored listings table.

The state starts from the base listings.  Events are logged as they arrive
and merged with the state by recency; deletes stay in the state as
tombstones, so a late event older than a delete cannot bring the listing
back.  The merge is idempotent (see :mod:`staylake.operators.changes`)
and the stream's checkpoint records consumed files, so stopping and
restarting at any point neither loses nor repeats an event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.operators.changes import STATE_COLUMNS, base_entries, event_entries, latest_entries
from staylake.sources.raw import RAW_SCHEMAS
from staylake.sources.store import TableStore

SNAPSHOT_TABLE = "listing_state_snapshot"
LOG_TABLE = "listing_state_log"


def initial_state(listings: DataFrame) -> DataFrame:
    """Per listing id, its latest base row, as a state entry."""
    return latest_entries(base_entries(listings))


def current_listings(state: DataFrame) -> DataFrame:
    """The listings table: state entries that are not deletes."""
    return state.where(~F.col("_deleted")).select(*STATE_COLUMNS)


def merged_state(store: TableStore) -> DataFrame:
    """State entries: the snapshot merged with every event logged since it was taken."""
    snapshot = store.read(SNAPSHOT_TABLE)
    if not store.exists(LOG_TABLE):
        return snapshot
    log = store.read(LOG_TABLE)
    return latest_entries(snapshot.unionByName(log.select(*snapshot.columns)))


def run_listing_change_stream(spark: SparkSession, landing_dir: str, listings: DataFrame, store: TableStore,
                              checkpoint: str, files_per_batch: int = 1, compact_every: int = 10) -> DataFrame:
    """Consume every change file in ``landing_dir``; returns the current listings.

    Each micro-batch only appends its events to a log table, so a batch costs
    in proportion to its own size.  Every ``compact_every`` batches the log is
    folded into a new snapshot (written first) and a new, empty log version is
    started; a failure between the two steps leaves events in both, which the
    idempotent merge absorbs.  Readers merge the snapshot with the log.
    """
    if not store.exists(SNAPSHOT_TABLE):
        store.replace(SNAPSHOT_TABLE, initial_state(listings))

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.append(LOG_TABLE, event_entries(batch))
        if (batch_id + 1) % compact_every == 0:
            store.replace(SNAPSHOT_TABLE, merged_state(store))
            store.replace(LOG_TABLE, store.read(LOG_TABLE).limit(0))

    source = (
        spark.readStream.schema(RAW_SCHEMAS["listing_changes"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    query = (
        source.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_listings(merged_state(store))
