"""The raw input tables and their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the raw tables, as the loaders receive them.
RAW_SCHEMAS = {
    "raw_hosts": "id bigint, name string, is_superhost string, created_at timestamp_ntz, updated_at timestamp_ntz",
    "raw_listings": (
        "id bigint, listing_url string, name string, room_type string, minimum_nights int, "
        "host_id bigint, price string, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "raw_reviews": "listing_id bigint, date date, reviewer_name string, comments string, sentiment string",
    "full_moon_dates": "full_moon_date date",
    "review_exports": "export_file string, record_no bigint, record string",
    "listing_changes": (
        "change_id bigint, id bigint, op string, listing_url string, name string, room_type string, "
        "minimum_nights int, host_id bigint, price string, updated_at timestamp_ntz"
    ),
    "partner_reviews": "listing_id bigint, date date, reviewer_name string, comments string",
    "language_words": "word string, language string",
}

# Tables whose rows are counted to verify a load.
INPUT_TABLES = ("raw_hosts", "raw_listings", "raw_reviews", "full_moon_dates", "review_exports", "listing_changes")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class RawTables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.data_dir, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)
