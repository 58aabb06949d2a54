"""Landing source files as tables and reporting what landed.

Counts are taken while rows are written (``df.observe``), never by a second
scan: counting a tolerant CSV scan separately would prune its columns and
miss records that fail to parse.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.columns import PLAIN_DECIMAL
from staylake.functions.records import parse_iso_date_strict, parse_long_strict
from staylake.sources.csv import csv_scan_strict, csv_scan_text, csv_scan_tolerant, seed_load
from staylake.sources.raw import RAW_SCHEMAS
from staylake.sources.store import TableStore, new_run_dir

# How each source file is read: hosts and listings strictly, reviews tolerantly.
SOURCE_MODES = {"raw_hosts": "strict", "raw_listings": "strict", "raw_reviews": "tolerant"}

COUNT_SCHEMA = "table_name string, row_count bigint"


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def counts_frame(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """A small report of per-table row counts (one row per table written)."""
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], COUNT_SCHEMA)


def land_csv(spark: SparkSession, path: str, name: str, store: TableStore, strict: bool = True,
             schema: str | None = None) -> int:
    """Read one CSV file with the table's declared schema and land it as ``name``; returns rows landed.

    In strict mode one malformed record fails the job, and because the store
    only publishes committed versions, nothing lands and the earlier table
    stays current.
    """
    schema = schema or RAW_SCHEMAS[name]
    df = csv_scan_strict(spark, path, schema) if strict else csv_scan_tolerant(spark, path, schema)
    return store.replace(name, df, count=True)


# Types that text may stand for, in the order of trying, each with the reading that is NULL where it doesn't fit.
INFERRED = {
    "bigint": parse_long_strict,
    "double": lambda text: F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double")),
    "date": parse_iso_date_strict,
    "timestamp": lambda text: F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
                                     text.try_cast("timestamp_ntz")),
}


def land_csv_inferred(spark: SparkSession, path: str, name: str, store: TableStore) -> DataFrame:
    """Land a CSV file of any columns as table ``name``, each column with the narrowest type that all its values fit.

    The file is parsed once, into a text table in the scratch folder, from
    which types are found and the typed table is written.  A record with a wrong number of
    fields fails the load, and the earlier table stays.  Returns one row per
    column: table_name, column_name, position, data_type, row_count and filled
    (records with a value there).
    """
    scratch = TableStore(spark, new_run_dir(spark, f"text-{name}"))
    scratch.replace("text", csv_scan_text(spark, path))
    text = scratch.read("text")
    columns = [F.col(f"`{c}`") for c in text.columns]
    counts = text.agg(F.count("*").alias("rows"), F.array(*[
        F.struct(F.count(c).alias("filled"), *[F.count(read(c)).alias(kind) for kind, read in INFERRED.items()])
        for c in columns]).alias("fits")).first()

    report, typed = [], []
    for position, (column, fits) in enumerate(zip(columns, counts.fits), 1):
        kind = next((k for k in INFERRED if fits.filled and fits[k] == fits.filled), "string")
        column_name = text.columns[position - 1]
        typed.append(INFERRED.get(kind, lambda c: c)(column).alias(column_name))
        report.append((name, column_name, position, kind, counts.rows, fits.filled))
    store.replace(name, text.select(*typed))
    return spark.createDataFrame(report, "table_name string, column_name string, position int, data_type string, "
                                         "row_count bigint, filled bigint")


def ingest_sources(spark: SparkSession, files: Mapping[str, str], store: TableStore) -> DataFrame:
    """Land the hosts, listings and reviews files; report rows landed per table.

    ``files`` maps ``raw_hosts``, ``raw_listings`` and ``raw_reviews`` to CSV
    paths.  A missing file reports 0 and leaves any earlier table in place.
    """
    counts = {}
    for name, mode in SOURCE_MODES.items():
        path = files.get(name)
        if path is None or not _path_exists(spark, path):
            counts[name] = 0
            continue
        counts[name] = land_csv(spark, path, name, store, strict=(mode == "strict"))
    return counts_frame(spark, counts)


def load_event_calendar(spark: SparkSession, path: str, store: TableStore, name: str = "full_moon_dates") -> DataFrame:
    """Land a calendar CSV (header ``full_moon_date``, ``yyyy-MM-dd`` records) as a typed date table."""
    store.replace(name, seed_load(spark, path), count=False)
    return store.read(name)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each table, repeats counted; one global count per table, unioned."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
