"""CSV readers for the source files.

CSV text fields may hold commas, doubled quotes and line breaks, so files are
read with ``multiLine`` and ``"`` as both quote and escape character.  A
multi-line CSV file is not splittable and is parsed by one task, so a source
file is landed as Parquet once and never queried as CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
CSV_DATE_FORMAT = "yyyy-MM-dd"


def _reader(spark: SparkSession, schema, mode: str, sep: str = ","):
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return (
        reader.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("sep", sep)
        .option("mode", mode)
        .option("dateFormat", CSV_DATE_FORMAT)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def csv_scan_strict(spark: SparkSession, path: str, schema: str | StructType, sep: str = ",") -> DataFrame:
    """Read a CSV file with a header and a declared schema; any malformed record fails the job."""
    return _reader(spark, schema, "FAILFAST", sep).csv(path)


def csv_scan_tolerant(spark: SparkSession, path: str, schema: str | StructType, sep: str = ",") -> DataFrame:
    """Read a CSV file with a header and a declared schema, skipping records that do not parse.

    Count such a scan only while landing it (see TableStore.replace with
    ``count=True``): counting the scan directly prunes all columns, and then
    records that fail to parse are not detected.
    """
    return _reader(spark, schema, "DROPMALFORMED", sep).csv(path)


def csv_scan_text(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a CSV file with a header, every column as text; a record with too many or too few fields fails the job.

    Empty fields are NULL, quoted or not.
    """
    names = _reader(spark, None, "FAILFAST", sep).csv(path).columns
    text = csv_scan_strict(spark, path, StructType([StructField(name, StringType()) for name in names]), sep)
    return text.select(*[F.nullif(F.col(f"`{name}`"), F.lit("")).alias(name) for name in names])


def seed_load(spark: SparkSession, path: str, date_col: str = "full_moon_date") -> DataFrame:
    """Read a calendar CSV of ``yyyy-MM-dd`` dates, one per record, with a header."""
    return csv_scan_strict(spark, path, f"{date_col} date")


#: Records in one written file, at most.
FILE_RECORDS = 500_000


def write_csv(df: DataFrame, path: str, file_records: int = FILE_RECORDS) -> None:
    """Write a DataFrame as CSV in the format the readers above expect.

    One task reads a whole file, so no file gets more than ``file_records`` records.
    """
    (
        df.write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .option("dateFormat", CSV_DATE_FORMAT)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("maxRecordsPerFile", file_records)
        .mode("errorifexists")
        .csv(path)
    )
