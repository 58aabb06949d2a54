"""Reading corpus tables and cutting lineage through written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylake.sources.store import new_run_dir

#: Spark setting: remove a query's shuffle files as soon as it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: Zstandard level of written tables, and that of those which hold the texts of a whole corpus.
LEVEL, SMALL = 3, 9


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the corpus folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, label: str, level: int = LEVEL) -> DataFrame:
    """Write ``df`` to a new folder of the cluster's shared scratch space and read it back.

    What follows neither recomputes ``df`` nor depends on the executors that
    made it, and Spark plans joins on the written table's true size.  The
    shuffle files behind it are removed at once, since nothing reads them again.
    A higher ``level`` takes more time to write and less disk.
    """
    return _written(df, f"{new_run_dir(df.sparkSession, label)}/table", level)


def _written(df: DataFrame, path: str, level: int = LEVEL) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", level).parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


class Steps:
    """Written tables of one computation, each of which can go once those made from it are written."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folders = {}

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Like :func:`stored`."""
        folder = new_run_dir(self.spark, label)
        table = _written(df, f"{folder}/table")
        self.folders[label] = folder
        return table

    def remove(self, label: str) -> None:
        """Remove a table that was stored here and that nothing reads any more."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folders.pop(label))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
