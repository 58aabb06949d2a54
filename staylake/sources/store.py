"""A folder of named Parquet tables with all-or-nothing replacement.

Each replacement writes a new version folder; a version becomes visible only
once Spark's job commit has written its ``_SUCCESS`` marker, and readers take
the newest visible version.  A load that fails half-way therefore lands
nothing and leaves the earlier table readable, which plain
``mode("overwrite")`` on one path cannot promise (it deletes the old files
first).  Older versions are kept; nothing is ever deleted here.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_SUCCESS = "_SUCCESS"

#: Folder of the files of tables in parts, and ending of versions that only list them (see staylake.sources.parts).
PARTED = "_parts"


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder: ``spark.checkpoint.dir``.

    Falls back to the checkpoint folder set on the SparkContext, then to the
    warehouse folder.  Machine-local temporary folders are never used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared scratch folder for one job run."""
    return f"{shared_work_dir(spark)}/staylake/{label}-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Named tables under one root folder, one version folder per replacement."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- paths -------------------------------------------------------------
    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current_path(self, name: str) -> str | None:
        """Folder of the newest committed version of a table, or None."""
        tdir = self._Path(self._table_dir(name))
        if not self._fs.exists(tdir):
            return None
        versions = sorted(
            (s.getPath().getName() for s in self._fs.listStatus(tdir) if s.isDirectory()),
            reverse=True,
        )
        for v in versions:
            path = f"{self._table_dir(name)}/{v}"
            if self._fs.exists(self._Path(f"{path}/{_SUCCESS}")):
                return path
        return None

    def folder_names(self, path: str) -> list[str]:
        """Names of the folders right below a folder of the store."""
        return [s.getPath().getName() for s in self._fs.listStatus(self._Path(f"{self.root}/{path}")) if s.isDirectory()]

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def names(self) -> list[str]:
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return []
        out = [s.getPath().getName() for s in self._fs.listStatus(root) if s.isDirectory()]
        return sorted(n for n in out if self.exists(n))

    # -- reads and writes --------------------------------------------------
    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} not found under {self.root}")
        if path.endswith(PARTED):
            from staylake.sources.parts import PartedTable

            return PartedTable(self, name).read()
        return self.spark.read.parquet(path)

    def replace(self, name: str, df: DataFrame, count: bool = False) -> int | None:
        """Write ``df`` as the new version of ``name``.

        With ``count``, the rows are counted while they are written (one pass,
        through :class:`pyspark.sql.Observation`) and the count is returned.
        """
        path = f"{self._table_dir(name)}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        obs = None
        if count:
            obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
            df = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        df.write.mode("errorifexists").parquet(path)
        return int(obs.get["rows"]) if obs is not None else None

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to the current version of ``name`` (creating the table when absent)."""
        path = self.current_path(name)
        if path is None:
            self.replace(name, df)
        else:
            df.write.mode("append").parquet(path)

    def row_count(self, name: str) -> int:
        return self.read(name).count()
