"""Tables in parts, of which a load replaces or extends only some.

Each row belongs to a part, given by a whole number.  A change writes files
for the parts it concerns to a new folder, then publishes a new list of which
folders make up each part.  Readers see either the old list or the new one, and
files of parts without changes are neither read nor written again.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from staylake.sources.store import PARTED, TableStore

#: Column that holds each row's part in what is written.
PART = "_part"

#: Folders from which a part is written anew at the next change, so that small loads don't leave ever more small files.
MAX_FOLDERS = 20


def in_parts(df: DataFrame, key: str, parts: int) -> DataFrame:
    """``df`` with each row's part, of ``parts``, by the hash of ``key``."""
    return df.withColumn(PART, F.pmod(F.xxhash64(key), F.lit(parts)))


class PartedTable:
    """One table of a :class:`~staylake.sources.store.TableStore`, kept in parts; the store reads it like any other."""

    def __init__(self, store: TableStore, name: str):
        self.store, self.name = store, name
        path = store.current_path(name)
        listed = json.loads(store.spark.read.text(path).first().value) if path else {}
        self.schema = StructType.fromJson(listed["schema"]) if path else None
        self.folders: dict[int, list[str]] = {int(p): f for p, f in listed.get("folders", {}).items()}
        self.made_from: dict[int, str] = {int(p): f for p, f in listed.get("made_from", {}).items()}
        self.notes: dict = listed.get("notes", {})

    def exists(self) -> bool:
        return self.schema is not None

    def read(self, parts: Iterable[int] | None = None) -> DataFrame:
        """The rows of some parts, or of all."""
        return self.read_with_part(parts).drop(PART)

    def read_with_part(self, parts: Iterable[int] | None = None) -> DataFrame:
        """The rows of some parts, or of all, with the column ``_part``."""
        chosen = self.folders if parts is None else [p for p in parts if p in self.folders]
        schema = StructType([*self.schema.fields, StructField(PART, LongType())])
        paths = [f"{self.store.root}/{folder}/{PART}={p}" for p in chosen for folder in self.folders[p]]
        if not paths:
            return self.store.spark.createDataFrame([], schema)
        part = F.substring_index(F.substring_index("_metadata.file_path", f"/{PART}=", -1), "/", 1).cast("long")
        return self.store.spark.read.schema(self.schema).parquet(*paths).withColumn(PART, part)

    def change(self, rows: DataFrame, replaced: Iterable[int] = (), made_from: Mapping[int, str] | None = None,
               notes: Mapping | None = None) -> None:
        """Add ``rows``, which have a column ``_part``; of the ``replaced`` parts nothing earlier remains.

        ``made_from`` says for some parts which state of other tables they now come from, and ``notes`` are kept
        with the table.  Both are published together with the rows.
        """
        store, replaced = self.store, set(replaced)
        crowded = {p for p, folders in self.folders.items() if len(folders) >= MAX_FOLDERS} - replaced
        if crowded:
            rows = rows.unionByName(self.read_with_part(crowded))
        schema = StructType([field for field in rows.schema if field.name != PART])
        stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        folder = f"{PARTED}/{self.name}/{stamp}"
        # Rebalancing gives each part few files, and a part with very many rows several tasks.
        rows.hint("rebalance", PART).write.partitionBy(PART).parquet(f"{store.root}/{folder}")
        written = {int(name.split("=")[1]) for name in store.folder_names(folder) if name.startswith(f"{PART}=")}
        kept = {p: f for p, f in self.folders.items() if p not in replaced | crowded}
        self.schema = schema
        self.folders = kept | {p: [*kept.get(p, []), folder] for p in written}
        self.made_from |= made_from or {}
        self.notes |= notes or {}
        listed = {"schema": schema.jsonValue(), "folders": self.folders, "made_from": self.made_from, "notes": self.notes}
        store.spark.createDataFrame([(json.dumps(listed),)], "value string").coalesce(1).write.text(
            f"{store.root}/{self.name}/v{stamp}{PARTED}")
