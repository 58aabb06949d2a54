"""Exact duplicates by sorting the texts themselves.

Normalised texts are range-partitioned at sampled splitters and sorted, so
equal texts become neighbours, and each text is compared in full with the one
before it.  The sort key is the text's beginning, with a digest to order texts
that begin alike, so that splitters stay small however long the texts are.  The
row's id is part of the key, too: a text that a third of all rows share is
spread over many partitions, whose edges are compared afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylake.llm.tables import corpus_table, stored

#: Characters of a text in its sort key.
KEY_CHARACTERS = 64

#: Row and run numbers of a partition begin at its number times this.
ROWS_PER_PARTITION = 1 << 40


def _normalised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = pc.ascii_lower(pc.fill_null(batch.column(1), ""))
        digests = [hashlib.sha256(t.as_py().encode()).hexdigest() for t in text]
        begins = pc.utf8_slice_codeunits(text, 0, KEY_CHARACTERS)
        yield pa.RecordBatch.from_arrays([batch.column(0), text, begins, pa.array(digests, pa.string())],
                                         ["id", "text", "begins", "text_sha256"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal texts; the first and the last row of a partition keep their text."""
    base = TaskContext.get().partitionId() * ROWS_PER_PARTITION
    place, run, before = base, base - 1, None

    def numbered(batch: pa.RecordBatch, is_last: bool) -> pa.RecordBatch:
        nonlocal place, run, before
        runs, edges = [], []
        for i, value in enumerate(batch.column(1)):
            text = value.as_py()
            if text != before:
                run, before = run + 1, text
            runs.append(run)
            edges.append(text if place + i == base or is_last and i == batch.num_rows - 1 else None)
        places = pa.array(range(place, place + batch.num_rows), pa.int64())
        place += batch.num_rows
        return pa.RecordBatch.from_arrays(
            [batch.column(0), places, pa.array(runs, pa.int64()), batch.column(2), pa.array(edges, pa.string())], ["id", "place", "run", "text_sha256", "edge"])

    waiting = None
    for batch in batches:
        if batch.num_rows:
            if waiting is not None:
                yield numbered(waiting, False)
            waiting = batch
    if waiting is not None:
        yield numbered(waiting, True)


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Texts are equal if they are identical after lower-casing A-Z; NULL counts
    as empty.  Of equal texts the one with the smallest (or, with
    ``keep="largest"``, the largest) id is kept; exactly one row per group is
    kept, also if rows repeat.  Rows with a NULL id are kept only where no row
    of the group has an id.  Other columns are ignored; an empty table gives an
    empty result.
    """
    id_type = docs.schema[doc_id].dataType
    plain = T.StructType([T.StructField("id", id_type),
                          *(T.StructField(c, T.StringType()) for c in ("text", "begins", "text_sha256"))])
    marked = T.StructType([
        T.StructField("id", id_type), T.StructField("place", T.LongType()), T.StructField("run", T.LongType()),
        T.StructField("text_sha256", T.StringType()), T.StructField("edge", T.StringType())])
    # The row to keep sorts last within its group.
    order = [F.col("begins"), F.col("text_sha256"), F.asc_nulls_first("id") if keep == "largest" else F.desc_nulls_first("id")]
    ordered = docs.select(doc_id, text).mapInArrow(_normalised, plain).repartitionByRange(*order)
    ordered = ordered.sortWithinPartitions(*order).select("id", "text", "text_sha256")
    rows = stored(ordered.mapInArrow(_runs, marked), "sorted-texts")

    # At most two rows per partition: runs that continue one from an earlier partition join it.
    along = Window.orderBy("place")
    starts = F.lag("edge").over(along).isNull() | (F.lag("edge").over(along) != F.col("edge"))
    edges = (rows.where("edge is not null").select("run", "place", F.when(starts, F.col("run")).alias("start"))
             .select("run", F.last("start", ignorenulls=True).over(along).alias("first_run"))
             .where("run <> first_run").distinct())
    grouped = rows.drop("edge").join(F.broadcast(edges), "run", "left").withColumn(
        "group", F.coalesce("first_run", "run"))
    groups = stored(grouped.groupBy("group").agg(F.count("*").alias("size"), F.max("place").alias("last_place"),
                                                 F.max_by("id", "place").alias("keep_id"))
                    .where("size > 1"), "duplicate-groups")
    return grouped.join(groups, "group", "left").select(
        F.col("id").alias(doc_id),
        F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("place") == F.col("last_place"), F.lit(True)).alias("kept"),
        "text_sha256")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents; the newest copy, with the largest id, stays."""
    return exact_duplicates(corpus_table(spark, data_dir, "documents"), keep="largest")
