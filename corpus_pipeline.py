"""From raw documents to packed training sequences.

Low-quality documents go first, then exact copies, then near copies; what is
left is tokenised and packed.  Each stage takes (spark, docs, data_dir) and
returns a DataFrame, which is written and read again before the next stage.

In every stage a NULL text counts as empty, texts of any length are read whole,
repeated rows and NULL ids are rows like any other, further columns pass
through up to packing, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm.bpe import default_vocabulary
from staylake.llm.content_dedup import exact_duplicates
from staylake.llm.packing import pack_documents
from staylake.llm.quality import MIN_QUALITY, score_quality, train_quality
from staylake.llm.simhash import near_duplicates
from staylake.llm.tables import SMALL, corpus_table, stored


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs``, stored with a number for each row, and the name of that column."""
    row = max(docs.columns, key=len) + "_"  # longer than any name there is
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents", SMALL), row


def _without(docs: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows numbered in ``dropped``, and without the numbers."""
    return docs.join(stored(dropped, "dropped-documents"), row, "left_anti").drop(row)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, does not reject."""
    model = train_quality(docs, corpus_table(spark, data_dir, "labels"))
    prefix = max(docs.columns, key=len) + "_"  # so that no name is one of the documents' own
    return score_quality(docs, model, prefix=prefix).where(F.col(f"{prefix}quality") >= MIN_QUALITY).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of equal texts: one with the largest id."""
    docs, row = _numbered(docs)
    key = F.struct(F.col("doc_id").isNotNull().alias("named"), "doc_id", F.col(row).alias("row"))
    judged = exact_duplicates(docs.select(key.alias("key"), "text"), "key", keep="largest")
    return _without(docs, row, judged.where("not kept").select(F.col("key.row").alias(row)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near-duplicate texts: one with the smallest id."""
    docs, row = _numbered(docs)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
    judged = near_duplicates(docs.select(key.alias("key"), "text"), "key")
    return _without(docs, row, judged.where("key.row <> component_id.row").select(F.col("key.row").alias(row)))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences, one row per piece of a document."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
