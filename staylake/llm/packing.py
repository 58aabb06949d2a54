"""Packing of tokenised documents into training sequences of fixed length.

Each partition keeps a fixed number of open sequences.  A document's full
windows become sequences of their own; its rest goes to the open sequence that
it fills best.  If it fits nowhere, the fullest open sequence is closed and a
new one opened.  What is still open at the end of each partition is merged:
those pieces are poured one after another into new sequences and cut where a
sequence is full.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylake.llm.bpe import codec, default_vocabulary
from staylake.llm.tables import corpus_table, stored

#: Tokens per training sequence, the token that ends each document, and open sequences per partition.
SEQUENCE_TOKENS = 2048
END_TOKEN = 1
OPEN_SEQUENCES = 64

#: The open sequences of so many partitions are merged by one task.
MERGED_PARTITIONS = 64

#: Sequences of a task are numbered from its number times this; merged ones lie above all others.
SEQUENCES_PER_TASK = 1 << 36
MERGED_FROM = 1 << 62

TOKEN_BYTES = 4

#: Zstandard level of the stored tokens; higher ones take more time and make them no smaller.
TOKEN_LEVEL = 5

#: A document's piece: its id, the piece's first token there, the tokens, and the document's token count.
Piece = tuple[object, int, bytes, int]


def place_pieces(documents: Iterator[tuple[object, bytes]], size: int, open_sequences: int,
                 ) -> Iterator[tuple[bool, list[Piece]]]:
    """Yield (closed, pieces) for each sequence; sequences still open at the end come last, as not closed."""
    free: list[tuple[int, int]] = []  # (free tokens, number) of open sequences, fullest first
    held: dict[int, list[Piece]] = {}
    opened = 0
    for key, tokens in documents:
        total = len(tokens) // TOKEN_BYTES
        full = total - total % size
        for start in range(0, full, size):
            yield True, [(key, start, tokens[start * TOKEN_BYTES:(start + size) * TOKEN_BYTES], total)]
        if full == total:
            continue
        need = total - full
        at = bisect_left(free, (need, -1))
        if at < len(free):
            space, number = free.pop(at)
        else:
            if len(free) == open_sequences:
                yield True, held.pop(free.pop(0)[1])
            space, number = size, opened
            held[number] = []
            opened += 1
        held[number].append((key, full, tokens[full * TOKEN_BYTES:], total))
        if space == need:
            yield True, held.pop(number)
        else:
            insort(free, (space - need, number))
    for _, number in free:
        yield False, held[number]


def pour_pieces(pieces: Iterator[Piece], size: int) -> Iterator[list[Piece]]:
    """Fill one sequence after another, cutting pieces where a sequence is full."""
    sequence, space = [], size
    for key, start, tokens, total in pieces:
        while tokens:
            part = tokens[:space * TOKEN_BYTES]
            sequence.append((key, start, part, total))
            start, tokens, space = start + len(part) // TOKEN_BYTES, tokens[len(part):], space - len(part) // TOKEN_BYTES
            if not space:
                yield sequence
                sequence, space = [], size
    if sequence:
        yield sequence


def _batches(sequences: Iterator[tuple[bool, list[Piece]]], first: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows of numbered sequences, a few thousand at a time."""
    rows: list[tuple] = []
    for number, (closed, pieces) in enumerate(sequences, first):
        offset = 0
        for key, start, tokens, total in pieces:
            length = len(tokens) // TOKEN_BYTES
            rows.append((key, start, length, tokens, total, number, offset, closed))
            offset += length
        if len(rows) >= 2000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def pack_documents(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
                   size: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN,
                   open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Encode whole texts, end each with ``end_token``, and pack them into sequences of at most ``size`` tokens.

    One row per piece: the document's id, ``start`` (tokens of the document
    before the piece), ``length``, ``tokens`` (little-endian unsigned 32-bit
    ids), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Every token lies in exactly one piece.  A NULL or empty text is its end
    token alone; very long texts span many sequences; rows that repeat or have
    a NULL id are packed like any other.  Other columns are ignored, and an
    empty table gives an empty result.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = T.StructType([
        docs.schema[doc_id], T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("tokens", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
        T.StructField("closed", T.BooleanType())])
    arrow = to_arrow_schema(schema)
    end = np.array([end_token], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(vocabulary).encode
        documents = ((key.as_py(), encode(value.as_py()) + end)
                     for batch in batches for key, value in zip(batch.column(0), batch.column(1)))
        first = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        yield from _batches(place_pieces(documents, size, open_sequences), first, arrow)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = ((row[0], row[1], row[3], row[4]) for batch in batches
                  for row in zip(*(c.to_pylist() for c in batch.columns)))
        first = MERGED_FROM + TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        yield from _batches(((True, s) for s in pour_pieces(pieces, size)), first, arrow)

    packed = stored(docs.select(doc_id, text).mapInArrow(pack, schema), "packed", TOKEN_LEVEL)
    merger = F.floor(F.col("sequence_id") / (SEQUENCES_PER_TASK * MERGED_PARTITIONS))
    left_open = packed.where("not closed").repartition(merger).sortWithinPartitions("sequence_id", "offset")
    return packed.where("closed").union(left_open.mapInArrow(merge, schema)).drop("closed")


def packed_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed for training, with a CRC-32 of each piece's tokens."""
    pieces = pack_documents(corpus_table(spark, data_dir, "documents"), vocabulary or default_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
