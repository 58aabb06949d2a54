"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys.

A fingerprint has 64 bits; two documents are linked if at most three differ.
The bits fall into four segments.  If the segment with the most differing bits
is left out, at most two differ in the other three.  Each segment is decoded
to the index of its nearest codeword of the perfect binary Golay code, and so
is each word one bit away: at most six indices.  Two segments that differ in
two bits have a word halfway between them and so share an index; two segments
that differ in one bit each cover the other's own index.  Hence two linked
fingerprints always share a key made of three indices in which at most one is
that of a neighbouring word.  Candidates that share a key are verified on all
64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylake.llm.components import connected_components
from staylake.llm.tables import corpus_table, stored

#: Words per shingle, and the most bits in which linked fingerprints differ.  The keys are built for this distance.
SHINGLE_WORDS = 3
MAX_BITS = 3

#: Seed of the shingle hashes.
SEED = 42

#: Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011

#: Buckets with more fingerprints are compared in pairs of blocks of about this size.
BLOCK = 20_000


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text: a bit is set if more than half of the shingle hashes have it set.

    Only A-Z are lower-cased; words are separated by ASCII white space.  A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[start:start + 65536].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def _remainder(word: np.ndarray) -> np.ndarray:
    for shift in range(11, -1, -1):
        word = np.where(word >> (shift + 11) & 1, word ^ (GENERATOR << shift), word)
    return word


@lru_cache(maxsize=1)
def nearby_codewords() -> np.ndarray:
    """For each 16-bit segment, its codeword index and then those of the words one bit away (repeats fill up)."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    error_of = np.zeros(2048, np.int64)
    error_of[_remainder(errors)] = errors
    segment = np.arange(1 << 16)
    index = (segment ^ error_of[_remainder(segment)]) >> 11
    around = np.stack([index] + [index[segment ^ (1 << b)] for b in range(16)], 1)
    others = np.sort(np.where(around[:, 1:] == index[:, None], 1 << 12, around[:, 1:]), axis=1)
    others[:, 1:][others[:, 1:] == others[:, :-1]] = 1 << 12
    others = np.sort(others, axis=1)[:, :5]
    return np.concatenate([index[:, None], np.where(others == 1 << 12, index[:, None], others)], 1)


def bucket_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of the fingerprints (int64), and the position of the fingerprint that each belongs to."""
    near = nearby_codewords()
    at = [near[(fingerprints >> (16 * s)) & 0xFFFF] for s in range(4)]
    keys = []
    for left_out in range(4):
        first, second, third = (at[s] for s in range(4) if s != left_out)
        own = first[:, 0] << 24 | second[:, 0] << 12 | third[:, 0] | left_out << 36
        keys.append(own)
        for part, shift in ((first, 24), (second, 12), (third, 0)):
            keys += [own ^ ((part[:, 0] ^ part[:, k]) << shift) for k in range(1, 6)]
    table = np.stack(keys, 1)
    table.sort(axis=1)
    fresh = np.ones(table.shape, bool)
    fresh[:, 1:] = table[:, 1:] != table[:, :-1]
    return table[fresh], np.nonzero(fresh)[0]


def _forest(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect the fingerprints of one group exactly as all its links do, at most one per fingerprint."""
    label = np.arange(len(values))
    for i in range(len(values) - 1):
        linked = i + 1 + np.flatnonzero(np.bitwise_count(values[i] ^ values[i + 1:]) <= MAX_BITS)
        for other in np.unique(label[linked]):
            if other != label[i]:
                yield values[i], values[linked[np.argmax(label[linked] == other)]]
                label[label == other] = label[i]


def group_links(groups: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal ``groups``; small groups are compared all at once, larger ones one by one."""
    starts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
    sizes = np.diff(np.append(starts, len(groups)))
    found = [(a, b) for s, n in zip(starts[sizes > 8], sizes[sizes > 8]) for a, b in _forest(values[s:s + n])]
    size, end = np.repeat(sizes, sizes), np.repeat(starts + sizes, sizes)
    rows = np.flatnonzero((size > 1) & (size <= 8))
    a, b = [np.array([x for x, _ in found], np.int64)], [np.array([x for _, x in found], np.int64)]
    for step in range(1, 8):
        rows = rows[rows + step < end[rows]]
        near = rows[np.bitwise_count(values[rows] ^ values[rows + step]) <= MAX_BITS]
        a.append(values[near])
        b.append(values[near + step])
    return np.concatenate(a), np.concatenate(b)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of a partition sorted by group; the last group of a batch waits for the next batch."""
    def linked(table: pa.Table) -> pa.RecordBatch:
        a, b = group_links(table["group"].to_numpy(), table["fingerprint"].to_numpy())
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        group = batch.column(0).to_numpy()
        if not len(group):
            continue
        last = int(np.flatnonzero(np.append(True, group[1:] != group[:-1]))[-1])
        if waiting and (last or waiting[-1].column(0)[-1].as_py() != group[0]):
            yield linked(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
            waiting = []
        elif last:
            yield linked(pa.Table.from_batches([batch.slice(0, last)]))
        waiting.append(batch.slice(last))
    if waiting:
        yield linked(pa.Table.from_batches(waiting))


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all those at most three bits apart."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            bucket, row = bucket_keys(values)
            yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(values[row])], ["bucket", "fingerprint"])

    keyed = fingerprints.select("fingerprint").mapInArrow(keys, "bucket long, fingerprint long")
    large = stored(keyed.groupBy("bucket").count().where(F.col("count") > BLOCK)
                   .select("bucket", F.ceil(F.col("count") / BLOCK).alias("blocks")), "large-buckets")
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    grouped = keyed.join(large, "bucket", "left").select(
        "fingerprint", "bucket", block.alias("block"),
        F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(None).cast("long")))
                  .otherwise(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).alias("with"))
    group = F.when(F.col("with").isNull(), F.col("bucket")).otherwise(
        F.xxhash64("bucket", F.least("block", "with"), F.greatest("block", "with")))
    pairs = grouped.select(group.alias("group"), "fingerprint").repartition("group").sortWithinPartitions("group")
    return pairs.mapInArrow(_links, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: its id, its fingerprint (long) and ``component_id``, the smallest id reachable by links.

    Documents with equal fingerprints are linked, also those without words.
    NULL texts count as empty.  Repeated rows stay repeated, rows with a NULL id
    take part but never name a component unless all its ids are NULL, other
    columns are ignored, and an empty table gives an empty result.
    """
    schema = T.StructType([docs.schema[doc_id], T.StructField("fingerprint", T.LongType())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([fingerprint(t.as_py(), words) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), values], [doc_id, "fingerprint"])

    hashes = stored(docs.select(doc_id, text).mapInArrow(hashed, schema), "fingerprints")
    distinct = stored(hashes.groupBy("fingerprint").agg(F.min(doc_id).alias("first")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left")
    smallest = rooted.where("root is not null").groupBy("root").agg(F.min("first").alias("component_first"))
    components = stored(
        rooted.join(smallest, "root", "left")
        .select("fingerprint", F.coalesce("component_first", "first").alias("component_id")), "fingerprint-components")
    return hashes.join(components, "fingerprint").select(doc_id, "fingerprint", "component_id")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(corpus_table(spark, data_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
