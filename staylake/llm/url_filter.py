"""Allow and block lists of web addresses, looked up through a blocked Bloom filter.

A rule is a host and the beginning of a path; it fits the host, all of its
subdomains, and every path that starts so.  An address is therefore written as
all listed addresses that could fit it: its host without leading labels, with
its path cut short, for the label counts and path lengths that occur in the
list.  A Bloom filter of the list sorts out nearly all of them inside the task
that reads the page.  What passes is joined to the list itself, which removes
the filter's false positives, and the longest rule decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm.tables import corpus_table, stored
from staylake.operators.relational import broadcast_if_small

ALLOW, BLOCK = "allow", "block"

#: Rules for crawled pages, as (verdict, host, beginning of the path).
PAGE_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]
RULE_SCHEMA = "verdict string, host string, path string"

#: Words of 32 bits per block; a listed address sets one bit in each word of its block.
BLOCK_WORDS = 8

#: Filter bits per listed address (about one false positive in a thousand), and the largest filter in blocks of 32 bytes.
BITS_PER_RULE = 16
MAX_BLOCKS = 1 << 20


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def bit_masks(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """For each 64-bit hash its block, and for each word of that block the bit it sets there."""
    mixed = hashes.view(np.uint64)
    block = ((mixed >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
    # An odd factor of its own for each word; the top five bits of its product with the lower half number the bit.
    factors = np.cumprod(np.full(BLOCK_WORDS, 0x9E3779B97F4A7C15, np.uint64)) >> np.uint64(32) | np.uint64(1)
    product = ((mixed & np.uint64(0xFFFFFFFF))[:, None] * factors) & np.uint64(0xFFFFFFFF)
    return block, np.uint32(1) << (product >> np.uint64(27)).astype(np.uint32)


def bloom_filter(listed: DataFrame, hashes: str, count: int) -> np.ndarray:
    """The blocked Bloom filter of a column of hashes, as (blocks, words).

    Tasks fill filters of their own, in slices that Spark merges by block, so
    the driver receives each block once.  The filter never exceeds
    ``MAX_BLOCKS`` blocks; of a longer list it lets more through to the join.
    """
    blocks = min(MAX_BLOCKS, max(1, -(-count * BITS_PER_RULE // (32 * BLOCK_WORDS))))
    words = [f"w{i}" for i in range(BLOCK_WORDS)]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((blocks, BLOCK_WORDS), np.uint32)
        for batch in batches:
            block, bits = bit_masks(batch.column(0).to_numpy(), blocks)
            np.bitwise_or.at(table, block, bits)
        used = np.flatnonzero(table.any(axis=1))
        columns = [used, *table[used].astype(np.int64).T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", *words])

    schema = "block long, " + ", ".join(f"{w} long" for w in words)
    merged = listed.select(hashes).mapInArrow(fill, schema).groupBy("block").agg(*[F.bit_or(w).alias(w) for w in words])
    found = merged.toArrow()
    table = np.zeros((blocks, BLOCK_WORDS), np.uint32)
    table[found["block"].to_numpy()] = np.stack([found[w].to_numpy() for w in words], axis=1).astype(np.uint32)
    return table


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (verdict, host, beginning of the path)."""
    return spark.createDataFrame(list(rules), RULE_SCHEMA)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", unlisted: str = ALLOW) -> DataFrame:
    """``pages`` with the host and path of their address, the ``rule`` that fits and its ``verdict``.

    ``rules`` has verdict, host and path.  Of several rules that fit, the
    longest decides, of equally long ones that with the longer host, and of
    conflicting verdicts on one rule the blocking one.  Without a fitting rule,
    ``rule`` is NULL and the verdict ``unlisted``.  A NULL address, or one without
    ``://``, has an empty host and path.  Rules with a NULL host or path are
    ignored.  Every row of ``pages`` is returned once, repeated ones too; its
    columns named host, path, rule or verdict are replaced, the others kept.
    """
    spark = pages.sparkSession
    listed = rules.where("host is not null and path is not null").groupBy("host", "path").agg(
        F.max("verdict").alias("verdict"))
    listed = stored(listed.select(F.concat("host", "path").alias("rule"), "host", "path", "verdict",
                                  F.xxhash64("host", "path").alias("hash")), "url-rules")
    labels = F.size(F.split("host", r"\."))
    forms = sorted((r.labels, r.length) for r in listed.select(
        labels.alias("labels"), F.length("path").alias("length")).distinct().collect())
    table = spark.sparkContext.broadcast(bloom_filter(listed, "hash", listed.count()))

    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    address = pages.select(F.struct(*kept).alias("page"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    if not forms:
        return address.select("page.*", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(unlisted).alias("verdict"))

    @F.arrow_udf("array<boolean>")
    def may_be_listed(hashes: pa.Array) -> pa.Array:
        values = hashes.flatten()
        block, bits = bit_masks(values.to_numpy(zero_copy_only=False), len(table.value))
        hit = ((table.value[block] & bits) == bits).all(axis=1)
        starts = np.concatenate([[0], np.cumsum(hashes.value_lengths().to_numpy(zero_copy_only=False))])
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(hit))

    # The listed addresses that could fit: one for each host ending and path beginning that rules have.
    shapes = F.array(*[F.struct(F.lit(n).alias("labels"), F.lit(length).alias("length")) for n, length in forms])
    own_labels = F.size(F.split("host", r"\."))
    could_fit = F.transform(
        F.filter(shapes, lambda s: (s["labels"] <= own_labels) & (s["length"] <= F.length("path"))),
        lambda s: F.struct(F.call_function("substring_index", F.col("host"), F.lit("."), -s["labels"]).alias("host"),
                           F.substring(F.col("path"), F.lit(1), s["length"]).alias("path")))
    address = address.withColumn("candidates", could_fit)
    passed = may_be_listed(F.transform("candidates", lambda c: F.xxhash64(c["host"], c["path"])))
    probed = stored(address.select("page", "host", "path", F.monotonically_increasing_id().alias("row"), F.transform(
        F.filter(F.arrays_zip("candidates", passed.alias("passed")), lambda c: c["passed"]),
        lambda c: c["candidates"]).alias("possible")), "probed-urls")

    hits = probed.select("row", F.inline("possible"))
    order = F.struct(F.length("rule"), F.length("host"), "rule", "verdict")
    found = hits.join(broadcast_if_small(listed), ["host", "path"]).groupBy("row").agg(F.max(order).alias("best"))
    return probed.join(found, "row", "left").select(
        "page.*", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by the rules for its address."""
    pages = corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, PAGE_RULES)).drop("url")
