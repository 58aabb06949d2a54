"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.sources.store import TableStore, new_run_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (whole numbers a and b) the smallest node of its group, as (node, root).

    Each round ties a node's larger neighbours, then its smaller ones, to the
    smallest neighbour, until every group is a star around its smallest node.
    That takes few rounds, for long chains too, and keeps no more links than
    there were.  Every round is written to the scratch folder, so that a lost
    executor costs one round.  Loops and links with a NULL end are ignored.
    """
    spark = links.sparkSession
    store = TableStore(spark, new_run_dir(spark, "linked-groups"))

    def written(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        """Distinct links from the larger to the smaller node, and a sum that tells whether they have changed."""
        a, b = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        store.replace("links", pairs.where("a <> b").select(a, b).distinct())
        now = store.read("links")
        return now, tuple(now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links, state = written(links.select("a", "b"))
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        links, _ = written(both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        smallest = links.groupBy("a").agg(F.min("b").alias("low"))
        links, new = written(links.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest))
        if new == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        state = new
