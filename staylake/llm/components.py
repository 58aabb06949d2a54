"""Connected components of a graph held as an edge table.

Randomised contraction: every node picks, among itself and its neighbours, the
one that comes first in a random order; edges are rewritten to the picked
nodes and loops drop out.  A constant share of the nodes disappears each time,
so the number of passes grows with the logarithm of the graph, also for long
chains, and a node with very many neighbours is only ever reduced by a partial
aggregate.  Nothing but "is any edge left" reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``edges`` (long columns a, b): nodes are connected if their roots are equal.

    Loops, repeated edges and either direction are fine; rows with a NULL end
    are ignored.  A node that no edge to another node names is not listed, so
    an empty table gives an empty result.
    """
    edges = edges.where("a <> b").select("a", "b")
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    left = stored(both.distinct(), "edges")
    picks = []
    while not left.isEmpty():
        order = lambda c: F.xxhash64(F.lit(len(picks)), c)
        first = F.min_by("b", order(F.col("b")))
        pick = stored(
            left.groupBy(F.col("a").alias("node")).agg(first.alias("other"))
            .select("node", F.when(order(F.col("node")) < order(F.col("other")), F.col("node"))
                    .otherwise(F.col("other")).alias("root")), "picks")
        picks.append(pick)
        a = pick.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        b = pick.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        left = stored(left.join(a, "a").join(b, "b").where("root_a <> root_b")
                      .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(), "edges")
    if not picks:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = picks.pop()
    while picks:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("final"))
        roots = picks.pop().join(later, "root", "left").select("node", F.coalesce("final", "root").alias("root"))
    return stored(roots, "components")
