"""Near-duplicate embeddings: all pairs by cosine, most of them settled by a few dimensions.

Vectors are scaled to length one and rotated to their principal components, so
that the leading dimensions carry most of each product.  Tiles of vectors are
compared pairwise on the leading dimensions first.  What the remaining ones
can add is at most the product of the two vectors' norms over them; a pair is
dropped as soon as even that cannot reach the threshold.  Pairs that remain
are decided by their cosine over all dimensions in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm.components import connected_components
from staylake.llm.tables import corpus_table, stored

#: Cosine from which two vectors are linked.
MIN_COSINE = 0.9

#: Vectors per tile; a task holds two tiles.
TILE_ROWS = 8192

#: Rows of a tile that are compared at once.
STRIP_ROWS = 512

#: Pairs whose further dimensions are looked at together, which bounds memory where most pairs are close.
PAIRS_AT_ONCE = 1 << 17

#: Allowance for rounding in the bounds; the deciding cosine has none.
SLACK = 1e-6


def linked_pairs(a: np.ndarray, b: np.ndarray, rotation: np.ndarray, threshold: float,
                 same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of unit vectors with cosine >= threshold, some at a time, as row numbers (in a, in b).

    With ``same``, a and b are one tile, and only pairs with the smaller number first are given.
    """
    turned_a, turned_b = a @ rotation, b @ rotation
    dims = a.shape[1]
    stops = sorted({max(1, dims // 4), max(1, dims // 2), dims})
    rest_a, rest_b = ([np.linalg.norm(t[:, s:], axis=1) for s in stops] for t in (turned_a, turned_b))
    lead_a, lead_b = (np.ascontiguousarray(t[:, :stops[0]], np.float32) for t in (turned_a, turned_b))
    for at in range(0, len(a), STRIP_ROWS):
        product = lead_a[at:at + STRIP_ROWS] @ lead_b.T
        bound = product + np.outer(rest_a[0][at:at + STRIP_ROWS], rest_b[0]).astype(np.float32)
        may = bound >= threshold - SLACK
        if same:
            may &= np.arange(at, at + len(may))[:, None] < np.arange(len(b))
        close = np.flatnonzero(may)
        for some in range(0, len(close), PAIRS_AT_ONCE):
            i, j = np.divmod(close[some:some + PAIRS_AT_ONCE], len(b))
            partial, i = product[i, j].astype(float), i + at
            for n, (start, stop) in enumerate(zip(stops, stops[1:]), 1):
                partial += np.einsum("ij,ij->i", turned_a[i, start:stop], turned_b[j, start:stop])
                left = partial + rest_a[n][i] * rest_b[n][j] >= threshold - SLACK
                partial, i, j = partial[left], i[left], j[left]
            exact = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
            yield i[exact], j[exact]


def lowest_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n nodes the lowest node that links (i, j) lead to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                           threshold: float = MIN_COSINE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """One row per vector: id, ``n_links`` (other vectors with cosine >= threshold), ``component_id``, ``kept``.

    ``component_id`` is the smallest id reachable by links; one row of each
    component is kept.  Vectors that are NULL, empty or zero, or that hold NULL
    or non-finite numbers, link with nothing.  Shorter vectors count as filled
    up with zeros.  Repeated rows are vectors of their own that link with each
    other; NULL ids name a component only if all its ids are NULL.  Other
    columns are ignored, and an empty table gives an empty result.
    """
    rows = stored(vectors.select(F.monotonically_increasing_id().alias("row"), F.col(vec_id).alias("id"),
                                 F.col(vector).cast("array<double>").alias("vector")), "vectors")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(finite & F.exists("vector", lambda x: x != 0))
    size = usable.agg(F.max(F.size("vector")).alias("dims"), F.count("*").alias("n")).first()
    dims, tiles = size.dims or 1, max(1, -(-size.n // tile_rows))

    def unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [v.values.to_numpy() for v in batch.column(1)]
            scaled = [v / np.abs(v).max() for v in data]  # so that squares neither overflow nor vanish
            scaled = [np.pad(v / np.linalg.norm(v), (0, dims - len(v))) for v in scaled]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scaled, pa.list_(pa.float64()))], ["row", "unit"])

    units = stored(usable.select("row", "vector").mapInArrow(unit, "row long, unit array<double>"), "unit-vectors")
    rotation = np.eye(dims)
    if size.n > 1:
        model = PCA(k=dims, inputCol="features", outputCol="turned").fit(
            units.select(array_to_vector("unit").alias("features")))
        rotation = model.pc.toArray()

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row", ignore_index=True)
        data = np.stack(group["unit"].to_numpy())
        low, high = group["first"].iloc[0], group["second"].iloc[0]
        a, b = (np.flatnonzero(group["tile"] == t) for t in (low, high))
        size = len(data)
        links, lowest = np.zeros(size, np.int64), np.arange(size)
        for i, j in linked_pairs(data[a], data[b], rotation, threshold, low == high):
            i, j = a[i], b[j]
            links += np.bincount(i, minlength=size) + np.bincount(j, minlength=size)
            # The links so far are kept as one link from each vector to the lowest one it reaches.
            lowest = lowest_reachable(size, np.append(i, np.arange(size)), np.append(j, lowest))
        found, row = links > 0, group["row"].to_numpy()
        return pd.DataFrame({"row": row[found], "links": links[found], "with": row[lowest[found]]})

    tile = F.pmod(F.xxhash64("row"), F.lit(tiles))
    pairs = units.select("row", "unit", tile.alias("tile"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long"))).alias("other"))
    pairs = pairs.select("row", "unit", "tile", F.least("tile", "other").alias("first"),
                         F.greatest("tile", "other").alias("second"))
    links = stored(pairs.groupBy("first", "second").applyInPandas(compare, "row long, links long, with long"), "links")

    roots = connected_components(links.select(F.col("row").alias("a"), F.col("with").alias("b")))
    counts = links.groupBy("row").agg(F.sum("links").alias("links"))
    linked = rows.select("row", "id").join(counts, "row", "left").join(
        roots.withColumnRenamed("node", "row"), "row", "left").withColumn("root", F.coalesce("root", "row"))
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")
    components = stored(linked.where("links > 0").groupBy("root").agg(first), "vector-components")
    return linked.join(components, "root", "left").select(
        F.col("id").alias(vec_id), F.coalesce("links", F.lit(0)).alias("n_links"),
        F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("component_id"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups among all embeddings."""
    return near_duplicate_vectors(corpus_table(spark, data_dir, "embeddings"))
