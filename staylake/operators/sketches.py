"""Approximate aggregates with bounded memory, and the most frequent keys.

Each approximate aggregate keeps a sketch of bounded size per group (a quantile
summary or a HyperLogLog register set), merged across tasks, so its cost does
not grow with the number of rows behind a group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_PROBS = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float] = DEFAULT_PROBS,
                     accuracy: int = 10000) -> DataFrame:
    """One row per probability: an input value whose rank is within ``n / accuracy`` of ``p * n``.

    No rows when the column has no non-NULL value.
    """
    ps = F.array(*[F.lit(float(p)) for p in probs])
    agg = df.where(F.col(col).isNotNull()).agg(F.percentile_approx(col, ps, accuracy).alias("_v"))
    zipped = F.arrays_zip(ps.alias("quantile"), F.col("_v").alias(col))
    return agg.select(F.inline(F.when(F.col("_v").isNotNull(), zipped)))


def approx_group_quartiles(df: DataFrame, group: str, col: str, accuracy: int = 10000) -> DataFrame:
    """Per group: exact row count and approximate first quartile, median and third quartile."""
    q = F.percentile_approx(col, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    agg = df.where(F.col(col).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(group, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q3"))


def approx_distinct_per_key(df: DataFrame, key: str, col: str, rsd: float = 0.01) -> DataFrame:
    """Per key: exact row count and a HyperLogLog estimate of distinct non-NULL values of ``col``.

    Sketches start small and grow with the values they see, up to a size set by
    ``rsd``.  They take hashes, because a sketch of strings leaves out the empty one.
    """
    registers = math.ceil(2 * math.log2(1.04 / rsd))
    hashed = F.when(F.col(col).isNotNull(), F.xxhash64(col))
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(hashed, registers)).alias("distinct_estimate"),
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their exact row counts; a NULL key is none.

    Rows are counted per key once, combined before the shuffle; their total is the sum of these counts.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    # Not a filter on the key itself: that would be pushed below one of the two counts, which then differ.
    return counts.where(F.when(F.col(key).isNotNull(), F.col("rows")) >= F.lit(min_share) * total)
