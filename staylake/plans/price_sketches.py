"""Price quartiles from stored sketches, for any time, room types and price range.

Each load leaves one small sketch per room type.  Sketches of several loads
merge to that of all their prices, so a report reads no price again, and a
load is added by reading it alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.sources.parts import PART, PartedTable
from staylake.sources.store import TableStore

TABLE = "price_sketches"

#: Size of a sketch: up to so many prices are kept as they are; beyond that, ranks are right within ``RANK_ERROR``.
SIZE = 2000

#: Share of all merged prices by which a quartile's rank may be off.
RANK_ERROR = 0.005

#: Prices are looked up at so many evenly spaced ranks, because Spark takes ranks as constants only.
STEPS = 1000

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def add_price_sketches(store: TableStore, prices: DataFrame) -> None:
    """Sketch ``prices`` (load, room_type, price), in place of what is stored of the same loads.

    ``load`` is a whole number, such as that of a month.  Unreadable (NULL) prices count for nothing.
    """
    loads = [row.load for row in prices.select("load").distinct().collect()]
    sketches = prices.where("price is not null").groupBy(F.col("load").cast("long").alias(PART), "room_type").agg(
        F.count("*").alias("prices"), F.kll_sketch_agg_double(F.col("price").cast("double"), SIZE).alias("sketch"))
    PartedTable(store, TABLE).change(sketches, replaced=loads)


def stored_sketches(store: TableStore) -> DataFrame:
    """All sketches as rows (load, room_type, prices, sketch)."""
    return PartedTable(store, TABLE).read_with_part().withColumnRenamed(PART, "load")


def price_quartiles(sketches: DataFrame, *keys: str | Column, price_range: tuple[float, float] | None = None) -> DataFrame:
    """Number of prices and their quartiles per ``keys``, from merged sketches.

    With a ``price_range``, both ends included and in whole cents, only prices
    inside it count; their number is then an estimate too.  Where there are
    none, quartiles are NULL.
    """
    merged = sketches.groupBy(*keys).agg(F.sum("prices").alias("prices"), F.kll_merge_agg_double("sketch", SIZE).alias("sketch"))
    names = [c for c in merged.columns if c not in ("prices", "sketch")]
    below, upto = F.lit(0.0), F.lit(1.0)
    if price_range:
        below, upto = (F.kll_sketch_get_rank_double("sketch", F.lit(float(end))) for end in (price_range[0] - 0.005, price_range[1]))
    at_ranks = F.kll_sketch_get_quantile_double("sketch", F.lit([i / STEPS for i in range(STEPS + 1)]))
    ranked = merged.select(*names, "prices", at_ranks.alias("at_ranks"), below.alias("below"), (upto - below).alias("share"))
    rank = lambda p: F.round((F.col("below") + p * F.col("share")) * STEPS).cast("int")
    value = lambda p: F.when(F.col("share") > 0, F.get("at_ranks", rank(p)))
    return ranked.select(*names, F.round(F.col("prices") * F.col("share")).cast("bigint").alias("prices"),
                         *[value(p).alias(name) for name, p in QUARTILES.items()])


def quartiles_by_year(sketches: DataFrame) -> DataFrame:
    """Quartiles per year and room type, and per year for all (NULL), where loads are months counted from year 0.

    Load 0 holds prices without a date; their year is NULL.
    """
    dated = sketches.withColumn("year", F.when(F.col("load") > 0, F.floor(F.col("load") / 12)).cast("int"))
    every = price_quartiles(dated, "year").withColumn("room_type", F.lit(None).cast("string"))
    return price_quartiles(dated, "year", "room_type").unionByName(every)
