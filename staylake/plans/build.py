"""Materialising the layers in dependency order.

Each layer is written, then read back as the input of the next one, as a
scheduled build would do: a failure re-runs from the last written layer, and
the gold tables never recompute silver from raw.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from staylake.plans import layers as L
from staylake.sources.ingest import counts_frame
from staylake.sources.store import TableStore

BRONZE = ["bronze_hosts", "bronze_listings", "bronze_reviews", "bronze_full_moon_dates"]


def build_bronze_layer(spark: SparkSession, raw_hosts: DataFrame, raw_listings: DataFrame, raw_reviews: DataFrame,
                       calendar: DataFrame, store: TableStore) -> DataFrame:
    """Write the four bronze tables (replacing earlier versions); report their row counts."""
    counts = {
        "bronze_hosts": store.replace("bronze_hosts", L.bronze_hosts(raw_hosts), count=True),
        "bronze_listings": store.replace("bronze_listings", L.bronze_listings(raw_listings), count=True),
        "bronze_reviews": store.replace("bronze_reviews", L.bronze_reviews(raw_reviews), count=True),
        "bronze_full_moon_dates": store.replace("bronze_full_moon_dates", L.bronze_full_moon_dates(calendar),
                                                count=True),
    }
    return counts_frame(spark, counts)


def write_side_by_side(store: TableStore, tables: dict[str, DataFrame], threads: int = 4) -> dict[str, int]:
    """Write tables that do not depend on each other from ``threads`` threads; the row count of each."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        futures = {name: pool.submit(store.replace, name, df, True) for name, df in tables.items()}
        return {name: written.result() for name, written in futures.items()}


def write_gold(store: TableStore, silver_hosts: DataFrame, silver_listings: DataFrame, silver_reviews: DataFrame,
               calendar: DataFrame) -> None:
    """Write the four gold tables and the event calendar, replacing earlier versions."""
    write_side_by_side(store, {
        "bronze_full_moon_dates": calendar,
        "dim_listings": L.dim_listings(silver_listings, silver_hosts, silver_reviews),
        "fact_reviews": L.fact_reviews(silver_reviews, silver_listings, silver_hosts),
        "full_moon_reviews": L.full_moon_reviews(silver_reviews, calendar, silver_listings),
    })
    store.replace("dim_hosts", L.dim_hosts(silver_hosts, store.read("dim_listings")))


def build_all_layers(spark: SparkSession, raw_hosts: DataFrame, raw_listings: DataFrame, raw_reviews: DataFrame,
                     calendar: DataFrame, store: TableStore, threads: int = 4) -> DataFrame:
    """Write all twelve tables in dependency order; report the row count of each.

    Models of one level do not depend on each other, so their writes are
    submitted together from ``threads`` threads and Spark runs the jobs side
    by side; each level starts only after the previous one is written.
    """
    counts: dict[str, int] = {}

    def write_level(models: dict) -> dict[str, DataFrame]:
        counts.update(write_side_by_side(store, models, threads))
        return {name: store.read(name) for name in models}

    b = write_level({
        "bronze_hosts": L.bronze_hosts(raw_hosts),
        "bronze_listings": L.bronze_listings(raw_listings),
        "bronze_reviews": L.bronze_reviews(raw_reviews),
        "bronze_full_moon_dates": L.bronze_full_moon_dates(calendar),
    })
    s = write_level({
        "silver_hosts": L.silver_hosts(b["bronze_hosts"]),
        "silver_listings": L.silver_listings(b["bronze_listings"]),
        "silver_reviews": L.silver_reviews(b["bronze_reviews"]),
        "silver_full_moon_dates": L.silver_full_moon_dates(b["bronze_full_moon_dates"]),
    })
    sh, sl, sr, sc = s["silver_hosts"], s["silver_listings"], s["silver_reviews"], s["silver_full_moon_dates"]
    g = write_level({
        "dim_listings": L.dim_listings(sl, sh, sr),
        "fact_reviews": L.fact_reviews(sr, sl, sh),
        "full_moon_reviews": L.full_moon_reviews(sr, sc, sl),
    })
    write_level({"dim_hosts": L.dim_hosts(sh, g["dim_listings"])})
    return counts_frame(spark, {name: counts[name] for name in L.TABLE_ORDER})


class StoredLayers:
    """The tables last written to a store, as attributes with the names that :class:`~staylake.plans.layers.Layers` has."""

    def __init__(self, store: TableStore):
        self._store = store

    def __getattr__(self, name: str) -> DataFrame:
        if name not in L.TABLE_ORDER:
            raise AttributeError(name)
        return self._store.read(name)

    @property
    def listing_prices(self) -> DataFrame:
        """The cheapest table with each listing's id, room type and price."""
        return self.dim_listings
