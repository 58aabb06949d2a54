"""Ready-to-run jobs: each takes a SparkSession and the folder holding the input
tables (``raw_hosts.parquet``, ``raw_listings.parquet``, ``raw_reviews.parquet``,
``full_moon_dates.parquet``, ``review_exports.parquet``, ``listing_changes.parquet``)
and returns a DataFrame.

Report jobs rebuild the layers they need lazily from the raw tables, so one
job is one Spark plan.  Given a :class:`~staylake.sources.store.TableStore` in
place of the folder, they read the layers that :func:`build_all_layers` or
:func:`refresh_gold_from_feeds` last wrote to it instead.

Jobs that write tables take the ``store`` to write to, where they replace
earlier versions; without one they use a fresh run folder under the session's
shared scratch folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.plans import layers as L
from staylake.plans import quality as Q
from staylake.plans import reports as R
from staylake.plans.build import StoredLayers
from staylake.sources.raw import RawTables
from staylake.sources.store import TableStore


# -- shared inputs -------------------------------------------------------------

def build_layers(spark: SparkSession, data_dir: str | TableStore) -> L.Layers | StoredLayers:
    """The layers over the raw tables of a folder, or those last written to a store."""
    if isinstance(data_dir, TableStore):
        return StoredLayers(data_dir)
    raw = RawTables(spark, data_dir)
    return L.Layers.from_raw(raw.raw_hosts, raw.raw_listings, raw.raw_reviews, raw.full_moon_dates)


class Selection:
    """The report selection and the review tables it carries over to, each built on first use.

    Review reports need only the ids of selected listings.  The listing
    dimension has exactly the rows, prices and room types of the silver
    listings (its joins add columns, never rows), so the ids are selected
    from silver listings directly, which spares those reports the pass over
    all reviews that the dimension's review rollup would cost.
    """

    def __init__(self, layers: L.Layers | StoredLayers, room_types=(), price_range=None):
        self.layers = layers
        self.room_types = room_types
        self.price_range = price_range

    @cached_property
    def listings(self) -> DataFrame:
        return R.selected_listings(self.layers.dim_listings, self.room_types, self.price_range)

    @cached_property
    def listing_ids(self) -> DataFrame:
        return R.selected_listings(self.layers.listing_prices, self.room_types, self.price_range).select(
            "listing_id")

    @cached_property
    def reviews(self) -> DataFrame:
        return R.selected_reviews(self.layers.fact_reviews, self.listing_ids, self.room_types)

    @cached_property
    def events(self) -> DataFrame:
        return R.selected_event_reviews(self.layers.full_moon_reviews, self.listing_ids, self.room_types)


def default_selection(spark: SparkSession, data_dir: str | TableStore) -> Selection:
    return Selection(build_layers(spark, data_dir))


# -- layers ----------------------------------------------------------------------

def _written(spark: SparkSession, name: str, df: DataFrame, store: TableStore | None) -> DataFrame:
    """Write ``df`` as table ``name`` to the store, or to a fresh run folder, and return the stored table."""
    store = store or _run_store(spark, name)
    store.replace(name, df)
    return store.read(name)


def silver_hosts(spark, data_dir, store=None) -> DataFrame:
    """Write and return silver_hosts."""
    return _written(spark, "silver_hosts", build_layers(spark, data_dir).silver_hosts, store)


def silver_listings(spark, data_dir, store=None) -> DataFrame:
    """Write and return silver_listings."""
    return _written(spark, "silver_listings", build_layers(spark, data_dir).silver_listings, store)


def silver_reviews(spark, data_dir, store=None) -> DataFrame:
    """Write and return silver_reviews."""
    return _written(spark, "silver_reviews", build_layers(spark, data_dir).silver_reviews, store)


def silver_event_windows(spark, data_dir, store=None) -> DataFrame:
    """Write and return silver_full_moon_dates (each event date with its two-day window)."""
    return _written(spark, "silver_full_moon_dates", build_layers(spark, data_dir).silver_full_moon_dates, store)


def dim_listings(spark, data_dir, store=None) -> DataFrame:
    """Write and return dim_listings."""
    return _written(spark, "dim_listings", build_layers(spark, data_dir).dim_listings, store)


def dim_hosts(spark, data_dir, store=None) -> DataFrame:
    """Write and return dim_hosts."""
    return _written(spark, "dim_hosts", build_layers(spark, data_dir).dim_hosts, store)


def fact_reviews(spark, data_dir, store=None) -> DataFrame:
    """Write and return fact_reviews."""
    return _written(spark, "fact_reviews", build_layers(spark, data_dir).fact_reviews, store)


def full_moon_reviews(spark, data_dir, store=None) -> DataFrame:
    """Write and return full_moon_reviews."""
    return _written(spark, "full_moon_reviews", build_layers(spark, data_dir).full_moon_reviews, store)


def listing_review_rollup(spark, data_dir) -> DataFrame:
    """Per listing id in clean reviews: count, mean score, label counts, first and last review."""
    from staylake.operators.rollups import listing_review_rollup as rollup
    return rollup(build_layers(spark, data_dir).silver_reviews)


def host_listing_rollup(spark, data_dir) -> DataFrame:
    """Per host id on listing-dimension rows: listings, mean price and total reviews."""
    from staylake.operators.rollups import host_listing_rollup as rollup
    return rollup(build_layers(spark, data_dir).dim_listings)


# -- unfiltered reports ------------------------------------------------------------

def full_moon_reviews_by_room_type(spark, data_dir) -> DataFrame:
    """Event reviews and their mean sentiment per room type, unfiltered."""
    return R.full_moon_reviews_by_room_type(build_layers(spark, data_dir).full_moon_reviews)


def headline_kpis(spark, data_dir) -> DataFrame:
    """Unfiltered listing count, mean price, mean rating and review count."""
    g = build_layers(spark, data_dir)
    return R.headline_kpis(g.dim_listings, g.fact_reviews)


def host_flag_shares(spark, data_dir) -> DataFrame:
    """Percent superhosts and percent multi-listing hosts over all hosts."""
    return R.host_flag_shares(build_layers(spark, data_dir).dim_hosts)


def event_review_share(spark, data_dir) -> DataFrame:
    """Event reviews, all reviews, and the event percentage."""
    g = build_layers(spark, data_dir)
    return R.event_review_share(g.full_moon_reviews, g.fact_reviews)


def room_type_domain(spark, data_dir) -> DataFrame:
    """Distinct room types offered by the report filter, sorted."""
    return R.room_type_domain(build_layers(spark, data_dir).dim_listings)


def price_bounds(spark, data_dir) -> DataFrame:
    """Default price filter bounds: lowest price and highest price capped at 1000."""
    return R.price_bounds(build_layers(spark, data_dir).dim_listings)


def top_hosts(spark, data_dir) -> DataFrame:
    """The ten hosts with most listings, ignoring the report filters."""
    return R.top_hosts(build_layers(spark, data_dir).dim_hosts)


def occupancy_proxy(spark, data_dir) -> DataFrame:
    """Percent of listings with at least ten reviews."""
    return R.occupancy_proxy(build_layers(spark, data_dir).dim_listings)


def price_quality_ratio(spark, data_dir) -> DataFrame:
    """Mean price per rating point."""
    return R.price_quality_ratio(build_layers(spark, data_dir).dim_listings)


def mean_minimum_nights(spark, data_dir) -> DataFrame:
    """Mean clamped minimum stay over all listings."""
    return R.mean_minimum_nights(build_layers(spark, data_dir).dim_listings)


def review_coverage(spark, data_dir) -> DataFrame:
    """First and last calendar year of the review fact."""
    return R.review_coverage(build_layers(spark, data_dir).fact_reviews)


def event_window_reviews_custom(spark, data_dir, before: int = 0, after: int = 1) -> DataFrame:
    """Reviews paired with each event whose window [d - before, d + after] holds their date."""
    g = build_layers(spark, data_dir)
    return R.event_window_reviews(g.fact_reviews, g.bronze_full_moon_dates, before, after)


# -- reports over the default selection ---------------------------------------------

def selected_listings(spark, data_dir) -> DataFrame:
    """Listings passing the default report filters."""
    return default_selection(spark, data_dir).listings


def selected_reviews(spark, data_dir) -> DataFrame:
    """Review facts of the selected listings."""
    return default_selection(spark, data_dir).reviews


def room_type_mix(spark, data_dir) -> DataFrame:
    """Count and share of each room type in the selection."""
    return R.room_type_mix(default_selection(spark, data_dir).listings)


def room_type_stats(spark, data_dir) -> DataFrame:
    """Per room type in the selection: listings, mean and median price, rating, reviews, stay."""
    return R.room_type_stats(default_selection(spark, data_dir).listings)


def price_histogram(spark, data_dir) -> DataFrame:
    """Selected listings per 10-unit price bin up to 500."""
    return R.price_histogram(default_selection(spark, data_dir).listings)


def price_box_stats(spark, data_dir) -> DataFrame:
    """Per room type: quartiles, whiskers and outliers of selected prices up to 500."""
    return R.price_box_stats(default_selection(spark, data_dir).listings)


def price_five_number(spark, data_dir) -> DataFrame:
    """Minimum, quartiles and maximum of selected prices."""
    return R.price_five_number(default_selection(spark, data_dir).listings)


def price_rating_sample(spark, data_dir) -> DataFrame:
    """A seeded sample of up to 3000 rated selected listings priced up to 500."""
    return R.price_rating_sample(default_selection(spark, data_dir).listings)


def price_rating_correlation(spark, data_dir) -> DataFrame:
    """Pearson correlation of price and rating over rated selected listings up to 500."""
    return R.price_rating_correlation(default_selection(spark, data_dir).listings)


def selection_summary(spark, data_dir) -> DataFrame:
    """One-row summary of the selection: listings, reviews, event reviews, means."""
    s = default_selection(spark, data_dir)
    return R.selection_summary(s.listings, s.reviews, s.layers.bronze_full_moon_dates)


def superhost_vs_other(spark, data_dir) -> DataFrame:
    """Selected listings of superhosts against those of other known hosts."""
    return R.superhost_vs_other(default_selection(spark, data_dir).listings)


def sentiment_distribution(spark, data_dir) -> DataFrame:
    """Count and share of each cleaned label among selected reviews."""
    return R.sentiment_distribution(default_selection(spark, data_dir).reviews)


def sentiment_kpis(spark, data_dir) -> DataFrame:
    """Labelled review count and percent positive, neutral and negative."""
    return R.sentiment_kpis(default_selection(spark, data_dir).reviews)


def monthly_review_volume(spark, data_dir) -> DataFrame:
    """Selected reviews per month."""
    return R.monthly_review_volume(default_selection(spark, data_dir).reviews)


def recent_monthly_review_volume(spark, data_dir) -> DataFrame:
    """The latest 60 months with selected reviews, oldest first."""
    return R.recent_monthly_review_volume(default_selection(spark, data_dir).reviews)


def monthly_sentiment_trend(spark, data_dir) -> DataFrame:
    """Per month: reviews, labelled reviews, mean score and percent positive."""
    return R.monthly_sentiment_trend(default_selection(spark, data_dir).reviews)


def sentiment_by_room_type(spark, data_dir) -> DataFrame:
    """Mean sentiment per room type, best first."""
    return R.sentiment_by_room_type(default_selection(spark, data_dir).reviews)


def latest_reviews(spark, data_dir) -> DataFrame:
    """The ten newest selected reviews."""
    return R.latest_reviews(default_selection(spark, data_dir).reviews)


def event_vs_overall_sentiment(spark, data_dir) -> DataFrame:
    """Mean score of selected event reviews beside that of all selected reviews."""
    s = default_selection(spark, data_dir)
    return R.event_vs_overall_sentiment(s.reviews, s.layers.bronze_full_moon_dates)


def event_reviews_by_room_type(spark, data_dir) -> DataFrame:
    """Selected event reviews per room type."""
    return R.event_reviews_by_room_type(default_selection(spark, data_dir).events)


def event_sentiment_distribution(spark, data_dir) -> DataFrame:
    """Count and share of each label among selected event reviews."""
    return R.event_sentiment_distribution(default_selection(spark, data_dir).events)


def event_reviews_by_year(spark, data_dir) -> DataFrame:
    """Selected event reviews per year of the review date."""
    return R.event_reviews_by_year(default_selection(spark, data_dir).events)


def latest_event_reviews(spark, data_dir) -> DataFrame:
    """The fifteen newest selected event reviews with their event date."""
    return R.latest_event_reviews(default_selection(spark, data_dir).events)


def event_only_reviews(spark, data_dir) -> DataFrame:
    """Selected reviews dated on an event day or the day after."""
    s = default_selection(spark, data_dir)
    return R.event_only_reviews(s.reviews, s.layers.bronze_full_moon_dates)


def event_vs_other_sentiment(spark, data_dir) -> DataFrame:
    """Review count and mean score on event days against other days."""
    s = default_selection(spark, data_dir)
    return R.event_vs_other_sentiment(s.reviews, s.layers.bronze_full_moon_dates)


def event_lift_by_room_type(spark, data_dir) -> DataFrame:
    """Per room type, mean score on event days minus that on other days."""
    s = default_selection(spark, data_dir)
    return R.event_lift_by_room_type(s.reviews, s.layers.bronze_full_moon_dates)


def full_moon_placebo_test(spark, data_dir) -> DataFrame:
    """Sentiment on event days against other days, for the real calendar and for 26 moved ones."""
    s = default_selection(spark, data_dir)
    return R.placebo_test(s.reviews, s.layers.bronze_full_moon_dates)


def review_language_mix(spark, data_dir) -> DataFrame:
    """Share of each text language among the reviews of a month, own and partner sites' together."""
    from staylake.plans.texts import language_mix

    raw = RawTables(spark, data_dir)
    columns = ["date", "comments"]
    return language_mix(raw.raw_reviews.select(*columns).unionByName(raw.partner_reviews.select(*columns)),
                        raw.language_words)


def sentiment_driver_terms(spark, data_dir) -> DataFrame:
    """Words that set negative reviews apart from positive ones."""
    from staylake.plans.texts import sentiment_terms

    return sentiment_terms(build_layers(spark, data_dir).silver_reviews)


def filtered_report_figures(spark, data_dir, store=None) -> DataFrame:
    """Store the figures that answer any report filter, and return those for every highest price and room type."""
    from staylake.plans.figures import figures_by_limit, filter_figures

    g = build_layers(spark, data_dir)
    figures = filter_figures(g.silver_listings, g.silver_reviews, g.bronze_full_moon_dates)
    return figures_by_limit(_written(spark, "filter_figures", figures, store))


# -- data quality ----------------------------------------------------------------------

def quality_report(spark, data_dir) -> DataFrame:
    """The 33 declared checks over the built tables, one row per check.

    Given a folder, the tables are written first, so each is computed once for all of its checks.
    """
    if not isinstance(data_dir, TableStore):
        store = _run_store(spark, "checked-layers")
        build_all_layers(spark, data_dir, store)
        data_dir = store
    g = build_layers(spark, data_dir)
    return Q.quality_report({name: getattr(g, name) for name in Q.RULES})


def listing_quality_over_time(spark, data_dir, store=None) -> DataFrame:
    """Take in the listing changes and return the daily history of the listing checks."""
    from staylake.plans.listing_checks import update_check_history

    raw = RawTables(spark, data_dir)
    return update_check_history(store or _run_store(spark, "check-history"), raw.raw_listings, raw.listing_changes)


def null_violations(spark, data_dir) -> DataFrame:
    """Clean listings breaking a not-null rule, one row per broken rule."""
    return Q.null_violations(build_layers(spark, data_dir).silver_listings)


def duplicate_key_violations(spark, data_dir) -> DataFrame:
    """Listing ids occurring more than once in the raw listings."""
    return Q.duplicate_key_violations(RawTables(spark, data_dir).raw_listings)


def room_type_violations(spark, data_dir) -> DataFrame:
    """Room types outside the four accepted ones, with listing counts."""
    return Q.room_type_violations(build_layers(spark, data_dir).silver_listings)


def orphan_references(spark, data_dir) -> DataFrame:
    """Host and listing references that point to no row."""
    raw = RawTables(spark, data_dir)
    return Q.orphan_references(raw.raw_hosts, raw.raw_listings, raw.raw_reviews)


def unparsed_price_audit(spark, data_dir) -> DataFrame:
    """Price texts kept by cleaning but unreadable as numbers."""
    return Q.unparsed_price_audit(RawTables(spark, data_dir).raw_listings)


# -- loading and building ------------------------------------------------------------

def raw_table_row_counts(spark, data_dir) -> DataFrame:
    """Row count of every input table."""
    from staylake.sources.ingest import table_row_counts
    from staylake.sources.raw import INPUT_TABLES

    raw = RawTables(spark, data_dir)
    return table_row_counts({name: raw.table(name) for name in INPUT_TABLES})


def raw_table_preview(spark, data_dir, n: int = 3) -> DataFrame:
    """A few rows of the raw listings table."""
    from staylake.operators.relational import table_preview

    return table_preview(RawTables(spark, data_dir).raw_listings, n)


def _run_store(spark, label: str) -> TableStore:
    from staylake.sources.store import new_run_dir

    return TableStore(spark, new_run_dir(spark, label))


def build_bronze_layer(spark, data_dir, store=None) -> DataFrame:
    """Write the four bronze tables and report their row counts."""
    from staylake.plans.build import build_bronze_layer as build

    raw = RawTables(spark, data_dir)
    return build(spark, raw.raw_hosts, raw.raw_listings, raw.raw_reviews, raw.full_moon_dates,
                 store or _run_store(spark, "bronze"))


def build_all_layers(spark, data_dir, store=None) -> DataFrame:
    """Write all twelve tables in dependency order and report their row counts."""
    from staylake.plans.build import build_all_layers as build

    raw = RawTables(spark, data_dir)
    return build(spark, raw.raw_hosts, raw.raw_listings, raw.raw_reviews, raw.full_moon_dates,
                 store or _run_store(spark, "layers"))


def publish_dashboard_reports(spark, data_dir, store=None, room_types=(), price_range=None) -> DataFrame:
    """Write the gold tables, then every dashboard report computed from them; return all reports' figures."""
    from staylake.plans.build import write_gold
    from staylake.plans.dashboard import publish_reports

    store, raw = store or _run_store(spark, "dashboard"), build_layers(spark, data_dir)
    write_gold(store, raw.silver_hosts, raw.silver_listings, raw.silver_reviews, raw.bronze_full_moon_dates)
    return publish_reports(Selection(StoredLayers(store), room_types, price_range), store)


def refresh_gold_from_feeds(spark, data_dir, store=None) -> DataFrame:
    """Apply new listing changes and review exports to the stored gold tables; return the listing dimension."""
    from staylake.plans.refresh import refresh_gold

    store, raw = store or _run_store(spark, "gold"), RawTables(spark, data_dir)
    refresh_gold(store, build_layers(spark, data_dir), raw.listing_changes, raw.review_exports)
    return store.read("dim_listings").drop("created_at")


# -- review exports ----------------------------------------------------------------

def land_review_exports_tolerant(spark, data_dir, store=None) -> DataFrame:
    """Parse the export records, skip malformed ones, land the rows as a raw reviews table."""
    from staylake.operators.exports import parse_review_exports

    return _written(spark, "raw_export_reviews", parse_review_exports(RawTables(spark, data_dir).review_exports), store)


def quarantine_review_exports(spark, data_dir, store=None) -> DataFrame:
    """Write malformed export records, with file, position and reason, to a quarantine table."""
    from staylake.operators.exports import quarantine_records

    return _written(spark, "quarantined_records", quarantine_records(RawTables(spark, data_dir).review_exports), store)


def load_review_exports(spark, data_dir, store=None, files_per_batch: int | None = None):
    """Load the export files, in ascending file order, into a store's clean review table.

    With ``files_per_batch`` the files are loaded that many at a time (each
    batch a separate append); the result is the same as one batch.
    """
    from staylake.operators.exports import append_review_exports

    store = store or _run_store(spark, "export-load")
    exports = RawTables(spark, data_dir).review_exports
    if files_per_batch is None:
        append_review_exports(exports, store)
        return store
    files = [r.export_file for r in exports.select("export_file").distinct().orderBy("export_file").collect()]
    for i in range(0, len(files), files_per_batch):
        append_review_exports(exports.where(F.col("export_file").isin(files[i:i + files_per_batch])), store)
    return store


def append_review_exports_incremental(spark, data_dir, store=None) -> DataFrame:
    """Load the export files into the clean review table, each record text once."""
    from staylake.operators.exports import stored_clean_reviews

    return stored_clean_reviews(load_review_exports(spark, data_dir, store))


def newest_reviews_clustered(spark, data_dir, store=None) -> DataFrame:
    """The ten newest loaded export reviews, from a table laid out by month of review."""
    from staylake.plans.newest import newest_reviews

    return newest_reviews(load_review_exports(spark, data_dir, store))


def late_review_records(spark, data_dir) -> DataFrame:
    """Loaded export rows that arrived more than 30 days after their review date."""
    from staylake.operators.exports import late_records, stored_clean_reviews

    return late_records(stored_clean_reviews(load_review_exports(spark, data_dir)))


def daily_review_counts(spark, data_dir) -> DataFrame:
    """Per-day on-time review counts over the loaded export rows (the batch form of the stream)."""
    from staylake.operators.exports import daily_review_counts as counts, stored_clean_reviews

    return counts(stored_clean_reviews(load_review_exports(spark, data_dir)))


# -- listing changes ---------------------------------------------------------------

def upsert_listings_from_changes(spark, data_dir, store=None) -> DataFrame:
    """Merge the change feed into the listings and store the result as the new listings table."""
    from staylake.operators.changes import merge_listing_changes

    raw = RawTables(spark, data_dir)
    return _written(spark, "listings", merge_listing_changes(raw.raw_listings, raw.listing_changes), store)


def listing_version_history(spark, data_dir, store=None) -> DataFrame:
    """Write every listing version with its validity interval to a history table."""
    from staylake.operators.changes import listing_versions

    raw = RawTables(spark, data_dir)
    return _written(spark, "listing_history", listing_versions(raw.raw_listings, raw.listing_changes), store)


def fact_reviews_as_of(spark, data_dir, store=None) -> DataFrame:
    """Exported reviews with the price, room type and host that their listing had on the review date."""
    from staylake.operators.changes import listing_versions, with_version_as_of

    raw = RawTables(spark, data_dir)
    reviews = append_review_exports_incremental(spark, data_dir).select(
        "export_file", "record_no", "listing_id", "review_date", "sentiment_score")
    facts = with_version_as_of(reviews, listing_versions(raw.raw_listings, raw.listing_changes))
    columns = [*reviews.columns, "version_no", "host_id", "room_type", "price"]
    return _written(spark, "fact_reviews_as_of", facts.select(*columns), store)


# -- approximate aggregates ------------------------------------------------------------

def approx_price_quantiles(spark, data_dir) -> DataFrame:
    """Approximate price percentiles over all listings."""
    from staylake.operators.sketches import approx_quantiles

    return approx_quantiles(build_layers(spark, data_dir).dim_listings, "price")


def approx_room_type_price_quantiles(spark, data_dir) -> DataFrame:
    """Approximate price quartiles per room type."""
    from staylake.operators.sketches import approx_group_quartiles

    q = approx_group_quartiles(build_layers(spark, data_dir).dim_listings, "room_type", "price")
    return q.select("room_type", F.col("n").alias("listings"), "q1", "median", "q3")


def approx_distinct_reviewers(spark, data_dir) -> DataFrame:
    """Per listing: exact review count and estimated distinct reviewers."""
    from staylake.operators.sketches import approx_distinct_per_key

    d = approx_distinct_per_key(build_layers(spark, data_dir).fact_reviews, "listing_id", "reviewer_name")
    return d.select("listing_id", F.col("rows").alias("reviews"),
                    F.col("distinct_estimate").alias("distinct_reviewers"))


def approx_heavy_listings(spark, data_dir) -> DataFrame:
    """Listings holding at least 1% of all clean reviews."""
    from staylake.operators.sketches import heavy_hitters

    h = heavy_hitters(build_layers(spark, data_dir).silver_reviews, "listing_id", min_share=0.01)
    return h.select("listing_id", F.col("rows").alias("reviews_estimate"))


# -- learned models ------------------------------------------------------------------------

def sentiment_label_model(spark, data_dir) -> DataFrame:
    """Predicted labels for clean reviews whose label is missing or unknown."""
    from staylake.plans.models import sentiment_label_model as model

    return model(build_layers(spark, data_dir).silver_reviews)


def review_label_imputation(spark, data_dir) -> DataFrame:
    """Listing ratings rebuilt after filling missing labels with predictions."""
    from staylake.plans.models import review_label_imputation as impute

    return impute(build_layers(spark, data_dir).silver_reviews)


def listing_price_model(spark, data_dir) -> DataFrame:
    """Predicted prices for listings whose price is missing or unreadable."""
    from staylake.plans.models import listing_price_model as model

    return model(build_layers(spark, data_dir).dim_listings)


def listing_segments_kmeans(spark, data_dir) -> DataFrame:
    """Listings assigned to k-means market segments."""
    from staylake.plans.models import listing_segments

    return listing_segments(build_layers(spark, data_dir).dim_listings)


# -- the market over time ---------------------------------------------------------------

def relisted_listings(spark, data_dir) -> DataFrame:
    """Homes that a host seems to have entered under several listing ids."""
    from staylake.plans.relistings import relisted_homes

    return relisted_homes(RawTables(spark, data_dir).raw_listings)


def seasonal_review_volume(spark, data_dir) -> DataFrame:
    """Monthly reviews with their trend, season and lasting breaks."""
    from staylake.plans.market import seasonal_volume

    return seasonal_volume(monthly_review_volume(spark, data_dir))


def listing_demand_shifts(spark, data_dir) -> DataFrame:
    """Per listing the month in which its share of all reviews changed most."""
    from staylake.plans.market import demand_shifts

    return demand_shifts(build_layers(spark, data_dir).silver_reviews)


def monthly_market_history(spark, data_dir) -> DataFrame:
    """Listings on offer at each month's end per room type, their prices, and how many came and went."""
    from staylake.operators.changes import listing_versions
    from staylake.plans.market import market_history

    raw = RawTables(spark, data_dir)
    return market_history(listing_versions(raw.raw_listings, raw.listing_changes), raw.listing_changes)


def asked_price_quartiles(spark, data_dir, store=None) -> DataFrame:
    """Quartiles of the prices that hosts newly asked, per year and room type, from stored monthly sketches."""
    from staylake.functions.columns import parse_money
    from staylake.operators.changes import listing_versions
    from staylake.plans.price_sketches import add_price_sketches, quartiles_by_year, stored_sketches

    raw, store = RawTables(spark, data_dir), store or _run_store(spark, "price-sketches")
    month = F.coalesce(F.year("valid_from") * 12 + F.month("valid_from") - 1, F.lit(0))
    versions = listing_versions(raw.raw_listings, raw.listing_changes).where("room_type is not null")
    add_price_sketches(store, versions.select(month.alias("load"), "room_type", parse_money("price").alias("price")))
    return quartiles_by_year(stored_sketches(store))


def price_change_response(spark, data_dir) -> DataFrame:
    """Reviews before and after each price change of a listing, beside those of the whole market."""
    from staylake.plans.market import price_change_response as response

    columns = ["listing_id", "review_date"]
    reviews = build_layers(spark, data_dir).silver_reviews.select(*columns).unionByName(
        append_review_exports_incremental(spark, data_dir).select(*columns))
    return response(listing_version_history(spark, data_dir), reviews)


def event_effect_interval(spark, data_dir) -> DataFrame:
    """Difference in sentiment between full-moon days and others, with how sure it is, for all and per room type."""
    from staylake.plans.event_effect import event_effect

    s = default_selection(spark, data_dir)
    return event_effect(s.reviews, s.layers.bronze_full_moon_dates)


# -- feed and segment monitoring ---------------------------------------------------------

def review_export_daily_quality(spark, data_dir) -> DataFrame:
    """Per export day: records received, malformed, dropped, re-exported copies, loaded and late rows."""
    from staylake.operators.exports import export_quality_by_day

    return export_quality_by_day(RawTables(spark, data_dir).review_exports)


def listing_segment_profiles(spark, data_dir) -> DataFrame:
    """Size and mean figures of each k-means market segment."""
    from staylake.plans.models import listing_segments, segment_profiles

    return segment_profiles(listing_segments(build_layers(spark, data_dir).dim_listings))


def listing_recent_activity(spark, data_dir) -> DataFrame:
    """Reviews per listing in the last 12 months of the review data, with days since the last review."""
    g = build_layers(spark, data_dir)
    return R.listing_recent_activity(g.listing_prices, g.silver_reviews)


def host_portfolio_concentration(spark, data_dir) -> DataFrame:
    """Share of listings held by the largest 1% and 10% of hosts, and by hosts with ten or more listings."""
    return R.host_portfolio_concentration(build_layers(spark, data_dir).dim_hosts)
