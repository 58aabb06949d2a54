"""All dashboard reports, computed from stored gold tables and stored themselves."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylake.plans import reports as R
from staylake.plans.build import write_side_by_side
from staylake.sources.store import TableStore

# Key column of each report with several rows; the sample has none.
KEYS = {
    "room_type_mix": "room_type", "room_type_stats": "room_type", "top_hosts": "rank", "price_histogram": "bin",
    "price_box_stats": "room_type", "recent_monthly_review_volume": "month", "sentiment_distribution": "sentiment",
    "sentiment_by_room_type": "room_type", "latest_reviews": "rank", "event_reviews_by_room_type": "room_type",
    "event_sentiment_distribution": "sentiment", "event_reviews_by_year": "year", "latest_event_reviews": "rank",
}
SAMPLE = "price_rating_sample"


def dashboard_reports(selection) -> dict[str, DataFrame]:
    """Every dashboard report by name, over a :class:`staylake.jobs.Selection`."""
    tables, listings, reviews, events = selection.layers, selection.listings, selection.reviews, selection.events
    calendar = tables.bronze_full_moon_dates
    return {
        "headline_kpis": R.headline_kpis(tables.dim_listings, tables.fact_reviews),
        "host_flag_shares": R.host_flag_shares(tables.dim_hosts),
        "event_review_share": R.event_review_share(tables.full_moon_reviews, tables.fact_reviews),
        "top_hosts": R.top_hosts(tables.dim_hosts),
        "room_type_mix": R.room_type_mix(listings),
        "room_type_stats": R.room_type_stats(listings),
        "price_histogram": R.price_histogram(listings),
        "price_box_stats": R.price_box_stats(listings),
        "price_five_number": R.price_five_number(listings),
        SAMPLE: R.price_rating_sample(listings),
        "sentiment_kpis": R.sentiment_kpis(reviews),
        "recent_monthly_review_volume": R.recent_monthly_review_volume(reviews),
        "sentiment_distribution": R.sentiment_distribution(reviews),
        "sentiment_by_room_type": R.sentiment_by_room_type(reviews),
        "latest_reviews": R.latest_reviews(reviews),
        "selection_summary": R.selection_summary(listings, reviews, calendar),
        "event_vs_overall_sentiment": R.event_vs_overall_sentiment(reviews, calendar),
        "event_reviews_by_room_type": R.event_reviews_by_room_type(events),
        "event_sentiment_distribution": R.event_sentiment_distribution(events),
        "event_reviews_by_year": R.event_reviews_by_year(events),
        "latest_event_reviews": R.latest_event_reviews(events),
    }


def measures(name: str, report: DataFrame) -> DataFrame:
    """A report as rows (report, row_key, measure, number, text), one per row and column other than its key."""
    key = KEYS.get(name)
    values = []
    for field in report.schema:
        if field.name != key:
            value, is_number = F.col(field.name), isinstance(field.dataType, T.NumericType)
            number = value.cast("double") if is_number else F.lit(None).cast("double")
            text = F.lit(None).cast("string") if is_number else value.cast("string")
            values.append(F.struct(F.lit(field.name).alias("measure"), number.alias("number"), text.alias("text")))
    row_key = F.col(key).cast("string") if key else F.lit("")
    return report.select(F.lit(name).alias("report"), row_key.alias("row_key"), F.inline(F.array(*values)))


def publish_reports(selection, store: TableStore) -> DataFrame:
    """Write each report as table ``report_<name>``; return the measures of all but the sample."""
    reports = dashboard_reports(selection)
    write_side_by_side(store, {f"report_{name}": report for name, report in reports.items()})
    return reduce(DataFrame.unionByName,
                  [measures(name, store.read(f"report_{name}")) for name in reports if name != SAMPLE])
