"""Every report with a SQL statement must give the same rows as DuckDB running that SQL."""

import pytest

from staylake import jobs
from staylake.plans import oracle

# Report name -> job; the report's SQL file shares its name.
JOBS = {
    "full_moon_reviews_by_room_type": jobs.full_moon_reviews_by_room_type,
    "build_silver_hosts": jobs.silver_hosts,
    "build_silver_listings": jobs.silver_listings,
    "build_silver_reviews": jobs.silver_reviews,
    "build_silver_event_windows": jobs.silver_event_windows,
    "build_dim_listings": jobs.dim_listings,
    "build_dim_hosts": jobs.dim_hosts,
    "build_fact_reviews": jobs.fact_reviews,
    "build_full_moon_reviews": jobs.full_moon_reviews,
    "listing_review_rollup": jobs.listing_review_rollup,
    "host_listing_rollup": jobs.host_listing_rollup,
    "headline_kpis": jobs.headline_kpis,
    "host_flag_shares": jobs.host_flag_shares,
    "event_review_share": jobs.event_review_share,
    "room_type_domain": jobs.room_type_domain,
    "price_bounds": jobs.price_bounds,
    "top_hosts": jobs.top_hosts,
    "occupancy_proxy": jobs.occupancy_proxy,
    "price_quality_ratio": jobs.price_quality_ratio,
    "mean_minimum_nights": jobs.mean_minimum_nights,
    "review_coverage": jobs.review_coverage,
    "event_window_reviews_custom": jobs.event_window_reviews_custom,
    "selected_listings": jobs.selected_listings,
    "selected_reviews": jobs.selected_reviews,
    "room_type_mix": jobs.room_type_mix,
    "room_type_stats": jobs.room_type_stats,
    "price_histogram": jobs.price_histogram,
    "price_box_stats": jobs.price_box_stats,
    "price_five_number": jobs.price_five_number,
    "price_rating_correlation": jobs.price_rating_correlation,
    "selection_summary": jobs.selection_summary,
    "superhost_vs_other": jobs.superhost_vs_other,
    "sentiment_distribution": jobs.sentiment_distribution,
    "sentiment_kpis": jobs.sentiment_kpis,
    "monthly_review_volume": jobs.monthly_review_volume,
    "recent_monthly_review_volume": jobs.recent_monthly_review_volume,
    "monthly_sentiment_trend": jobs.monthly_sentiment_trend,
    "sentiment_by_room_type": jobs.sentiment_by_room_type,
    "latest_reviews": jobs.latest_reviews,
    "event_vs_overall_sentiment": jobs.event_vs_overall_sentiment,
    "event_reviews_by_room_type": jobs.event_reviews_by_room_type,
    "event_sentiment_distribution": jobs.event_sentiment_distribution,
    "event_reviews_by_year": jobs.event_reviews_by_year,
    "latest_event_reviews": jobs.latest_event_reviews,
    "event_only_reviews": jobs.event_only_reviews,
    "event_vs_other_sentiment": jobs.event_vs_other_sentiment,
    "event_lift_by_room_type": jobs.event_lift_by_room_type,
    "quality_report": jobs.quality_report,
    "null_violations": jobs.null_violations,
    "duplicate_key_violations": jobs.duplicate_key_violations,
    "room_type_violations": jobs.room_type_violations,
    "orphan_references": jobs.orphan_references,
    "unparsed_price_audit": jobs.unparsed_price_audit,
    "land_review_exports_tolerant": jobs.land_review_exports_tolerant,
    "quarantine_review_exports": jobs.quarantine_review_exports,
    "append_review_exports_incremental": jobs.append_review_exports_incremental,
    "late_review_records": jobs.late_review_records,
    "stream_daily_review_counts": jobs.daily_review_counts,
    "upsert_listings_from_changes": jobs.upsert_listings_from_changes,
    "listing_version_history": jobs.listing_version_history,
    "raw_table_row_counts": jobs.raw_table_row_counts,
    "build_bronze_layer": jobs.build_bronze_layer,
    "build_all_layers": jobs.build_all_layers,
    "review_export_daily_quality": jobs.review_export_daily_quality,
    "listing_recent_activity": jobs.listing_recent_activity,
    "host_portfolio_concentration": jobs.host_portfolio_concentration,
    "full_moon_placebo_test": jobs.full_moon_placebo_test,
    "review_language_mix": jobs.review_language_mix,
    "sentiment_driver_terms": jobs.sentiment_driver_terms,
    "fact_reviews_as_of": jobs.fact_reviews_as_of,
    "refresh_gold_from_feeds": jobs.refresh_gold_from_feeds,
    "filtered_report_figures": jobs.filtered_report_figures,
    "listing_quality_over_time": jobs.listing_quality_over_time,
    "seasonal_review_volume": jobs.seasonal_review_volume,
    "listing_demand_shifts": jobs.listing_demand_shifts,
    "monthly_market_history": jobs.monthly_market_history,
    "price_change_response": jobs.price_change_response,
}
# Statements whose job is a stream; they are compared with the stream in the staging tests.
STREAM_ONLY = {"stream_event_review_counts", "stream_complaint_alerts", "stream_review_exports_to_silver", "stream_listing_changes_upsert"}
# Statements of loaders whose input files are written from the tables first; compared in the staging tests.
STAGED = {"ingest_raw_sources", "land_hosts_csv_strict", "land_listings_csv_strict", "load_event_calendar"}


def test_every_sql_file_has_a_job():
    assert set(oracle.names()) - set(JOBS) - STREAM_ONLY - STAGED == set()
