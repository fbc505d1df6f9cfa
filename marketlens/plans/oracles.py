"""Reference SQL of the queries whose result plain SQL can state, by query name.

Each statement is DuckDB SQL over the raw tables registered as views under
their own names; the statements live beside the jobs they describe.
"""

from __future__ import annotations

from marketlens.plans import compare_jobs, event_jobs, forecast_jobs, price_jobs, series_jobs


def oracle_queries() -> dict[str, str]:
    return {
        "mean_prices": price_jobs.MEAN_PRICES_SQL,
        "finite_prices": price_jobs.FINITE_PRICES_SQL,
        "observed_markets": price_jobs.OBSERVED_MARKETS_SQL,
        "price_stats": price_jobs.PRICE_STATS_SQL,
        "latest_prices": price_jobs.LATEST_PRICES_SQL,
        "feed_profile": price_jobs.FEED_PROFILE_SQL,
        "commodity_list": price_jobs.COMMODITY_LIST_SQL,
        "dim_markets": price_jobs.DIM_MARKETS_SQL,
        "dim_products": price_jobs.DIM_PRODUCTS_SQL,
        "dim_units": price_jobs.DIM_UNITS_SQL,
        "dim_sources": price_jobs.DIM_SOURCES_SQL,
        "price_star": price_jobs.PRICE_STAR_SQL,
        "market_prices": price_jobs.MARKET_PRICES_SQL,
        "common_unit": price_jobs.COMMON_UNIT_SQL,
        "price_feed_load": price_jobs.PRICE_FEED_LOAD_SQL,
        "price_timeseries": series_jobs.PRICE_TIMESERIES_SQL,
        "log_returns": series_jobs.LOG_RETURNS_SQL,
        "deseasonalize": series_jobs.DESEASONALIZE_SQL,
        "fill_monthly_gaps": series_jobs.FILL_MONTHLY_GAPS_SQL,
        "tidy_producer_prices": series_jobs.TIDY_PRODUCER_PRICES_SQL,
        "release_load": compare_jobs.RELEASE_LOAD_SQL,
        "modelled_prices": compare_jobs.MODELLED_PRICES_SQL,
        "native_prices": compare_jobs.NATIVE_PRICES_SQL,
        "source_pairs": compare_jobs.SOURCE_PAIRS_SQL,
        "source_agreement": compare_jobs.SOURCE_AGREEMENT_SQL,
        "crosswalk_counts": compare_jobs.CROSSWALK_COUNTS_SQL,
        "series_coverage": compare_jobs.SERIES_COVERAGE_SQL,
        "coverage_rollup": compare_jobs.COVERAGE_ROLLUP_SQL,
        "observed_months_union": compare_jobs.OBSERVED_MONTHS_UNION_SQL,
        "long_overlap_pairs": compare_jobs.LONG_OVERLAP_PAIRS_SQL,
        "melt_release": compare_jobs.MELT_RELEASE_SQL,
        "conform_release": compare_jobs.CONFORM_RELEASE_SQL,
        "unmatched_markets": compare_jobs.UNMATCHED_MARKETS_SQL,
        "last_dates_by_series": compare_jobs.LAST_DATES_BY_SERIES_SQL,
        "event_feed_load": event_jobs.EVENT_FEED_LOAD_SQL,
        "scan_market_catalog": price_jobs.SCAN_MARKET_CATALOG_SQL,
        "reject_invalid_rows": price_jobs.REJECT_INVALID_ROWS_SQL,
        "catalog_listing": price_jobs.CATALOG_LISTING_SQL,
        "import_log": price_jobs.IMPORT_LOG_SQL,
        "price_summary": series_jobs.PRICE_SUMMARY_SQL,
        "series_tail": series_jobs.SERIES_TAIL_SQL,
        "gap_segments": series_jobs.GAP_SEGMENTS_SQL,
        "series_availability": series_jobs.SERIES_AVAILABILITY_SQL,
        "market_average_series": series_jobs.MARKET_AVERAGE_SERIES_SQL,
        "dedupe_series": series_jobs.DEDUPE_SERIES_SQL,
        "release_stats": compare_jobs.RELEASE_STATS_SQL,
        "scan_price_feed": price_jobs.SCAN_PRICE_FEED_SQL,
        "convert_units": price_jobs.CONVERT_UNITS_SQL,
        "recent_imports": price_jobs.RECENT_IMPORTS_SQL,
        "scan_event_pages": event_jobs.SCAN_EVENT_PAGES_SQL,
        "release_log": compare_jobs.RELEASE_LOG_SQL,
        "agreement_headline": compare_jobs.AGREEMENT_HEADLINE_SQL,
        "align_series": series_jobs.ALIGN_SERIES_SQL,
        "overlap_window": series_jobs.OVERLAP_WINDOW_SQL,
        "price_incremental_sync": price_jobs.PRICE_INCREMENTAL_SYNC_SQL,
        "freshness_status": price_jobs.FRESHNESS_STATUS_SQL,
        "latest_market_ranking": price_jobs.LATEST_MARKET_RANKING_SQL,
        "price_slice": price_jobs.PRICE_SLICE_SQL,
        "forecast_input": price_jobs.FORECAST_INPUT_SQL,
        "release_lag": compare_jobs.RELEASE_LAG_SQL,
        "shift_series": series_jobs.SHIFT_SERIES_SQL,
        "rescale_overlay": series_jobs.RESCALE_OVERLAY_SQL,
        "export_national": event_jobs.EXPORT_NATIONAL_SQL,
        "scan_producer_feed": series_jobs.SCAN_PRODUCER_FEED_SQL,
        "forecast_calendar": forecast_jobs.FORECAST_CALENDAR_SQL,
        "national_event_features": event_jobs.NATIONAL_EVENT_FEATURES_SQL,
        "classify_events": event_jobs.CLASSIFY_EVENTS_SQL,
        "event_type_counts": event_jobs.EVENT_TYPE_COUNTS_SQL,
        "normalize_events": event_jobs.NORMALIZE_EVENTS_SQL,
    }
