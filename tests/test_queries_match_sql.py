"""Test that every query expressible in SQL matches its reference SQL run in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest

from quotevane.plans import (
    baselines,
    baselines_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    inputs,
    inputs_sql,
    market,
    market_sql,
    microstructure,
    microstructure_sql,
    quality,
    quality_sql,
    returns,
    returns_sql,
    revisions,
    revisions_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_same_rows, run_sql
from tests.settings import TIGHT_LIMITS, settings

SQL_BY_QUERY = {
    features.book_features: features_sql.BOOK_FEATURES,
    features.bucketed_book_features: features_sql.BOOK_FEATURES,
    features.bucketed_book_trade_features: features_sql.BOOK_AND_TRADE_FEATURES,
    features.quote_change_volatility: features_sql.QUOTE_CHANGE_VOLATILITY,
    features.quote_change_leakage: features_sql.QUOTE_CHANGE_LEAKAGE,
    features.training_table: features_sql.TRAINING_TABLE,
    features.scoring_table: features_sql.SCORING_TABLE,
    features.feature_dataset: features_sql.LISTED_STOCK_FEATURES,
    features.book_trade_features: features_sql.BOOK_AND_TRADE_FEATURES,
    features.feature_matrix: features_sql.FEATURE_MATRIX,
    features.ordered_holdout_split: features_sql.ORDERED_SPLIT,
    features.feature_correlations: features_sql.FEATURE_CORRELATIONS,
    baselines.naive_forecast: baselines_sql.NAIVE_FORECAST,
    baselines.blended_forecast: baselines_sql.BLENDED_FORECAST,
    baselines.stock_mean_forecast: baselines_sql.STOCK_MEAN_FORECAST,
    baselines.naive_submission: baselines_sql.NAIVE_SUBMISSION,
    baselines.forecast_metrics: baselines_sql.FORECAST_METRICS,
    baselines.baseline_holdout_metrics: baselines_sql.HOLDOUT_METRICS,
    baselines.forecast_error_by_stock: baselines_sql.ERROR_BY_STOCK,
    baselines.worst_forecasts: baselines_sql.WORST_FORECASTS,
    baselines.forecast_calibration: baselines_sql.CALIBRATION,
    baselines.blend_weight_search: baselines_sql.BLEND_WEIGHT_ERRORS,
    returns.order_snapshots: returns_sql.SNAPSHOT_POSITIONS,
    returns.snapshot_measures: returns_sql.SNAPSHOT_MEASURES,
    returns.log_return_table: returns_sql.LOG_RETURNS,
    returns.volatility_row_table: returns_sql.RETURNS_WITH_VOLATILITY,
    returns.quote_log_changes: returns_sql.QUOTE_LOG_CHANGES,
    exploration.explore_delivery: exploration_sql.BUCKET_CATALOGUE,
    exploration.preview_inputs: exploration_sql.INPUT_PREVIEWS,
    exploration.table_profile: exploration_sql.TABLE_PROFILES,
    exploration.missingness_matrix: exploration_sql.MISSINGNESS,
    exploration.missingness_patterns: exploration_sql.MISSINGNESS_PATTERNS,
    exploration.bucket_lookup: exploration_sql.ROWS_OF_ONE_BUCKET,
    exploration.bucket_drilldown: exploration_sql.DRILLDOWN,
    exploration.target_stats: exploration_sql.TARGET_STATS,
    exploration.quote_stats: exploration_sql.QUOTE_STATS,
    exploration.trade_stats: exploration_sql.TRADE_STATS,
    inputs.scan_book_folders: inputs_sql.BOTH_BOOKS,
    inputs.scan_trade_folders: inputs_sql.BOTH_TRADE_TABLES,
    inputs.scan_part_file: inputs_sql.TEST_BOOK_OF_ONE_STOCK,
    inputs.load_book_and_trade: inputs_sql.TICKS_OF_ONE_STOCK,
    inputs.read_targets_csv: inputs_sql.PARSED_LABEL_LINES,
    inputs.read_scoring_keys_csv: inputs_sql.SCORING_KEYS,
    quality.validate_book: quality_sql.FAULTY_SNAPSHOTS,
    quality.validate_trades: quality_sql.FAULTY_TRADES,
    quality.filter_price_spikes: quality_sql.PRICE_SPIKES,
    quality.stock_coverage: quality_sql.STOCK_COVERAGE,
    quality.arrival_order_audit: quality_sql.LATE_ARRIVALS,
    revisions.merge_late_snapshots: revisions_sql.MERGED_BOOK,
    revisions.refresh_features: revisions_sql.MERGED_BOOK_FEATURES,
    revisions.layered_book_features: revisions_sql.MERGED_BOOK_FEATURES,
    revisions.merge_label_files: revisions_sql.MERGED_LABELS,
    microstructure.trade_volatility: microstructure_sql.TRADE_VOLATILITY,
    microstructure.window_volatility: microstructure_sql.WINDOW_VOLATILITY,
    microstructure.volatility_signature: microstructure_sql.VOLATILITY_SIGNATURE,
    microstructure.time_weighted_spread: microstructure_sql.TIME_WEIGHTED_SPREAD,
    microstructure.trade_quote_match: microstructure_sql.TRADES_WITH_QUOTES,
    microstructure.price_bars: microstructure_sql.PRICE_BARS,
    microstructure.order_flow_impact: microstructure_sql.ORDER_FLOW_IMPACT,
    microstructure.apply_bucket_function: microstructure_sql.PRICE_MARKS,
    microstructure.fill_second_grid: microstructure_sql.SECOND_GRID,
    market.extract_turbulent_periods: market_sql.TICKS_OF_TURBULENT_PERIODS,
    market.market_volatility: market_sql.MARKET_VOLATILITY,
    market.stock_correlations: market_sql.STOCK_CORRELATIONS,
    streams.stream_book_ingest: streams_sql.INGESTED_BOOK,
    streams.stream_naive_forecast: streams_sql.TEST_FORECASTS,
    streams.stream_book_features: streams_sql.TEST_FEATURES,
    streams.stream_trade_stats: streams_sql.TEST_TRADE_STATS,
    streams.stream_forecast_error: streams_sql.ERROR_BY_PERIOD,
}

CASES = {
    "given": ("small_dir", {}),
    "odd": ("odd_dir", {}),
    "odd-and-hot": ("odd_dir", TIGHT_LIMITS),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=CASES)
def outcomes(request, spark) -> Iterator[tuple[str, dict]]:
    """Run the selected queries concurrently and yield the data directory and a future per query."""
    fixture_name, limits = CASES[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["outcomes"] == request.param
    ]

    def run_query(query):
        return query(spark, data_dir).toArrow()

    with settings(spark, limits), ThreadPoolExecutor(6) as pool:
        yield data_dir, {
            query: pool.submit(run_query, query) for query in selected_queries
        }


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(outcomes, query):
    data_dir, futures = outcomes
    assert_same_rows(futures[query].result(), run_sql(SQL_BY_QUERY[query], data_dir))
