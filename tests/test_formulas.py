"""Test features, forecasts and metrics against hand-calculated values."""

import math

import pytest
from pyspark.sql import functions as F

from quotevane.functions.metrics import correlation, r2_score, rmspe, round_metric
from quotevane.functions.quotes import pooled_wap
from quotevane.operators import baselines, features, returns, statistics
from quotevane.operators.exploration import drilldown, preview
from quotevane.operators.groups import find_groups
from quotevane.operators.microstructure import price_bars
from quotevane.operators.splits import ordered_split
from quotevane.schemas import (
    BOOK_SCHEMA,
    BUCKET_KEY,
    STOCK_KEY,
    TARGET_SCHEMA,
    TICK_ORDER,
    TRADE_SCHEMA,
)
from tests.made_up import book, table

EXAMPLE_BOOK = [
    (1, 0, 5, 0, 0.99, 1.01, 0.98, 1.02, 100, 100, 100, 100),
    (2, 0, 5, 1, 1.00, 1.02, 0.99, 1.03, 300, 100, 100, 100),
    (3, 0, 5, 7, 0.98, 1.00, 0.97, 1.01, 100, 300, 200, 600),
    (4, 0, 11, 0, 1.09, 1.11, 1.08, 1.12, 200, 200, 100, 100),
    (5, 0, 11, 3, 1.10, 1.12, 1.09, 1.13, 200, 200, 100, 100),
    (6, 0, 16, 0, 1.00, 1.02, 0.99, 1.03, 100, 400, 100, 100),
    (7, 1, 0, 0, 2.00, 2.02, 1.99, 2.03, 50, 50, 50, 50),
    (8, 1, 0, 2, 2.00, 2.02, 1.99, 2.03, 50, 50, 50, 50),
]
# Values are listed in bucket order: 0-5, 0-11, 0-16, 1-0.
EXPECTED_FEATURES = {
    "log_return1": [0.03254185, 0.00904984, 0, 0],
    "bas": [0.02020339, 0.01826522, 0.02, 0.01],
    "log_return2": [0.03440081, 0.00904984, 0, 0],
    "log_return_bid_price1": [0.02256454, 0.10677168, 0.09531018, 0],
    "log_return_ask_price1": [0.02211813, 0.10474469, 0.09352606, 0],
    "log_return_bid_size1": [1.55367240, 0.69314718, 0.69314718, 0],
    "log_return_ask_size1": [1.09861229, 0.40546511, 0.69314718, 0],
    "log_ask_1_div_bid_1": [0.03464564, 0.02559811, 0.01980263, 0.01407189],
    "log_ask_1_div_bid_1_size": [1.55367240, 0, 1.38629436, 0],
}


@pytest.fixture
def worked_book(spark):
    return table(spark, BOOK_SCHEMA, EXAMPLE_BOOK[::-1])


def test_book_features(worked_book):
    result = (
        features.book_features(worked_book)
        .orderBy(*BUCKET_KEY)
        .drop(*BUCKET_KEY)
        .toArrow()
    )
    assert result.schema.names == list(EXPECTED_FEATURES)
    for name, values in result.to_pydict().items():
        assert values == pytest.approx(EXPECTED_FEATURES[name], abs=1e-8)


def test_single_snapshot_bucket_has_no_forecast(worked_book):
    naive = dict(baselines.naive_forecast(worked_book).collect())
    blended = dict(baselines.blended_forecast(worked_book).collect())
    assert naive == pytest.approx(
        {"0-5": 0.03440081, "0-11": 0.00904984, "1-0": 0}, abs=1e-8
    )
    assert blended == pytest.approx(
        {"0-5": 0.03328544, "0-11": 0.00904984, "1-0": 0}, abs=1e-8
    )


@pytest.mark.parametrize(
    "forecast", [baselines.naive_forecast, baselines.blended_forecast]
)
def test_prediction_column_name_is_configurable(worked_book, forecast):
    assert forecast(worked_book, "volatility").columns == ["row_id", "volatility"]


def test_invalid_price_drops_both_adjacent_returns(spark):
    mids = [1.0, None, 2.0, -1.0, 3.0, 6.0]
    snapshots = book(spark, *((n, 0, 0, n, mid) for n, mid in enumerate(mids)))
    (valid_row,) = returns.snapshot_returns(snapshots).collect()
    assert (valid_row.seq, valid_row.log_return) == (5, pytest.approx(math.log(2)))


def test_snapshots_in_same_second_are_ordered_by_seq(spark):
    snapshots = book(spark, (9, 0, 0, 0, 1.0), (2, 0, 0, 5, 8.0), (1, 0, 0, 5, 2.0))
    result = returns.snapshot_returns(snapshots).select("seq", F.exp("log_return"))
    assert dict(result.collect()) == pytest.approx({1: 2, 2: 4})


def test_returns_span_buckets_when_partitioned_by_stock(spark):
    snapshots = book(spark, (1, 0, 9, 0, 6.0), (2, 0, 1, 5, 2.0), (3, 1, 1, 0, 7.0))
    result = returns.with_log_returns(
        snapshots,
        find_groups(snapshots, STOCK_KEY),
        ["time_id", *TICK_ORDER],
        change=pooled_wap(),
    )
    assert result.dropna().select("seq", F.exp("change")).collect() == [
        (1, pytest.approx(3))
    ]


def test_missing_quote_is_forward_filled_across_buckets(spark):
    snapshots = book(spark, (1, 0, 1, 0, 1.01), (2, 0, 2, 0, None), (3, 0, 3, 0, 2.01))
    changes = returns.quote_log_changes(snapshots).select(
        "seq", "log_return_bid_price1"
    )
    assert dict(changes.collect()) == pytest.approx({1: None, 2: 0, 3: math.log(2)})


def test_only_pooled_wap_is_defined_when_book_level_is_empty(spark):
    row = (1, 0, 0, 0, 1.0, 2.0, 0.5, 3.0, 1, 3, 0, 0)
    measures = returns.snapshot_measures(table(spark, BOOK_SCHEMA, [row])).first()
    assert (measures.wap1, measures.wap2, measures.bas) == (None, 1.25, 1.0)


def test_extreme_values_do_not_overflow(spark):
    rows = [
        (1, 0, 0, 0, 1.0, 2.0, 1.0, 2.0, *[2**63 - 1] * 4),
        (2, 0, 0, 1, 1e-308, 1e308, 1e-308, 1e308, 9, 9, 9, 9),
    ]
    result = features.book_features(table(spark, BOOK_SCHEMA, rows)).first()
    assert all(map(math.isfinite, result))


def test_drilldown_filters_on_time_id_zero(worked_book):
    assert [row.seq for row in drilldown(worked_book, time_id=0).collect()] == [8]
    rows = drilldown(worked_book, stock_id=0, time_id=5).collect()
    assert [row.bid_price1_median for row in rows] == pytest.approx([0.99, 0.99])


def test_median_size_averages_middle_values_for_even_count(spark):
    trades = table(
        spark, TRADE_SCHEMA, [(size, 0, 0, 0, 1.0, size, 1) for size in (1, 2, 3, 10)]
    )
    assert statistics.trade_stats(trades).first().median_size == 2.5


def test_price_bars_allow_trade_and_snapshot_with_same_seq(spark):
    trades = table(spark, TRADE_SCHEMA, [(1, 0, 0, 3, 1.0, 70, 1)] * 2)
    (bar,) = price_bars(book(spark, (1, 0, 0, 3, 1.0)), trades).collect()
    assert (bar.n_snapshots, bar.volume) == (1, 70)


def test_metrics_skip_nulls_and_return_null_when_undefined(spark):
    rows = [(1.0, 1.5), (2.0, 1.0), (4.0, 6.0), (9.0, None), (None, 3.0)]
    df = table(spark, "y double, guess double", rows)
    assert df.agg(rmspe("y", "guess"), r2_score("y", "guess")).first() == pytest.approx(
        (0.5, -0.125)
    )
    zero_labels_df = table(spark, "y double, guess double", [(0.0, 1.0), (0.0, 2.0)])
    assert zero_labels_df.agg(rmspe("y", "guess"), r2_score("y", "guess")).first() == (
        None,
        None,
    )


def test_metrics_detect_constant_labels_across_partitions(spark):
    # Merging partial means of 23 rows each adds rounding error to the variance of a constant 0.003.
    df = spark.range(69, numPartitions=3).selectExpr(
        "0.003D AS target", "id / 7 AS guess"
    )
    scores = df.agg(r2_score("target", "guess"), correlation("target", "guess"))
    assert scores.first() == (None, None)


def test_reported_metrics_round_ties_to_even(spark):
    rounded = spark.range(1).select(
        round_metric(F.lit(0.0000025)), round_metric(F.lit(0.0000035))
    )
    assert rounded.first() == (0.000002, 0.000004)


def test_outlier_label_does_not_leak_into_own_forecast(spark):
    targets = table(spark, TARGET_SCHEMA, [(0, 1, 0.001), (0, 2, 0.002), (0, 3, 1e15)])
    forecast = baselines.stock_mean_forecast(targets).filter("time_id = 3").first()
    assert forecast.prediction == pytest.approx(0.0015, abs=1e-15)


@pytest.mark.parametrize(
    ("n_rows", "share", "n_held"), [(11, 0.2, 3), (15, 0.2, 3), (100, 0.07, 7)]
)
def test_holdout_size_rounds_up_without_float_error(spark, n_rows, share, n_held):
    split_df = ordered_split(spark.range(n_rows), share, order=["id"])
    holdout_ids = sorted(
        row.id for row in split_df.filter("split = 'holdout'").collect()
    )
    assert holdout_ids == list(range(n_rows - n_held, n_rows))


@pytest.mark.parametrize("share", [0, 1, 20])
def test_out_of_range_holdout_fraction_raises(spark, share):
    with pytest.raises(ValueError, match="between 0 and 1"):
        ordered_split(spark.range(5), share, order=["id"])


def test_preview_of_small_table_returns_each_row_once(worked_book):
    preview_rows = preview(worked_book).select("row_position", "seq").collect()
    assert sorted(preview_rows) == [(n, n) for n in range(1, 9)]
