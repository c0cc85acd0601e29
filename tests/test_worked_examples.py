"""Tests that check queries against hand-calculated results on small synthetic datasets."""

from math import exp, hypot, log, sqrt

import pytest

from quotevane.plans import baselines, exploration, features, microstructure, quality
from tests.made_up import make_snapshot, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a query and returns its sorted rows. Omitted tables are empty."""
    return lambda query, **tables: sorted(
        query(spark, write_tables(tmp_path, tables)).collect()
    )


def about(*rows):
    return [pytest.approx(row, abs=1e-6) for row in rows]


def make_bucket_with_volatility(stock_id, time_id, volatility):
    """Build a bucket of two snapshots with the given realized volatility."""
    seq = 2 * (100 * stock_id + time_id)
    mids = enumerate([1.0, exp(volatility)])
    return [
        make_snapshot(seq + second, stock_id, time_id, second, mid)
        for second, mid in mids
    ]


def make_best_quote(seq, time_id, bid, ask, bid_size, ask_size):
    return (seq, 0, time_id, seq, bid, ask, None, None, bid_size, ask_size, None, None)


def test_trade_volatility_ignores_duplicates_and_null_prices(run):
    trades = [
        (1, 0, 0, 0, 1.0, 10, 1),
        (2, 0, 0, 5, None, 99, 1),
        *[(3, 0, 0, 9, 2.0, 30, 1)] * 2,
    ]
    assert run(microstructure.trade_volatility, trade_train=trades) == about(
        (0, 0, 2, 40, (10 + 60) / 40, log(2))
    )


def test_log_returns_are_assigned_to_windows_by_end_time(run):
    mids = {0: 1.0, 150: 2.0, 449: 6.0}
    book = [make_snapshot(second, 0, 0, second, mid) for second, mid in mids.items()]
    total_volatility = hypot(log(2), log(3))
    assert run(microstructure.window_volatility, book_train=book) == about(
        (0, 0, 0, 2, total_volatility),
        (0, 0, 150, 2, total_volatility),
        (0, 0, 300, 1, log(3)),
        (0, 0, 450, 0, 0),
    )


def test_coarser_sampling_filters_out_price_bounce(run):
    mids = {0: 1.0, 5: 2.0, 10: 1.0, 70: 1.0}
    book = [make_snapshot(second, 0, 0, second, mid) for second, mid in mids.items()]
    bounce_volatility = sqrt(2) * log(2)
    assert run(microstructure.volatility_signature, book_train=book) == about(
        (0, 1, 1, bounce_volatility),
        (0, 5, 1, bounce_volatility),
        (0, 15, 1, 0),
        (0, 30, 1, 0),
        (0, 60, 1, 0),
    )


def test_spread_is_weighted_by_quote_duration(run):
    book = [make_snapshot(1, 0, 0, 100, 1.01), make_snapshot(2, 0, 0, 500, 2.01)]
    assert run(microstructure.time_weighted_spread, book_train=book) == about(
        (0, 0, 500, (400 * 0.02 + 100 * 0.01) / 500, 0.015)
    )


def test_asof_join_matches_latest_quote_at_or_before_trade(run):
    book = [make_snapshot(7, 0, 0, 10, 1.0), make_snapshot(8, 0, 0, 20, 2.0)]
    prices = {5: 1.0, 10: 1.02, 19: 0.98, 20: 2.0}
    trades = [(second, 0, 0, second, price, 1, 1) for second, price in prices.items()]
    assert run(
        microstructure.trade_quote_match, book_train=book, trade_train=trades
    ) == about(
        (5, 0, 0, 5, None, None, None, None),
        (10, 0, 0, 10, 7, 0, "buy", 0.04),
        (19, 0, 0, 19, 7, 9, "sell", 0.04),
        (20, 0, 0, 20, 8, 0, "inside", 0),
    )


def test_order_flow_reflects_size_and_price_changes(run):
    book = [
        make_best_quote(1, 0, 1.0, 3.0, 10, 10),
        make_best_quote(2, 0, 1.0, 3.0, 15, 12),
        *[make_best_quote(3, 0, 2.0, 6.0, 4, 7)] * 2,
        make_best_quote(4, 1, 2.0, 6.0, 8, 5),
        make_best_quote(5, 1, 2.0, 6.0, 0, 5),
        make_best_quote(6, 1, 1.0, 3.0, 1, 2),
        *[make_best_quote(7, 2, 1.0, 3.0, 1, 1)] * 2,
    ]
    assert run(microstructure.order_flow_impact, book_train=book) == about(
        (0, 0, (5 - 2) + (4 + 12), 1, log(2), log(2)),
        (0, 1, -8 - 2, -1, -log(2), log(2)),
    )


def test_spike_detection_requires_ten_neighbours(run):
    mids = [1.0] * 5 + [1.5] + [1.0] * 5
    book = [make_snapshot(n, 0, 0, n, mid) for n, mid in enumerate([*mids, None])]
    book += [make_snapshot(20 + n, 0, 1, n, mid) for n, mid in enumerate(mids[1:])] * 2
    result = {
        row.seq: row[4:] for row in run(quality.filter_price_spikes, book_train=book)
    }
    assert (
        len(result) == 21
        and sum(spike_stats[-1] for spike_stats in result.values()) == 1
    )
    assert [result[0], result[5], result[24]] == about(
        (1, 1, 0.05, False), (1.5, 1, 0, True), (1.5, None, None, False)
    )


def test_late_snapshot_distorts_arrival_order_volatility(run):
    book = [
        make_snapshot(1, 0, 0, 0, 1.0),
        make_snapshot(2, 0, 0, 9, 4.0),
        make_snapshot(3, 0, 0, 5, 2.0),
    ]
    assert run(
        quality.arrival_order_audit,
        book_train=book + make_bucket_with_volatility(1, 0, 0.1),
    ) == about((0, 0, 1, sqrt(2) * log(2), sqrt(5) * log(2)))


def test_coverage_counts_each_mismatch(run):
    assert run(
        quality.stock_coverage,
        targets=[(0, 1, 0.1), (0, 1, 0.1), (0, 2, None), (0, 4, 0.1)],
        book_train=make_bucket_with_volatility(0, 2, 0.1)
        + make_bucket_with_volatility(0, 3, 0.1),
        trade_train=[(1, 0, 1, 0, 1.0, 1, 1)],
        scoring_keys=[(7, 0, "7-0")],
    ) == [("test", 7, 1, 0, 0, 1, 1, 0), ("train", 0, 3, 2, 1, 2, 2, 1)]


def test_calibration_groups_buckets_into_deciles(run):
    book = [
        row for n in range(1, 21) for row in make_bucket_with_volatility(0, n, n / 100)
    ]
    targets = [(0, n, n / 50) for n in range(1, 21)]
    assert run(
        baselines.forecast_calibration, book_train=book, targets=targets
    ) == about(
        *(
            (decile, 2, (4 * decile - 1) / 200, (4 * decile - 1) / 100, 0.5)
            for decile in range(1, 11)
        )
    )


def test_worst_forecasts_are_ranked_by_descending_error_then_time_id(run):
    labels = {1: 0.2, 2: 0.025, 3: 0.2, 4: 0.0}
    book = [
        row
        for time_id in labels
        for row in make_bucket_with_volatility(0, time_id, 0.1)
    ]
    targets = [(0, time_id, target) for time_id, target in labels.items()]
    assert run(baselines.worst_forecasts, book_train=book, targets=targets) == about(
        (0, 1, 2, 0.2, 0.1, 0.5), (0, 2, 1, 0.025, 0.1, 3), (0, 3, 3, 0.2, 0.1, 0.5)
    )


def test_blend_weight_search_recovers_true_weight(run):
    # The mean of the per-level prices moves from 1 to 3, and the pooled price from 1 to 2.
    book = [
        (1, 0, 0, 0, *[1.0] * 4, 3, 3, 1, 1),
        (2, 0, 0, 1, 1.0, 1.0, 5.0, 5.0, 3, 3, 1, 1),
    ]
    target = 0.3 * log(3) + 0.7 * log(2)
    assert run(
        baselines.blend_weight_search, book_train=book, targets=[(0, 0, target)]
    ) == about(
        *(
            (w, 1, abs(w - 30) / 100 * log(1.5) / target, w == 30)
            for w in range(0, 101, 10)
        )
    )


def test_leakage_is_cross_period_share_of_squared_feature(run):
    bids = [(0, 1.0), (1, 2.0), (1, 8.0)]
    book = [
        make_best_quote(seq, time_id, bid, 9.0, 1, 1)
        for seq, (time_id, bid) in enumerate(bids)
    ]
    assert run(features.quote_change_leakage, book_train=book) == about(
        (0, "log_return_ask_price1", 0, None),
        (0, "log_return_ask_size1", 0, None),
        (0, "log_return_bid_price1", 1, 1 / (1 + 2**2)),
        (0, "log_return_bid_size1", 0, None),
    )


def test_co_occurring_nulls_form_one_missingness_pattern(run):
    book = [
        make_snapshot(1, 0, 0, 0, 1.0),
        make_snapshot(2, 0, 0, 1, None),
        make_snapshot(3, 1, 0, 0, None),
    ]
    assert run(exploration.missingness_patterns, book_train=[*book, book[2]]) == [
        ("", 1, 1),
        ("bid_price1,ask_price1,bid_price2,ask_price2", 3, 2),
    ]


def test_baseline_holdout_metrics_include_duplicates_and_rows_without_quotes(run):
    train_rows = [(0, n, 0.1) for n in range(8)] + [(1, n, 0.3) for n in range(8)]
    holdout_rows = [(1, 8, 0.2), (1, 8, 0.2), (1, 9, 0.6), (2, 0, 0.4)]
    # Expected forecasts: bucket volatility (0.1) twice, stock mean (0.3) and global mean (0.2).
    ss_res = 0.01 + 0.01 + 0.09 + 0.04
    ss_tot = 2 * 0.15**2 + 0.25**2 + 0.05**2
    assert run(
        baselines.baseline_holdout_metrics,
        targets=train_rows + holdout_rows,
        book_train=make_bucket_with_volatility(1, 8, 0.1),
    ) == about(
        *((name, 4, 4, 1 - ss_res / ss_tot, 0.5) for name in ("blended", "naive"))
    )
