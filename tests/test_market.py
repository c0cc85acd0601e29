"""Test correlations, nearest neighbours, clusters and fixed effects against brute-force results."""

import logging
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from quotevane.models.clusters import cluster_stocks
from quotevane.models.effects import fit_stock_and_period_effects
from quotevane.models.neighbours import SearchParams, find_similar_periods
from quotevane.operators.market import stock_correlations
from quotevane.plans import common_sql, features_sql, market
from quotevane.schemas import FEATURES, TARGET_SCHEMA
from tests.compare import run_sql
from tests.made_up import table

VOLATILITY_SCHEMA = "stock_id long, time_id long, volatility double"


def generate_panel(seed, n_periods, n_stocks):
    """Generate period-by-stock volatilities with a common market factor and about 20% missing."""
    rng = np.random.default_rng(seed)
    shape = (n_periods, n_stocks)
    values = rng.lognormal(-6, 0.6, (n_periods, 1)) * rng.lognormal(0, 0.3, shape)
    return pd.DataFrame(np.where(rng.random(shape) < 0.2, np.nan, values))


def panel_to_buckets_df(spark, panel):
    cells = panel.stack().dropna().items()
    return table(
        spark,
        VOLATILITY_SCHEMA,
        [(stock, period, value) for (period, stock), value in cells],
    )


@pytest.mark.parametrize("tile", [(128, 4096), (3, 7)], ids=["one tile", "many tiles"])
def test_correlations_use_pairwise_complete_periods(spark, tile):
    panel = generate_panel(1, 30, 10)
    panel[3] = 0.25
    panel.loc[2:, 4] = np.nan
    panel[5] += 1
    result = stock_correlations(panel_to_buckets_df(spark, panel), *tile).collect()

    overlaps = {
        pair: panel[list(pair)].dropna() for pair in combinations(panel.columns, 2)
    }
    overlaps = {pair: pdf for pair, pdf in overlaps.items() if len(pdf) >= 3}
    assert sorted(row[:3] for row in result) == [
        (*pair, len(overlaps[pair])) for pair in overlaps
    ]
    for row in result:
        expected = None if 3 in row[:2] else overlaps[row[:2]].corr().iat[0, 1]
        assert row.correlation == pytest.approx(expected, abs=1e-10)


def assert_true_neighbours(result, train, test):
    means = train.mean().dropna()
    train, test = (
        panel.reindex(columns=means.index).fillna(means) for panel in (train, test)
    )
    expected = []
    for period, vector in test.iterrows():
        distances = (
            ((train - vector) ** 2).sum(axis=1).pow(0.5).sort_values(kind="stable")
        )
        for rank, (neighbour, distance) in enumerate(
            distances.head(5).items(), start=1
        ):
            expected.append(
                (period, rank, neighbour, pytest.approx(distance, abs=1e-12))
            )
    assert sorted(map(tuple, result.collect())) == expected


def measure_recall(result, train, test):
    """Validate neighbour counts and distances, then return recall@5."""
    result = result.toPandas()
    means = train.mean().dropna()
    train, test = (
        panel.reindex(columns=means.index).fillna(means) for panel in (train, test)
    )
    distances = np.linalg.norm(test.to_numpy()[:, None] - train.to_numpy(), axis=2)
    test_indices = test.index.get_indexer(result["time_id"])
    true_distance = distances[
        test_indices, train.index.get_indexer(result["neighbor_time_id"])
    ]
    assert list(result.groupby("time_id")["neighbor_time_id"].nunique()) == [5] * len(
        test
    )
    np.testing.assert_allclose(result["distance"], true_distance, atol=1e-12)
    return np.mean(true_distance <= np.sort(distances)[test_indices, 4])


@pytest.mark.parametrize("tile_periods", [512, 6])
def test_full_recall_returns_exact_neighbours_for_pilot_sample(spark, tile_periods):
    train = generate_panel(2, 80, 6)
    test = generate_panel(3, 20, 7)
    train.loc[10:35] = 0.002
    test.loc[0] = 0.002
    test.loc[1] = [*[np.nan] * 6, 0.5]
    params = SearchParams(recall=1.0, tile_periods=tile_periods)
    result = find_similar_periods(
        panel_to_buckets_df(spark, train), panel_to_buckets_df(spark, test), params
    )
    assert_true_neighbours(result, train, test)


@pytest.mark.parametrize("recall", [SearchParams.recall, 0.0])
def test_search_depth_adapts_to_target_recall(spark, recall):
    train = generate_panel(8, 1_500, 12)
    test = generate_panel(9, 400, 12)
    train.loc[:500] = 0.002
    params = SearchParams(recall=recall, pilot_periods=80, tile_periods=64)
    result = find_similar_periods(
        panel_to_buckets_df(spark, train), panel_to_buckets_df(spark, test), params
    )
    assert (measure_recall(result, train, test) >= 0.9) == (recall > 0.9)


@pytest.mark.parametrize("n_train", [1, 3])
def test_returns_all_train_periods_when_fewer_than_k(spark, n_train):
    train = generate_panel(4, n_train, 5)
    test = generate_panel(5, 2, 5)
    result = find_similar_periods(
        panel_to_buckets_df(spark, train), panel_to_buckets_df(spark, test)
    )
    assert_true_neighbours(result, train, test)
    assert find_similar_periods(
        panel_to_buckets_df(spark, train[:0]), panel_to_buckets_df(spark, test)
    ).isEmpty()


def load_panels(data_dir):
    return [
        run_sql(f"FROM {common_sql.volatilities(book)}", data_dir)
        .to_pandas()
        .pivot(index="time_id", columns="stock_id", values="volatility")
        for book in (common_sql.BOOK, common_sql.TEST_BOOK)
    ]


def test_similar_periods_on_edge_case_books(both_paths, spark, odd_dir):
    assert (
        measure_recall(market.similar_periods(spark, odd_dir), *load_panels(odd_dir))
        >= 0.9
    )


def test_similar_periods_on_large_dataset(spark, large_dir, caplog):
    with caplog.at_level(logging.INFO, logger="quotevane"):
        result = market.similar_periods(spark, large_dir)
    assert measure_recall(result, *load_panels(large_dir)) >= 0.9
    depth, n_train = caplog.records[-1].args
    assert depth < n_train / 2


def assert_least_squares(result):
    pdf = result.toPandas()
    design_matrix = pd.get_dummies(
        pdf[["stock_id", "time_id"]].astype(str), dtype=float
    )
    expected = design_matrix @ np.linalg.lstsq(design_matrix, np.log(pdf["target"]))[0]
    np.testing.assert_allclose(np.log(pdf["fitted"]), expected, atol=1e-7)
    np.testing.assert_allclose(
        pdf["stock_effect"] + pdf["period_effect"], expected, atol=1e-7
    )


def test_effects_on_edge_case_labels(spark, odd_dir):
    result = market.stock_and_period_effects(spark, odd_dir)
    positive_targets = run_sql(
        f"FROM {common_sql.DISTINCT_TARGETS} WHERE target > 0", odd_dir
    )
    assert result.count() == positive_targets.num_rows
    assert_least_squares(result)


def test_effects_when_stocks_barely_overlap(spark):
    rng = np.random.default_rng(6)
    buckets = [(stock, stock + offset) for stock in range(8) for offset in range(3)] + [
        (50, 50)
    ]
    targets = table(
        spark, TARGET_SCHEMA, [(*bucket, rng.lognormal()) for bucket in buckets]
    )
    assert_least_squares(fit_stock_and_period_effects(targets))
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_stock_and_period_effects(targets, max_steps=1)


def test_effects_with_hot_period_and_many_stocks(both_paths, spark):
    rng = np.random.default_rng(7)
    buckets = [(stock, 0) for stock in range(12)] + [
        (0, period) for period in range(1, 12)
    ]
    targets = table(
        spark, TARGET_SCHEMA, [(*bucket, rng.lognormal()) for bucket in buckets]
    )
    assert_least_squares(fit_stock_and_period_effects(targets))


def test_each_stock_is_assigned_to_nearest_centroid(spark, odd_dir):
    result = (
        market.stock_clusters(spark, odd_dir)
        .toPandas()
        .set_index("stock_id")
        .sort_index()
    )
    features = run_sql(features_sql.BOOK_FEATURES, odd_dir).to_pandas()
    means = features.groupby("stock_id")[FEATURES].mean()
    profiles = ((means - means.mean()) / means.std(ddof=0)).fillna(0)
    np.testing.assert_allclose(np.stack(result["profile"]), profiles, atol=1e-9)

    centroids = profiles.groupby(result["cluster_id"]).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert len(centroids) == 5
    for cluster_id, members in result.groupby("cluster_id"):
        assert cluster_id == members.index.min()
    np.testing.assert_allclose(result["distance"], distances.min(axis=1), atol=1e-9)


@pytest.mark.parametrize(
    ("levels", "clusters"),
    [
        ([1, 1.1, 5, 5.1, 9, 9.1, 20, 20.1, 500], [0, 0, 2, 2, 4, 4, 6, 6, 8]),
        ([1, 2, 1, 2, 1, 1, 1], [0, 1, 0, 1, 0, 0, 0]),
        ([3], [0]),
    ],
    ids=["separate groups", "two profiles", "one stock"],
)
def test_finds_well_separated_clusters(spark, levels, clusters):
    schema = ", ".join(["stock_id long", *(f"{name} double" for name in FEATURES)])
    rows = [
        (stock, float(level), None, *[0.1] * 7) for stock, level in enumerate(levels)
    ]
    result = cluster_stocks(table(spark, schema, rows)).orderBy("stock_id")
    assert [row.cluster_id for row in result.collect()] == clusters


@pytest.mark.parametrize(
    "query",
    [market.similar_periods, market.stock_clusters, market.stock_and_period_effects],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
