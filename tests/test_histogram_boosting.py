"""Test histogram-based trees against a hand-calculated example and an exhaustive split search."""

import sys
from dataclasses import replace
from itertools import product
from unittest.mock import patch

import numpy as np
import pytest

from quotevane.jobs.tree_export import export_trees
from quotevane.models import blocks, histogram_boosting
from quotevane.models.histogram_boosting import HISTOGRAM_MODELS, fit_histogram_models
from quotevane.models.tree_growth import Node, TreeBoostingParams, grow_tree
from quotevane.plans import features_sql
from quotevane.schemas import FEATURES, MISSING_FEATURE
from quotevane.sources.tables import TableReader
from tests.compare import r2, rmspe, run_sql
from tests.made_up import create_labelled_df
from tests.stops import get_parquet_mtimes, simulate_executor_loss


def fit_reference_tree(values, residuals, weights, params):
    """Grow a tree best-first by gain, trying every threshold and both null directions."""

    def compute_leaf_sums(mask):
        return weights[mask] @ residuals[mask], weights[mask].sum() + params.penalty

    def score_leaf(mask):
        total, weight = compute_leaf_sums(mask)
        return total**2 / weight

    def generate_splits(node_id):
        mask = node_masks[node_id]
        for feature, null_left in product(range(values.shape[1]), (False, True)):
            column = values[:, feature]
            for threshold in np.unique(column[mask & ~np.isnan(column)]):
                left_mask = mask & np.where(
                    np.isnan(column), null_left, column <= threshold
                )
                child_masks = left_mask, mask & ~left_mask
                if (
                    min(child_mask.sum() for child_mask in child_masks)
                    >= params.min_leaf_rows
                ):
                    yield sum(map(score_leaf, child_masks)) - score_leaf(
                        mask
                    ), node_id, child_masks

    node_masks, depths, gains = [np.ones(len(values), bool)], [0], {}
    while len(gains) + 1 < params.max_leaves:
        leaves = [
            n for n, d in enumerate(depths) if n not in gains and d < params.max_depth
        ]
        candidates = [
            split for leaf in leaves for split in generate_splits(leaf) if split[0] > 0
        ]
        if not candidates:
            break
        gain, node_id, child_masks = max(candidates, key=lambda split: split[0])
        gains[node_id] = gain
        node_masks += child_masks
        depths += [depths[node_id] + 1] * 2
    updates = np.zeros(len(values))
    for node_id, mask in enumerate(node_masks):
        if node_id not in gains:
            updates[mask] = params.learning_rate * np.divide(*compute_leaf_sums(mask))
    return [mask.sum() for mask in node_masks], gains, updates


def test_regularised_stumps_match_hand_calculated_values(spark):
    df = create_labelled_df(spark, [(1.0, 1.0), (2.0, 3.0), (4.0, 8.0), (None, 12.0)])
    params = TreeBoostingParams(trees=2, learning_rate=0.5, max_depth=1, penalty=2.0)
    model = fit_histogram_models(df, {"stumps": params}, ["x"])["stumps"]
    # The residuals are -5, -3, 2 and 6, and after the first tree -4, -2, 1 and 5.
    assert model.base == 6
    assert model.trees == [
        [
            Node(0, 3.0, False, 1, 2, 4, gain),
            *(Node(n_rows=2, leaf_value=v) for v in (-step, step)),
        ]
        for gain, step in [(2 * 8**2 / 4, 0.5 * 8 / 4), (2 * 6**2 / 4, 0.5 * 6 / 4)]
    ]


@pytest.mark.parametrize(
    ("of_nulls", "threshold", "null_left"),
    [(0.0, 4.5, True), (1.0, 4.5, False), (9.0, sys.float_info.max, False)],
    ids=["like the low values", "like the high values", "like neither"],
)
def test_null_direction_is_learned_from_labels(spark, of_nulls, threshold, null_left):
    non_null_rows = [(float(x), float(x >= 5)) for x in range(10)]
    df = create_labelled_df(
        spark, [*non_null_rows, *product([None, np.nan, -np.inf], [of_nulls])]
    )
    params = TreeBoostingParams(1, 1.0, max_leaves=2)
    model = fit_histogram_models(df, {"stump": params}, ["x"])["stump"]
    assert model.trees[0][0][:3] == (0, threshold, null_left)
    assert model.predict(df.where("x IS NULL")).first().prediction == pytest.approx(
        of_nulls
    )


@pytest.mark.parametrize("weighting", ["plain", "relative"])
def test_trees_match_exhaustive_search_despite_executor_loss(spark, weighting):
    rng = np.random.default_rng(1)
    values = rng.integers(0, 12, (900, 3)).astype(float)
    targets = 3 + np.sin(values[:, 0]) * values[:, 1] / 6 + rng.normal(0, 0.2, 900)
    values[rng.random(values.shape) < [0.2, 0.05, 0]] = np.nan
    targets += np.isnan(values[:, 0])
    df = create_labelled_df(spark, np.column_stack([values, targets]).tolist(), "xyz")
    presets = {
        "by depth": TreeBoostingParams(4, 0.3, max_depth=3, penalty=1.0),
        "by leaves": TreeBoostingParams(4, 0.1, max_leaves=9, min_leaf_rows=20),
    }

    def grow_tree_with_executor_loss(*args):
        tree = grow_tree(*args)
        simulate_executor_loss(spark)
        return tree

    with (
        patch("quotevane.models.learners._MIN_TASK_ROWS", 300),
        patch.object(histogram_boosting, "grow_tree", grow_tree_with_executor_loss),
        patch.object(blocks, "_TREES_PER_CHECKPOINT", 2),
    ):
        models = fit_histogram_models(df, presets, list("xyz"), weighting)

    weights = targets**-2.0 if weighting == "relative" else np.ones(900)
    for name, model in models.items():
        expected = np.full(900, np.average(targets, weights=weights))
        for tree in model.trees:
            sizes, gains, updates = fit_reference_tree(
                values, targets - expected, weights, presets[name]
            )
            assert [node.n_rows for node in tree] == sizes
            assert {
                n: node.gain for n, node in enumerate(tree) if node.gain
            } == pytest.approx(gains)
            expected += updates
        np.testing.assert_allclose(model.predict(df).toArrow()["prediction"], expected)


def test_best_first_growth_uses_one_pass_per_level_not_per_leaf():
    bins = np.arange(2_048, dtype=np.uint16)[None] // 8
    block = blocks.Block(bins, np.ones(2_048), bins[0] - 127.5)
    passes = []

    def sum_histograms(tree, leaves):
        passes.append(leaves)
        return block.histograms(tree, leaves)

    tree = grow_tree(sum_histograms, TreeBoostingParams(1, 1.0, max_leaves=32))
    assert len(tree) == 63 and len(passes) <= 6


def predict_from_nodes(nodes, pdf, base_score):
    """Return predictions from the exported nodes and whether all node row counts match `n_rows`."""
    predictions = np.full(len(pdf), base_score)
    count_matches = []
    for _, tree in nodes.sort_values("node").groupby("tree"):
        node_masks = {0: np.ones(len(pdf), bool)}
        for node in tree.itertuples():
            mask = node_masks[node.node]
            count_matches.append(mask.sum() == node.n_rows)
            if np.isnan(node.leaf_value):
                column = pdf[node.feature].to_numpy()
                goes_left = np.where(
                    np.isnan(column), node.null_left, column <= node.threshold
                )
                node_masks |= {
                    node.left_node: mask & goes_left,
                    node.right_node: mask & ~goes_left,
                }
            else:
                predictions[mask] += node.leaf_value
    return predictions, all(count_matches)


@pytest.mark.parametrize(
    ("data", "n_trees", "min_r2"),
    [
        ("odd_dir", 2, -np.inf),
        pytest.param("large_dir", 100, 0.4, marks=pytest.mark.slow),
    ],
)
def test_exported_nodes_reproduce_model_outputs(
    spark, request, tmp_path, data, n_trees, min_r2
):
    data_dir = request.getfixturevalue(data)
    presets = {
        name: replace(params, trees=n_trees)
        for name, params in HISTOGRAM_MODELS.items()
    }
    export = export_trees(TableReader(spark, data_dir), str(tmp_path), presets)
    nodes = export.nodes.toArrow().to_pandas()
    mtimes = get_parquet_mtimes(tmp_path)
    routed_export = export_trees(
        TableReader(spark, "gone"), str(tmp_path), presets, route_missing=True
    )
    assert get_parquet_mtimes(tmp_path) == mtimes

    def read_report(name, output_dir=export.folder):
        return spark.read.csv(
            f"{output_dir}/{name}.csv", header=True, inferSchema=True
        ).toPandas()

    pdf = run_sql(f"{features_sql.TRAINING_TABLE} ORDER BY ALL", data_dir).to_pandas()
    split_idx = 4 * len(pdf) // 5
    train, holdout = (
        part.dropna(subset="target") for part in (pdf[:split_idx], pdf[split_idx:])
    )
    base_score = train["target"].mean()
    scores = read_report("scores").set_index("model")
    for name, model_nodes in nodes.groupby("model"):
        assert (
            model_nodes["tree"].max() == n_trees
            and predict_from_nodes(model_nodes, train, base_score)[1]
        )
        metric_args = (
            holdout["target"],
            predict_from_nodes(model_nodes, holdout, base_score)[0],
        )
        assert min_r2 < scores["r2"][name] == pytest.approx(r2(*metric_args), abs=1e-6)
        assert scores["rmspe"][name] == pytest.approx(rmspe(*metric_args), abs=1e-6)

    importances = read_report("importances").set_index(["model", "feature"])
    gains = nodes.groupby(["model", "feature"])["gain"].agg(["count", "sum", "mean"])
    assert set(importances.index) == set(product(presets, FEATURES))
    np.testing.assert_allclose(
        importances, gains.reindex(importances.index, fill_value=0)
    )

    scoring = run_sql(features_sql.SCORING_TABLE, data_dir).to_pandas()
    for run, inputs in [
        (export, scoring),
        (routed_export, scoring.replace(MISSING_FEATURE, np.nan)),
    ]:
        submitted = read_report("submission", run.folder).set_index("row_id")["target"][
            inputs["row_id"]
        ]
        expected, _ = predict_from_nodes(
            nodes.query("model == 'light'"), inputs, base_score
        )
        np.testing.assert_allclose(submitted, expected)
