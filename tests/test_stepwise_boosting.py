"""Tests for boosting with checkpoint recovery, warm starts on new data and early stopping."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest

from quotevane.jobs import tree_export
from quotevane.models import histogram_boosting
from quotevane.models.early_stopping import fit_with_early_stopping
from quotevane.models.histogram_boosting import Booster
from quotevane.models.tree_growth import TreeBoostingParams, grow_tree
from quotevane.plans.models import early_stopped_trees
from quotevane.sources.tables import TableReader
from tests.made_up import create_labelled_df
from tests.stops import stopped_at_write

FEATURES = ["x", "y"]
SMALL_BOOSTING_PARAMS = TreeBoostingParams(
    trees=5, learning_rate=0.5, max_depth=2, penalty=1.0
)


def create_noisy_df(spark, seed, shift=0.0):
    rng = np.random.default_rng(seed)
    values = rng.normal(size=(150, 2))
    targets = (
        5 + np.sign(values[:, 0]) + shift * (values[:, 1] > 0) + rng.normal(0, 0.5, 150)
    )
    values[rng.random(values.shape) < 0.05] = np.nan
    return create_labelled_df(
        spark, np.column_stack([values, targets]).tolist(), FEATURES
    )


def compute_weighted_rmse(model, df, weighting="plain"):
    scored_pdf = model.predict(df).toArrow().to_pandas()
    scale = scored_pdf["target"] if weighting == "relative" else 1
    return np.sqrt(
        np.mean(((scored_pdf["target"] - scored_pdf["prediction"]) / scale) ** 2)
    )


def test_resumed_fit_grows_only_missing_trees_and_matches_full_fit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tree_export, "_TREES_PER_SAVE", 2)
    train_df = create_noisy_df(spark, 1)
    expected_trees = (
        Booster(train_df, FEATURES).fit(replace(SMALL_BOOSTING_PARAMS, trees=6)).trees
    )

    def fit_and_count_new_trees(**overrides):
        presets = {"small": replace(SMALL_BOOSTING_PARAMS, **overrides)}
        with patch.object(
            histogram_boosting, "grow_tree", side_effect=grow_tree
        ) as grow_tree_spy:
            models = tree_export.fit_with_checkpoints(
                train_df, str(tmp_path), presets, FEATURES
            )
        return models["small"].trees, grow_tree_spy.call_count

    with stopped_at_write(2):
        fit_and_count_new_trees()
    assert fit_and_count_new_trees() == (expected_trees[:5], 3)
    assert fit_and_count_new_trees(trees=6) == (expected_trees, 1)
    assert fit_and_count_new_trees(trees=3) == (expected_trees[:3], 0)
    low_rate_trees, n_grown = fit_and_count_new_trees(trees=2, learning_rate=0.1)
    assert n_grown == 2 and low_rate_trees != expected_trees[:2]


def test_checkpoint_is_not_reused_for_different_training_data(spark, tmp_path):
    for train_df in create_noisy_df(spark, 1), create_noisy_df(spark, 2, 4.0):
        models = tree_export.fit_with_checkpoints(
            train_df, str(tmp_path), {"small": SMALL_BOOSTING_PARAMS}, FEATURES
        )
    assert models["small"] == Booster(train_df, FEATURES).fit(SMALL_BOOSTING_PARAMS)


def test_export_with_changed_params_does_not_return_stale_nodes(
    spark, odd_dir, tmp_path
):
    for n_trees in 1, 2:
        presets = {"light": replace(SMALL_BOOSTING_PARAMS, trees=n_trees)}
        export = tree_export.export_trees(
            TableReader(spark, odd_dir), str(tmp_path), presets
        )
        assert export.nodes.select("tree").distinct().count() == n_trees


def test_warm_start_adapts_to_new_data_and_preserves_existing_trees(spark):
    base_model = Booster(create_noisy_df(spark, 1), FEATURES).fit(SMALL_BOOSTING_PARAMS)
    shifted_df = create_noisy_df(spark, 2, 4.0)
    booster = Booster(shifted_df, FEATURES)
    holdout_df = create_noisy_df(spark, 3, 4.0)
    updated_model = booster.fit(
        replace(SMALL_BOOSTING_PARAMS, trees=9), start=base_model
    )
    assert (
        len(updated_model.trees) == 9
        and replace(updated_model, trees=updated_model.trees[:5]) == base_model
    )
    assert (
        compute_weighted_rmse(updated_model, holdout_df)
        < compute_weighted_rmse(base_model, holdout_df) / 2
    )
    with pytest.raises(ValueError, match="other features"):
        booster.fit(
            SMALL_BOOSTING_PARAMS, start=replace(base_model, features=["y", "x"])
        )


@pytest.mark.parametrize("weighting", ["plain", "relative"])
def test_early_stopping_respects_patience_and_returns_best_model(spark, weighting):
    booster = Booster(create_noisy_df(spark, 1), FEATURES, weighting)
    validation_df = create_noisy_df(spark, 2)
    high_rate_params = TreeBoostingParams(trees=40, learning_rate=0.7, max_depth=2)
    result = fit_with_early_stopping(
        booster, high_rate_params, validation_df, patience=2
    )
    full_model = booster.fit(replace(high_rate_params, trees=len(result.errors)))
    staged_models = [
        replace(full_model, trees=full_model.trees[: n + 1])
        for n in range(len(full_model.trees))
    ]
    errors = [
        compute_weighted_rmse(model, validation_df, weighting)
        for model in staged_models
    ]
    assert result.errors == pytest.approx(errors) and len(errors) < 40
    assert result.model == staged_models[np.argmin(errors)] == staged_models[-3]


@pytest.mark.slow
def test_models_stop_before_tree_limit_and_meet_r2_threshold(spark, medium_dir):
    results = early_stopped_trees(spark, medium_dir).collect()
    assert {row.model for row in results} == {"deep", "light"}
    assert all(
        row.n_grown == row.n_trees + 10 < 100 and row.r2 > 0.3 for row in results
    )
