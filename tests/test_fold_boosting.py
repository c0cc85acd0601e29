"""Test jointly trained fold models against an exhaustive search on each model's training rows."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest

from quotevane.jobs.fold_ensemble import FoldEnsemble
from quotevane.models import blocks, fold_boosting
from quotevane.models.fold_boosting import build_error_curves, fit_folds
from quotevane.models.histogram_boosting import HISTOGRAM_MODELS
from quotevane.models.tree_growth import TreeBoostingParams, grow_tree, grow_trees
from quotevane.plans.models import cross_validated_trees
from quotevane.sources.tables import TableReader
from tests.compare import r2, rmspe
from tests.made_up import create_labelled_df
from tests.stops import get_parquet_mtimes, simulate_executor_loss, stopped_at_write
from tests.test_histogram_boosting import fit_reference_tree

FEATURES = ["x", "y"]
PRESETS = {
    "by depth": TreeBoostingParams(3, 0.3, max_depth=3, penalty=1.0),
    "by leaves": TreeBoostingParams(4, 0.1, max_leaves=5, min_leaf_rows=20),
}


def generate_noisy_folds(spark, n_rows):
    rng = np.random.default_rng(1)
    values = rng.integers(0, 4, (n_rows, 2)).astype(float)
    folds = np.arange(n_rows) % 3 * 2
    targets = 3 + np.sin(values[:, 0]) * values[:, 1] / 3 + rng.normal(0, 0.3, n_rows)
    values[rng.random(n_rows) < 0.2, 0] = np.nan
    df = create_labelled_df(
        spark, np.column_stack([values, folds, targets]).tolist(), [*FEATURES, "fold"]
    )
    return df, values, folds, targets


def collect_predictions(model, df):
    return model.predict(df).toArrow()["prediction"].to_numpy()


@pytest.mark.parametrize("weighting", ["plain", "relative"])
def test_each_model_trains_only_on_other_folds_despite_executor_loss(spark, weighting):
    df, values, folds, targets = generate_noisy_folds(spark, 900)

    def grow_trees_with_executor_loss(*args):
        trees = grow_trees(*args)
        simulate_executor_loss(spark)
        return trees

    with (
        patch("quotevane.models.learners._MIN_TASK_ROWS", 300),
        patch.object(fold_boosting, "grow_trees", grow_trees_with_executor_loss),
        patch.object(blocks, "_TREES_PER_CHECKPOINT", 2),
    ):
        fits = fit_folds(df, PRESETS, FEATURES, weighting)

    weights = targets**-2.0 if weighting == "relative" else np.ones(900)
    for name, fit in fits.items():
        oof_predictions = np.empty(900)
        for fold, model in fit.models.items():
            is_train = folds != fold
            expected = np.full(
                600, np.average(targets[is_train], weights=weights[is_train])
            )
            for _ in range(PRESETS[name].trees):
                residuals = targets[is_train] - expected
                expected += fit_reference_tree(
                    values[is_train], residuals, weights[is_train], PRESETS[name]
                )[2]
            predictions = collect_predictions(model, df)
            np.testing.assert_allclose(predictions[is_train], expected)
            oof_predictions[~is_train] = predictions[~is_train]
        assert list(fit.models) == [0, 2, 4]
        assert fit.errors[-1] == pytest.approx(
            np.sqrt(np.mean(weights * (targets - oof_predictions) ** 2))
        )


def test_jointly_grown_trees_share_histogram_passes():
    bins = np.arange(2_048, dtype=np.uint16)[None] // 8
    block = blocks.Block(bins, np.ones(2_048), bins[0] - 127.5)
    passes = []
    params_by_depth = {
        depth: TreeBoostingParams(1, 1.0, max_depth=depth) for depth in range(1, 6)
    }

    def sum_histograms(partial_trees):
        passes.append(len(partial_trees))
        return {
            depth: block.histograms(*partial_tree)
            for depth, partial_tree in partial_trees.items()
        }

    expected = {
        depth: grow_tree(block.histograms, params)
        for depth, params in params_by_depth.items()
    }
    assert grow_trees(sum_histograms, params_by_depth) == expected and passes == [
        5,
        4,
        3,
        2,
        1,
    ]


def test_preset_stops_early_and_averages_models_at_best_iteration(spark):
    df, *_ = generate_noisy_folds(spark, 90)
    presets = {
        "hasty": TreeBoostingParams(40, 1.0, max_depth=3),
        "slow": TreeBoostingParams(8, 0.05, 1),
    }
    fits = fit_folds(df, presets, FEATURES, patience=2)
    early_stopped = fits["hasty"]
    assert (
        len(early_stopped.errors)
        == early_stopped.n_best + 2
        < len(fits["slow"].errors)
        == 8
    )

    best_models = (
        replace(model, trees=model.trees[:-2])
        for model in early_stopped.models.values()
    )
    expected = np.mean(
        [collect_predictions(model, df) for model in best_models], axis=0
    )
    np.testing.assert_allclose(
        collect_predictions(early_stopped.averaged(), df), expected
    )
    curves = build_error_curves(spark, fits).collect()
    assert all(
        row.lowest_fold_error < row.error < row.highest_fold_error for row in curves
    )
    assert [row.error for row in curves if row.is_best] == [
        min(f.errors) for f in fits.values()
    ]


def test_single_non_empty_fold_raises(spark):
    df = create_labelled_df(
        spark, [(1.0, 0.0, 2.0), (2.0, None, 3.0), (3.0, 1.0, None)], ["x", "fold"]
    )
    with pytest.raises(ValueError, match="at least two folds"):
        fit_folds(df, PRESETS, ["x"])


def test_job_recovers_from_interrupted_write_with_consistent_outputs(
    spark, odd_dir, tmp_path
):
    def create_ensemble(n_trees):
        presets = {
            name: replace(params, trees=n_trees)
            for name, params in HISTOGRAM_MODELS.items()
        }
        return FoldEnsemble(
            TableReader(spark, odd_dir), str(tmp_path), presets, n_folds=3
        )

    create_ensemble(2).fit()
    model = create_ensemble(2).model()
    with stopped_at_write(2):
        create_ensemble(1).fit()
    mtimes = get_parquet_mtimes(tmp_path)
    job = create_ensemble(2)
    job.fit()
    assert get_parquet_mtimes(tmp_path) == mtimes and job.model() == model

    oof_by_model = job.out_of_fold().toPandas().groupby("model")
    errors = {
        name: rmspe(pdf["target"], pdf["prediction"]) for name, pdf in oof_by_model
    }
    assert {
        r.model: r.error for r in job.curves().collect() if r.is_best
    } == pytest.approx(errors)
    assert (
        oof_by_model.get_group("deep").groupby("time_id")["fold"].nunique() == 1
    ).all()
    assert job.submit().count() == TableReader(spark, odd_dir).scoring_keys().count()


@pytest.mark.slow
def test_out_of_fold_predictions_exceed_min_r2_on_medium_dataset(
    spark, medium_dir, tmp_path
):
    best_rows = (
        cross_validated_trees(spark, medium_dir, str(tmp_path))
        .where("is_best")
        .collect()
    )
    assert {row.model for row in best_rows} == {"deep", "light"} and all(
        r.n_trees > 1 for r in best_rows
    )
    oof_pdf = (
        FoldEnsemble(TableReader(spark, medium_dir), str(tmp_path))
        .out_of_fold()
        .toPandas()
    )
    assert all(
        r2(pdf["target"], pdf["prediction"]) > 0.3
        for _, pdf in oof_pdf.groupby("model")
    )
