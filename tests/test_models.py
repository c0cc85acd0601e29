"""Test model training, validation and explanations on synthetic data with a known signal."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotevane.models import explain, learners, validation
from quotevane.models.audit import audit_models
from quotevane.models.intervals import predict_intervals
from quotevane.models.learners import BoostingParams, predict
from quotevane.schemas import FEATURES
from tests.compare import assert_same_rows, r2, rmspe
from tests.made_up import table

SMALL_BOOSTING_PARAMS = BoostingParams(
    trees=6, depth=3, learning_rate=0.3, min_leaf_rows=5
)
LABELLED_SCHEMA = "stock_id long, time_id long, " + ", ".join(
    f"{c} double" for c in ["target", *FEATURES]
)


@pytest.fixture(scope="module")
def values():
    """Generate features and labels driven by feature 0 and, less so, 2. The last feature is constant."""
    rng = np.random.default_rng(5)
    features = rng.uniform(0.1, 1, (500, 9))
    features[:, -1] = 0.5
    targets = (3 * features[:, 0] + features[:, 2]) * rng.lognormal(0, 0.15, 500) / 1000
    return features, targets


@pytest.fixture(scope="module")
def training(spark, values):
    rows = [
        (i // 20, 7 * (i % 20), target, *row)
        for i, (row, target) in enumerate(zip(*values))
    ]
    return table(spark, LABELLED_SCHEMA, rows)


@pytest.fixture(scope="module")
def holdout(spark, training):
    """Split the training rows plus edge cases: null and zero labels, null features, duplicates."""
    edge_cases = [(3, 1, None, *[0.5] * 9), (3, 2, 0.0, *[0.1] * 8, 0.5)]
    edge_cases += [(99, 1, 0.002, *[None] * 9)] * 3
    return validation.split_holdout(
        training.union(table(spark, LABELLED_SCHEMA, edge_cases))
    )


@pytest.fixture(scope="module")
def model(holdout):
    return learners.fit_boosting(holdout.fitting, SMALL_BOOSTING_PARAMS)


def outcomes(model, df):
    result = predict(model, df).toPandas()
    return result["target"].to_numpy(), result["prediction"].to_numpy()


def test_unlabelled_rows_are_dropped_after_split(holdout):
    assert (holdout.fitting.count(), holdout.held_out.count()) == (403, 101)


def test_scores_match_predictions(model, holdout):
    targets, predictions = outcomes(model, holdout.held_out)
    (score,) = validation.score_models({"small": model}, holdout).collect()
    assert score[:3] == ("small", 403, 101)
    assert score.r2 == pytest.approx(r2(targets, predictions), abs=1e-6)
    assert score.rmspe == pytest.approx(rmspe(targets, predictions), abs=1e-6)
    assert score.r2 > 0.6
    assert validation.predict_buckets(model, holdout.held_out).count() == 99


def test_residual_correction_is_scaled_by_learning_rate(spark):
    # Two sequential stumps: the first fits the large effect, the second the small one.
    data = [
        (0, 0, 10.0 * a + b, a, b, *[0.0] * 7) for a in (-1.0, 1.0) for b in (-1.0, 1.0)
    ]
    params = BoostingParams(trees=2, depth=1, learning_rate=0.3, min_leaf_rows=1)
    data = table(spark, LABELLED_SCHEMA, data)
    _, predictions = outcomes(learners.fit_boosting(data, params), data)
    assert sorted(predictions) == pytest.approx([-10.3, -9.7, 9.7, 10.3])


def test_fit_is_independent_of_partitioning(model, holdout):
    refit_model = learners.fit_boosting(
        holdout.fitting.repartition(7), SMALL_BOOSTING_PARAMS
    )
    assert refit_model.stages[-1].toDebugString.splitlines()[1:] == (
        model.stages[-1].toDebugString.splitlines()[1:]
    )


def test_fit_raises_on_empty_input(training):
    with pytest.raises(ValueError, match="no labelled rows"):
        learners.fit_boosting(training.limit(0))


def test_sample_weighting_lowers_relative_error(model, holdout):
    weighted_model = learners.fit_for_relative_error(
        holdout.fitting, SMALL_BOOSTING_PARAMS
    )
    assert rmspe(*outcomes(weighted_model, holdout.fitting)) < rmspe(
        *outcomes(model, holdout.fitting)
    )


def test_forest_predictions_stay_within_training_label_range(holdout):
    targets, predictions = outcomes(
        learners.fit_forest(holdout.fitting), holdout.held_out
    )
    min_target, max_target = holdout.fitting.agg(
        F.min("target"), F.max("target")
    ).first()
    assert min_target <= predictions.min() and predictions.max() <= max_target
    assert r2(targets, predictions) > 0.6


@pytest.mark.parametrize("n_rows", [500, 5])
@pytest.mark.parametrize(
    "second_feature", ["bas", "2 * log_return1"], ids=["plain", "collinear"]
)
def test_linear_model_matches_least_squares(training, n_rows, second_feature):
    df = training.limit(n_rows).withColumn("bas", F.expr(second_feature))
    result = predict(learners.fit_linear(df), df).toPandas()
    design_matrix = np.column_stack([np.ones(n_rows), result[FEATURES]])
    expected = design_matrix @ np.linalg.lstsq(design_matrix, result["target"])[0]
    np.testing.assert_allclose(result["prediction"], expected, atol=1e-9)


def test_importance_ranks_informative_features_highest(spark, model):
    rows = explain.feature_importance(spark, {"small": model}).collect()
    assert [(row.feature_position, row.feature) for row in rows] == list(
        enumerate(FEATURES, 1)
    )
    scores = [row.importance_score for row in rows]
    assert sum(scores) == pytest.approx(1)
    assert list(np.argsort(scores)[-2:]) == [2, 0] and scores[-1] == 0


def test_base_value_and_contributions_sum_to_prediction(model, holdout):
    explained_df = explain.explain_predictions(
        model, holdout.held_out, ["row_position"]
    )
    result = explained_df.join(holdout.held_out, "row_position").toPandas()
    contributions = result[[f"contribution_{name}" for name in FEATURES]]
    assert len(result) == 101
    np.testing.assert_allclose(
        result["base_value"], result["base_value"][0], rtol=1e-12
    )
    totals = result["base_value"] + contributions.sum(axis=1)
    np.testing.assert_allclose(totals, result["prediction"])
    assert result["contribution_log_return1"].corr(result["log_return1"]) > 0.9
    assert (contributions.iloc[:, -1] == 0).all()


def test_boosting_curve_decreases_and_ends_at_full_model_rmse(model, holdout):
    curve = validation.compute_boosting_curve(model, holdout).toPandas()
    targets, predictions = outcomes(model, holdout.held_out)
    assert list(curve["n_trees"]) == [1, 2, 3, 4, 5, 6]
    assert curve["train_rmse"].is_monotonic_decreasing
    final_rmse = np.sqrt(np.mean((targets - predictions) ** 2))
    assert curve["holdout_rmse"].iloc[-1] == pytest.approx(final_rmse)
    assert list(curve.index[curve["is_best"]]) == [curve["holdout_rmse"].idxmin()]


def test_cross_validation_has_no_label_leakage(training):
    def predict_out_of_fold(df):
        result = validation.cross_validate(
            df, n_folds=3, settings=SMALL_BOOSTING_PARAMS
        )
        return result.orderBy("stock_id", "time_id").toPandas()

    original = predict_out_of_fold(training.union(training.limit(9)))
    in_first_fold = F.col("time_id") % 21 == 0
    perturbed = predict_out_of_fold(
        training.withColumn(
            "target", F.when(in_first_fold, 1.0).otherwise(F.col("target"))
        )
    )
    assert len(original) == 500
    assert (original["fold"] == original["time_id"] // 7 % 3).all()
    assert r2(original["target"], original["prediction"]) > 0.6
    assert (
        (original["prediction"] == perturbed["prediction"]) == (original["fold"] == 0)
    ).all()


def test_tuning_scores_each_trial_on_inner_holdout(holdout):
    trials = validation.tune_boosting(
        holdout.fitting, (3, 1), (30,), SMALL_BOOSTING_PARAMS
    ).collect()
    inner_split = validation.split_holdout(holdout.fitting)
    expected = rmspe(
        *outcomes(
            learners.fit_boosting(inner_split.fitting, SMALL_BOOSTING_PARAMS),
            inner_split.held_out,
        )
    )
    assert [trial[:4] for trial in trials] == [(1, 30, 322, 81), (3, 30, 322, 81)]
    assert trials[1].rmspe == pytest.approx(expected)
    assert [trial for trial in trials if trial.is_best] == [
        min(trials, key=lambda t: t.rmspe)
    ]


def test_fit_models_checkpoints_training_data_once(holdout):
    presets = {"stump": BoostingParams(1, 1, 0.3), "tree": BoostingParams(1, 2, 0.3)}
    with patch.object(
        learners, "checkpoint", wraps=learners.checkpoint
    ) as checkpoint_spy:
        assert list(learners.fit_models(holdout.fitting, presets)) == list(presets)
    assert checkpoint_spy.call_count == 1


def test_permutation_lowers_r2_only_for_used_features(model, holdout):
    result = audit_models({"small": model}, holdout)
    audit = result.toPandas().set_index("feature")
    assert (
        audit["shuffled_r2"].idxmin() == FEATURES[0] and audit["shuffled_r2"].min() < 0
    )
    unused_features = audit[audit["importance_score"] == 0]
    assert FEATURES[-1] in unused_features.index
    np.testing.assert_allclose(
        unused_features["shuffled_r2"], unused_features["r2"], atol=1e-6
    )
    repartitioned_holdout = validation.Holdout(
        holdout.fitting, holdout.held_out.repartition(5)
    )
    assert_same_rows(audit_models({"small": model}, repartitioned_holdout), result)


def test_intervals_use_exact_order_statistics_and_require_enough_buckets(
    model, holdout
):
    scoring_df = holdout.fitting.withColumn(
        "row_id", F.col("row_position").cast("string")
    )
    holdout_pdf = validation.predict_buckets(model, holdout.held_out).toPandas()
    ratios = np.sort(holdout_pdf["target"] / holdout_pdf["prediction"])
    result = (
        predict_intervals(model, holdout.held_out, scoring_df)
        .join(scoring_df, "row_id")
        .toPandas()
    )
    calibration = result[["n_calibration", "low_ratio", "high_ratio"]].drop_duplicates()
    assert calibration.to_numpy().tolist() == [[99, ratios[4], ratios[-5]]]
    assert (
        result["target"].between(result["lower_bound"], result["upper_bound"]).mean()
        > 0.85
    )

    for row in predict_intervals(
        model, holdout.held_out.limit(18), scoring_df.limit(2)
    ).collect():
        assert row[2:] == (None, None, 18, None, None)
