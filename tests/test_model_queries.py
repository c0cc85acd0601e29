"""Test that the full-size model queries reach useful accuracy on unseen buckets."""

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import numpy as np
import pytest

from quotevane.jobs.forecast import load_latest_run
from quotevane.plans import baselines, features_sql, models, streams
from quotevane.schemas import BUCKET_KEY, FEATURES, MISSING_FEATURE
from tests.compare import r2, rmspe, run_sql
from tests.stops import get_parquet_mtimes

pytestmark = pytest.mark.slow

TREE_HOLDOUTS = [
    models.deep_trees_holdout,
    models.light_trees_holdout,
    models.forest_holdout,
    models.relative_error_holdout,
    models.trade_features_holdout,
]
QUERIES = [
    models.retrain_and_promote,
    models.train_and_score,
    models.compare_models,
    models.forecast_significance,
    models.forecast_intervals,
    models.feature_importance,
    models.explain_forecasts,
    models.boosting_curve,
    streams.stream_model_scoring,
    *TREE_HOLDOUTS,
    models.cross_validated_forecast,
    models.tune_boosting,
    models.linear_holdout,
]


@pytest.fixture(scope="module")
def large_run_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("forecast")


@pytest.fixture(scope="module")
def result_of(spark, medium_dir, large_dir, large_run_folder):
    """Run all queries concurrently, since fitting mostly waits, and yield a result getter."""

    def run_query(query, *args):
        return query(spark, *args).toArrow().to_pandas()

    with ThreadPoolExecutor(8) as pool:
        audit_query = models.audit_forecast_run
        futures = {
            audit_query: pool.submit(
                run_query, audit_query, large_dir, str(large_run_folder)
            )
        }
        futures |= {
            query: pool.submit(run_query, query, medium_dir) for query in QUERIES
        }
        yield lambda query: futures[query].result()


@pytest.fixture(scope="module")
def labelled(medium_dir):
    pdf = run_sql(f"{features_sql.TRAINING_TABLE} ORDER BY ALL", medium_dir).to_pandas()
    split_index = 4 * len(pdf) // 5
    return pdf[:split_index].dropna(subset="target"), pdf[split_index:].dropna(
        subset="target"
    )


@pytest.mark.parametrize("query", TREE_HOLDOUTS)
def test_tree_models_predict_every_holdout_bucket(result_of, labelled, query):
    result = result_of(query).sort_values(BUCKET_KEY)
    expected = labelled[1].drop_duplicates(BUCKET_KEY)
    np.testing.assert_array_equal(
        result[[*BUCKET_KEY, "target"]], expected[[*BUCKET_KEY, "target"]]
    )
    assert r2(result["target"], result["prediction"]) > 0.2


def test_linear_baseline_matches_least_squares(result_of, labelled):
    train_pdf, holdout_pdf = (pdf.dropna().assign(one=1.0) for pdf in labelled)
    weights = np.linalg.lstsq(train_pdf[["one", *FEATURES]], train_pdf["target"])[0]
    expected = holdout_pdf.drop_duplicates(BUCKET_KEY)[["one", *FEATURES]] @ weights
    result = result_of(models.linear_holdout).sort_values(BUCKET_KEY)
    np.testing.assert_allclose(result["prediction"], expected, atol=1e-9)


def test_comparison_metrics_match_holdout_predictions(result_of, labelled):
    train_pdf, holdout_pdf = labelled
    scores = result_of(models.compare_models).set_index("model")
    for name, query in {"deep": TREE_HOLDOUTS[0], "light": TREE_HOLDOUTS[1]}.items():
        scored_pdf = holdout_pdf[BUCKET_KEY].merge(result_of(query))
        metrics = [
            metric(scored_pdf["target"], scored_pdf["prediction"])
            for metric in (r2, rmspe)
        ]
        expected = [len(train_pdf), len(holdout_pdf), *metrics]
        assert list(scores.loc[name]) == pytest.approx(expected, abs=1e-6)


def test_relative_error_boosting_lowers_rmspe(result_of):
    unweighted, weighted = map(
        result_of, [models.light_trees_holdout, models.relative_error_holdout]
    )
    errors = [rmspe(pdf["target"], pdf["prediction"]) for pdf in (weighted, unweighted)]
    assert errors[0] < errors[1]


def test_submission_correlates_with_current_volatility(result_of, medium_dir):
    scoring_pdf = run_sql(features_sql.SCORING_TABLE, medium_dir).to_pandas()
    submission = result_of(models.train_and_score)
    assert sorted(submission["row_id"]) == sorted(scoring_pdf["row_id"])
    assert np.isfinite(submission["target"]).all()
    quoted_pdf = submission.merge(
        scoring_pdf[scoring_pdf["log_return2"] != MISSING_FEATURE]
    )
    assert quoted_pdf["target"].rank().corr(quoted_pdf["log_return2"].rank()) > 0.6
    assert 0.5 < quoted_pdf["target"].median() / quoted_pdf["log_return2"].median() < 2


def test_streaming_predictions_and_explanations_match_submission(result_of):
    queries = (
        models.train_and_score,
        streams.stream_model_scoring,
        models.explain_forecasts,
    )
    submission, streamed, explained = (
        result_of(query).sort_values("row_id") for query in queries
    )
    additive_terms = explained.filter(regex="base_value|contribution_")
    np.testing.assert_allclose(streamed["target"], submission["target"])
    np.testing.assert_allclose(additive_terms.sum(axis=1), submission["target"])


def test_feature_importances_sum_to_one(result_of):
    scores = result_of(models.feature_importance).groupby("model")["importance_score"]
    assert scores.size().to_dict() == {"deep": 9, "light": 9}
    assert list(scores.sum()) == pytest.approx([1, 1])


def test_boosting_curve_covers_100_trees(result_of, labelled):
    curve = result_of(models.boosting_curve).sort_values("n_trees")
    assert list(curve["n_trees"]) == list(range(1, 101))
    assert curve["train_rmse"].is_monotonic_decreasing
    assert (
        curve["holdout_rmse"][curve["is_best"]].item()
        < 0.9 * labelled[1]["target"].std()
    )


def test_cross_validation_predicts_every_labelled_bucket(result_of, labelled):
    result = result_of(models.cross_validated_forecast)
    buckets = {
        tuple(bucket) for pdf in labelled for bucket in pdf[BUCKET_KEY].to_numpy()
    }
    assert sorted(map(tuple, result[BUCKET_KEY].to_numpy())) == sorted(buckets)
    assert (result["fold"] == (result["time_id"].rank(method="dense") - 1) % 5).all()
    assert r2(result["target"], result["prediction"]) > 0.2


def test_best_hyperparameters_outperform_mean_baseline(result_of, labelled):
    trials = result_of(models.tune_boosting)
    targets = labelled[0]["target"].to_numpy()
    split_index = 4 * len(targets) // 5
    mean_baseline = np.full(len(targets) - split_index, targets[:split_index].mean())
    assert len(trials) == 6 and (trials["n_train"] == split_index).all()
    assert trials["rmspe"][trials["is_best"]].item() < rmspe(
        targets[split_index:], mean_baseline
    )


def test_baselines_and_models_have_same_holdout_size(result_of, spark, medium_dir):
    scores = baselines.baseline_holdout_metrics(spark, medium_dir).collect()
    assert {score.n_pairs for score in scores} == set(
        result_of(models.compare_models)["n_holdout"]
    )


def test_significance_metrics_match_forecast_queries(result_of, spark, medium_dir):
    forecasts = result_of(models.deep_trees_holdout).rename(
        columns={"prediction": "deep"}
    )
    forecasts = forecasts.merge(
        result_of(models.light_trees_holdout).rename(columns={"prediction": "light"})
    )
    forecasts["row_id"] = [
        f"{stock_id}-{time_id}"
        for stock_id, time_id in forecasts[BUCKET_KEY].to_numpy()
    ]
    baseline_queries = {
        "naive": baselines.naive_forecast,
        "blended": baselines.blended_forecast,
    }
    for name, query in baseline_queries.items():
        forecasts = forecasts.merge(
            query(spark, medium_dir).toDF("row_id", name).toPandas()
        )
    forecasts, result = forecasts.query("target != 0"), result_of(
        models.forecast_significance
    )
    assert len(result) == 6
    for pair in result.itertuples():
        errors = [
            rmspe(forecasts["target"], forecasts[name])
            for name in (pair.model_a, pair.model_b)
        ]
        assert [pair.rmspe_a, pair.rmspe_b] == pytest.approx(errors)
        assert (pair.n_buckets, pair.n_periods) == (
            len(forecasts),
            forecasts["time_id"].nunique(),
        )
        assert (
            pair.model_a < pair.model_b
            and pair.lower_bound < pair.difference < pair.upper_bound
        )


def test_intervals_are_calibrated_on_light_model_holdout(result_of):
    holdout_pdf = result_of(models.light_trees_holdout).query("prediction > 0")
    ratios = np.sort(holdout_pdf["target"] / holdout_pdf["prediction"])
    k = (len(ratios) + 1) // 20
    result = result_of(models.forecast_intervals).merge(
        result_of(models.train_and_score)
    )
    np.testing.assert_allclose(result["prediction"], result["target"])
    np.testing.assert_allclose(result["lower_bound"], result["target"] * ratios[k - 1])
    np.testing.assert_allclose(result["upper_bound"], result["target"] * ratios[-k])
    assert 0.3 < ratios[k - 1] < 1 < ratios[-k] < 3


def test_retrained_model_is_evaluated_against_light_model(result_of):
    result = result_of(models.retrain_and_promote)
    joined_pdf = result.merge(result_of(models.light_trees_holdout), on=BUCKET_KEY)
    # Late snapshots change the features, and therefore the predictions, of only some buckets.
    assert (
        np.isclose(
            joined_pdf["old_prediction"], joined_pdf["prediction"], atol=0
        ).mean()
        > 0.5
    )
    old_preds, new_preds = (
        result[f"{version}_prediction"] for version in ("old", "new")
    )
    assert min(r2(result["target"], old_preds), r2(result["target"], new_preds)) > 0.2
    assert set(result["promoted"]) == {
        rmspe(result["target"], new_preds) < rmspe(result["target"], old_preds)
    }


def test_both_models_are_accurate_with_at_least_10k_training_rows(
    result_of, spark, large_run_folder
):
    audit = result_of(models.audit_forecast_run)
    assert (
        load_latest_run(spark, str(large_run_folder)).holdout.fitting.count() >= 10_000
    )
    assert len(audit) == 18 and (audit["r2"] > 0.4).all()
    light_audit = audit.query("model == 'light'")
    assert light_audit["shuffled_r2"].min() + 0.02 <= min(
        light_audit["r2"].min(), light_audit["shuffled_r2"].max()
    )


def test_restart_skips_book_copy_and_audit_does_not_refit(
    result_of, spark, large_dir, large_run_folder
):
    run_dir = str(large_run_folder)
    first_audit = result_of(models.audit_forecast_run)
    mtimes_before = get_parquet_mtimes(large_run_folder / "delivery")
    saved_run = load_latest_run(spark, run_dir)
    with patch(
        "quotevane.jobs.forecast.fit_models", return_value=saved_run.models
    ) as mock_fit:
        models.train_and_score(spark, large_dir, run_dir)
        second_audit = models.audit_forecast_run(
            spark, f"{run_dir}/no-inputs", run_dir
        ).toPandas()
    assert (
        mock_fit.call_count == 1
        and load_latest_run(spark, run_dir).folder != saved_run.folder
    )
    assert get_parquet_mtimes(large_run_folder / "delivery") == mtimes_before
    assert len(second_audit.merge(first_audit)) == 18
