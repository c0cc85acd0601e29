"""Model training and evaluation. Unless noted otherwise, the last 20% of labels are held out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotevane.jobs.export import ensure_market_data
from quotevane.jobs.fold_ensemble import N_FOLDS, FoldEnsemble
from quotevane.jobs.forecast import load_latest_run, run_forecast, find_pending_splits
from quotevane.jobs.retraining import retrain
from quotevane.jobs.tree_export import explain_submission, export_trees
from quotevane.models import explain, learners, validation
from quotevane.models.audit import audit_models
from quotevane.models.early_stopping import PATIENCE, choose_tree_counts
from quotevane.models.histogram_boosting import HISTOGRAM_MODELS
from quotevane.models.intervals import predict_intervals
from quotevane.models.significance import compare_forecasts
from quotevane.models.validation import Holdout, split_holdout, predict_buckets
from quotevane.operators import bins
from quotevane.operators.baselines import blended_volatility, bucket_volatilities
from quotevane.operators.features import (
    build_scoring_rows,
    build_training_rows,
    with_trade_stats,
)
from quotevane.operators.joins import filter_by_listed_ids
from quotevane.operators.splits import HOLDOUT_SHARE
from quotevane.operators.statistics import TRADE_STATISTICS
from quotevane.runtime import new_work_dir
from quotevane.schemas import BUCKET_KEY, FEATURES
from quotevane.sources.stored import StoredTable
from quotevane.sources.tables import TableReader


def train_and_score(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    seed: int = learners.SEED,
    holdout_share: float = HOLDOUT_SHARE,
    export_folder: str | None = None,
) -> DataFrame:
    """Export the tables in the source file layout, run the forecast and return the submission.

    Only splits with an incomplete feature table in ``folder`` are exported, and only once.
    """
    folder = folder or new_work_dir(spark, "forecast")
    splits = find_pending_splits(spark, folder)
    export_folder = export_folder or f"{folder}/delivery"
    data = ensure_market_data(
        TableReader(spark, data_dir), export_folder, books=splits, listings=splits
    )
    forecast = run_forecast(
        spark, data.folder, folder, seed=seed, holdout_share=holdout_share
    )
    return forecast.submission


def audit_forecast_run(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return metrics and feature importances for a run's saved models.

    Audits the latest completed run in ``folder``, running the forecast first if there is none.
    """
    folder = folder or new_work_dir(spark, "forecast")
    if (run := load_latest_run(spark, folder)) is None:
        train_and_score(spark, data_dir, folder)
        run = load_latest_run(spark, folder)
    audit_table = StoredTable(spark, f"{run.folder}/audit")
    if not audit_table.exists():
        audit_table.replace(audit_models(run.models, run.holdout))
    return audit_table.read()


def retrain_and_promote(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Retrain the light model with late-arriving data and promote it only if it performs better."""
    return retrain(
        TableReader(spark, data_dir), folder or new_work_dir(spark, "retraining")
    )


def forecast_intervals(
    spark: SparkSession, data_dir: str, coverage_percent: int = 90
) -> DataFrame:
    """Return each submitted prediction with a prediction interval (90% coverage by default)."""
    tables = TableReader(spark, data_dir)
    holdout = _load_holdout(spark, data_dir)
    model = learners.fit_boosting(holdout.fitting, learners.LIGHT)
    scoring_df = build_scoring_rows(tables.scoring_keys(), tables.book("test"))
    return predict_intervals(model, holdout.held_out, scoring_df, coverage_percent)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R2 and RMSPE for the deep and light boosted models on the same holdout set."""
    holdout = _load_holdout(spark, data_dir)
    return validation.score_models(learners.fit_models(holdout.fitting), holdout)


def fit_and_export_trees(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    weighting: str = "plain",
    route_missing: bool = False,
) -> DataFrame:
    """Fit regularised and best-first boosted trees with learned null routing; return their nodes.

    Also writes holdout metrics, feature importances and a submission to ``folder``.
    """
    tables = TableReader(spark, data_dir)
    folder = folder or new_work_dir(spark, "trees")
    return export_trees(
        tables, folder, weighting=weighting, route_missing=route_missing
    ).nodes


def shapley_forecasts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    weighting: str = "plain",
    route_missing: bool = False,
) -> DataFrame:
    """Decompose the exported trees' predictions into base values and per-feature Shapley values."""
    tables = TableReader(spark, data_dir)
    folder = folder or new_work_dir(spark, "trees")
    return explain_submission(
        tables, folder, weighting=weighting, route_missing=route_missing
    )


def early_stopped_trees(
    spark: SparkSession,
    data_dir: str,
    weighting: str = "relative",
    patience: int = PATIENCE,
) -> DataFrame:
    """Early-stop histogram models on a validation split; return tree counts and holdout metrics."""
    return choose_tree_counts(
        _load_holdout(spark, data_dir), HISTOGRAM_MODELS, weighting, patience
    )


def cross_validated_trees(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    n_folds: int = N_FOLDS,
    weighting: str = "relative",
    patience: int = PATIENCE,
) -> DataFrame:
    """Return each histogram model's error per boosting round, using folds grouped by period.

    Writes the out-of-fold predictions and the best model's nodes and submission to ``folder``.
    """
    tables = TableReader(spark, data_dir)
    folder = folder or new_work_dir(spark, "folds")
    ensemble = FoldEnsemble(
        tables, folder, n_folds=n_folds, weighting=weighting, patience=patience
    )
    ensemble.fit()
    ensemble.submit()
    return ensemble.curves()


def feature_bins(
    spark: SparkSession, data_dir: str, n_bins: int = bins.MAX_BINS
) -> DataFrame:
    """Split each feature into roughly equal-weight bins, for both squared and relative error."""
    return bins.feature_bins(_load_holdout(spark, data_dir).fitting, n_bins)


def forecast_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for pairwise holdout RMSPE differences of four forecasts."""
    holdout = _load_holdout(spark, data_dir)
    buckets_df = holdout.held_out.drop("row_position").distinct()
    models = learners.fit_models(holdout.fitting)
    for name, model in models.items():
        buckets_df = learners.predict(model, buckets_df).withColumnRenamed(
            "prediction", name
        )
    book_df = filter_by_listed_ids(
        TableReader(spark, data_dir).book(), holdout.held_out, "stock_id"
    )
    baselines = {"naive": F.col("volatility"), "blended": blended_volatility()}
    forecasts_df = buckets_df.join(
        bucket_volatilities(book_df).withColumns(baselines), BUCKET_KEY
    )
    return compare_forecasts(forecasts_df, [*models, *baselines])


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature importances for the deep and light models."""
    models = learners.fit_models(_load_holdout(spark, data_dir).fitting)
    return explain.feature_importance(spark, models)


def explain_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each submitted prediction into a base value and per-feature contributions."""
    tables = TableReader(spark, data_dir)
    model = learners.fit_boosting(
        _load_holdout(spark, data_dir).fitting, learners.LIGHT
    )
    scoring_df = build_scoring_rows(tables.scoring_keys(), tables.book("test"))
    return explain.explain_predictions(model, scoring_df, ["row_id", *BUCKET_KEY])


def deep_trees_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from the deep boosted model."""
    holdout = _load_holdout(spark, data_dir)
    return predict_buckets(
        learners.fit_boosting(holdout.fitting, learners.DEEP), holdout.held_out
    )


def light_trees_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from the light model, which is used for submissions."""
    holdout = _load_holdout(spark, data_dir)
    return predict_buckets(
        learners.fit_boosting(holdout.fitting, learners.LIGHT), holdout.held_out
    )


def relative_error_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from boosted trees trained on RMSPE, the evaluation metric."""
    holdout = _load_holdout(spark, data_dir)
    return predict_buckets(
        learners.fit_for_relative_error(holdout.fitting), holdout.held_out
    )


def forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from a random forest."""
    holdout = _load_holdout(spark, data_dir)
    return predict_buckets(learners.fit_forest(holdout.fitting), holdout.held_out)


def linear_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from a linear model, excluding buckets with missing features."""
    holdout = _load_holdout(spark, data_dir)
    model = learners.fit_linear(holdout.fitting.dropna(subset=FEATURES))
    return predict_buckets(model, holdout.held_out.dropna(subset=FEATURES))


def trade_features_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from boosted trees with trade statistics as extra features."""
    training_df = with_trade_stats(
        _load_training_rows(spark, data_dir), TableReader(spark, data_dir).trades()
    )
    holdout = split_holdout(training_df)
    feature_cols = [*FEATURES, *TRADE_STATISTICS]
    model = learners.fit_boosting(
        holdout.fitting, learners.QUICK, features=feature_cols
    )
    return predict_buckets(model, holdout.held_out)


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the light model's error per boosting round to help choose the number of trees."""
    holdout = _load_holdout(spark, data_dir)
    model = learners.fit_boosting(holdout.fitting, learners.LIGHT)
    return validation.compute_boosting_curve(model, holdout)


def tune_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate tree depths and learning rates on a validation split of the training set."""
    return validation.tune_boosting(_load_holdout(spark, data_dir).fitting)


def cross_validated_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold prediction for every label, using five folds grouped by period."""
    return validation.cross_validate(_load_training_rows(spark, data_dir))


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TableReader(spark, data_dir)
    return build_training_rows(tables.targets(), tables.book())


def _load_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    return split_holdout(_load_training_rows(spark, data_dir))
