"""Holdout evaluation, cross-validation and hyperparameter tuning."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotevane.functions.metrics import r2_score, rmspe, round_metric
from quotevane.models.learners import QUICK, SEED, BoostingParams, fit_boosting, predict
from quotevane.operators.joins import union_all, union_tagged
from quotevane.operators.missing import fill_missing
from quotevane.operators.splits import HOLDOUT_SHARE, ordered_split, with_period_folds
from quotevane.runtime import checkpoint, map_concurrently, create_small_dataframe
from quotevane.schemas import BUCKET_KEY


@dataclass(frozen=True)
class Holdout:
    """Labelled rows split into a training set and a holdout set."""

    fitting: DataFrame
    held_out: DataFrame


def split_holdout(
    train_df: DataFrame, holdout_fraction: float = HOLDOUT_SHARE
) -> Holdout:
    """Hold out the last buckets. Unlabelled rows count towards the split point, then are dropped."""
    ordered = ordered_split(train_df.drop("row_position"), holdout_fraction)
    labelled = checkpoint(ordered.dropna(subset=["target"]))
    is_train = F.col("split") == "train"
    return Holdout(
        fitting=labelled.filter(is_train).drop("split"),
        held_out=labelled.filter(~is_train).drop("split"),
    )


def predict_buckets(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Return the label and prediction for each distinct bucket."""
    return predict(model, df).select(*BUCKET_KEY, "target", "prediction").distinct()


def score_models(models: Mapping[str, PipelineModel], holdout: Holdout) -> DataFrame:
    """Compute R2 and RMSPE for each model on the same holdout set."""
    predictions = {
        name: predict(model, holdout.held_out) for name, model in models.items()
    }
    return score_predictions(predictions, holdout)


def score_predictions(
    predictions: Mapping[str, DataFrame], holdout: Holdout
) -> DataFrame:
    """Compute R2 and RMSPE from each model's ``prediction`` column on the holdout set."""
    metrics = [
        F.lit(holdout.fitting.count()).cast("long").alias("n_train"),
        F.count("*").alias("n_holdout"),
        round_metric(r2_score("target", "prediction")).alias("r2"),
        round_metric(rmspe("target", "prediction")).alias("rmspe"),
    ]
    return union_tagged(
        "model", {name: df.agg(*metrics) for name, df in predictions.items()}
    )


def compute_boosting_curve(model: PipelineModel, holdout: Holdout) -> DataFrame:
    """Compute train and holdout RMSE per boosting iteration and flag the best iteration."""
    spark = holdout.fitting.sparkSession
    assembler, booster = model.stages

    def compute_rmse_curve(df: DataFrame) -> list[float | None]:
        if df.isEmpty():
            return [None] * booster.getNumTrees
        mse_curve = booster.evaluateEachIteration(
            assembler.transform(fill_missing(df)), "squared"
        )
        return [math.sqrt(mse) for mse in mse_curve]

    train_rmse, holdout_rmse = map_concurrently(
        spark, compute_rmse_curve, [holdout.fitting, holdout.held_out]
    )
    rows = zip(
        range(1, booster.getNumTrees + 1),
        train_rmse,
        holdout_rmse,
        _flag_first_minimum(holdout_rmse),
    )
    schema = "n_trees int, train_rmse double, holdout_rmse double, is_best boolean"
    return create_small_dataframe(spark, rows, schema)


def cross_validate(
    train_df: DataFrame,
    n_folds: int = 5,
    settings: BoostingParams = QUICK,
    seed: int = SEED,
) -> DataFrame:
    """Return out-of-fold predictions for every labelled bucket, with folds grouped by period."""
    labelled = checkpoint(train_df.dropna(subset=["target"]).dropDuplicates(BUCKET_KEY))
    folds_df = checkpoint(with_period_folds(labelled, n_folds))

    def predict_fold(fold: int) -> DataFrame:
        model = fit_boosting(folds_df.filter(F.col("fold") != fold), settings, seed)
        return predict(model, folds_df.filter(F.col("fold") == fold))

    fold_predictions = map_concurrently(
        train_df.sparkSession, predict_fold, range(n_folds)
    )
    return union_all(fold_predictions).select(
        *BUCKET_KEY, "fold", "target", "prediction"
    )


def tune_boosting(
    train_df: DataFrame,
    depths: Sequence[int] = (3, 5, 6),
    rate_percents: Sequence[int] = (10, 30),
    settings: BoostingParams = QUICK,
    seed: int = SEED,
) -> DataFrame:
    """Grid search depth and learning rate, scoring RMSPE on the last 20% of the training rows.

    Ties for the best result are broken by lower depth, then lower learning rate.
    """
    spark = train_df.sparkSession
    inner_split = split_holdout(train_df)
    grid = sorted(product(depths, rate_percents))

    def evaluate_params(params: tuple[int, int]) -> float | None:
        depth, rate_percent = params
        trial_settings = replace(
            settings, depth=depth, learning_rate=rate_percent / 100
        )
        predictions = predict(
            fit_boosting(inner_split.fitting, trial_settings, seed),
            inner_split.held_out,
        )
        return predictions.agg(rmspe("target", "prediction")).first()[0]

    errors = map_concurrently(spark, evaluate_params, grid)
    counts = inner_split.fitting.count(), inner_split.held_out.count()
    rows = (
        (*params, *counts, *result)
        for params, *result in zip(grid, errors, _flag_first_minimum(errors))
    )
    schema = "max_depth int, rate_percent int, n_train long, n_valid long, rmspe double, is_best boolean"
    return create_small_dataframe(spark, rows, schema)


def _flag_first_minimum(errors: Sequence[float | None]) -> list[bool]:
    """Return a mask that is true only at the first minimum, treating ``None`` as infinity."""
    filled_errors = [math.inf if error is None else error for error in errors]
    best_index = filled_errors.index(min(filled_errors))
    return [index == best_index for index in range(len(filled_errors))]
