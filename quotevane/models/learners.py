"""Regression models: gradient-boosted trees, a random forest and a linear baseline.

Each is trained on the cluster with MLlib and returned as a two-stage ``PipelineModel`` containing
the feature assembler and the regressor.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotevane.functions.numeric import square
from quotevane.operators.missing import fill_missing
from quotevane.runtime import checkpoint, map_concurrently
from quotevane.schemas import FEATURES

SEED = 42

# Tree training runs one job per tree level. Below the minimum, task launch overhead dominates.
# Above the maximum, a task's binned rows no longer stay in memory between levels.
_MIN_TASK_ROWS = 4_000
_MAX_TASK_ROWS = 500_000


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient-boosted regression trees with squared loss."""

    trees: int
    depth: int
    learning_rate: float
    min_leaf_rows: int = 20
    bins: int = 255


DEEP = BoostingParams(trees=100, depth=6, learning_rate=0.3, min_leaf_rows=1, bins=256)
LIGHT = BoostingParams(trees=100, depth=5, learning_rate=0.1)
COMPARED_MODELS = {"deep": DEEP, "light": LIGHT}
# Fewer trees and a higher learning rate, for experiments that fit many models.
QUICK = BoostingParams(trees=25, depth=4, learning_rate=0.3)


def fit_boosting(
    rows: DataFrame,
    settings: BoostingParams = LIGHT,
    seed: int = SEED,
    features: Sequence[str] = FEATURES,
) -> PipelineModel:
    """Fit gradient-boosted trees to predict ``target``."""
    return _fit(
        repartition_evenly(fill_missing(rows, features)),
        _build_gbt_regressor(settings, seed),
        features,
    )


def fit_models(
    rows: DataFrame,
    presets: Mapping[str, BoostingParams] = COMPARED_MODELS,
    seed: int = SEED,
) -> dict[str, PipelineModel]:
    """Fit one boosted model per preset concurrently, preparing the training data only once."""
    train_df = repartition_evenly(fill_missing(rows))
    boosters = [_build_gbt_regressor(settings, seed) for settings in presets.values()]
    models = map_concurrently(
        rows.sparkSession, lambda booster: _fit(train_df, booster), boosters
    )
    return dict(zip(presets, models))


def fit_for_relative_error(
    rows: DataFrame, settings: BoostingParams = QUICK, seed: int = SEED
) -> PipelineModel:
    """Fit gradient-boosted trees that minimise RMSPE on ``target``.

    Squared relative error equals squared error weighted by ``1 / target**2``.
    """
    weighted_df = rows.filter(F.col("target") != 0).withColumn(
        "weight", square(1 / F.col("target"))
    )
    booster = _build_gbt_regressor(settings, seed).setWeightCol("weight")
    return _fit(repartition_evenly(fill_missing(weighted_df)), booster)


def fit_forest(
    rows: DataFrame, trees: int = 50, depth: int = 8, seed: int = SEED
) -> PipelineModel:
    """Fit a random forest to predict ``target``."""
    forest = RandomForestRegressor(
        labelCol="target",
        numTrees=trees,
        maxDepth=depth,
        maxBins=64,
        minInstancesPerNode=5,
        seed=seed,
    )
    return _fit(repartition_evenly(fill_missing(rows)), forest)


def fit_linear(rows: DataFrame) -> PipelineModel:
    """Fit ordinary least squares to predict ``target``. Features must have no missing values."""
    # tol and maxIter only apply when collinear features cause the direct solver to fail.
    regression = LinearRegression(
        labelCol="target", solver="normal", tol=1e-15, maxIter=1_000
    )
    return _fit(repartition_evenly(rows), regression)


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model to a new directory that ``PipelineModel.load`` can read."""
    model.write().session(spark).save(path)


def get_feature_names(model: PipelineModel) -> list[str]:
    """Return the model's input column names, in order."""
    return model.stages[0].getInputCols()


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add a ``prediction`` column, imputing missing features the same way as in training."""
    return model.transform(fill_missing(rows, get_feature_names(model))).drop(
        "features"
    )


def _build_gbt_regressor(settings: BoostingParams, seed: int) -> GBTRegressor:
    return GBTRegressor(
        labelCol="target",
        lossType="squared",
        maxIter=settings.trees,
        maxDepth=settings.depth,
        # MLlib fits each tree to twice the residual, so the step size is half the learning rate.
        stepSize=settings.learning_rate / 2,
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=settings.bins,
        seed=seed,
    )


def _fit(
    rows: DataFrame, regressor: Estimator, features: Sequence[str] = FEATURES
) -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return Pipeline(stages=[assembler, regressor]).fit(rows)


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Repartition to a suitable partition size, deterministically so training is reproducible."""
    n_rows = rows.count()
    if n_rows == 0:
        raise ValueError("there are no labelled rows to fit a model on")
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    min_partitions = math.ceil(n_rows / _MAX_TASK_ROWS)
    max_partitions = math.ceil(n_rows / _MIN_TASK_ROWS)
    n_partitions = max(min_partitions, min(parallelism, max_partitions))
    return checkpoint(
        rows.repartition(n_partitions, *rows.columns).sortWithinPartitions(
            *rows.columns
        )
    )
