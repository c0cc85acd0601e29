"""Permutation feature importance (Breiman, 2001) for fitted models."""

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotevane.functions.metrics import r2_score, round_metric
from quotevane.models.explain import feature_importance
from quotevane.models.learners import SEED, predict
from quotevane.models.validation import Holdout, score_models
from quotevane.operators.joins import union_tagged
from quotevane.operators.ordered import add_global_row_number
from quotevane.runtime import checkpoint
from quotevane.schemas import FEATURES


def audit_models(
    models: Mapping[str, PipelineModel], holdout: Holdout, seed: int = SEED
) -> DataFrame:
    """Return holdout metrics, feature importance and ``shuffled_r2`` for each model and feature.

    ``shuffled_r2`` is the R2 after permuting the feature's values across all holdout rows. The
    permutation depends only on the rows and the seed.
    """
    permuted = _permute_each_feature(holdout.held_out, seed)
    predictions = {name: predict(model, permuted) for name, model in models.items()}
    permuted_scores = (
        union_tagged("model", predictions)
        .groupBy("model", "feature")
        .agg(round_metric(r2_score("target", "prediction")).alias("shuffled_r2"))
    )
    return (
        feature_importance(permuted.sparkSession, models)
        .join(score_models(models, holdout), "model")
        .join(permuted_scores, ["model", "feature"], "left")
        .select(
            "model",
            "feature",
            "n_holdout",
            "r2",
            "rmspe",
            "importance_score",
            "shuffled_r2",
        )
    )


def _permute_each_feature(df: DataFrame, seed: int) -> DataFrame:
    """Return one copy of each row per ``feature``, with that feature taken from a paired row.

    Rows are paired by numbering them in original and pseudo-random order and joining on row number.
    """
    ordered, _ = add_global_row_number(df, ["row_position"], "turn", distinct=True)
    feature_values = df.select("row_position", F.struct(*FEATURES).alias("donor"))
    random_order = [F.xxhash64("row_position", F.lit(seed)), "row_position"]
    shuffled, _ = add_global_row_number(
        feature_values, random_order, "turn", distinct=True
    )
    paired = checkpoint(ordered.join(shuffled.select("turn", "donor"), "turn"))

    exploded = paired.withColumn("feature", F.explode(F.lit(FEATURES)))
    permuted_cols = (
        F.when(F.col("feature") == name, F.col("donor")[name])
        .otherwise(F.col(name))
        .alias(name)
        for name in FEATURES
    )
    return exploded.select("feature", "target", *permuted_cols)
