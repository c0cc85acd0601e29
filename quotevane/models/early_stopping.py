"""Early stopping on a validation set to select the number of trees."""

from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from quotevane.models.histogram_boosting import BoostedTrees, Booster
from quotevane.models.tree_growth import TreeBoostingParams
from quotevane.models.validation import Holdout, split_holdout, score_predictions
from quotevane.runtime import map_concurrently, create_small_dataframe

PATIENCE = 10


@dataclass(frozen=True)
class EarlyStoppingResult:
    """The model truncated to its best round, and the validation error after every round."""

    model: BoostedTrees
    errors: Sequence[float]


def fit_with_early_stopping(
    booster: Booster,
    settings: TreeBoostingParams,
    validation_df: DataFrame,
    patience: int = PATIENCE,
) -> EarlyStoppingResult:
    """Add trees until the validation error has not improved for ``patience`` consecutive rounds.

    Trains at most ``settings.trees`` trees. Ties are broken in favour of the smallest model.
    """
    if min(patience, settings.trees) < 1:
        raise ValueError("the patience and the number of trees must be at least 1")
    errors = []
    with closing(booster.steps(settings, watched=validation_df)) as steps:
        for model, error in steps:
            errors.append(error)
            n_best = errors.index(min(errors)) + 1
            if len(errors) - n_best >= patience:
                break
    return EarlyStoppingResult(replace(model, trees=model.trees[:n_best]), errors)


def choose_tree_counts(
    holdout: Holdout,
    presets: Mapping[str, TreeBoostingParams],
    weighting: str,
    patience: int = PATIENCE,
) -> DataFrame:
    """Return each model's best ``n_trees``, ``n_grown``, ``validation_error`` and holdout scores.

    Early stopping validates on the last 20% of the training rows to avoid leaking the holdout set.
    """
    spark = holdout.fitting.sparkSession
    inner_split = split_holdout(holdout.fitting)
    booster = Booster(inner_split.fitting, weighting=weighting)

    def fit(settings: TreeBoostingParams) -> EarlyStoppingResult:
        return fit_with_early_stopping(
            booster, settings, inner_split.held_out, patience
        )

    results = dict(zip(presets, map_concurrently(spark, fit, presets.values())))
    tree_counts_df = create_small_dataframe(
        spark,
        (
            (name, len(r.model.trees), len(r.errors), min(r.errors))
            for name, r in results.items()
        ),
        "model string, n_trees int, n_grown int, validation_error double",
    )
    predictions = {
        name: r.model.predict(holdout.held_out) for name, r in results.items()
    }
    scores_df = score_predictions(
        predictions, Holdout(inner_split.fitting, holdout.held_out)
    )
    return tree_counts_df.join(scores_df, "model")
