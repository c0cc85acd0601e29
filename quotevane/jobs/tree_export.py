"""Fit histogram-based boosted trees and export them as a plain table of nodes.

Scores, importances and the submission are all computed from the stored nodes, which shows that the
table fully describes the model and can be served without this library. Training checkpoints its
trees periodically, so an interruption loses only the most recent ones.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotevane.jobs.forecast import (
    load_or_build_scoring_table,
    load_or_build_training_table,
)
from quotevane.jobs.submission import write_submission
from quotevane.models.histogram_boosting import HISTOGRAM_MODELS, BoostedTrees, Booster
from quotevane.models.shapley import with_shapley_values
from quotevane.models.tree_growth import TreeBoostingParams
from quotevane.models.validation import Holdout, split_holdout, score_predictions
from quotevane.operators.joins import union_tagged
from quotevane.runtime import checkpoint, map_concurrently, run_concurrently
from quotevane.schemas import FEATURES, MISSING_FEATURE
from quotevane.sources import files
from quotevane.sources.csv_files import write_csv
from quotevane.sources.manifests import compute_table_fingerprint
from quotevane.sources.stored import StoredTable
from quotevane.sources.tables import TableReader

logger = logging.getLogger(__name__)

_TREES_PER_SAVE = 20


class StoredTrees:
    """A Parquet table of tree nodes, with each model's base value in the commit metadata."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path)

    def exists(self, label: str | None = None) -> bool:
        """Return whether models have been fully saved, under ``label`` if one is given."""
        return self._table.exists() if label is None else self._table.just_wrote(label)

    def save(
        self, models: Mapping[str, BoostedTrees], label: str | None = None
    ) -> None:
        """Save the models, overwriting any existing ones."""
        nodes = {name: model.nodes(self._table.spark) for name, model in models.items()}
        metadata = {
            name: {"features": m.features, "base": m.base} for name, m in models.items()
        }
        self._table.replace(
            union_tagged("model", nodes).coalesce(1), label, models=metadata
        )

    def nodes(self) -> DataFrame:
        """Return one row per ``model``, ``tree`` and ``node``."""
        return self._table.read()

    def load(self) -> dict[str, BoostedTrees]:
        """Rebuild the models from their stored nodes."""
        return {
            name: BoostedTrees.from_nodes(
                self.nodes().filter(F.col("model") == name), **metadata
            )
            for name, metadata in self._table.latest().notes["models"].items()
        }


@dataclass(frozen=True)
class TreeExport:
    """The stored nodes, and the folder with the scores, importances and submission as CSV."""

    nodes: DataFrame
    folder: str


def export_trees(
    tables: TableReader,
    folder: str,
    presets: Mapping[str, TreeBoostingParams] = HISTOGRAM_MODELS,
    *,
    submit: str = "light",
    weighting: str = "plain",
    route_missing: bool = False,
) -> TreeExport:
    """Fit and save the models, evaluate them on the holdout, and write a submission for one.

    A rerun reuses the feature tables in ``folder``, and the nodes unless a parameter changed, and
    writes new reports. The scoring table encodes missing features as a sentinel below every split
    threshold; ``route_missing`` makes them follow the default direction learnt for nulls instead.
    """
    if submit not in presets:
        raise ValueError(
            f"cannot submit {submit!r}: the models are {', '.join(presets)}"
        )
    spark = tables.spark
    tree_store = StoredTrees(tables.spark, f"{folder}/nodes")
    holdout, scoring = _prepare_feature_tables(tables, folder, route_missing)
    cache_key = repr(
        (dict(presets), _training_fingerprint(holdout.fitting, FEATURES, weighting))
    )
    if not tree_store.exists(cache_key):
        fitted = fit_with_checkpoints(
            holdout.fitting, f"{folder}/fits", presets, weighting=weighting
        )
        tree_store.save(fitted, cache_key)

    models = tree_store.load()
    importances = compute_split_importances(tree_store.nodes())
    holdout_predictions = {
        name: model.predict(holdout.held_out) for name, model in models.items()
    }
    scores = checkpoint(score_predictions(holdout_predictions, holdout))
    for score in scores.collect():
        logger.info(
            "Holdout of the %s trees: R2 %s, RMSPE %s",
            score.model,
            score.r2,
            score.rmspe,
        )
    predictions = (
        models[submit].predict(scoring).withColumnRenamed("prediction", "target")
    )

    report_dir = (
        f"{folder}/reports/{len(files.list_names(spark, f'{folder}/reports')):08}"
    )
    run_concurrently(
        spark,
        partial(write_csv, scores, f"{report_dir}/scores.csv", single_file=True),
        partial(
            write_csv, importances, f"{report_dir}/importances.csv", single_file=True
        ),
        partial(write_submission, predictions, scoring, f"{report_dir}/submission.csv"),
    )
    logger.info("Wrote the scores, importances and submission to %s", report_dir)
    return TreeExport(tree_store.nodes(), report_dir)


def explain_submission(
    tables: TableReader,
    folder: str,
    presets: Mapping[str, TreeBoostingParams] = HISTOGRAM_MODELS,
    *,
    submit: str = "light",
    weighting: str = "plain",
    route_missing: bool = False,
) -> DataFrame:
    """Compute Shapley values for the predictions ``export_trees`` submits with these arguments.

    Only the submitted model is fitted, and its checkpoints are shared with exports to ``folder``.
    """
    holdout, scoring = _prepare_feature_tables(tables, folder, route_missing)
    selected_presets = {submit: presets[submit]}
    models = fit_with_checkpoints(
        holdout.fitting, f"{folder}/fits", selected_presets, weighting=weighting
    )
    return with_shapley_values(models[submit], scoring).drop(*FEATURES)


def fit_with_checkpoints(
    rows: DataFrame,
    folder: str,
    presets: Mapping[str, TreeBoostingParams] = HISTOGRAM_MODELS,
    features: Sequence[str] = FEATURES,
    weighting: str = "plain",
) -> dict[str, BoostedTrees]:
    """Fit the models concurrently, resuming each from its checkpoint in ``folder``.

    A rerun may request more or fewer trees. If the rows or any other parameter changed, the model
    is retrained from scratch.
    """
    spark = rows.sparkSession
    booster = Booster(rows, features, weighting)
    fingerprint = _training_fingerprint(rows, features, weighting)

    def fit(name: str) -> BoostedTrees:
        params = presets[name]
        tree_store = StoredTrees(spark, f"{folder}/{name}")
        cache_key = repr((replace(params, trees=0), fingerprint))
        model = (
            tree_store.load()[name]
            if tree_store.exists(cache_key)
            else booster.untrained
        )
        for model, _ in booster.steps(params, model):
            if (
                len(model.trees) % _TREES_PER_SAVE == 0
                or len(model.trees) == params.trees
            ):
                tree_store.save({name: model}, cache_key)
                logger.info(
                    "Stored %d of %d %s trees", len(model.trees), params.trees, name
                )
        return replace(model, trees=model.trees[: params.trees])

    return dict(zip(presets, map_concurrently(spark, fit, presets)))


def compute_split_importances(
    nodes: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute ``n_splits``, ``total_gain`` and ``mean_gain`` per model and feature; 0 if unused."""
    feature_col = F.explode(F.lit(list(features))).alias("feature")
    model_features = nodes.select("model").distinct().select("model", feature_col)
    splits = model_features.join(nodes, ["model", "feature"], "left").groupBy(
        "model", "feature"
    )
    return splits.agg(
        F.count("gain").alias("n_splits"),
        F.zeroifnull(F.sum("gain")).alias("total_gain"),
        F.zeroifnull(F.avg("gain")).alias("mean_gain"),
    )


def _training_fingerprint(
    rows: DataFrame, features: Sequence[str], weighting: str
) -> tuple:
    """Return a fingerprint of the training inputs to store with the model."""
    return (
        list(features),
        weighting,
        compute_table_fingerprint(rows.select(*features, "target")),
    )


def _prepare_feature_tables(
    tables: TableReader, folder: str, route_missing: bool
) -> tuple[Holdout, DataFrame]:
    holdout, scoring = run_concurrently(
        tables.spark,
        lambda: split_holdout(
            load_or_build_training_table(tables, f"{folder}/training_table")
        ),
        lambda: load_or_build_scoring_table(tables, f"{folder}/scoring_table"),
    )
    return holdout, (
        scoring.replace(MISSING_FEATURE, None, FEATURES) if route_missing else scoring
    )
