"""Cross-validation for boosted trees that trains all folds and presets in shared passes.

Fitting each fold and preset separately would bin, cache and scan the data once per model. Instead,
the rows are binned once. Each block holds the bins for rows of one fold, plus residuals for every
model. All models train in lockstep: in each pass a block contributes to the histograms of the
models that train on its fold, and after each tree to the errors of the models that hold it out.

Candidate thresholds are computed from all folds. Base values, splits and leaf values use only each
model's training folds.
"""

from collections.abc import Iterable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from statistics import fmean
from typing import NamedTuple, Self

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotevane.models.blocks import Block, CachedBlocks, build_binned_blocks
from quotevane.models.early_stopping import PATIENCE
from quotevane.models.histogram_boosting import (
    BoostedTrees,
    compute_candidate_thresholds,
    error_of,
)
from quotevane.models.learners import repartition_evenly
from quotevane.models.tree_growth import (
    PartialTree,
    Node,
    Tree,
    TreeBoostingParams,
    grow_trees,
)
from quotevane.operators.bins import with_weights
from quotevane.operators.joins import union_all
from quotevane.runtime import create_small_dataframe
from quotevane.schemas import FEATURES

_CURVE_SCHEMA = (
    "model string, n_trees int, error double, lowest_fold_error double, "
    "highest_fold_error double, is_best boolean"
)


@dataclass(frozen=True)
class FoldFits:
    """Cross-validation results for one preset, with ``models`` keyed by held-out fold.

    For each boosting round, ``losses`` holds every model's held-out loss and row count.
    """

    models: Mapping[int, BoostedTrees]
    losses: Sequence[np.ndarray]

    @property
    def errors(self) -> list[float]:
        """The pooled out-of-fold error after each boosting round."""
        return [error_of(fold_losses.sum(axis=0)) for fold_losses in self.losses]

    @property
    def n_best(self) -> int:
        """The smallest number of trees that achieves the lowest error."""
        return int(np.argmin(self.errors)) + 1

    def predict_out_of_fold(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` from the best round of the model that held out each row's ``fold``."""
        models = self._at_best().items()
        return union_all(
            model.predict(rows.filter(F.col("fold") == fold)) for fold, model in models
        )

    def averaged(self) -> BoostedTrees:
        """Average the fold models at the best round into one model to store, serve or explain."""
        models = list(self._at_best().values())

        def scale_leaf(node: Node) -> Node:
            is_leaf = node.feature is None
            return (
                node._replace(leaf_value=node.leaf_value / len(models))
                if is_leaf
                else node
            )

        trees = [
            list(map(scale_leaf, tree)) for model in models for tree in model.trees
        ]
        return replace(
            models[0], base=fmean(model.base for model in models), trees=trees
        )

    def _at_best(self) -> dict[int, BoostedTrees]:
        return {
            fold: replace(m, trees=m.trees[: self.n_best])
            for fold, m in self.models.items()
        }


def fit_folds(
    rows: DataFrame,
    presets: Mapping[str, TreeBoostingParams],
    features: Sequence[str] = FEATURES,
    weighting: str = "plain",
    patience: int = PATIENCE,
) -> dict[str, FoldFits]:
    """Fit one model of ``target`` per preset and held-out ``fold``. Expects only a few folds.

    A preset stops early when its error (RMSE, or RMSPE with ``relative`` weighting) has not
    improved for ``patience`` consecutive rounds. Rows without a fold, a label or a positive
    weight are excluded, and the remaining rows must span at least two folds.
    """
    if min(patience, *(settings.trees for settings in presets.values())) < 1:
        raise ValueError("the patience and the number of trees must be at least 1")
    weighted_df = with_weights(rows, weighting, [*features, "fold"])
    weighted_df = repartition_evenly(weighted_df.dropna(subset=["fold"]))
    bases = _compute_out_of_fold_means(weighted_df)
    thresholds = compute_candidate_thresholds(weighted_df, features)
    untrained = {fold: BoostedTrees(features, base, []) for fold, base in bases.items()}
    fits, active_presets = dict.fromkeys(presets, FoldFits(untrained, [])), list(
        presets
    )
    blocks = _build_fold_blocks(
        weighted_df, features, thresholds, active_presets, bases
    )

    with closing(CachedBlocks(blocks)) as cached:

        def sum_histograms(
            model_keys: Iterable[_FoldModelKey],
            drafts: Mapping[_FoldModelKey, PartialTree],
        ) -> RDD:
            return cached.histograms(
                partial(_FoldBlock.histograms, drafts=drafts), model_keys
            )

        while active_presets:
            model_params = {
                _FoldModelKey(name, fold): presets[name]
                for name, fold in product(active_presets, bases)
            }
            trees = grow_trees(
                partial(sum_histograms, model_params), model_params, cached.search
            )
            cached.correct(partial(_FoldBlock.corrected, trees=trees))
            losses = cached.sum(_FoldBlock.losses, _sum_by_model_key)
            for name in active_presets:
                models = fits[name].models.items()
                fits[name] = FoldFits(
                    {
                        fold: m.with_tree(trees[name, fold], thresholds)
                        for fold, m in models
                    },
                    [
                        *fits[name].losses,
                        np.array([losses[name, fold] for fold in bases]),
                    ],
                )
            active_presets = [
                name
                for name in active_presets
                if len(fits[name].losses)
                < min(presets[name].trees, fits[name].n_best + patience)
            ]
    return fits


def build_error_curves(spark: SparkSession, fits: Mapping[str, FoldFits]) -> DataFrame:
    """Return the ``error`` and its range across folds for each ``model`` and ``n_trees``.

    ``is_best`` flags each model's best round.
    """

    def build_row(name: str, n_trees: int, fold_losses: np.ndarray) -> tuple:
        errors = list(map(error_of, fold_losses))
        is_best = n_trees == fits[name].n_best
        return (
            name,
            n_trees,
            error_of(fold_losses.sum(axis=0)),
            min(errors),
            max(errors),
            is_best,
        )

    rows = (
        build_row(name, *step)
        for name in fits
        for step in enumerate(fits[name].losses, 1)
    )
    return create_small_dataframe(spark, rows, _CURVE_SCHEMA)


class _FoldModelKey(NamedTuple):
    preset: str
    left_out: int


class _FoldBlock(NamedTuple):
    """A batch of rows from one fold, with one view per model. Views share bins and weights."""

    fold: int
    views: Mapping[_FoldModelKey, Block]

    def histograms(
        self, drafts: Mapping[_FoldModelKey, PartialTree]
    ) -> dict[_FoldModelKey, np.ndarray]:
        """Compute the requested histograms for the models that train on this fold."""
        training_keys = (key for key in drafts if key.left_out != self.fold)
        return {key: self.views[key].histograms(*drafts[key]) for key in training_keys}

    def losses(self) -> dict[_FoldModelKey, np.ndarray]:
        """Return the loss and row count for the models that hold out this fold."""
        validation_keys = (key for key in self.views if key.left_out == self.fold)
        return {key: self.views[key].loss_and_rows() for key in validation_keys}

    def corrected(self, trees: Mapping[_FoldModelKey, Tree]) -> Self:
        """Apply each model's new tree to its residuals, dropping models that have stopped."""
        return self._replace(
            views={k: self.views[k].corrected(tree) for k, tree in trees.items()}
        )


def _compute_out_of_fold_means(weighted_df: DataFrame) -> dict[int, float]:
    by_fold = weighted_df.groupBy(F.col("fold").cast("int"))
    sums = sorted(
        by_fold.agg(F.sum(F.col("weight") * F.col("target")), F.sum("weight")).collect()
    )
    if len(sums) < 2:
        raise ValueError("cross-validation needs labelled rows in at least two folds")
    folds, totals, weights = np.array(sums).T
    return {
        int(f): float(totals[folds != f].sum() / weights[folds != f].sum())
        for f in folds
    }


def _build_fold_blocks(
    weighted_df: DataFrame,
    features: Sequence[str],
    thresholds: np.ndarray,
    presets: Sequence[str],
    bases: Mapping[int, float],
) -> RDD:
    model_bases = {
        _FoldModelKey(name, fold): bases[fold] for name, fold in product(presets, bases)
    }

    def to_fold_block(fold: int, block: Block) -> _FoldBlock:
        views = {
            k: block._replace(residuals=block.residuals - base)
            for k, base in model_bases.items()
        }
        return _FoldBlock(fold, views)

    def build_fold_rdd(fold: int) -> RDD:
        blocks = build_binned_blocks(
            weighted_df.filter(F.col("fold") == fold), features, thresholds
        )
        return blocks.map(partial(to_fold_block, fold))

    fold_rdds = list(map(build_fold_rdd, bases))
    # Every task writes a full set of histograms, so coalesce to avoid separate tasks per fold.
    return weighted_df.sparkSession.sparkContext.union(fold_rdds).coalesce(
        fold_rdds[0].getNumPartitions()
    )


def _sum_by_model_key(one: dict, other: dict) -> dict:
    return one | other | {key: one[key] + other[key] for key in one.keys() & other}
