"""Histogram-based boosting with regularisation, best-first growth and learned null directions.

MLlib's booster supports none of these and derives its thresholds from a sample. Here they come
from a quantile sketch of all rows. Rows are binned once and cached on the executors with their
residuals. Each tree growth step is one pass in which every task builds partial histograms. Another
task merges them and searches for splits, and only the selected splits are collected to the driver.
"""

import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass, replace
from itertools import groupby, pairwise
from operator import methodcaller
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quotevane.models.blocks import (
    Block,
    CachedBlocks,
    to_feature_matrix,
    build_binned_blocks,
    leaf_values,
)
from quotevane.models.learners import repartition_evenly
from quotevane.models.tree_growth import (
    SplitResult,
    Node,
    SplitSearch,
    Tree,
    TreeBoostingParams,
    grow_tree,
)
from quotevane.operators.bins import MAX_BINS, compute_quantile_bins, with_weights
from quotevane.runtime import map_concurrently, create_small_dataframe
from quotevane.schemas import FEATURES
from quotevane.shipping import ship_library

HISTOGRAM_MODELS = {
    "deep": TreeBoostingParams(trees=100, learning_rate=0.3, max_depth=6, penalty=1.0),
    "light": TreeBoostingParams(
        trees=100, learning_rate=0.1, max_leaves=31, min_leaf_rows=20
    ),
}

_NODE_SCHEMA = (
    "tree int, node int, feature string, threshold double, null_left boolean, left_node int, "
    "right_node int, n_rows long, gain double, leaf_value double"
)
# Values this close differ only by rounding error and could cross a threshold if recomputed.
_MIN_GAP = 1e-11


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model that predicts ``base`` (the mean label) plus one leaf value per tree."""

    features: Sequence[str]
    base: float
    trees: Sequence[Tree]

    @classmethod
    def from_nodes(
        cls, nodes_df: DataFrame, features: Sequence[str], base: float
    ) -> Self:
        """Rebuild a model from a DataFrame exported by ``nodes``."""

        def parse_node(row: Row) -> Node:
            fields = {name: row[name] for name in Node._fields}
            return Node(
                **fields | {"feature": row.feature and features.index(row.feature)}
            )

        rows = sorted(nodes_df.collect(), key=lambda row: (row.tree, row.node))
        trees = [
            list(map(parse_node, tree))
            for _, tree in groupby(rows, lambda row: row.tree)
        ]
        return cls(features, base, trees)

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Export one row per node, with a 1-based ``tree`` and a 0-based ``node`` index."""
        feature_names = dict(enumerate(self.features))
        rows = (
            (tree_id, node_id, feature_names.get(node.feature), *node[1:])
            for tree_id, tree in enumerate(self.trees, 1)
            for node_id, node in enumerate(tree)
        )
        return create_small_dataframe(spark, rows, _NODE_SCHEMA)

    def with_tree(self, tree: Tree, thresholds: np.ndarray) -> Self:
        """Return a copy with ``tree`` appended and its bin indices mapped to ``thresholds``."""

        def resolve_threshold(node: Node) -> Node:
            if node.feature is None:
                return node
            return node._replace(
                threshold=float(thresholds[node.feature, node.threshold])
            )

        return replace(self, trees=[*self.trees, list(map(resolve_threshold, tree))])

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Null and non-finite features are treated as missing."""

        def predict_batch(*columns: pa.Array) -> pa.Array:
            values = to_feature_matrix(columns)
            predictions = np.full(values.shape[1], self.base)
            for tree in self.trees:
                predictions += leaf_values(tree, values, math.inf)
            return pa.array(predictions)

        ship_library(rows.sparkSession)
        columns = (F.col(name).cast("double") for name in self.features)
        return rows.withColumn(
            "prediction", F.arrow_udf(predict_batch, "double")(*columns)
        )


class BoostingStep(NamedTuple):
    """The model after a boosting round and its validation error, if a validation set was given."""

    model: BoostedTrees
    error: float | None


class Booster:
    """A trainer that reuses labelled rows and their candidate thresholds across models.

    ``relative`` weighting minimises RMSPE instead of squared error, and also weights the binning.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str] = FEATURES,
        weighting: str = "plain",
    ):
        self._features = features
        self._weighting = weighting
        self._rows = self._weighted(rows)
        self._thresholds = compute_candidate_thresholds(self._rows, features)
        mean = F.sum(F.col("weight") * F.col("target")) / F.sum("weight")
        self.untrained = BoostedTrees(features, self._rows.agg(mean).first()[0], [])

    def fit(
        self, settings: TreeBoostingParams, start: BoostedTrees | None = None
    ) -> BoostedTrees:
        """Run ``steps`` to completion and return the final model."""
        model = start or self.untrained
        for step in self.steps(settings, model):
            model = step.model
        return model

    def steps(
        self,
        settings: TreeBoostingParams,
        start: BoostedTrees | None = None,
        watched: DataFrame | None = None,
    ) -> Iterator[BoostingStep]:
        """Add trees to ``start`` until it has ``settings.trees``, yielding after each round.

        A warm start on the same data resumes training exactly; on new data it adapts the model.
        ``watched`` is a validation set and is not trained on. Computing its error (RMSE, or RMSPE
        with ``relative`` weighting) takes one extra pass per tree, over the validation rows only.
        """
        model = start or self.untrained
        if list(model.features) != list(self._features):
            raise ValueError(
                f"the model to continue has other features: {model.features}"
            )
        datasets = (
            [self._rows] if watched is None else [self._rows, self._weighted(watched)]
        )
        with ExitStack() as stack:
            train_set, *eval_sets = [
                stack.enter_context(self._blocks(df, model)) for df in datasets
            ]

            def sum_histograms(tree: Tree, leaf_ids: Sequence[int]) -> RDD:
                return train_set.histograms(
                    lambda block: {0: block.histograms(tree, leaf_ids)}, [0]
                )

            def run_search(
                passes: Sequence[RDD], search: SplitSearch
            ) -> list[SplitResult]:
                return train_set.search(passes, {0: search})[0]

            while len(model.trees) < settings.trees:
                tree = grow_tree(sum_histograms, settings, run_search)
                for blocks in train_set, *eval_sets:
                    blocks.correct(methodcaller("corrected", tree))
                model = model.with_tree(tree, self._thresholds)
                yield BoostingStep(
                    model,
                    (
                        error_of(eval_sets[0].sum(Block.loss_and_rows))
                        if eval_sets
                        else None
                    ),
                )

    def _weighted(self, rows: DataFrame) -> DataFrame:
        return repartition_evenly(with_weights(rows, self._weighting, self._features))

    def _blocks(
        self, weighted_df: DataFrame, model: BoostedTrees
    ) -> closing[CachedBlocks[Block]]:
        blocks = build_binned_blocks(
            weighted_df, self._features, self._thresholds, model.base, model.trees
        )
        return closing(CachedBlocks(blocks))


def fit_histogram_models(
    rows: DataFrame,
    presets: Mapping[str, TreeBoostingParams] = HISTOGRAM_MODELS,
    features: Sequence[str] = FEATURES,
    weighting: str = "plain",
) -> dict[str, BoostedTrees]:
    """Fit one model of ``target`` per preset concurrently, sharing a single ``Booster``."""
    fit = Booster(rows, features, weighting).fit
    return dict(
        zip(presets, map_concurrently(rows.sparkSession, fit, presets.values()))
    )


def compute_candidate_thresholds(
    weighted_df: DataFrame, features: Sequence[str]
) -> np.ndarray:
    """Return the midpoints between each feature's adjacent bins, padded with the largest float.

    Splitting on the padding value separates nulls from all other values.
    """
    bins = compute_quantile_bins(weighted_df, features).filter("bin > 0").collect()
    thresholds = np.full((len(features), MAX_BINS), sys.float_info.max)
    for feature_thresholds, name in zip(thresholds, features):
        ranges = sorted((b.lowest, b.upper_edge) for b in bins if b.feature == name)
        gaps = [(lower, upper) for (_, lower), (upper, _) in pairwise(ranges)]
        midpoints = [
            lower / 2 + upper / 2 for lower, upper in gaps if upper - lower > _MIN_GAP
        ]
        feature_thresholds[: len(midpoints)] = midpoints
    return thresholds


def error_of(loss_and_rows: np.ndarray) -> float:
    """Compute the weighted RMSE from a weighted sum of squared residuals and a row count."""
    loss, n_rows = loss_and_rows
    return math.sqrt(loss / n_rows)
