"""Exact Shapley values (TreeSHAP) for boosted trees: per-feature contributions to a prediction.

An excluded feature is marginalised by following both children of its splits, weighted by training
row counts (Lundberg et al., 2020). A feature's Shapley value is its marginal contribution averaged
over all feature permutations. Unlike attribution along the row's decision path, it does not depend
on which feature a tree splits on first.

Permutations are not enumerated. The average equals the integral of a polynomial in the inclusion
probability of the other features. Gauss-Legendre quadrature evaluates it exactly with a few points,
so one tree traversal yields all values (Yu et al., 2022). No shuffle is required.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotevane.models.blocks import to_feature_matrix
from quotevane.models.histogram_boosting import BoostedTrees
from quotevane.models.tree_growth import Tree, goes_left


def with_shapley_values(model: BoostedTrees, df: DataFrame) -> DataFrame:
    """Add ``prediction`` and its components: ``base_value`` and a ``contribution_*`` per feature.

    The base value is the mean prediction over the training rows. Null and non-finite features are
    treated as observed missing values, not marginalised. Features with no splits contribute 0.
    """

    def explain_batch(*columns: pa.Array) -> pa.Array:
        values = to_feature_matrix(columns)
        contributions = sum(
            (_compute_tree_shapley_values(tree, values) for tree in model.trees),
            np.zeros(values.shape),
        )
        by_row = pa.FixedSizeListArray.from_arrays(contributions.T.ravel(), len(values))
        return by_row.cast(pa.list_(pa.float64()))

    columns = (F.col(name).cast("double") for name in model.features)
    contributions = F.arrow_udf(explain_batch, "array<double>")(*columns)
    contribution_columns = {
        f"contribution_{name}": contributions[i]
        for i, name in enumerate(model.features)
    }
    base_value = F.lit(model.base + sum(map(_mean_leaf_value, model.trees)))
    return model.predict(df).withColumns(
        {"base_value": base_value, **contribution_columns}
    )


class _PathCondition(NamedTuple):
    """The combined split conditions on one feature along a tree path.

    ``rows`` is a mask of the rows that satisfy them. ``share`` is the fraction of training rows
    that follow those splits, used when the feature is excluded.
    """

    rows: np.ndarray
    share: float

    def expected(self, inclusion_probs: np.ndarray) -> np.ndarray:
        """Return each row's expected path weight for each feature inclusion probability."""
        return self.share + inclusion_probs * (self.rows - self.share)


def _compute_tree_shapley_values(tree: Tree, values: np.ndarray) -> np.ndarray:
    """Return one tree's Shapley values as an array with the same shape as ``values``."""
    n_used_features = len({node.feature for node in tree} - {None})
    points, weights = np.polynomial.legendre.leggauss(
        max(1, math.ceil(n_used_features / 2))
    )
    inclusion_probs, weights, contributions = (
        (points[:, None] + 1) / 2,
        weights / 2,
        np.zeros(values.shape),
    )

    def traverse(
        node_id: int, path_weight: np.ndarray, path: dict[int, _PathCondition]
    ) -> np.ndarray:
        node = tree[node_id]
        if node.feature is None:
            return node.leaf_value * path_weight
        parent_cond = path[node.feature]
        left_mask = goes_left(node, values[node.feature], math.inf)
        parent_factor = parent_cond.expected(inclusion_probs)
        total = 0
        for child_id, mask in (node.left_node, left_mask), (
            node.right_node,
            ~left_mask,
        ):
            child_cond = _PathCondition(
                parent_cond.rows & mask,
                parent_cond.share * tree[child_id].n_rows / node.n_rows,
            )
            child_factor = child_cond.expected(inclusion_probs)
            value = traverse(
                child_id,
                path_weight * child_factor / parent_factor,
                path | {node.feature: child_cond},
            )
            # This split's contribution replaces that of any earlier split on the same feature.
            effect = (child_cond.rows - child_cond.share) / child_factor - (
                parent_cond.rows - parent_cond.share
            ) / parent_factor
            contributions[node.feature] += weights @ (value * effect)
            total = total + value
        return total

    root_cond = _PathCondition(np.ones(values.shape[1], bool), 1.0)
    traverse(
        0,
        root_cond.expected(inclusion_probs),
        dict.fromkeys(range(len(values)), root_cond),
    )
    return contributions


def _mean_leaf_value(tree: Tree) -> float:
    leaves = (node for node in tree if node.feature is None)
    return sum(leaf.leaf_value * leaf.n_rows for leaf in leaves) / tree[0].n_rows
