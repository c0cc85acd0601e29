"""Histogram-based split finding for regression trees, without access to individual rows.

A histogram holds three sums per feature and bin, with nulls in the last bin: the row count, the
weighted residuals ``G`` and the weights ``H``. With squared loss and an L2 penalty ``L``, the
optimal leaf value is ``G / (H + L)``, which reduces the loss by ``G^2 / (H + L)`` (Chen and
Guestrin, 2016). Trees grow leaf-wise, splitting the highest-gain leaf first (Ke et al., 2017).
"""

import heapq
import math
from collections.abc import Callable, Generator, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np

_ROWS, _G, _H = range(3)


@dataclass(frozen=True)
class TreeBoostingParams:
    """Boosting hyperparameters: tree count, learning rate, growth limits and L2 leaf penalty."""

    trees: int
    learning_rate: float
    max_depth: float = math.inf
    max_leaves: float = math.inf
    min_leaf_rows: int = 1
    penalty: float = 0.0

    def __post_init__(self):
        if (
            not 1 <= min(self.max_depth, self.max_leaves) < math.inf
            or self.min_leaf_rows < 1
        ):
            raise ValueError(
                "a tree needs a limit on its depth or leaves, and no limit below 1"
            )


class Node(NamedTuple):
    """A split or leaf node. Values <= ``threshold`` go left, as do nulls if ``null_left``."""

    feature: int | None = None
    threshold: float | None = None
    null_left: bool | None = None
    left_node: int | None = None
    right_node: int | None = None
    n_rows: int = 0
    gain: float | None = None
    leaf_value: float | None = None


# Nodes in creation order, starting with the root.
Tree = Sequence[Node]


class PartialTree(NamedTuple):
    """A partially grown tree and the leaves whose histograms are needed next."""

    tree: Tree
    leaves: Sequence[int]


class SplitResult(NamedTuple):
    """A node's (count, G, H) sums, plus its best split and child sums if the gain is positive."""

    sums: np.ndarray
    split: Node | None = None
    child_sums: Sequence[np.ndarray] = ()


# Finds the best splits for a set of nodes, given their tree's histograms from all passes so far.
SplitSearch = Callable[[Sequence[np.ndarray]], list[SplitResult]]
# (pass index, position) references to histograms. A node's histogram is the first minus the rest.
_Terms = Sequence[tuple[int, int]]


def goes_left(split: Node, column: np.ndarray, null_sentinel: float) -> np.ndarray:
    """Return a mask of the values that go left. ``null_sentinel`` must exceed every threshold."""
    left_mask = column <= split.threshold
    return left_mask | (column == null_sentinel) if split.null_left else left_mask


def rows_by_leaf(
    tree: Tree, values: np.ndarray, null_sentinel: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf's node ID and row indices.

    ``values`` has shape (features, rows). ``null_sentinel`` must exceed every threshold.
    """
    stack = [(0, np.arange(values.shape[1]))]
    while stack:
        node_id, row_indices = stack.pop()
        node = tree[node_id]
        if node.feature is None:
            yield node_id, row_indices
        else:
            left_mask = goes_left(
                node, values[node.feature][row_indices], null_sentinel
            )
            stack += (node.left_node, row_indices[left_mask]), (
                node.right_node,
                row_indices[~left_mask],
            )


def _search_locally(
    passes: Sequence[np.ndarray], search: SplitSearch
) -> list[SplitResult]:
    return search(passes)


def _search_each_locally[Key](
    passes: Sequence[Mapping[Key, np.ndarray]], searches: Mapping[Key, SplitSearch]
) -> dict[Key, list[SplitResult]]:
    return {
        key: search([sums[key] for sums in passes]) for key, search in searches.items()
    }


def grow_tree[Sums](
    sum_histograms: Callable[[Tree, Sequence[int]], Sums],
    settings: TreeBoostingParams,
    run_search: Callable[
        [Sequence[Sums], SplitSearch], list[SplitResult]
    ] = _search_locally,
) -> Tree:
    """Grow one tree best-first, using bin indices as thresholds.

    ``sum_histograms`` aggregates all rows into one histogram per requested leaf. Only
    ``run_search`` reads the histograms, so they can remain on the executors.
    """
    grower, passes = _grow_partial_trees(settings), []
    partial_tree, search = next(grower)
    while partial_tree.leaves:
        passes.append(sum_histograms(*partial_tree))
        partial_tree, search = grower.send(run_search(passes, search))
    return partial_tree.tree


def grow_trees[Key, Sums](
    sum_histograms: Callable[[Mapping[Key, PartialTree]], Sums],
    settings: Mapping[Key, TreeBoostingParams],
    run_searches: Callable[
        [Sequence[Sums], Mapping[Key, SplitSearch]], Mapping[Key, list[SplitResult]]
    ] = _search_each_locally,
) -> dict[Key, Tree]:
    """Grow several trees with shared data passes, using no more passes than the deepest needs."""
    growers = {key: _grow_partial_trees(params) for key, params in settings.items()}
    passes = []
    states = {key: next(grower) for key, grower in growers.items()}
    while unfinished := {
        key: partial_tree
        for key, (partial_tree, _) in states.items()
        if partial_tree.leaves
    }:
        passes.append(sum_histograms(unfinished))
        searches = {
            key: search for key, (_, search) in states.items() if key in unfinished
        }
        for key, results in run_searches(passes, searches).items():
            states[key] = growers[key].send(results)
    return {key: partial_tree.tree for key, (partial_tree, _) in states.items()}


def _grow_partial_trees(
    settings: TreeBoostingParams,
) -> Generator[tuple[PartialTree, SplitSearch], list[SplitResult], None]:
    """Yield successive partial trees, each built from the histograms the previous one requested.

    Requesting one leaf histogram at a time would cost a data pass per split. Instead, the tree is
    rebuilt from the gains known so far, and one pass evaluates the children of all new splits.
    When no nodes remain to evaluate, after about one pass per level, the result is the best-first
    tree. Only the smaller child is aggregated; its sibling is derived by histogram subtraction.
    """
    root = _Branch(sums=None, depth=0)
    root.terms = [(0, 0)]
    yield from _evaluate_branches(PartialTree([Node()], [0]), [root], settings)
    for pass_index in count(1):
        splits = _select_splits_best_first(root, settings.max_leaves - 1)
        branches = [root, *(child for split in splits for child in split.children)]
        node_ids = {branch: node_id for node_id, branch in enumerate(branches)}
        tree = [
            b.as_split(node_ids) if b in splits else b.as_leaf(settings)
            for b in branches
        ]
        # If the last split reaches max_leaves, its children cannot be split further.
        expandable = splits[:-1] if len(splits) == settings.max_leaves - 1 else splits
        pending = [split for split in expandable if split.has_open_children(settings)]
        siblings_by_size = [
            sorted(split.children, key=lambda c: c.sums[_ROWS]) for split in pending
        ]
        for position, (parent, (smaller, larger)) in enumerate(
            zip(pending, siblings_by_size)
        ):
            smaller.terms = [(pass_index, position)]
            larger.terms = [*parent.terms, *smaller.terms]
        leaves = [node_ids[smaller] for smaller, _ in siblings_by_size]
        children = [child for pair in siblings_by_size for child in pair]
        yield from _evaluate_branches(PartialTree(tree, leaves), children, settings)


def _evaluate_branches(
    partial_tree: PartialTree,
    branches: Sequence["_Branch"],
    settings: TreeBoostingParams,
) -> Generator[tuple[PartialTree, SplitSearch], list[SplitResult], None]:
    """Request a histogram pass and record the best split for each branch."""
    results = yield partial_tree, partial(
        _search, [(b.terms, b.sums) for b in branches], settings
    )
    for branch, result in zip(branches, results, strict=True):
        branch.sums, branch.split = result.sums, result.split
        branch.children = [
            _Branch(sums, branch.depth + 1) for sums in result.child_sums
        ]


def _search(
    nodes: Sequence[tuple[_Terms, np.ndarray | None]],
    settings: TreeBoostingParams,
    passes: Sequence[np.ndarray],
) -> list[SplitResult]:
    results = []
    for terms, known_sums in nodes:
        histogram = reduce(
            np.subtract,
            (passes[pass_index][position] for pass_index, position in terms),
        )
        sums = histogram[:, 0].sum(axis=1) if known_sums is None else known_sums
        results.append(_find_best_split(histogram, sums, settings))
    return results


def _find_best_split(
    histogram: np.ndarray, sums: np.ndarray, settings: TreeBoostingParams
) -> SplitResult:
    """Find the split with the highest positive gain over all features, bins and null directions."""

    def score_leaf(leaf_sums: np.ndarray) -> np.ndarray:
        return leaf_sums[_G] ** 2 / (leaf_sums[_H] + settings.penalty)

    cumulative = histogram[..., :-1].cumsum(axis=2)
    nulls = histogram[..., -1:]
    left = np.stack([cumulative, cumulative + nulls], axis=1)
    right = sums[:, None, None, None] - left
    min_child_sums = np.minimum(left, right)
    is_valid = (min_child_sums[_ROWS] >= settings.min_leaf_rows) & (
        min_child_sums[_H] > 0
    )
    gains = np.zeros(is_valid.shape)
    gains[is_valid] = (
        score_leaf(left[:, is_valid])
        + score_leaf(right[:, is_valid])
        - score_leaf(sums)
    )
    best = null_left, feature, threshold_bin = np.unravel_index(
        gains.argmax(), gains.shape
    )
    if gains[best] <= 0:
        return SplitResult(sums)
    if nulls[_ROWS, feature, 0] == 0:
        # No nulls reached this node in training, so route future nulls to the larger child.
        null_left = left[_ROWS, *best] >= right[_ROWS, *best]
    split = Node(
        int(feature), int(threshold_bin), bool(null_left), gain=float(gains[best])
    )
    return SplitResult(sums, split, [side[:, *best] for side in (left, right)])


class _Branch:
    """A node under construction: its (count, G, H) sums and, once evaluated, its best split."""

    def __init__(self, sums: np.ndarray | None, depth: int):
        self.sums, self.depth = sums, depth
        self.terms: _Terms = []
        self.split: Node | None = None
        self.children: list[_Branch] = []

    def has_open_children(self, settings: TreeBoostingParams) -> bool:
        """Return whether any child is eligible for splitting but has not been evaluated."""
        return self.depth + 1 < settings.max_depth and any(
            not child.terms and child.sums[_ROWS] >= 2 * settings.min_leaf_rows
            for child in self.children
        )

    def as_split(self, node_ids: dict["_Branch", int]) -> Node:
        """Convert to a split node, looking up its children in ``node_ids``."""
        left, right = (node_ids[child] for child in self.children)
        return self.split._replace(
            left_node=left, right_node=right, n_rows=int(self.sums[_ROWS])
        )

    def as_leaf(self, settings: TreeBoostingParams) -> Node:
        """Convert to a leaf whose value is the regularised mean residual times the learning rate."""
        value = (
            settings.learning_rate * self.sums[_G] / (self.sums[_H] + settings.penalty)
        )
        return Node(n_rows=int(self.sums[_ROWS]), leaf_value=float(value))


def _select_splits_best_first(root: _Branch, max_splits: float) -> list[_Branch]:
    """Return the branches to split in best-first order, based on the gains known so far."""
    splits = []
    heap = []
    new_branches = [root]
    tiebreaker = count()
    while len(splits) < max_splits:
        for branch in new_branches:
            if branch.split:
                heapq.heappush(heap, (-branch.split.gain, next(tiebreaker), branch))
        if not heap:
            break
        splits.append(heapq.heappop(heap)[-1])
        new_branches = splits[-1].children
    return splits
