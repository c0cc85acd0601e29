"""Blocks of binned rows and their residuals, cached on the executors during tree training."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from quotevane.models.tree_growth import SplitResult, SplitSearch, Tree, rows_by_leaf
from quotevane.operators.bins import MAX_BINS
from quotevane.shipping import ship_library

_NULL_BIN = MAX_BINS
_BATCHES_PER_BLOCK = 8
_TREES_PER_CHECKPOINT = 10
# Approximate number of upstream tasks whose histograms each tree aggregation task merges.
_FAN_IN = 64


class Block(NamedTuple):
    """A batch of training rows: bin indices (one array per feature), weights and residuals."""

    bins: np.ndarray
    weights: np.ndarray
    residuals: np.ndarray

    def histograms(self, tree: Tree, leaf_ids: Sequence[int]) -> np.ndarray:
        """Compute a histogram for each of the given leaves of ``tree``."""
        leaf_rows = dict(rows_by_leaf(tree, self.bins, _NULL_BIN))
        histograms = np.empty((len(leaf_ids), 3, len(self.bins), _NULL_BIN + 1))
        for histogram, rows in zip(histograms, map(leaf_rows.get, leaf_ids)):
            weights = self.weights[rows]
            stats = None, weights * self.residuals[rows], weights
            for feature, bins in enumerate(
                self.bins.take(rows, axis=1).astype(np.intp)
            ):
                histogram[:, feature] = [
                    np.bincount(bins, stat, _NULL_BIN + 1) for stat in stats
                ]
        return histograms

    def loss_and_rows(self) -> np.ndarray:
        """Return the weighted sum of squared residuals and the row count."""
        return np.array([self.weights @ np.square(self.residuals), len(self.weights)])

    def corrected(self, tree: Tree) -> Self:
        """Return a new block with a fitted tree's predictions subtracted from the residuals."""
        return self._replace(
            residuals=self.residuals - leaf_values(tree, self.bins, _NULL_BIN)
        )


class _PartialHistograms(NamedTuple):
    """Partial histograms for one model and pass, from the partition with index ``origin``."""

    model: int
    pass_number: int
    origin: int
    histograms: np.ndarray


class CachedBlocks[Part]:
    """Training blocks for one fit, cached on the executors across boosting iterations.

    The blocks are stored as an RDD because a fit runs hundreds of short passes that gain nothing
    from query planning. Checkpointing every few trees limits recomputation after executor loss.

    The histograms of a fit total gigabytes, so they are shuffled to the split search tasks and
    only the chosen splits are collected to the driver.
    """

    def __init__(self, blocks: RDD):
        self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self._outdated: RDD | None = None
        self._passes: list[RDD] = []
        self._models: dict[object, int] = {}
        self._n_trees = 0
        self._sum_depth = max(
            1, math.ceil(math.log(blocks.getNumPartitions(), _FAN_IN))
        )

    def sum[Total](
        self, map_fn: Callable[[Part], Total], reduce_fn: Callable = np.add
    ) -> Total:
        """Map and reduce all blocks in one pass, collecting only the total."""
        total = self._blocks.map(map_fn).treeReduce(reduce_fn, self._sum_depth)
        self._drop_outdated()
        return total

    def histograms[Key](
        self,
        histogram_fn: Callable[[Part], Mapping[Key, np.ndarray]],
        models: Iterable[Key],
    ) -> RDD:
        """Build a lazy histogram pass for ``search``. ``models`` must not change within a tree."""
        self._models = model_ids = {
            key: model_id for model_id, key in enumerate(models)
        }
        pass_number = len(self._passes)
        n_partitions = self._blocks.getNumPartitions()
        n_search_tasks = min(len(model_ids), n_partitions)

        def aggregate_partition(
            partition_id: int, blocks: Iterator[Part]
        ) -> Iterable[tuple]:
            totals = {}
            for block in blocks:
                for model_key, histograms in histogram_fn(block).items():
                    key = model_ids[model_key], partition_id
                    totals[key] = (
                        totals[key] + histograms if key in totals else histograms
                    )
            return totals.items()

        def key_by_group(record: tuple) -> tuple:
            (model_id, partition_id), histograms = record
            return (model_id, partition_id // _FAN_IN), histograms

        def key_by_model(record: tuple) -> tuple[int, _PartialHistograms]:
            (model_id, partition_id), histograms = record
            return model_id, _PartialHistograms(
                model_id, pass_number, partition_id, histograms
            )

        totals = self._blocks.mapPartitionsWithIndex(aggregate_partition)
        while n_partitions > _FAN_IN:
            n_partitions = math.ceil(n_partitions / _FAN_IN)
            totals = totals.map(key_by_group).reduceByKey(
                np.add, n_partitions * n_search_tasks
            )
        self._passes.append(totals.map(key_by_model).partitionBy(n_search_tasks))
        return self._passes[-1]

    def search[Key](
        self, passes: Sequence[RDD], searches: Mapping[Key, SplitSearch]
    ) -> dict[Key, list[SplitResult]]:
        """Run each model's split search on its ``histograms``, computing only the latest pass."""
        searches_by_id = {self._models[key]: search for key, search in searches.items()}

        def search_partition(
            records: Iterator[tuple[int, _PartialHistograms]],
        ) -> Iterator[tuple[int, list[SplitResult]]]:
            # Sum in a fixed order so that fits are bitwise reproducible.
            partials = sorted(
                part for model_id, part in records if model_id in searches_by_id
            )
            for model_id, model_partials in groupby(partials, attrgetter("model")):
                by_pass = groupby(model_partials, attrgetter("pass_number"))
                totals = [
                    reduce(np.add, (p.histograms for p in parts))
                    for _, parts in by_pass
                ]
                yield model_id, searches_by_id[model_id](totals)

        # The passes are co-partitioned, so their union keeps each model in a single partition.
        splits = dict(
            self._blocks.context.union(list(passes))
            .mapPartitions(search_partition)
            .collect()
        )
        self._drop_outdated()
        return {key: splits[self._models[key]] for key in searches}

    def correct(self, update_fn: Callable[[Part], Part]) -> None:
        """Update every block after a tree is fitted. The update runs lazily in the next pass."""
        self._drop_histograms()
        self._outdated, self._n_trees = self._blocks, self._n_trees + 1
        self._blocks = self._blocks.map(update_fn).persist(StorageLevel.MEMORY_AND_DISK)
        if self._n_trees % _TREES_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()

    def close(self) -> None:
        """Release the cached blocks and shuffle files on the executors."""
        self._drop_histograms()
        self._drop_outdated()
        self._blocks.unpersist()

    def _drop_histograms(self) -> None:
        while self._passes:
            self._passes.pop().cleanShuffleDependencies()

    def _drop_outdated(self) -> None:
        if self._outdated is not None:
            self._outdated.unpersist()
            self._outdated = None


def build_binned_blocks(
    weighted_df: DataFrame,
    features: Sequence[str],
    thresholds: np.ndarray,
    base: float = 0.0,
    trees: Sequence[Tree] = (),
) -> RDD:
    """Build an RDD of binned blocks, with residuals computed against ``base`` and ``trees``."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.concat_batches, batched(batches, _BATCHES_PER_BLOCK)):
            values = to_feature_matrix([batch[name] for name in features])
            # Missing values lie above the last threshold, and so fall into the null bin.
            bins = map(np.searchsorted, thresholds, values)
            residuals = batch["target"].to_numpy() - base
            for tree in trees:
                residuals -= leaf_values(tree, values, math.inf)
            block = Block(
                np.array(list(bins), np.uint16), batch["weight"].to_numpy(), residuals
            )
            yield pa.record_batch(
                [[array.tobytes()] for array in block], list(Block._fields)
            )

    def deserialize_block(row: Row) -> Block:
        bins = np.frombuffer(row.bins, np.uint16).reshape(len(features), -1)
        return Block(bins, np.frombuffer(row.weights), np.frombuffer(row.residuals))

    ship_library(weighted_df.sparkSession)
    schema = ", ".join(f"{name} binary" for name in Block._fields)
    return weighted_df.mapInArrow(serialize_blocks, schema).rdd.map(deserialize_block)


def to_feature_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Build a matrix with one row per feature, mapping null and non-finite values to infinity."""
    values = np.array([column.to_numpy(zero_copy_only=False) for column in columns])
    return np.where(np.isfinite(values), values, math.inf)


def leaf_values(tree: Tree, values: np.ndarray, null_value: float) -> np.ndarray:
    """Return the leaf value for each row, given ``values`` with one array per feature.

    ``null_value`` marks missing entries and must be greater than all other values.
    """
    predictions = np.empty(values.shape[1])
    for leaf_id, rows in rows_by_leaf(tree, values, null_value):
        predictions[rows] = tree[leaf_id].leaf_value
    return predictions
