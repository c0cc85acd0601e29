"""A mergeable weighted quantile sketch that processes every row without sampling.

A sketch is a short list of observed values, each holding its own weight plus that of the pruned
values just below it. Merging is lossless. Pruning a sketch to ``size`` values shifts any rank by
less than ``1 / size`` of its total weight, so error grows with the depth of a merge tree but not
with its width (see Chen and Guestrin, 2016). Each sketch tracks its accumulated error.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotevane.shipping import ship_library

# Maximum number of sketches per column after each level of the merge tree.
_MERGE_LEVELS = (4_096, 64, 1)
_BATCHES_PER_SKETCH = 25
_SCHEMA = "name string, values binary, weights binary, error double"


@dataclass(frozen=True)
class WeightedSketch:
    """Ascending values and their weights, with the weighted rank error bounded by ``error``."""

    values: np.ndarray
    weights: np.ndarray
    error: float = 0.0

    @classmethod
    def of(cls, values: np.ndarray, weights: np.ndarray, error: float = 0.0) -> Self:
        """Build an unpruned sketch, summing the weights of duplicate values."""
        unique_values, inverse_indices = np.unique(values, return_inverse=True)
        return cls(unique_values, np.bincount(inverse_indices, weights), error)

    @classmethod
    def merged(cls, sketches: Iterable[Self]) -> Self:
        """Merge the sketches into one, summing their error bounds."""
        values, weights, errors = zip(
            *((s.values, s.weights, s.error) for s in sketches)
        )
        return cls.of(np.concatenate(values), np.concatenate(weights), sum(errors))

    def thinned(self, size: int) -> Self:
        """Prune the sketch to at most ``size`` values, evenly spaced by cumulative weight."""
        if len(self.values) <= size:
            return self
        ranks = np.cumsum(self.weights)
        quantile_indices = np.searchsorted(
            ranks, ranks[-1] * (np.arange(1, size) / size)
        )
        retained_indices = np.unique([*quantile_indices, len(ranks) - 1])
        weights = np.add.reduceat(self.weights, [0, *(retained_indices[:-1] + 1)])
        pruning_error = (weights - self.weights[retained_indices]).max()
        return type(self)(
            self.values[retained_indices], weights, self.error + pruning_error
        )


def sketch_columns(
    df: DataFrame, columns: Sequence[str], weight: str, max_error: float = 0.0005
) -> dict[str, WeightedSketch]:
    """Build a sketch of each column in a single pass, with rank error of at most ``max_error``.

    The error is a fraction of the total weight of the column's non-null values. Columns with no
    non-null values are omitted. Weights must be positive.
    """
    size = int(np.ceil((1 + len(_MERGE_LEVELS)) / max_error))

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_SKETCH)):
            for name in columns:
                values, weights = (
                    c.to_numpy() for c in table.select([name, weight]).drop_null()
                )
                if len(values):
                    yield _serialise_sketch(
                        name, WeightedSketch.of(values, weights).thinned(size)
                    )

    def merge_sketches(group: pa.Table) -> pa.Table:
        merged = WeightedSketch.merged(map(_deserialise_sketch, group.to_pylist()))
        return pa.table(
            _serialise_sketch(group["name"][0].as_py(), merged.thinned(size))
        )

    ship_library(df.sparkSession)
    numeric_df = df.select(*(F.col(name).cast("double") for name in (*columns, weight)))
    sketches = numeric_df.mapInArrow(sketch_partition, _SCHEMA)
    for n_groups in _MERGE_LEVELS:
        grouped = sketches.withColumn("group", F.crc32("values") % n_groups).groupBy(
            "name", "group"
        )
        sketches = grouped.applyInArrow(merge_sketches, _SCHEMA)
    return {
        row["name"]: _deserialise_sketch(row) for row in sketches.toArrow().to_pylist()
    }


def _serialise_sketch(name: str, sketch: WeightedSketch) -> pa.RecordBatch:
    arrays = {"values": sketch.values.tobytes(), "weights": sketch.weights.tobytes()}
    return pa.RecordBatch.from_pylist(
        [{"name": name, **arrays, "error": float(sketch.error)}]
    )


def _deserialise_sketch(row: dict) -> WeightedSketch:
    return WeightedSketch(
        np.frombuffer(row["values"]), np.frombuffer(row["weights"]), row["error"]
    )
