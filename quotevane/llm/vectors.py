"""Helpers for vector DataFrames and for NumPy blocks of vectors within a task."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotevane.runtime import checkpoint

LONG_MAX = 2**63 - 1
# Tolerance, relative to the norms, for rounding error in bounds computed as floating-point sums.
FLOAT_TOLERANCE = 1e-9
# Below this fraction of unpruned pairs, scoring them individually is faster than a matrix product.
SPARSE_FRACTION = 1 / 16

_VALUES_PER_BATCH = 1 << 18


def all_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite component."""
    return F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )


def quantise(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null unless the vector is ``all_finite``."""
    quantised = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(all_finite(vector), quantised)


def prepare_vectors(df: DataFrame, element_type: str, *extra_cols: str) -> DataFrame:
    """Checkpoint the smallest ``all_finite`` embedding per ``vec_id``, with ``extra_cols``."""
    values = F.struct(
        F.col("embedding").cast(f"array<{element_type}>").alias("embedding"),
        *extra_cols,
    )
    return checkpoint(
        df.dropna(subset=["vec_id", *extra_cols])
        .filter(all_finite(F.col("embedding")))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(values).alias("smallest"))
        .select("vec_id", "smallest.*")
    )


def shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension."""
    return vectors.agg(F.count("*"), F.zeroifnull(F.max(F.size("embedding")))).first()


def padded_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as zero-padded rows, using Python ints if inner products may overflow int64."""
    values = pc.list_flatten(lists).to_numpy()
    lengths = pc.list_value_length(lists).to_numpy()
    vectors = np.zeros((len(lists), width), values.dtype)
    vectors[np.arange(width) < lengths[:, None]] = values
    may_overflow = 8 * squared_norms(vectors.astype(float)).max() > LONG_MAX
    return (
        vectors.astype(object) if may_overflow and values.dtype.kind == "i" else vectors
    )


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return (vectors * vectors).sum(axis=1)


def exact_inner_products(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner products of the given row pairs. Integer results saturate at 64 bits."""
    n_batches = 1 + len(left_rows) * left.shape[1] // _VALUES_PER_BATCH
    batches = zip(
        np.array_split(left_rows, n_batches), np.array_split(right_rows, n_batches)
    )
    scores = np.concatenate(
        [np.einsum("ij,ij->i", left[i], right[j]) for i, j in batches]
    )
    return (
        scores.clip(-LONG_MAX, LONG_MAX).astype(np.int64)
        if scores.dtype == object
        else scores
    )


def rank_within_groups(
    groups: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return each entry's zero-based rank in its group, by descending score, then ascending id."""
    order = np.lexsort((ids, -scores, groups))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order)) - np.searchsorted(groups[order], groups[order])
    return ranks
