"""Exact top-k vector search that prunes by segment statistics (Hwang, Han and Ahn, 2012).

Split two vectors into segments of length ``n`` and compute each segment's mean and standard
deviation. The sum of ``n * ((mean - mean') ** 2 + (std - std') ** 2)`` is a lower bound on their
squared distance, and it tightens as segments get shorter. The statistics preserve vector norms, so
the sum also gives an upper bound on the inner product. A pair is pruned at the first resolution
where it cannot beat the query's current k-th best score. Only remaining pairs are scored exactly.

Candidate blocks are searched in rounds (waves), each using earlier scores as pruning thresholds.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from quotevane.llm import task_files, vectors
from quotevane.llm.tasks import Batches, Columns, row_blocks
from quotevane.llm.vectors import (
    FLOAT_TOLERANCE,
    SPARSE_FRACTION,
    exact_inner_products,
    squared_norms,
)
from quotevane.llm.waves import top_k_in_waves, split_into_waves

_QUERIES_AT_ONCE, _CANDIDATES_AT_ONCE = 256, 512


@dataclass(frozen=True)
class SearchConfig:
    """Settings for top-``k`` search by inner product or negated squared Euclidean distance.

    Three settings affect performance only: ``segment_lengths`` (coarse to fine), ``first_wave``
    (candidates in the first wave) and ``block_values`` (candidate components a task holds at once).
    """

    k: int = 5
    metric: Literal["inner_product", "euclidean"] = "inner_product"
    exclude_own_id: bool = True
    segment_lengths: tuple[int, ...] = (16, 4, 2)
    first_wave: int = 4_096
    block_values: int = 1 << 23


def top_k(
    queries: DataFrame, candidates: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id, rank, vec_id, score``.

    Both inputs have columns ``vec_id, embedding``. Ranks start at 1 and ties are broken by the
    smaller id. A query with fewer than ``k`` candidates returns all of them. Scores of integer
    vectors are exact and saturate on 64-bit overflow.

    Rows with a null id and vectors that fail ``all_finite`` are ignored. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the smallest vector. The result is empty if
    either input is empty.
    """
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = (
        vectors.prepare_vectors(df, numeric_type) for df in (queries, candidates)
    )
    n_candidates, width = vectors.shape(candidates)
    width = max(width, vectors.shape(queries)[1], 1)
    block_rows = max(1, search.block_values // width)
    waves = split_into_waves(candidates, n_candidates, search.first_wave, block_rows)
    search_fn = partial(_search_blocks, width, block_rows, search)
    return top_k_in_waves(queries, waves, search_fn, search.k, numeric_type)


def segment_statistics(rows: np.ndarray, length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled to lower-bound vector distances."""
    padded = np.pad(rows.astype(float), ((0, 0), (0, -rows.shape[1] % length)))
    segments = padded.reshape(len(rows), padded.shape[1] // length, length)
    return math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


class MultiResolutionBlock:
    """A block of query or candidate vectors with their segment statistics at each resolution.

    The inner product of a query row and a candidate row gives the score (``exact``) or an upper
    bound on it (``levels``).
    """

    def __init__(
        self, ids: np.ndarray, rows: np.ndarray, search: SearchConfig, as_queries: bool
    ):
        def augment_for_metric(values: np.ndarray) -> np.ndarray:
            if search.metric == "inner_product":
                return values
            neg_sq_norms = -squared_norms(values)
            ones = np.ones(len(values), values.dtype)
            return np.column_stack(
                [2 * values, neg_sq_norms, ones]
                if as_queries
                else [values, ones, neg_sq_norms]
            )

        self.ids = ids
        self.exact = augment_for_metric(rows)
        self.levels = [
            augment_for_metric(segment_statistics(rows, n))
            for n in search.segment_lengths
        ]
        self.slack = FLOAT_TOLERANCE * squared_norms(rows.astype(float))


def survivors(
    queries: MultiResolutionBlock,
    candidates: MultiResolutionBlock,
    candidate_slice: slice,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of pairs in the slice whose upper bounds meet ``thresholds`` at every level.

    Levels use a dense matrix product until few pairs remain, then evaluate only those pairs.
    """
    cutoffs = thresholds - queries.slack - candidates.slack[candidate_slice].max()
    pair_mask = np.ones((len(queries.ids), len(candidates.ids[candidate_slice])), bool)
    levels = zip(queries.levels, candidates.levels)
    for left, right in levels:
        pair_mask &= left @ right[candidate_slice].T >= cutoffs[:, None]
        if pair_mask.mean() <= SPARSE_FRACTION:
            break
    query_idx, candidate_idx = np.nonzero(pair_mask)
    for left, right in levels:
        meets_cutoff = (
            exact_inner_products(left, right[candidate_slice], query_idx, candidate_idx)
            >= cutoffs[query_idx]
        )
        query_idx = query_idx[meets_cutoff]
        candidate_idx = candidate_idx[meets_cutoff]
    return query_idx, candidate_idx + candidate_slice.start


def _search_blocks(
    width: int, block_rows: int, search: SearchConfig, asked: str, batches: Batches
) -> Iterator[Columns]:
    """Yield a task's top matches that outrank each query's k-th result from earlier waves."""

    def build_block(rows: pa.Table, as_queries: bool) -> MultiResolutionBlock:
        matrix = vectors.padded_matrix(rows["embedding"], width)
        return MultiResolutionBlock(
            rows["vec_id"].to_numpy(), matrix, search, as_queries
        )

    for block in row_blocks(batches, block_rows):
        candidates = build_block(block, as_queries=False)
        for rows in row_blocks(
            task_files.read_shared(asked), min(block_rows, _QUERIES_AT_ONCE)
        ):
            has_kth = rows["kth"].is_valid().to_numpy()
            kth_score, kth_id = (
                rows[name].fill_null(0).to_numpy() for name in ("kth", "kth_id")
            )
            queries = build_block(rows, as_queries=True)
            thresholds = np.where(has_kth, kth_score, -np.inf)
            query_idx, ids, scores = _top_k_pairs(
                queries, candidates, thresholds, search
            )
            outranks_kth = ~(
                has_kth[query_idx]
                & (scores == kth_score[query_idx])
                & (ids > kth_id[query_idx])
            )
            yield {
                "query_id": queries.ids[query_idx[outranks_kth]],
                "vec_id": ids[outranks_kth],
                "score": scores[outranks_kth],
            }


def _top_k_pairs(
    queries: MultiResolutionBlock,
    candidates: MultiResolutionBlock,
    thresholds: np.ndarray,
    search: SearchConfig,
) -> list[np.ndarray]:
    """Return query indices, candidate ids and scores for each query's top ``k`` matches.

    Updates ``thresholds`` in place as better matches are found.
    """
    empty = np.empty(0, np.int64)
    top_pairs = [
        empty,
        empty,
        exact_inner_products(queries.exact, candidates.exact, empty, empty),
    ]
    for candidate_slice in _iter_growing_slices(
        len(candidates.ids), first_size=4 * search.k
    ):
        query_idx, candidate_idx = survivors(
            queries, candidates, candidate_slice, thresholds
        )
        ids = candidates.ids[candidate_idx]
        scores = exact_inner_products(
            queries.exact, candidates.exact, query_idx, candidate_idx
        )
        is_eligible = (scores >= thresholds[query_idx]) & ~(
            search.exclude_own_id & (ids == queries.ids[query_idx])
        )
        top_pairs = [
            np.concatenate([old, new[is_eligible]])
            for old, new in zip(top_pairs, (query_idx, ids, scores))
        ]
        ranks = vectors.rank_within_groups(*top_pairs)
        thresholds[top_pairs[0][ranks == search.k - 1]] = top_pairs[2][
            ranks == search.k - 1
        ]
        top_pairs = [column[ranks < search.k] for column in top_pairs]
    return top_pairs


def _iter_growing_slices(n: int, first_size: int) -> Iterator[slice]:
    """Yield slices of ``range(n)``, starting small because pruning requires a k-th best score."""
    offset = 0
    while offset < n:
        size = min(max(first_size, offset, 1), _CANDIDATES_AT_ONCE)
        yield slice(offset, offset + size)
        offset += size
