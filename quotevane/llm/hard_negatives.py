"""Hard negative mining with L2AP-style threshold joins (Anastasiu and Karypis, 2014).

A *window* is a score range in which to find an anchor's top-k candidates. Each anchor has one
window for its positives, and one below each positive for the negatives. A join finds all candidates
between a window's threshold and its upper bound. Thresholds start high, where pruning is most
effective, and are lowered for unfilled windows until they reach the floor, so the result is exact.

A join partitions the candidates into blocks. Each task indexes its own blocks and probes them with
anchors streamed from a shared directory, reading each anchor once with all its open windows. Blocks
are processed in waves of increasing size, and a full window raises its threshold to its k-th score.
Each wave therefore adds only a small multiple of k hits per window, regardless of its block count.
Vectors are not reshuffled for each block, and nothing is broadcast or collected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from quotevane.llm import task_files, vectors
from quotevane.llm.arrays import lengths_to_offsets, concat_ranges
from quotevane.llm.tasks import Batches, Columns, map_partitions, row_blocks
from quotevane.llm.vectors import LONG_MAX, FLOAT_TOLERANCE, SPARSE_FRACTION
from quotevane.llm.waves import split_into_waves
from quotevane.operators.joins import union_all
from quotevane.runtime import checkpoint, create_small_dataframe

_ANCHORS_AT_ONCE = 256
_CANDIDATES_PER_INDEX = 1_024
_WINDOW_KEY = ["anchor_id", "window_id"]
_HIT_SCHEMA = "anchor_id long, window_id long, n_wanted int, vec_id long, score long"


@dataclass(frozen=True)
class MiningConfig:
    """Settings for the positives per anchor, negatives per positive and negative score range.

    A negative scores between ``min_percent`` and ``max_percent`` of its positive's score. The
    remaining settings only affect performance: ``threshold_percents`` lists successive thresholds
    as percentages of a window's upper bound, ``band`` is the number of dimensions per posting list,
    and ``block_values`` is the number of vector components a task holds in memory.
    """

    n_positives: int = 5
    n_negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    threshold_percents: tuple[int, ...] = (80, 50, 30, 10)
    band: int = 16
    block_values: int = 1 << 23

    def __post_init__(self):
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError(
                "min_percent and max_percent must be a range within 0 to 100"
            )


def mine_hard_negatives(
    anchors: DataFrame, candidates: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine training triplets from two ``vec_id, embedding, label`` tables of integer vectors.

    The score is the exact inner product, saturated to 64 bits. An anchor's positives are the
    top-scoring candidates with the same label, excluding itself. A positive's negatives are the
    top-scoring candidates with a different label within its score range; a positive that scores
    below 0 has none. The output columns are
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``; ranks start at 1.

    Ties are broken by ascending id. If there are too few candidates, all are returned. Rows with a
    null id, label, vector or vector component are dropped. Shorter vectors are zero-padded. Rows
    are deduplicated by id, keeping the one with the smallest vector and label. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    search = _WindowSearch(anchors, candidates, config)
    positives = search.fill(
        search.all_scores(), config.n_positives, same_label=True
    ).select(
        "anchor_id",
        F.col("vec_id").alias("window_id"),
        F.col("score").alias("positive_score"),
    )
    negative_windows = positives.filter("positive_score >= 0").select(
        *_WINDOW_KEY,
        F.ceil(_percent_of("positive_score", config.min_percent))
        .cast("long")
        .alias("floor"),
        F.floor(_percent_of("positive_score", config.max_percent))
        .cast("long")
        .alias("top"),
    )
    negatives = search.fill(negative_windows, config.n_negatives, same_label=False)
    return negatives.join(positives, _WINDOW_KEY).select(
        "anchor_id",
        F.col("window_id").alias("positive_id"),
        _rank_by_score().alias("rank"),
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


class PrefixIndex:
    """Inverted index over the leading dimensions of the candidate vectors.

    A vector's suffix is not indexed once its norm falls below ``reach``, the minimum ratio of
    threshold to anchor norm, since no anchor can meet its threshold on that suffix alone. Each band
    of adjacent dimensions shares a posting list so it can be scored with one matrix product.
    """

    def __init__(self, candidates: np.ndarray, reach: float, band: int):
        candidates = candidates.astype(float)
        # Sort dimensions by descending sum of squares so suffix norms decay fastest.
        self._order = np.argsort(-np.square(candidates).sum(axis=0), kind="stable")
        ordered = candidates[:, self._order]
        self._width = candidates.shape[1]
        norms = _suffix_norms(ordered)
        self.n_indexed = (norms[:, :-1] >= reach).sum(axis=1)
        self._largest_norm = norms[:, 0].max()
        self._postings = []
        ordered[np.arange(self._width) >= self.n_indexed[:, None]] = 0
        for start in range(0, self._width, band):
            dimensions = slice(start, start + band)
            rows = np.flatnonzero(ordered[:, dimensions].any(axis=1))
            n_summed = np.minimum(self.n_indexed, dimensions.stop)
            residual_norms = norms[np.arange(len(norms)), n_summed]
            self._postings.append(
                (dimensions, rows, ordered[rows, dimensions], residual_norms)
            )

    def survivors(
        self,
        anchors: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
        allowed: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate and anchor indices of the ``allowed`` pairs that may score in range.

        After each band, the norms of the remaining dimensions bound how much a score can change.
        """
        ordered = anchors.astype(float)[:, self._order]
        norms = _suffix_norms(ordered).T
        tolerance = FLOAT_TOLERANCE * norms[0] * self._largest_norm
        partial = np.zeros(allowed.shape)
        mask = allowed.copy()
        for dimensions, rows, values, residual_norms in self._postings:
            partial[rows] += values @ ordered[:, dimensions].T
            bound = (
                residual_norms[:, None]
                * norms[np.minimum(self.n_indexed, dimensions.stop)]
            )
            mask &= (partial + bound >= lows - tolerance) & (
                partial - bound <= highs + tolerance
            )
            if np.count_nonzero(mask) <= SPARSE_FRACTION * np.count_nonzero(allowed):
                break
        return np.nonzero(mask)


@dataclass(frozen=True)
class _ThresholdJoin:
    """Joins a partition of candidates with the open windows stored in the ``windows`` directory."""

    windows: str
    same_label: bool
    reach: float
    width: int
    band: int
    block_rows: int

    def __call__(self, batches: Batches) -> Iterator[Columns]:
        for block in row_blocks(batches, self.block_rows):
            indexed_chunks = []
            for chunk in row_blocks(block.to_batches(), _CANDIDATES_PER_INDEX):
                matrix = vectors.padded_matrix(chunk["embedding"], self.width)
                indexed_chunks.append(
                    (chunk, matrix, PrefixIndex(matrix, self.reach, self.band))
                )
            for anchors in row_blocks(
                task_files.read_shared(self.windows), _ANCHORS_AT_ONCE
            ):
                windows = _WindowBatch(anchors, self.width, self.same_label)
                for chunk in indexed_chunks:
                    windows.offer(*chunk)
                yield windows.hits()


class _WindowBatch:
    """Running top-k candidates for a batch of open windows. Scores are computed once per anchor."""

    def __init__(self, anchors: pa.Table, width: int, same_label: bool):
        self._rows = pa.Table.from_struct_array(pc.list_flatten(anchors["windows"]))
        self._lows, self._highs, self._last_ids, self._n_wanted = (
            self._rows[name].to_numpy()
            for name in ("low", "high", "last_id", "n_wanted")
        )
        self._counts = pc.list_value_length(anchors["windows"]).to_numpy()
        self._firsts = lengths_to_offsets(self._counts)[:-1]
        self._anchor_ids = anchors["anchor_id"].to_numpy()
        self._same_label = same_label
        self._anchors = vectors.padded_matrix(anchors["embedding"], width)
        self._labels = anchors["label"].combine_chunks()
        self._best = np.empty((3, 0), np.int64)

    def offer(
        self, candidates: pa.Table, matrix: np.ndarray, index: PrefixIndex
    ) -> None:
        """Score the pairs not pruned by the index and update each window's top-k."""
        ids = candidates["vec_id"].to_numpy()
        labels_match = self._codes(candidates["label"])[:, None] == self._codes(
            self._labels
        )
        allowed = (labels_match == self._same_label) & (
            ids[:, None] != self._anchor_ids
        )
        lows = _to_float_limits(np.minimum.reduceat(self._lows, self._firsts))
        highs = _to_float_limits(np.maximum.reduceat(self._highs, self._firsts))
        candidate, anchor = index.survivors(self._anchors, lows, highs, allowed)
        scores = vectors.exact_inner_products(self._anchors, matrix, anchor, candidate)

        window = concat_ranges(self._firsts[anchor], self._counts[anchor])
        ids, scores = (
            np.repeat(arr, self._counts[anchor]) for arr in (ids[candidate], scores)
        )
        in_range = (self._lows[window] <= scores) & (scores <= self._highs[window])
        in_range &= (self._lows[window] < scores) | (ids <= self._last_ids[window])
        merged = np.hstack([self._best, np.stack([window, ids, scores])[:, in_range]])
        self._best = merged[
            :, vectors.rank_within_groups(*merged) < self._n_wanted[merged[0]]
        ]

    def hits(self) -> Columns:
        """Return the current top-k candidates with their window keys."""
        window, ids, scores = self._best
        columns = {
            name: self._rows[name].to_numpy()[window]
            for name in (*_WINDOW_KEY, "n_wanted")
        }
        return {**columns, "vec_id": ids, "score": scores}

    def _codes(self, labels: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return pc.index_in(labels, self._labels).fill_null(-1).to_numpy()


class _WindowSearch:
    """Top-k search over materialised anchors and candidates using successive threshold joins."""

    def __init__(self, anchors: DataFrame, candidates: DataFrame, config: MiningConfig):
        input_dfs = anchors, candidates
        element_types = (
            df.schema["embedding"].dataType.elementType for df in input_dfs
        )
        if not all(isinstance(dtype, IntegralType) for dtype in element_types):
            raise TypeError(
                "the vectors must have integer components; see vectors.quantise"
            )
        anchors, candidates = (
            vectors.prepare_vectors(df, "long", "label") for df in input_dfs
        )
        n_candidates, width = vectors.shape(candidates)
        self._width = max(width, vectors.shape(anchors)[1], 1)
        self._mining = config
        self._block_rows = max(1, config.block_values // self._width)
        waves = split_into_waves(
            candidates, n_candidates, self._block_rows, self._block_rows
        )
        self._candidates = candidates
        self._waves = list(map(checkpoint, waves))
        self._anchors = anchors.withColumnRenamed("vec_id", "anchor_id").withColumn(
            "norm", _embedding_norm()
        )

    def all_scores(self) -> DataFrame:
        """Return one window per anchor covering all scores up to the Cauchy-Schwarz bound."""
        max_norm = self._candidates.agg(F.zeroifnull(F.max(_embedding_norm()))).first()[
            0
        ]
        return self._anchors.select(
            "anchor_id",
            F.col("anchor_id").alias("window_id"),
            F.lit(-LONG_MAX).alias("floor"),
            F.ceil(F.col("norm") * max_norm * (1 + FLOAT_TOLERANCE)).alias("top"),
        )

    def fill(self, windows: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the ``vec_id`` and ``score`` of the top ``k`` candidates in each window."""
        percents = self._mining.threshold_percents
        thresholds = [
            F.ceil(_percent_of("top", percent)).cast("long") for percent in percents
        ]
        windows = windows.join(self._anchors.select("anchor_id", "norm"), "anchor_id")
        windows = windows.withColumns({"high": F.col("top"), "n_wanted": F.lit(k)})
        results = []
        for threshold in (*thresholds, F.col("floor")):
            open_windows = windows.filter("n_wanted > 0 AND high >= floor")
            windows = checkpoint(
                open_windows.withColumn(
                    "low", F.greatest("floor", F.least("high", threshold))
                )
            )
            if results and windows.isEmpty():
                break
            results.append(self._join(windows, same_label))
            n_remaining = F.col("n_wanted") - F.zeroifnull("count").cast("int")
            windows = (
                windows.join(
                    results[-1].groupBy(*_WINDOW_KEY).count(), _WINDOW_KEY, "left"
                )
                .withColumns({"n_wanted": n_remaining, "high": F.col("low") - 1})
                .drop("count")
            )
        return union_all(results)

    def _join(self, windows: DataFrame, same_label: bool) -> DataFrame:
        """Return each window's top ``n_wanted`` candidates scoring between ``low`` and ``high``."""
        top_k = create_small_dataframe(
            windows.sparkSession, [], f"{_HIT_SCHEMA}, rank int"
        )
        bounds = windows.withColumn("last_id", F.lit(LONG_MAX))
        for wave in self._waves:
            hits = self._hits(bounds, wave, same_label)
            ranked = (
                top_k.drop("rank")
                .unionByName(hits)
                .withColumn("rank", _rank_by_score())
            )
            top_k = checkpoint(ranked.filter("rank <= n_wanted"))
            bounds = _raise_lower_bounds(windows, top_k)
        return top_k.drop("rank", "n_wanted")

    def _hits(self, windows: DataFrame, wave: DataFrame, same_label: bool) -> DataFrame:
        reach = windows.agg(F.zeroifnull(F.min(F.try_divide("low", "norm")))).first()[0]
        # The collected list is bounded: an anchor has at most n_positives windows.
        window_list = F.collect_list(
            F.struct(*_WINDOW_KEY, "low", "high", "last_id", "n_wanted")
        )
        by_anchor = windows.groupBy("anchor_id").agg(window_list.alias("windows"))
        probes = by_anchor.join(self._anchors.drop("norm"), "anchor_id")
        shared_dir = task_files.share(probes, by="anchor_id")
        band = self._mining.band
        join = _ThresholdJoin(
            shared_dir, same_label, reach, self._width, band, self._block_rows
        )
        return map_partitions(wave, join, _HIT_SCHEMA)


def _raise_lower_bounds(windows: DataFrame, top_k: DataFrame) -> DataFrame:
    """Raise each full window's ``low`` to its k-th score, with ``last_id`` as the tie-breaker."""
    kth_hits = top_k.filter("rank = n_wanted").select(*_WINDOW_KEY, "vec_id", "score")
    bounds = {
        "low": F.coalesce("score", "low"),
        "last_id": F.coalesce("vec_id", F.lit(LONG_MAX)),
    }
    return (
        windows.join(kth_hits, _WINDOW_KEY, "left")
        .withColumns(bounds)
        .drop("vec_id", "score")
    )


def _rank_by_score() -> Column:
    return F.row_number().over(
        Window.partitionBy(*_WINDOW_KEY).orderBy(F.desc("score"), "vec_id")
    )


def _embedding_norm() -> Column:
    return F.sqrt(
        F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    )


def _percent_of(score_col: str, percent: int) -> Column:
    """Compute a percentage of a 64-bit score without rounding or overflow."""
    return F.col(score_col).cast("decimal(19, 0)") * percent / 100


def _suffix_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of every suffix of each row, including the empty suffix."""
    return np.sqrt(np.pad(np.square(matrix), ((0, 0), (0, 1)))[:, ::-1].cumsum(axis=1))[
        :, ::-1
    ]


def _to_float_limits(bounds: np.ndarray) -> np.ndarray:
    """Convert score bounds to floats, mapping saturated values to signed infinity."""
    return np.where(abs(bounds) == LONG_MAX, np.copysign(np.inf, bounds), bounds)
