"""A calibrated quality classifier using kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, making the fit
linear. Each partition accumulates normal equations per fold, so training uses every labelled
document while collecting only fixed-size matrices. Isotonic regression, fitted on out-of-fold
scores, then maps ridge scores to probabilities.
"""

import math
import operator
import re
import string
from collections import Counter
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotevane.llm.arrays import lists_to_matrix
from quotevane.llm.documents import select_id_and_text, to_utf8
from quotevane.llm.labelled import deduplicate_labels
from quotevane.llm.tasks import map_texts, sum_over_partitions
from quotevane.llm.words import iter_text_slices
from quotevane.operators.joins import prefilter_with_bloom
from quotevane.runtime import checkpoint, get_max_broadcast_rows

_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in (
            string.ascii_uppercase,
            string.digits,
            string.whitespace,
            _PUNCTUATION,
            set(string.punctuation) - set(_PUNCTUATION),
        )
    ],
    dtype=float,
)
_WHITE_SPACE = 2
_LINE_BREAK = re.compile(rb"[\r\n]")
# Clip standardised statistics because the kernel cannot extrapolate to outliers.
_CLIP = 4.0
_MIN_SCALE = 0.05
_EXAMPLES_PER_TASK = 50_000
_SCORE_BINS = np.linspace(-0.5, 1.5, 2_001)


class TextStatistics(NamedTuple):
    """Classifier inputs for one text. Ratios are per byte, word, word pair or line."""

    log_words: float
    log_word_length: float
    capitals: float
    digits: float
    white_space: float
    sentence_punctuation: float
    other_symbols: float
    commonest_word: float
    stuttered_words: float
    repeated_words: float
    repeated_word_pairs: float
    repeated_lines: float


@dataclass(frozen=True)
class KernelRidgeConfig:
    """Kernel ridge hyperparameters. ``bandwidth`` is measured in standard deviations."""

    n_features: int = 256
    bandwidth: float = 5.0
    penalty: float = 0.1
    n_folds: int = 5
    seed: int = 42


@dataclass(frozen=True)
class FourierFeatures:
    """Standardises statistics and maps them to features that approximate a Gaussian kernel."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return the feature matrix with a constant intercept column appended."""
        z_scores = np.clip((statistics - self.mean) / self.scale, -_CLIP, _CLIP)
        cosines = math.sqrt(2 / len(self.phases)) * np.cos(
            z_scores @ self.frequencies + self.phases
        )
        return np.column_stack([cosines, np.ones(len(cosines))])


@dataclass(frozen=True)
class QualityModel:
    """Fitted ridge weights and the calibration curve that maps scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text has label 1. Null is treated as empty text."""
        return map_texts(to_utf8(text), self._probabilities, "double")

    def _probabilities(self, texts: list[bytes]) -> np.ndarray:
        features = self.features(np.array([text_statistics(text) for text in texts]))
        return np.interp(features @ self.weights, *self.curve)


def text_statistics(text: bytes) -> TextStatistics:
    """Compute statistics over an entire UTF-8 text. All values are 0 for empty text."""
    counts = Counter()
    histogram = 0
    bigram_hashes = []
    n_adjacent_repeats = 0
    words = []
    for text_slice in iter_text_slices(text):
        counts.update(slice_words := text_slice.lower().split())
        words = words[-1:] + slice_words
        histogram += np.bincount(np.frombuffer(text_slice, np.uint8), minlength=256)
        n_adjacent_repeats += sum(map(operator.eq, words, words[1:]))
        bigram_hashes.append(np.fromiter(map(hash, pairwise(words)), np.int64))
    lines = chain.from_iterable(
        map(bytes.splitlines, iter_text_slices(text, _LINE_BREAK))
    )
    lines = np.fromiter(map(hash, filter(bytes.strip, lines)), np.int64)
    n_words = max(counts.total(), 1)
    class_counts = _BYTE_CLASSES @ histogram
    return TextStatistics(
        math.log1p(counts.total()),
        math.log1p((len(text) - class_counts[_WHITE_SPACE]) / n_words),
        *(class_counts / max(len(text), 1)),
        commonest_word=(max(counts.values(), default=1) - 1) / n_words,
        stuttered_words=n_adjacent_repeats / n_words,
        repeated_words=(counts.total() - len(counts)) / n_words,
        repeated_word_pairs=_count_duplicates(np.concatenate(bigram_hashes)) / n_words,
        repeated_lines=_count_duplicates(lines) / max(len(lines), 1),
    )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    method: KernelRidgeConfig = KernelRidgeConfig(),
) -> QualityModel:
    """Fit a text-only classifier for a binary column of ``labels``, using all labelled documents.

    Null labels, unmatched labels and rows with a null id are ignored. Duplicate documents each
    count as an example, while labels are deduplicated. If all labels are equal, the model always
    predicts that label. If there are no labels, it always predicts 0.5.
    """
    examples = checkpoint(_build_examples(documents, labels, label_col, method.n_folds))
    # Coalesce because each partition's normal equations take megabytes, regardless of row count.
    examples = examples.coalesce(1 + examples.count() // _EXAMPLES_PER_TASK)
    features = _sample_fourier_features(examples, method)
    weights, *fold_weights = _solve_ridge(examples, features, method)
    return QualityModel(
        features, weights, _calibrate(examples, features, np.array(fold_weights))
    )


def isotonic_fit(means: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a weighted isotonic regression to ``means`` by pooling adjacent violators (PAVA)."""
    pools: list[tuple[float, float, int]] = []
    for mean, weight in zip(means, weights):
        size = 1
        while pools and pools[-1][0] > mean:
            prev_mean, prev_weight, prev_size = pools.pop()
            mean = (mean * weight + prev_mean * prev_weight) / (weight + prev_weight)
            weight, size = weight + prev_weight, size + prev_size
        pools.append((mean, weight, size))
    return np.array([mean for mean, _, size in pools for _ in range(size)])


def _count_duplicates(hashes: np.ndarray) -> int:
    hashes.sort()
    return np.count_nonzero(hashes[1:] == hashes[:-1])


def _build_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, n_folds: int
) -> DataFrame:
    """Return ``statistics, label, fold`` without shuffling text. Identical texts share a fold."""
    unique_labels = checkpoint(
        deduplicate_labels(labels, [label_col]).withColumnRenamed(label_col, "label")
    )
    texts = select_id_and_text(documents)
    statistics = map_texts(
        F.col("text"), lambda batch: map(text_statistics, batch), "array<double>"
    )
    example_cols = [
        statistics.alias("statistics"),
        F.pmod(F.xxhash64("text"), n_folds).alias("fold"),
    ]
    if unique_labels.count() <= get_max_broadcast_rows(documents.sparkSession):
        return texts.join(F.broadcast(unique_labels), "doc_id").select(
            *example_cols, "label"
        )
    candidates = prefilter_with_bloom(texts, unique_labels, ["doc_id"])
    return (
        candidates.select("doc_id", *example_cols)
        .join(unique_labels, "doc_id")
        .drop("doc_id")
    )


def _unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    statistics = lists_to_matrix(batch["statistics"], len(TextStatistics._fields))
    return statistics, batch["label"].to_numpy(), batch["fold"].to_numpy()


def _sample_fourier_features(
    examples: DataFrame, method: KernelRidgeConfig
) -> FourierFeatures:
    columns = [F.col("statistics")[i] for i in range(len(TextStatistics._fields))]
    mean, stddev = examples.agg(
        F.array(*(F.zeroifnull(F.avg(column)) for column in columns)),
        F.array(*(F.zeroifnull(F.stddev_pop(column)) for column in columns)),
    ).first()
    rng = np.random.default_rng(method.seed)
    return FourierFeatures(
        mean=np.array(mean),
        scale=np.maximum(stddev, _MIN_SCALE),
        frequencies=rng.normal(
            0, 1 / method.bandwidth, (len(columns), method.n_features)
        ),
        phases=rng.uniform(0, 2 * np.pi, method.n_features),
    )


def _solve_ridge(
    examples: DataFrame, features: FourierFeatures, method: KernelRidgeConfig
) -> list[np.ndarray]:
    """Return the weights fitted on all examples, followed by those with each fold held out."""
    n_weights = method.n_features + 1

    def accumulate_equations(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        statistics, labels, folds = _unpack_batch(batch)
        augmented = np.column_stack([features(statistics), labels])
        for fold in range(method.n_folds):
            rows = augmented[folds == fold]
            acc[fold] += rows[:, :-1].T @ rows

    fold_sums = sum_over_partitions(
        examples, accumulate_equations, (method.n_folds, n_weights, n_weights + 1)
    )
    total = fold_sums.sum(axis=0)
    return [
        np.linalg.solve(
            equations[:, :-1] + method.penalty * np.eye(n_weights), equations[:, -1]
        )
        for equations in (total, *(total - fold_sums))
    ]


def _calibrate(
    examples: DataFrame, features: FourierFeatures, fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve to all out-of-fold scores, summed into narrow bins per partition."""

    def accumulate_bins(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        statistics, labels, folds = _unpack_batch(batch)
        scores = np.einsum("ij,ij->i", features(statistics), fold_weights[folds])
        increments = np.column_stack([np.ones(len(scores)), scores, labels])
        np.add.at(acc, np.searchsorted(_SCORE_BINS, scores), increments)

    bins = sum_over_partitions(examples, accumulate_bins, (len(_SCORE_BINS) + 1, 3))
    counts, score_sums, label_sums = bins[bins[:, 0] > 0].T
    if not len(counts):
        return np.zeros(1), np.full(1, 0.5)
    return score_sums / counts, isotonic_fit(label_sums / counts, counts).clip(0, 1)
