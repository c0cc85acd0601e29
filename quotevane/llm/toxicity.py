"""Toxicity classification using a classifier chain (Read et al., 2009) of logistic models.

Categories are predicted sequentially. Each model's features are the words and word stems associated
with its category, the text length and the probabilities of all earlier categories. Training uses
out-of-fold probabilities, so that later models learn how reliable the earlier ones are on unseen
text.

The chain is fitted on a bounded sample of the labelled documents. Scoring needs no shuffle.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotevane.llm.documents import select_id_and_text, to_utf8
from quotevane.llm.labelled import deduplicate_labels
from quotevane.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from quotevane.llm.tasks import Batches, Columns, map_partitions, map_texts, text_chunks
from quotevane.llm.words import (
    WordArrays,
    count_terms,
    min_hashes,
    count_terms_in_texts,
)
from quotevane.runtime import checkpoint

# Keywords used to assign subcategories to texts that are already labelled as toxic.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "degradation": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}

_STEM_BYTES = (4, 5, 7)
# Cap term frequencies so that no single word dominates the score.
_MAX_COUNT = 2
_INTERCEPT_PENALTY = 1e-3


@dataclass(frozen=True)
class ChainTrainingConfig:
    """Training settings for a classifier chain.

    Training uses at most ``max_examples`` labelled documents, sampled by id hash, and ``max_terms``
    terms. Two bits per example and term are collected to the driver. A term is selected for a
    category if it is at least ``min_lift`` times as frequent there as elsewhere, and its
    log-likelihood ratio against independence is at least ``min_evidence`` nats.
    """

    max_examples: int = 30_000
    max_terms: int = 2_048
    min_lift: float = 4.0
    min_evidence: float = 6.0
    penalty: float = 1.0
    n_folds: int = 3


@dataclass(frozen=True)
class TermCounts:
    """Sparse document-term counts over a vocabulary, with the total word count of each text."""

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], vocabulary: np.ndarray) -> Self:
        """Count the in-vocabulary words and stems of each text, capped at ``_MAX_COUNT``."""

        def lookup_terms(words: WordArrays) -> tuple[np.ndarray, np.ndarray]:
            text_ids, terms = _hash_words_and_stems(words)
            term_ids = pc.index_in(terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
            return text_ids[term_ids >= 0], term_ids[term_ids >= 0]

        text_ids, term_ids, counts, n_words = count_terms_in_texts(texts, lookup_terms)
        return cls(text_ids, term_ids, counts.clip(max=_MAX_COUNT), n_words)

    def inputs(
        self, term_values: np.ndarray, earlier: Sequence[np.ndarray]
    ) -> SparseMatrix:
        """Build the feature matrix: terms, earlier probabilities, log length and an intercept."""
        values = term_values[self.terms] * self.counts
        shape = (len(self.n_words), len(term_values))
        nonzero = values != 0
        sparse = SparseMatrix(
            self.texts[nonzero], self.terms[nonzero], values[nonzero], shape
        )
        log_length = np.log((self.n_words + 100) / 500)
        return sparse.beside(
            np.column_stack([*earlier, log_length, np.ones_like(log_length)])
        )


@dataclass(frozen=True)
class CategoryModel:
    """Logistic model for one category. ``term_values`` scales term counts (0 for unused terms)."""

    term_values: np.ndarray
    weights: np.ndarray

    def predict(
        self, evidence: TermCounts, earlier: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Predict the category's probability for each text, given those of earlier categories."""
        return sigmoid(evidence.inputs(self.term_values, earlier).times(self.weights))


@dataclass(frozen=True)
class ClassifierChain:
    """A shared vocabulary of hashed terms and one model per category, in chain order."""

    vocabulary: np.ndarray
    links: Mapping[str, CategoryModel]

    def probabilities(self, text: Column | str = "text") -> Column:
        """Return a struct of category probabilities for the whole text, treating null as empty."""
        fields = ", ".join(f"`{category}`: double" for category in self.links)
        return map_texts(to_utf8(text), self.predict, f"struct<{fields}>")

    def predict(self, texts: Sequence[bytes]) -> list[tuple[float, ...]]:
        """Predict all category probabilities for each UTF-8 text."""
        term_counts = TermCounts.of(texts, self.vocabulary)
        predictions = []
        for model in self.links.values():
            predictions.append(model.predict(term_counts, predictions))
        return list(zip(*predictions))


def fit_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
    training: ChainTrainingConfig = ChainTrainingConfig(),
) -> ClassifierChain:
    """Fit a chain for ``categories``, which are 0/1 columns of ``labels``, in that order.

    Labels often say only whether a text is toxic, so each entry of ``seed_words`` prepends a weakly
    labelled subcategory to the chain. An example is positive for it if it is positive for the last
    category and contains one of the seed words. Seed words only generate labels; the model's
    features are learnt from the data.

    Examples with a null label are excluded when fitting that category's model. Labels are
    deduplicated, and identical or near-duplicate texts are approximately deduplicated. A category
    with no positive examples has probability 0, including when the inputs are empty.
    """
    examples = checkpoint(
        _sample_examples(documents, labels, categories, seed_words, training)
    )
    chain_order = [
        *(name for name in seed_words if name not in categories),
        *categories,
    ]
    vocabulary = _select_vocabulary(examples, chain_order, training)
    term_counts, table = _collect_term_counts(examples, vocabulary)
    folds = table["fold"].to_numpy()

    models, earlier = {}, []
    for category in chain_order:
        labelled = table[category].is_valid().to_numpy()
        y = table[category].fill_null(0).to_numpy()
        out_of_fold = np.zeros(len(y))
        for fold in np.unique(folds):
            train_mask = labelled & (folds != fold)
            model = _fit_link(
                term_counts, earlier, y, train_mask, len(vocabulary), training
            )
            out_of_fold[folds == fold] = model.predict(term_counts, earlier)[
                folds == fold
            ]
        models[category] = _fit_link(
            term_counts, earlier, y, labelled, len(vocabulary), training
        )
        earlier = [*earlier, out_of_fold]
    return ClassifierChain(vocabulary, models)


def _hash_words_and_stems(words: WordArrays) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and of each stem shorter than its word."""
    text_ids, terms = [words.owners], [words.terms()]
    for stem_bytes in _STEM_BYTES:
        is_longer = words.lengths > stem_bytes
        text_ids.append(words.owners[is_longer])
        terms.append(words.terms(stem_bytes)[is_longer])
    return np.concatenate(text_ids), np.concatenate(terms)


def _sample_examples(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    seed_words: Mapping[str, Sequence[str]],
    training: ChainTrainingConfig,
) -> DataFrame:
    """Sample training texts, with a fold assignment and a label column for every category."""
    texts = select_id_and_text(documents)
    label_sample = checkpoint(
        deduplicate_labels(labels, categories)
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training.max_examples)
    )
    sample = _deduplicate_examples(
        texts.join(F.broadcast(label_sample), "doc_id"), categories
    )
    weak_labels = {
        name: F.col(categories[-1])
        * _contains_any_word(F.col("text"), words).cast("int")
        for name, words in seed_words.items()
        if name not in categories
    }
    return sample.withColumns(
        {**weak_labels, "fold": F.pmod(F.xxhash64("text"), training.n_folds)}
    )


def _deduplicate_examples(sample: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Keep one example per label combination and MinHash, in one pass per shingle size.

    Otherwise every word of a heavily duplicated toxic text would appear predictive.
    """

    def compute_min_hashes(texts: list[bytes]) -> Iterator[tuple[int, int]]:
        return zip(*min_hashes(texts, shingles=(3, 4)))

    hashed = sample.withColumn(
        "hashes", map_texts(F.col("text"), compute_min_hashes, "array<long>")
    )
    for i in range(2):
        window = Window.partitionBy(F.col("hashes")[i], *categories).orderBy(
            "doc_id", "text"
        )
        hashed = hashed.withColumn("place", F.row_number().over(window)).filter(
            "place = 1"
        )
    return hashed.select("text", *categories)


def _contains_any_word(text: Column, words: Sequence[str]) -> Column:
    return text.cast("string").rlike(rf"(?iU)\b(?:{'|'.join(map(re.escape, words))})\b")


def _select_vocabulary(
    examples: DataFrame, categories: Sequence[str], training: ChainTrainingConfig
) -> np.ndarray:
    """Select the terms most strongly associated with any category, ranked by z-score."""
    count_cols = ["n", *(f"n{i}" for i in range(len(categories)))]
    indicators = examples.select("text", F.lit(1), *map(F.zeroifnull, categories))
    renamed = indicators.toDF("text", *count_cols)
    n_examples, *n_positive = renamed.agg(
        *(F.zeroifnull(F.sum(c)) for c in count_cols)
    ).first()

    def count_document_frequencies(batches: Batches) -> Iterator[Columns]:
        for chunk in text_chunks(batches):
            text_ids, terms, *_ = count_terms_in_texts(
                chunk["text"].to_pylist(), _hash_words_and_stems
            )
            unique_terms, inverse = np.unique(terms, return_inverse=True)
            sums = {
                c: np.bincount(inverse, chunk[c].to_numpy()[text_ids])
                for c in count_cols
            }
            yield {
                "term": unique_terms,
                **{c: total.astype(np.int32) for c, total in sums.items()},
            }

    schema = ", ".join(["term long", *(f"{name} int" for name in count_cols)])
    counts = map_partitions(renamed, count_document_frequencies, schema).groupBy("term")
    counts = counts.agg(*(F.sum(name).alias(name) for name in count_cols))

    def z_score(count_col: str, category_size: int) -> Column:
        """Return the z-score of a term's count in a category, or null if its lift is too low."""
        observed = F.col(count_col)
        n = F.col("n")
        rate = (category_size + 1) / (n_examples + 2)
        has_lift = observed / rate >= training.min_lift * (n - observed) / (1 - rate)
        return F.when(has_lift, (observed - n * rate) / F.sqrt(n * rate * (1 - rate)))

    max_z_score = F.array_max(F.array(*map(z_score, count_cols[1:], n_positive)))
    scored_terms = (
        counts.filter("n > 1").select("term", max_z_score.alias("excess")).dropna()
    )
    top_terms = scored_terms.orderBy(F.desc("excess"), "term").limit(training.max_terms)
    return np.array([row.term for row in top_terms.collect()], np.int64)


def _collect_term_counts(
    examples: DataFrame, vocabulary: np.ndarray
) -> tuple[TermCounts, pa.Table]:
    """Collect term counts, folds and labels to the driver, with counts bit-packed in unary."""

    def pack_counts(texts: list[bytes]) -> Iterator[tuple[bytes, int]]:
        doc_terms = TermCounts.of(texts, vocabulary)
        bits = np.zeros((len(texts), len(vocabulary), _MAX_COUNT), bool)
        bits[doc_terms.texts, doc_terms.terms] = (
            np.arange(_MAX_COUNT) < doc_terms.counts[:, None]
        )
        return zip((np.packbits(row).tobytes() for row in bits), doc_terms.n_words)

    packed = map_texts(
        F.col("text"), pack_counts, "struct<bits: binary, n_words: long>"
    )
    table = examples.withColumn("text", packed).toArrow().flatten()
    set_bits = [
        np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8)))
        for bits in table["text.bits"].to_pylist()
    ]
    text_ids = np.repeat(np.arange(len(set_bits)), list(map(len, set_bits)))
    term_ids = np.concatenate([np.empty(0, int), *set_bits]) // _MAX_COUNT
    return (
        TermCounts(*count_terms(text_ids, term_ids), table["text.n_words"].to_numpy()),
        table,
    )


def _fit_link(
    evidence: TermCounts,
    earlier: Sequence[np.ndarray],
    truth: np.ndarray,
    rows: np.ndarray,
    n_terms: int,
    training: ChainTrainingConfig,
) -> CategoryModel:
    """Select a category's terms and fit its model, using only examples in the ``rows`` mask."""
    penalties = np.append(
        np.full(n_terms + len(earlier) + 1, training.penalty), _INTERCEPT_PENALTY
    )
    class_masks = np.array([rows & (truth == 1), rows & (truth == 0)])
    term_values = _log_count_ratios(evidence, class_masks, n_terms, training)
    weights = fit_logistic(
        evidence.inputs(term_values, earlier), truth, rows, penalties
    )
    if not truth[rows].any():
        weights[-1] = -np.inf
    return CategoryModel(term_values, weights)


def _log_count_ratios(
    evidence: TermCounts, masks: np.ndarray, n_terms: int, training: ChainTrainingConfig
) -> np.ndarray:
    """Return the log-count ratio (Wang and Manning, 2012) of each selected term, and 0 for others.

    The first row of ``masks`` selects the positive examples and the second the negative ones.
    """
    counts = np.array(
        [np.bincount(evidence.terms, m, n_terms) for m in masks[:, evidence.texts]]
    )
    class_sizes = masks.sum(axis=1, keepdims=True) + 1
    expected = np.maximum(counts.sum(axis=0), 1) * class_sizes / class_sizes.sum()
    log_likelihood_ratio = (counts * np.log(np.maximum(counts, 1) / expected)).sum(
        axis=0
    )
    log_ratio = np.subtract(*np.log((counts + 1) / class_sizes))
    has_lift = (log_ratio >= np.log(training.min_lift)) & (counts[0] > expected[0])
    return np.where(
        has_lift & (log_likelihood_ratio >= training.min_evidence), log_ratio, 0.0
    )
