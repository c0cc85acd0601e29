"""BM25 retrieval from a sharded inverted index, with whole documents as the queries.

Term weights use corpus-wide statistics, so scores are comparable across shards.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotevane.llm import task_files
from quotevane.llm.arrays import lengths_to_offsets, concat_ranges
from quotevane.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    row_blocks,
    sum_over_partitions,
    text_chunks,
)
from quotevane.llm.waves import top_k_in_waves, split_into_waves
from quotevane.llm.words import all_words, count_terms_in_texts
from quotevane.runtime import checkpoint

# Aggregate corpus statistics by hash bucket to keep the broadcast size fixed.
N_ANCHORS, _TERM_BUCKETS = 1 << 16, 1 << 18
# Per-row overhead, so that empty documents also count towards the shard size.
ROW_BYTES = 256

# Standard BM25 parameters for term frequency saturation and document length normalisation.
_K1, _B = 1.2, 0.75
# Terms in at least this fraction of a shard's documents are faster to sum as dense rows.
_FREQUENT_TERM_FRACTION = 1 / 16


@dataclass(frozen=True)
class CorpusStatistics:
    """Inverse document frequencies by term bucket, mean document length and anchor offsets.

    A document's *anchor* is the min-hash of its words. ``anchor_bounds`` holds each anchor's start
    offset when the texts are concatenated in anchor order.
    """

    idf: np.ndarray
    mean_words: float
    anchor_bounds: np.ndarray


def compute_corpus_statistics(texts: DataFrame) -> CorpusStatistics:
    """Compute IDF, mean document length and anchor offsets over texts encoded by ``to_utf8``."""
    split_indices = [_TERM_BUCKETS, _TERM_BUCKETS + N_ANCHORS]

    def accumulate_counts(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        doc_freqs, anchor_bytes, corpus_counts = np.split(acc, split_indices)
        for chunk in text_chunks([batch]):
            chunk_texts = chunk["text"].to_pylist()
            doc_indices, terms, _, n_words = count_terms_in_texts(
                chunk_texts, all_words
            )
            np.add.at(doc_freqs, terms % _TERM_BUCKETS, 1.0)
            doc_starts = np.searchsorted(doc_indices, np.arange(len(chunk_texts)))
            min_hashes = np.where(n_words > 0, np.append(terms, 0)[doc_starts], 0)
            doc_bytes = np.fromiter(map(len, chunk_texts), float) + ROW_BYTES
            np.add.at(anchor_bytes, min_hashes % N_ANCHORS, doc_bytes)
            corpus_counts += len(chunk_texts), n_words.sum()

    total = sum_over_partitions(
        texts.select("text"), accumulate_counts, (split_indices[-1] + 2,)
    )
    doc_freqs, anchor_bytes, (n_documents, n_words) = np.split(total, split_indices)
    doc_freqs = np.minimum(doc_freqs, n_documents)
    return CorpusStatistics(
        idf=np.log1p((n_documents - doc_freqs + 0.5) / (doc_freqs + 0.5)),
        mean_words=max(n_words, 1) / max(n_documents, 1),
        anchor_bounds=lengths_to_offsets(anchor_bytes.astype(np.int64)),
    )


class TermVectors(NamedTuple):
    """Sparse document vectors: concatenated distinct terms, BM25 weights and terms per document."""

    terms: np.ndarray
    weights: np.ndarray
    n_terms: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], corpus_stats: CorpusStatistics) -> Self:
        """Compute BM25 weights for all terms in the texts."""
        doc_indices, terms, counts, n_words = count_terms_in_texts(texts, all_words)
        length_norm = _K1 * (1 - _B + _B * n_words / corpus_stats.mean_words)
        weights = (
            corpus_stats.idf[terms % _TERM_BUCKETS]
            * counts
            * (_K1 + 1)
            / (counts + length_norm[doc_indices])
        )
        return cls(terms, weights, np.bincount(doc_indices, minlength=len(texts)))


class ShardIndex:
    """An inverted index of all terms in one shard's documents.

    Rare terms use posting lists. Frequent terms use dense rows with one weight per document.
    """

    def __init__(self, vectors: TermVectors):
        n_docs = len(vectors.n_terms)
        term_order = np.argsort(vectors.terms)
        self._docs = np.repeat(np.arange(n_docs), vectors.n_terms)[term_order]
        self._weights = vectors.weights[term_order]
        terms = vectors.terms[term_order]
        self._starts = np.flatnonzero(np.diff(terms, prepend=-1))
        self._lengths = np.diff(self._starts, append=len(terms))
        # Append a sentinel that matches no term to keep binary search results in bounds.
        self._terms = np.append(terms[self._starts], np.iinfo(np.int64).max)
        self._own_bounds = lengths_to_offsets(vectors.n_terms)
        self._own_lists = np.empty_like(term_order)
        self._own_lists[term_order] = np.repeat(
            np.arange(len(self._starts)), self._lengths
        )

        frequent = np.flatnonzero(
            self._lengths >= max(2, _FREQUENT_TERM_FRACTION * n_docs)
        )
        self._row_of_term = np.full(len(self._starts), -1)
        self._row_of_term[frequent] = np.arange(len(frequent))
        postings = concat_ranges(self._starts[frequent], self._lengths[frequent])
        rows = np.repeat(np.arange(len(frequent)), self._lengths[frequent])
        self._rows = np.zeros((len(frequent), n_docs), np.float32)
        self._rows[rows, self._docs[postings]] = self._weights[postings]

    def scores(self, doc_idx: int) -> np.ndarray:
        """Return every document's BM25 score, using the document at ``doc_idx`` as the query."""
        return self._sum_lists(
            self._own_lists[self._own_bounds[doc_idx] : self._own_bounds[doc_idx + 1]]
        )

    def scores_for(self, query_terms: np.ndarray) -> np.ndarray:
        """Return every document's BM25 score for a query of distinct terms."""
        term_indices = np.searchsorted(self._terms, query_terms)
        return self._sum_lists(term_indices[self._terms[term_indices] == query_terms])

    def _sum_lists(self, term_indices: np.ndarray) -> np.ndarray:
        rows = self._row_of_term[term_indices]
        rare = term_indices[rows < 0]
        dense_scores = self._rows[rows[rows >= 0]].sum(axis=0)
        postings = concat_ranges(self._starts[rare], self._lengths[rare])
        return dense_scores + np.bincount(
            self._docs[postings], self._weights[postings], len(dense_scores)
        )


def find_lexical_neighbours(
    texts: DataFrame,
    corpus_stats: Broadcast[CorpusStatistics],
    k: int,
    shard_bytes: int,
) -> DataFrame:
    """Return ``doc_id, rank, neighbour_id, score`` for each document's top ``k`` neighbours.

    Every document is queried against every shard, so results are exact and the cost is quadratic
    in corpus size. A neighbour is another document sharing at least one word. Ties are broken by
    the smaller id, and input rows are deduplicated by id.
    """

    def vectorise(batches: Batches) -> Iterator[Columns]:
        for chunk in text_chunks(batches):
            terms, weights, n_terms = TermVectors.of(
                chunk["text"].to_pylist(), corpus_stats.value
            )
            spans = list(pairwise(lengths_to_offsets(n_terms)))
            yield {
                "vec_id": chunk["doc_id"],
                "terms": [terms[start:end].tobytes() for start, end in spans],
                "weights": [weights[start:end].tobytes() for start, end in spans],
            }

    vectorised = map_partitions(
        texts, vectorise, "vec_id long, terms binary, weights binary"
    )
    deduplicated = vectorised.groupBy("vec_id").agg(
        F.min(F.struct("terms", "weights")).alias("vector")
    )
    vectors = checkpoint(deduplicated.select("vec_id", "vector.*"))
    n_docs = vectors.count()
    shard_docs = 1 + n_docs * shard_bytes // (
        1 + int(corpus_stats.value.anchor_bounds[-1])
    )
    waves = split_into_waves(vectors, n_docs, shard_docs, shard_docs)
    search_fn = partial(_search_shards, k, shard_docs)
    neighbours = top_k_in_waves(vectors.drop("weights"), waves, search_fn, k, "double")
    return neighbours.toDF("doc_id", "rank", "neighbour_id", "score")


def _search_shards(
    k: int, shard_docs: int, asked: str, batches: Batches
) -> Iterator[Columns]:
    for shard in row_blocks(batches, shard_docs):
        terms, weights = (
            b"".join(shard[name].to_pylist()) for name in ("terms", "weights")
        )
        ids, n_terms = (
            shard["vec_id"].to_numpy(),
            pc.binary_length(shard["terms"]).to_numpy() // 8,
        )
        vectors = TermVectors(
            np.frombuffer(terms, np.int64), np.frombuffer(weights), n_terms
        )
        index = ShardIndex(vectors)
        for queries in task_files.read_shared(asked):
            matches = []
            for query in queries.to_pylist():
                scores = index.scores_for(np.frombuffer(query["terms"], np.int64))
                scores[ids == query["vec_id"]] = 0
                candidates = np.flatnonzero(
                    scores >= query["kth"] if query["kth"] else scores > 0
                )
                top_indices = candidates[
                    np.lexsort((ids[candidates], -scores[candidates]))[:k]
                ]
                matches += ((query["vec_id"], ids[i], scores[i]) for i in top_indices)
            if matches:
                yield dict(zip(["query_id", "vec_id", "score"], zip(*matches)))
