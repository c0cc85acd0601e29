"""Tests that packing preserves all tokens, adds little padding and groups related documents."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from quotevane.llm import queries
from quotevane.llm.documents import select_id_and_text
from quotevane.llm.packing import (
    PackingConfig,
    fill_windows,
    pack_by_retrieval,
    write_packed_files,
)
from quotevane.llm.retrieval import (
    ShardIndex,
    TermVectors,
    compute_corpus_statistics,
    find_lexical_neighbours,
)
from quotevane.llm.token_files import read_pieces
from quotevane.llm.words import WordArrays, split_words
from tests.compare import run_sql
from tests.llm.brute_force import assert_exact_cover
from tests.llm.made_up import (
    DOCUMENTS_WITH_IDS,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
)


def pack(df, config):
    return pack_by_retrieval(df, queries.default_tokenizer_path(), config)


def reference_bm25(texts, n_buckets):
    """Return the pairwise BM25 score matrix, counting document frequencies per hash bucket."""
    term_counts = [Counter(split_words(text)) for text in texts]
    avg_doc_length = np.mean([counts.total() for counts in term_counts])
    terms = list(set().union(*term_counts))
    bucket_by_term = dict(zip(terms, WordArrays(terms).terms() % n_buckets))
    doc_freqs = Counter(
        bucket_by_term[term] for counts in term_counts for term in counts
    )

    def term_weight(term, counts):
        doc_freq = min(doc_freqs[bucket_by_term[term]], len(texts))
        length_norm = 1.2 * (0.25 + 0.75 * counts.total() / avg_doc_length)
        idf = math.log(1 + (len(texts) - doc_freq + 0.5) / (doc_freq + 0.5))
        return idf * counts[term] * 2.2 / (counts[term] + length_norm)

    weights = [
        {term: term_weight(term, counts) for term in counts} for counts in term_counts
    ]
    return np.array(
        [
            [sum(doc.get(t, 0) for t in query) for doc in weights]
            for query in term_counts
        ]
    )


def test_packing_edge_case_documents_is_lossless_and_independent_of_partitioning(
    spark, encode
):
    df = documents(spark, EDGE_CASE_DOCUMENTS)
    config = PackingConfig(128, pad_id=9, shard_bytes=2_000)
    sequences_df = pack(df, config)
    assert_exact_cover(
        queries.list_pieces(sequences_df).collect(), DOCUMENTS_WITH_IDS, encode, 128
    )
    sequences = sorted(sequences_df.collect())
    for sequence in sequences:
        padding = np.frombuffer(sequence.token_ids, "<u4")[sequence.n_tokens :]
        assert list(padding) == [9] * (128 - sequence.n_tokens)
    assert sorted(pack(df.repartition(5), config).collect()) == sequences


def test_packed_files_preserve_all_tokens_of_edge_case_documents(
    spark, encode, tmp_path
):
    df = documents(spark, EDGE_CASE_DOCUMENTS)
    config = PackingConfig(128, shard_bytes=2_000)
    manifest_df = write_packed_files(
        df, str(tmp_path), queries.default_tokenizer_path(), config
    )
    pieces = queries.with_checksums(read_pieces(spark, str(tmp_path))).collect()
    assert (
        manifest_df.count() > 1
        and assert_exact_cover(pieces, DOCUMENTS_WITH_IDS, encode, 128) > 0.99
    )


@pytest.mark.parametrize(
    "packing",
    [PackingConfig(), PackingConfig(exact_routing=True)],
    ids=["hash", "exact"],
)
def test_handles_empty_texts_and_empty_input(spark, packing):
    (sequence,) = pack(documents(spark, [(2, None), (1, "")]), packing).collect()
    assert sequence.pieces == [(1, 0, 1, 1, 0), (2, 0, 1, 1, 1)]
    assert pack(documents(spark, []), packing).collect() == []


@pytest.mark.parametrize("n_in_shard", [1, 7, 90])
def test_shard_index_scores_match_bm25_with_corpus_statistics(spark, n_in_shard):
    def make_text(n):
        frequent_to_rare_terms = " ".join(
            f"m{size}r{n % size}" for size in range(1, 50)
        )
        return f"{'ab ' * (n % 4)}{frequent_to_rare_terms} {'v ' * (n % 2)}only{n}"

    texts = [make_text(n).encode() for n in range(120)]
    df = documents(spark, [(n, text.decode()) for n, text in enumerate(texts)])
    corpus_stats = compute_corpus_statistics(select_id_and_text(df))
    index = ShardIndex(TermVectors.of(texts[:n_in_shard], corpus_stats))
    for seed, expected in enumerate(
        reference_bm25(texts, len(corpus_stats.idf))[:n_in_shard, :n_in_shard]
    ):
        assert np.delete(index.scores(seed), seed) == pytest.approx(
            np.delete(expected, seed)
        )


def test_sharded_neighbours_match_single_index_and_are_packed_together(spark):
    texts = [generate_text(n, 40 + n % 50, topic=f"t{n % 150}x") for n in range(300)]
    df = documents(spark, enumerate(texts))
    shard_bytes = 8_000
    corpus_stats = spark.sparkContext.broadcast(
        compute_corpus_statistics(select_id_and_text(df))
    )
    assert corpus_stats.value.anchor_bounds[-1] > 20 * shard_bytes
    scores = reference_bm25(
        [text.encode() for text in texts], len(corpus_stats.value.idf)
    )
    np.fill_diagonal(scores, 0)
    top_neighbours = np.argsort(-scores)[:, :5]

    actual = sorted(
        find_lexical_neighbours(
            select_id_and_text(df), corpus_stats, 5, shard_bytes
        ).collect()
    )
    assert [row.neighbour_id for row in actual] == top_neighbours.ravel().tolist()

    sequences_df = pack(df, PackingConfig(shard_bytes=shard_bytes, exact_routing=True))
    first_pieces = sorted(
        queries.list_pieces(sequences_df).filter("start = 0").collect()
    )
    shard_ids = np.array([piece.sequence_id >> 32 for piece in first_pieces])
    assert (
        len(shard_ids) == 300
        and np.mean(shard_ids == shard_ids[top_neighbours[:, 0]]) >= 0.9
    )


def test_fill_windows_adds_top_unused_neighbours_until_overflow():
    class StubIndex:
        def scores(self, seed):
            return np.array({0: [9.0, 1, 0, 3, 2], 4: [8.0, 1, 2, 7, 9]}[seed])

    assert list(fill_windows(StubIndex(), [4, 1, 1, 4, 4], length=10)) == [
        0,
        3,
        4,
        2,
        1,
    ]


def test_same_topic_documents_are_adjacent(spark):
    texts = [(n, generate_text(n, 60, topic=f"t{n % 10}")) for n in range(200)]
    pieces_df = queries.list_pieces(
        pack(documents(spark, texts), PackingConfig())
    ).filter("start = 0")
    topics = [
        piece.doc_id % 10
        for piece in pieces_df.orderBy("sequence_id", "offset").collect()
    ]
    assert np.mean([left == right for left, right in pairwise(topics)]) > 0.85


@pytest.mark.parametrize("ids", [range(600), [5] * 600], ids=["distinct ids", "one id"])
def test_heavily_duplicated_text_is_spread_across_shards(spark, ids):
    text = generate_text(1, 100)
    sequences_df = pack(
        documents(spark, [(n, text) for n in ids]), PackingConfig(shard_bytes=50_000)
    )
    first_pieces = queries.list_pieces(sequences_df).filter("start = 0").collect()
    docs_per_shard = Counter(piece.sequence_id >> 32 for piece in first_pieces)
    assert (
        docs_per_shard.total() == 600
        and max(docs_per_shard.values()) * len(text) < 2 * 50_000
    )


def test_packed_pieces_query_keeps_padding_under_one_percent(spark, small_dir, encode):
    source = run_sql("FROM documents", small_dir).to_pydict()
    texts = list(zip(source["doc_id"], source["text"]))
    pieces = queries.packed_pieces(spark, small_dir).collect()
    assert assert_exact_cover(pieces, texts, encode, 1_024) > 0.99
