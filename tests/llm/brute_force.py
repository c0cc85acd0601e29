"""Brute-force reference implementations used to verify the operators and the pipeline."""

import zlib
from collections import Counter

import numpy as np
from xxhash import xxh64


def plain_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64(b" ".join(s), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_clusters(ids, fingerprints, max_distance=3):
    """Link pairs by Hamming distance, then propagate the minimum ID until convergence."""
    fingerprints = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels, previous_labels = np.array(ids), None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(adjacency, labels, labels.max()).min(axis=1),
            labels,
        )
    return sorted(zip(ids, fingerprints.tolist(), labels.tolist()))


def assert_exact_cover(pieces, texts, encode, sequence_length):
    """Assert that every token is packed exactly once, without gaps, and return the fill ratio."""
    token_ids = {doc_id: np.array([*encode(text), 0], "<u4") for doc_id, text in texts}
    coverage = {doc_id: np.zeros(len(values)) for doc_id, values in token_ids.items()}
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        span = slice(piece.start, piece.start + piece.length)
        tokens = token_ids[piece.doc_id]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(tokens[span]),
            len(tokens),
        )
        assert piece.offset == token_counts[piece.sequence_id]
        coverage[piece.doc_id][span] += 1
        token_counts[piece.sequence_id] += piece.length
    doc_counts = Counter(doc_id for doc_id, _ in texts)
    assert all((coverage[doc_id] == n).all() for doc_id, n in doc_counts.items())
    assert max(token_counts.values()) <= sequence_length
    return token_counts.total() / (sequence_length * len(token_counts))
