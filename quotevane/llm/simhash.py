"""Near-duplicate detection by SimHash (Charikar, 2002) and multi-index hashing (Norouzi, 2012).

Fingerprints are split into segments and indexed in one hash table per segment. If two fingerprints
differ in at most ``d`` bits, at least one segment differs in at most ``d // n_segments`` bits.
Probing each table within that Hamming radius therefore finds every near-duplicate pair.

Only fingerprints are shuffled, never text. Fingerprints are deduplicated before probing, skewed
buckets are salted into tiles, and each task emits a spanning forest of its verified edges instead
of every pair.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quotevane.llm.components import (
    EDGE_SCHEMA,
    contract_to_stars,
    connected_components,
)
from quotevane.llm.documents import select_id_and_text, select_retained_documents
from quotevane.llm.tasks import Batches, Columns, map_partitions, map_texts
from quotevane.llm.waves import repartition_by_block_size
from quotevane.llm.words import iter_text_slices
from quotevane.operators.joins import join_lookup
from quotevane.runtime import checkpoint

_BITS, _SEED = 64, 42
_SHINGLE_BATCH_SIZE = 50_000
_FINGERPRINTS_PER_TASK = 200_000
_ENTRY_KEY = ["segment", "value"]


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: words per shingle and maximum Hamming distance between near duplicates.

    ``n_segments`` and ``tile_size`` (the number of fingerprints above which a bucket is split)
    affect performance only.
    """

    shingle_words: int = 3
    max_distance: int = 3
    n_segments: int = 2
    tile_size: int = 1_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash from the bits set in over half of the shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. A text with no words has fingerprint 0.
    """
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    for shingles in _shingles_by_slice(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )
        n_shingles += len(hashes)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def cluster_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each ``doc_id, text`` row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component. Null and blank
    texts have fingerprint 0 and are clustered normally. Long texts are not truncated. Duplicate
    rows are preserved, rows with a null id are dropped, and empty input gives an empty result.
    """

    def compute_fingerprints(texts: list[bytes]) -> list[int]:
        return [fingerprint(text, config.shingle_words) for text in texts]

    fingerprint_col = map_texts(F.col("text"), compute_fingerprints, "long").alias(
        "fingerprint"
    )
    return link_fingerprints(
        checkpoint(select_id_and_text(documents).select("doc_id", fingerprint_col)),
        config,
    )


def link_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add ``component_id`` to materialised ``doc_id, fingerprint`` rows."""
    distinct = checkpoint(fingerprints.select("fingerprint").distinct())
    # Fingerprints are too small for Spark to split by size, but each expands into dozens of probes.
    repartitioned = checkpoint(
        repartition_by_block_size(distinct, distinct.count(), _FINGERPRINTS_PER_TASK)
    )
    edges = _find_spanning_edges(repartitioned, config)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    clustered = join_lookup(
        fingerprints.select("doc_id", "fingerprint"), components, ["fingerprint"]
    )
    clustered = checkpoint(
        clustered.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_stats = clustered.groupBy("component").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    with_min_id = join_lookup(
        clustered, component_stats.filter("n > 1").drop("n"), ["component"]
    )
    component_id = F.coalesce("first", "doc_id").alias("component_id")
    return with_min_id.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    If several rows share that id, keep the one with the smallest text.
    """
    clusters = cluster_near_duplicates(documents, config)
    return select_retained_documents(
        documents, clusters.withColumn("stays", F.expr("doc_id = component_id"))
    )


def _shingles_by_slice(text: bytes, size: int) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield the shingles ending in each text slice, or one short shingle if words are too few."""
    words, has_shingles = [], False
    for text_slice in iter_text_slices(text):
        words = words[max(0, len(words) + 1 - size) :] + text_slice.lower().split()
        has_shingles |= len(words) >= size
        yield zip(*(islice(words, offset, None) for offset in range(size)))
    if words and not has_shingles:
        yield [words]


def _find_spanning_edges(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return edges between distinct fingerprints that span each near-duplicate component."""
    boundaries = [_BITS * i // config.n_segments for i in range(config.n_segments + 1)]
    segments = [range(low, high) for low, high in pairwise(boundaries)]
    radius = config.max_distance // config.n_segments
    fingerprint_col = F.col("fingerprint")
    segment_values = F.array(
        *(fingerprint_col.bitwiseAND(_bitmask(bits)) for bits in segments)
    )
    entries = fingerprints.select(
        fingerprint_col, F.posexplode(segment_values).alias(*_ENTRY_KEY)
    )

    n_tiles = F.coalesce("n_tiles", F.lit(1))
    tile_counts = entries.groupBy(*_ENTRY_KEY).agg(
        F.ceil(F.count("*") / config.tile_size).alias("n_tiles")
    )
    skewed_keys = checkpoint(tile_counts.filter("n_tiles > 1"))
    buckets = (
        join_lookup(entries, skewed_keys, _ENTRY_KEY)
        .groupBy(
            *_ENTRY_KEY, F.pmod(F.xxhash64(fingerprint_col), n_tiles).alias("tile")
        )
        .agg(F.collect_list(fingerprint_col).alias("members"))
    )

    flip_masks = F.array(*(_hamming_ball(bits, radius) for bits in segments))
    probe_value = F.col("value").bitwiseXOR(F.col("flips"))
    # Hamming distance is symmetric, so only probe buckets with an equal or smaller value.
    probes = (
        entries.withColumn("flips", F.explode(flip_masks[F.col("segment")]))
        .filter(probe_value <= F.col("value"))
        .select(fingerprint_col, "segment", probe_value.alias("value"))
    )
    tile_ids = F.explode(F.sequence(F.lit(0), n_tiles - 1))
    candidates = join_lookup(probes, skewed_keys, _ENTRY_KEY).select(
        fingerprint_col, *_ENTRY_KEY, tile_ids.alias("tile")
    )
    candidates = candidates.join(buckets, [*_ENTRY_KEY, "tile"])

    def is_near_duplicate(other: Column) -> Column:
        return F.bit_count(fingerprint_col.bitwiseXOR(other)).between(
            1, config.max_distance
        )

    verified = candidates.filter(F.exists("members", is_near_duplicate))
    verified = verified.select(
        fingerprint_col, F.filter("members", is_near_duplicate).alias("near")
    )
    return map_partitions(verified, _build_spanning_forest, EDGE_SCHEMA)


def _build_spanning_forest(batches: Batches) -> Iterator[Columns]:
    def extract_edges(batch: pa.RecordBatch) -> np.ndarray:
        neighbours = batch["near"]
        return np.stack(
            [
                batch["fingerprint"].take(neighbours.value_parent_indices()),
                neighbours.flatten(),
            ]
        )

    return contract_to_stars(map(extract_edges, batches))


def _bitmask(bits: range | tuple[int, ...]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in bits)


def _hamming_ball(bits: range, radius: int) -> Column:
    """Return an array of all XOR masks that flip at most ``radius`` of the given bits."""
    masks = (
        _bitmask(flipped)
        for n in range(radius + 1)
        for flipped in combinations(bits, n)
    )
    return F.expr(f"array({', '.join(f'{mask}L' for mask in masks)})")
