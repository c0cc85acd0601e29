"""Sequence packing that groups related documents using lexical retrieval.

1. Aggregate corpus-wide BM25 statistics in one pass.
2. Route documents to shards of equal text size. By default, routing uses the MinHash of each
   document's words. This takes one pass and co-locates documents in proportion to their word
   overlap, but misses most weak neighbours. With ``exact_routing``, every index shard is queried to
   co-locate each document with its nearest neighbour in the corpus, at a cost quadratic in corpus
   size. Both strategies avoid skew by spreading large groups of duplicates across shards.
3. Within each shard, start a window with a seed document, query with all its words, and fill the
   window with its nearest unused neighbours. The document that overflows is split and seeds the
   next window.

The text is shuffled once and encoded once, and only the last sequence of a shard is padded.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotevane.llm.arrays import lengths_to_offsets
from quotevane.llm.documents import select_id_and_text, number_duplicate_ids
from quotevane.llm.retrieval import (
    N_ANCHORS,
    ROW_BYTES,
    CorpusStatistics,
    ShardIndex,
    TermVectors,
    compute_corpus_statistics,
    find_lexical_neighbours,
)
from quotevane.llm.tasks import (
    Batches,
    Columns,
    map_groups,
    map_partitions,
    iter_sorted_groups,
    text_chunks,
)
from quotevane.llm.token_files import Run, SequenceFormat, write_runs
from quotevane.llm.tokens import ID_TYPE, Encoder, encoder_for, broadcast_tokenizer
from quotevane.llm.words import min_hashes
from quotevane.operators.groups import global_group
from quotevane.operators.joins import join_lookup
from quotevane.operators.ordered import with_lookback_columns, sum_before
from quotevane.runtime import checkpoint

_SEQUENCE_BITS = 32
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, token_ids binary, pieces array<struct<"
    "doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for the sequence format, shard size and routing strategy."""

    length: int = 1_024
    end_id: int = 0
    pad_id: int = 0
    shard_bytes: int = 4 << 20
    exact_routing: bool = False


def pack_by_retrieval(
    documents: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack ``doc_id, text`` into sequences so that every input token appears exactly once.

    Returns one row per sequence: ``sequence_id``, ``n_tokens`` excluding padding, the padded
    ``token_ids`` as little-endian unsigned 32-bit integers, and its ordered ``pieces``. The result
    is independent of input partitioning.

    Null or empty text encodes to just the end id, and long text spans multiple sequences. Ties
    between neighbours are broken by ``doc_id``; once no neighbours remain, unrelated documents are
    added in ``doc_id`` order. Duplicate rows are each packed, rows with a null id are dropped, and
    empty input produces no sequences.
    """
    shards, corpus = _partition_by_shard(documents, config)
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def pack(shard: pa.Table) -> Columns:
        run = _pack_shard(shard, encoder_for(tokenizer.value), corpus.value, config)
        return _build_sequences(
            run, shard["shard"][0].as_py() << _SEQUENCE_BITS, config
        )

    return map_groups(shards, ["shard"], pack, _SEQUENCE_SCHEMA)


def write_packed_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Pack documents like ``pack_by_retrieval``, write token files and return their manifest.

    Each task concatenates its shards into one file, so only the file's last sequence is padded.
    """
    shards, corpus = _partition_by_shard(documents, config)

    def iter_runs(batches: Batches, encoder: Encoder) -> Iterator[Run]:
        capacity = 0
        for shard in map(pa.Table.from_batches, iter_sorted_groups(batches, "shard")):
            run = _pack_shard(shard, encoder, corpus.value, config, capacity)
            capacity = (capacity - len(run.ids)) % config.length
            yield run

    fmt = SequenceFormat(config.end_id, config.length, pad_id=config.pad_id)
    return write_runs(
        shards.sortWithinPartitions("shard"), iter_runs, output_dir, tokenizer_path, fmt
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per document piece with its slice of the sequence's ``token_ids``."""
    itemsize = ID_TYPE.itemsize

    def with_token_ids(piece):
        ids = F.col("token_ids").substr(
            piece["offset"] * itemsize + 1, piece["length"] * itemsize
        )
        return piece.withField("token_ids", ids)

    return sequences.select(
        "sequence_id", F.inline(F.transform("pieces", with_token_ids))
    )


def fill_windows(
    index: ShardIndex, n_tokens: Sequence[int], length: int, capacity: int = 0
) -> Iterator[int]:
    """Yield a shard's document indices in packing order for windows of ``length`` tokens.

    ``capacity`` is the number of tokens that still fit in an already open window.
    """
    penalty = np.zeros(len(n_tokens))
    scores = penalty
    for _ in n_tokens:
        doc = int(np.argmax(scores))
        yield doc
        penalty[doc] = scores[doc] = -np.inf
        if n_tokens[doc] > capacity:
            scores = index.scores(doc) + penalty
        capacity = (capacity - n_tokens[doc]) % length


def _partition_by_shard(
    documents: DataFrame, config: PackingConfig
) -> tuple[DataFrame, Broadcast]:
    """Return ``shard, doc_id, text`` partitioned by shard, and the broadcast corpus statistics."""
    spark = documents.sparkSession
    texts = select_id_and_text(documents)
    statistics = compute_corpus_statistics(texts)
    corpus = spark.sparkContext.broadcast(statistics)
    route = _route_to_neighbours if config.exact_routing else _route_by_anchor
    routed = route(number_duplicate_ids(texts), corpus, config.shard_bytes)
    # Assign shards round-robin, since hash partitioning would cause significant skew.
    n_shards = int(statistics.anchor_bounds[-1]) // config.shard_bytes + 1
    n_partitions = min(n_shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return routed.repartitionById(n_partitions, "shard"), corpus


def _route_by_anchor(
    texts: DataFrame, corpus: Broadcast[CorpusStatistics], shard_bytes: int
) -> DataFrame:
    def assign_shards(batches: Batches) -> Iterator[Columns]:
        bounds = corpus.value.anchor_bounds
        for chunk in text_chunks(batches):
            (anchors,) = min_hashes(chunk["text"].to_pylist()) % N_ANCHORS
            starts = bounds[anchors]
            sizes = bounds[anchors + 1] - bounds[anchors]
            shards = (starts + chunk["salt"].to_numpy() % sizes) // shard_bytes
            yield {"shard": shards, "doc_id": chunk["doc_id"], "text": chunk["text"]}

    salted = texts.withColumn("salt", F.xxhash64("doc_id", "repeat"))
    return map_partitions(salted, assign_shards, "shard int, doc_id long, text binary")


def _route_to_neighbours(
    texts: DataFrame, corpus: Broadcast[CorpusStatistics], shard_bytes: int
) -> DataFrame:
    """Shard by nearest-neighbour cluster, ordering clusters by their centre's nearest neighbour."""
    neighbours = find_lexical_neighbours(texts, corpus, 1, shard_bytes)
    nearest = checkpoint(
        neighbours.select("doc_id", F.col("neighbour_id").alias("best"))
    )
    centres = (
        nearest.select("best", F.lit(True)).distinct().toDF("doc_id", "is_followed")
    )
    keys = ["doc_id", "repeat"]
    size = (F.length("text") + ROW_BYTES).alias("n_bytes")
    joined = join_lookup(
        join_lookup(texts.select(*keys, size), nearest, ["doc_id"]), centres, ["doc_id"]
    )
    centre = F.when(F.col("is_followed"), F.col("doc_id")).otherwise(
        F.coalesce("best", "doc_id")
    )
    clusters = join_lookup(
        joined.withColumn("centre", centre),
        nearest.toDF("centre", "onward"),
        ["centre"],
    )
    order = [F.least("centre", "onward"), "centre", *keys]
    offsets = with_lookback_columns(
        clusters, global_group(distinct=True), order, start=sum_before("n_bytes")
    )
    shards = offsets.select(
        *keys, F.expr(f"int(start DIV {shard_bytes:d})").alias("shard")
    )
    return texts.join(shards, keys).select("shard", "doc_id", "text")


def _pack_shard(
    shard: pa.Table,
    encoder: Encoder,
    corpus: CorpusStatistics,
    config: PackingConfig,
    capacity: int = 0,
) -> Run:
    doc_ids, texts = zip(
        *sorted(zip(shard["doc_id"].to_pylist(), shard["text"].to_pylist()))
    )
    token_ids, bounds = encoder.encode(texts, config.end_id)
    index = ShardIndex(TermVectors.of(texts, corpus))
    n_tokens = np.diff(bounds)
    order = list(fill_windows(index, n_tokens.tolist(), config.length, capacity))
    packed_ids = np.concatenate(
        [token_ids[bounds[doc] : bounds[doc + 1]] for doc in order]
    )
    return Run(
        packed_ids, np.array(doc_ids)[order], lengths_to_offsets(n_tokens[order])[:-1]
    )


def _build_sequences(
    run: Run, first_sequence_id: int, config: PackingConfig
) -> Columns:
    length, n_tokens = config.length, len(run.ids)
    padded = np.pad(run.ids, (0, -n_tokens % length), constant_values=config.pad_id)
    window_bounds = np.minimum(np.arange(0, len(padded) + 1, length), n_tokens)
    split_points, pieces = run.pieces(length)
    piece_offsets = np.searchsorted(split_points, window_bounds).astype(np.int32)
    return {
        "sequence_id": first_sequence_id + np.arange(len(padded) // length),
        "n_tokens": np.diff(window_bounds),
        "token_ids": [window.tobytes() for window in padded.reshape(-1, length)],
        "pieces": pa.ListArray.from_arrays(
            piece_offsets, pa.record_batch(pieces).to_struct_array()
        ),
    }
