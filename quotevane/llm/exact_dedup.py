"""Exact deduplication with an extendible-hash index (Fagin et al., 1979) on shared storage.

A text's hash is its *key*. The leading key bits select a directory slot, which points to a bucket:
one file of distinct texts, each with its occurrence count and largest document id. An insert first
splits any buckets that would overflow, doubling the directory if such a bucket has only one slot.
Each writer task then takes a key range and rewrites the buckets in it that receive new texts. Hash
collisions are resolved by chaining and comparing the text bytes.

Duplicates are combined before the shuffle, so a heavily duplicated text reaches its writer as one
entry per task. Bucket files are immutable and only visible once a committed directory lists them.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotevane.llm import task_files
from quotevane.llm.arrays import lengths_to_offsets
from quotevane.llm.documents import drop_null_ids, select_retained_documents
from quotevane.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    iter_sorted_groups,
    text_chunks,
)
from quotevane.operators.joins import join_lookup, union_all
from quotevane.runtime import checkpoint
from quotevane.sources import files
from quotevane.sources.stored import StoredTable

_KEY_BITS = 63
# Per-entry overhead added to the text size, so that short texts also fill buckets.
_ENTRY_BYTES = 256
# Extra prefix bits used when aggregating loads, beyond what evenly filled buckets would need.
_SPARE_DEPTH = 3
_BUCKETS_PER_TASK = 8
_ENTRY_TYPES = {
    "key": "long",
    "text": "binary",
    "keep_id": "long",
    "group_size": "long",
}
# On a hash collision, ``witness`` holds the text. Otherwise it is null, as the key is unique.
_FILE_TYPES = {**_ENTRY_TYPES, "witness": "binary"}
_BUCKET_TYPES = {
    "first_key": "long",
    "depth": "long",
    "file": "string",
    "n_bytes": "long",
}


@dataclass(frozen=True)
class HashIndexConfig:
    """Hash index settings: bucket split threshold, maximum directory depth and key width.

    The directory has at most ``2 ** max_depth`` slots, which bounds the data collected or
    broadcast; past that limit, buckets grow instead of splitting. No setting affects the results,
    but ``key_bits`` must not change after the index is created.
    """

    bucket_bytes: int = 32 << 20
    max_depth: int = 20
    key_bits: int = _KEY_BITS


@dataclass(frozen=True)
class Directory:
    """Hash directory storing each bucket's local depth (shared key prefix length) in key order."""

    depths: np.ndarray

    @property
    def global_depth(self) -> int:
        """The number of leading key bits used to select a slot."""
        return int(self.depths.max())

    @cached_property
    def slots(self) -> np.ndarray:
        """The bucket index for each slot."""
        return np.repeat(np.arange(len(self.depths)), self.widths(self.global_depth))

    def widths(self, depth: int) -> np.ndarray:
        """Return the number of ``depth``-bit key prefixes that each bucket covers."""
        return 1 << depth - self.depths

    def buckets_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the bucket index for each key."""
        return self.slots[keys >> _KEY_BITS - self.global_depth]

    def totals(self, by_prefix: np.ndarray) -> np.ndarray:
        """Sum values by bucket, given one value for every key prefix at a fixed depth."""
        depth = len(by_prefix).bit_length() - 1
        return np.add.reduceat(by_prefix, lengths_to_offsets(self.widths(depth))[:-1])

    def with_room_for(self, loads: np.ndarray, capacity: int) -> "Directory":
        """Split buckets until each fits ``capacity`` or reaches the prefix depth of ``loads``."""
        needs_split = (self.totals(loads) > capacity) & (1 << self.depths < len(loads))
        if not needs_split.any():
            return self
        split_directory = Directory(
            np.repeat(self.depths + needs_split, 1 + needs_split)
        )
        return split_directory.with_room_for(loads, capacity)


class ChainedHashTable:
    """Hash table of distinct texts, tracking each text's occurrence count and largest id."""

    def __init__(self):
        self._chains: dict[int, list[list]] = defaultdict(list)
        self.n_bytes = 0

    def add(self, entries: pa.RecordBatch | pa.Table) -> None:
        """Upsert entries, merging identical texts and appending new ones to their key's chain."""
        for key, text, keep_id, size in zip(
            *(entries[name].to_pylist() for name in _ENTRY_TYPES)
        ):
            existing = next(
                (entry for entry in self._chains[key] if entry[0] == text), None
            )
            if existing:
                existing[1:] = max(existing[1], keep_id), existing[2] + size
            else:
                self._chains[key].append([text, keep_id, size])
                self.n_bytes += len(text) + _ENTRY_BYTES

    def table(self) -> pa.Table:
        """Return the entries as an Arrow table with the bucket file schema."""
        rows = (
            (key, *entry, entry[0] if len(entries) > 1 else None)
            for key, entries in self._chains.items()
            for entry in entries
        )
        arrow_types = {"long": pa.int64(), "binary": pa.binary()}
        schema = pa.schema(
            {name: arrow_types[dtype] for name, dtype in _FILE_TYPES.items()}
        )
        return pa.Table.from_pylist(
            [dict(zip(_FILE_TYPES, row)) for row in rows], schema
        )


class TextIndex:
    """Persistent index of all distinct texts inserted so far. Supports one writer at a time.

    Texts are compared byte for byte regardless of length, and null is treated as empty. Every
    duplicate row counts as an occurrence. Rows with a null id are ignored, other columns are not
    read, and inserting an empty DataFrame adds no entries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        config: HashIndexConfig = HashIndexConfig(),
    ):
        self._spark, self._hashing = spark, config
        self._directory = StoredTable(spark, f"{folder}/directory")
        self._bucket_folder = files.to_qualified_uri(spark, f"{folder}/buckets")

    def insert(self, documents: DataFrame, label: str) -> None:
        """Insert a batch of ``doc_id, text`` rows, unless ``label`` was already committed."""
        committed_labels = (
            self._directory.latest().notes["labels"] if self._directory.exists() else []
        )
        if label in committed_labels:
            return
        keyed = self._keyed(documents)
        directory, buckets = self._make_room(keyed)

        broadcast_directory = self._spark.sparkContext.broadcast(directory)
        entries = keyed.withColumnRenamed("doc_id", "keep_id").withColumn(
            "group_size", F.lit(1)
        )
        combine = partial(
            _merge_duplicates, broadcast_directory, self._hashing.bucket_bytes
        )
        combined = map_partitions(
            entries, combine, _to_ddl_schema({"bucket": "long", **_ENTRY_TYPES})
        )

        n_buckets = len(directory.depths)
        n_partitions = self._n_tasks(n_buckets)
        partition_id = F.floor(F.col("bucket") * n_partitions / n_buckets).cast("int")
        # A bucket's metadata row has a null key, so it sorts before the bucket's entries.
        updates = union_all([buckets.filter("receives"), combined]).repartitionById(
            n_partitions, partition_id
        )
        rewrite = partial(_rewrite_buckets, self._bucket_folder)
        schema = _to_ddl_schema(_BUCKET_TYPES)
        written = map_partitions(
            updates.sortWithinPartitions("bucket", "key"), rewrite, schema
        )
        unchanged = buckets.filter("NOT receives").select(*_BUCKET_TYPES)
        self._directory.replace(
            unchanged.unionByName(written), labels=[*committed_labels, label]
        )
        broadcast_directory.unpersist()

    def buckets(self) -> DataFrame:
        """Return the ``first_key``, local ``depth``, ``file`` and ``n_bytes`` of every bucket."""
        return self._directory.read()

    def distinct_texts(self) -> DataFrame:
        """Return one row per distinct ``text``, with its ``keep_id`` and ``group_size``."""
        entries = self._entries(["keep_id", "text", "group_size"])
        return entries.withColumn("text", F.col("text").cast("string"))

    def verdicts(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for already inserted rows.

        Among identical texts the largest ``doc_id`` is kept, including all duplicates of that row.
        """
        duplicates = self._entries(["key", "witness", "keep_id", "group_size"]).filter(
            "group_size > 1"
        )
        duplicates = checkpoint(duplicates)
        empty_bytes = F.lit(b"")
        colliding_keys = (
            duplicates.dropna().select("key", F.lit(True).alias("is_shared")).distinct()
        )
        digests = join_lookup(self._keyed(documents), colliding_keys, ["key"]).select(
            "doc_id",
            "key",
            F.when(F.col("is_shared"), F.col("text"))
            .otherwise(empty_bytes)
            .alias("witness"),
            F.sha2("text", 256).alias("text_sha256"),
        )
        groups = duplicates.withColumn("witness", F.coalesce("witness", empty_bytes))
        keep_id = F.coalesce("keep_id", "doc_id")
        return join_lookup(checkpoint(digests), groups, ["key", "witness"]).select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (keep_id == F.col("doc_id")).alias("kept"),
            "text_sha256",
        )

    def drop_copies(self, documents: DataFrame) -> DataFrame:
        """Deduplicate already inserted documents, preserving all columns.

        A document is also dropped if another batch has a duplicate with a larger id. If several
        rows share a retained id, the one whose text sorts first is kept.
        """
        return select_retained_documents(
            documents, self.verdicts(documents).withColumnRenamed("kept", "stays")
        )

    def _keyed(self, documents: DataFrame) -> DataFrame:
        text = F.coalesce("text", F.lit("")).cast("binary")
        bits = self._hashing.key_bits
        key = F.shiftleft(
            F.shiftrightunsigned(F.xxhash64(text), 64 - bits), _KEY_BITS - bits
        )
        columns = F.col("doc_id").cast("long"), text.alias("text"), key.alias("key")
        return drop_null_ids(documents).select(*columns)

    def _make_room(self, keyed: DataFrame) -> tuple[Directory, DataFrame]:
        """Split buckets that would overflow, and flag the buckets that receive new texts.

        Until it is rewritten, a split bucket references its key range in the parent bucket's file.
        """
        if self._directory.exists():
            stored = self.buckets().toArrow().sort_by("first_key")
        else:
            stored = pa.table(
                {"depth": [0], "file": pa.nulls(1, pa.string()), "n_bytes": [0]}
            )
        current = Directory(stored["depth"].to_numpy())
        stored_bytes = stored["n_bytes"].to_numpy()
        incoming_bytes = self._bytes_by_prefix(
            keyed, int(stored_bytes.sum()), current.global_depth
        )
        depth = len(incoming_bytes).bit_length() - 1
        loads = incoming_bytes + np.repeat(
            stored_bytes / current.widths(depth), current.widths(depth)
        )
        updated = current.with_room_for(loads, self._hashing.bucket_bytes)
        first_keys = lengths_to_offsets(updated.widths(depth))[:-1] << _KEY_BITS - depth
        buckets = {
            "bucket": np.arange(len(first_keys)),
            "first_key": first_keys,
            "depth": updated.depths,
            "file": stored["file"].take(current.buckets_of(first_keys)),
            "n_bytes": updated.totals(loads).astype(np.int64),
            "receives": updated.totals(incoming_bytes) > 0,
        }
        return updated, self._spark.createDataFrame(pa.table(buckets))

    def _bytes_by_prefix(
        self, keyed: DataFrame, stored_bytes: int, min_depth: int
    ) -> np.ndarray:
        """Return the incoming bytes per key prefix, at a depth based on the total index size."""
        size = F.max(F.length("text")) + _ENTRY_BYTES
        sizes = checkpoint(keyed.groupBy("key").agg(size.alias("n_bytes")))
        total_bytes = (
            stored_bytes + sizes.agg(F.zeroifnull(F.sum("n_bytes"))).first()[0]
        )
        target_depth = (
            total_bytes // self._hashing.bucket_bytes
        ).bit_length() + _SPARE_DEPTH
        depth = max(min_depth, min(target_depth, self._hashing.max_depth))
        prefix = F.shiftright("key", _KEY_BITS - depth).alias("prefix")
        sums = sizes.groupBy(prefix).agg(F.sum("n_bytes").alias("n_bytes")).toArrow()
        return np.bincount(
            sums["prefix"].to_numpy(), sums["n_bytes"].to_numpy(), 1 << depth
        )

    def _entries(self, columns: Sequence[str]) -> DataFrame:
        folder = self._bucket_folder

        def read_partition(batches: Batches) -> Iterator[Columns]:
            for bucket in chain.from_iterable(batch.to_pylist() for batch in batches):
                for entries in _read_bucket(folder, bucket, columns).to_batches():
                    yield {name: entries[name] for name in columns}

        bucket_files = self.buckets().dropna(subset=["file"])
        schema = _to_ddl_schema({name: _FILE_TYPES[name] for name in columns})
        return map_partitions(
            bucket_files.repartition(self._n_tasks(bucket_files.count())),
            read_partition,
            schema,
        )

    def _n_tasks(self, n_buckets: int) -> int:
        """Return a task count that keeps the number of buckets per task small as the index grows."""
        default_tasks = min(
            n_buckets, int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        )
        return max(1, default_tasks, math.ceil(n_buckets / _BUCKETS_PER_TASK))


def _to_ddl_schema(types: dict[str, str]) -> str:
    return ", ".join(map(" ".join, types.items()))


def _merge_duplicates(
    directory: Broadcast[Directory], max_bytes: int, batches: Batches
) -> Iterator[Columns]:
    """Combine a partition's duplicate texts in a bounded buffer and assign each entry a bucket."""

    def assign_buckets(hash_table: ChainedHashTable) -> Iterator[Columns]:
        for entries in hash_table.table().to_batches():
            buckets = directory.value.buckets_of(entries["key"].to_numpy())
            yield {"bucket": buckets, **{name: entries[name] for name in _ENTRY_TYPES}}

    hash_table = ChainedHashTable()
    for chunk in text_chunks(batches):
        hash_table.add(chunk)
        if hash_table.n_bytes >= max_bytes:
            yield from assign_buckets(hash_table)
            hash_table = ChainedHashTable()
    yield from assign_buckets(hash_table)


def _rewrite_buckets(folder: str, batches: Batches) -> Iterator[Columns]:
    """Write a new file for each bucket in the partition, merging existing and incoming entries."""
    for bucket_batches in iter_sorted_groups(batches, "bucket"):
        first_batch = next(bucket_batches)
        hash_table = ChainedHashTable()
        (bucket,) = first_batch.select(list(_BUCKET_TYPES)).slice(0, 1).to_pylist()
        if bucket["file"]:
            hash_table.add(_read_bucket(folder, bucket, list(_ENTRY_TYPES)))
        for entries in chain([first_batch.slice(1)], bucket_batches):
            hash_table.add(entries)
        bucket |= {
            "file": task_files.new_file_name(".parquet"),
            "n_bytes": hash_table.n_bytes,
        }
        with task_files.create(f"{folder}/{bucket['file']}") as sink:
            pq.write_table(
                hash_table.table(), sink, compression="zstd", use_dictionary=False
            )
        yield {name: [value] for name, value in bucket.items()}


def _read_bucket(folder: str, bucket: dict, columns: Sequence[str]) -> pa.Table:
    """Read a bucket's file and return the entries within the bucket's key range."""
    with task_files.open_for_reading(f"{folder}/{bucket['file']}") as source:
        entries = pq.ParquetFile(source).read(
            sorted({"key", *columns}), use_threads=False
        )
    last_key = bucket["first_key"] + (1 << _KEY_BITS - bucket["depth"]) - 1
    return entries.filter(
        (pc.field("key") >= bucket["first_key"]) & (pc.field("key") <= last_key)
    )
