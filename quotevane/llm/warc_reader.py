"""Read WARC archives in parallel splits, without an index or relying on magic bytes alone.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so it
emits every candidate with the offset of its successor. The real records are exactly those
reachable by following successors from the start of the file. Pointer jumping finds that chain:
first within each split, up to its exit offset, and then across splits, using a number of joins
logarithmic in the split count of the largest file.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotevane.llm import task_files
from quotevane.llm.tasks import Batches, Columns, map_partitions
from quotevane.llm.warc_records import ArchiveReader
from quotevane.llm.warc_writer import PAGE_ID_FIELD
from quotevane.operators.joins import join_lookup
from quotevane.runtime import checkpoint

_BYTES_PER_TASK = 128 << 20
_NODE_KEY = ["file", "offset"]
_CANDIDATE_SCHEMA = "file long, offset long, successor long, exit long"
_RECORD_SCHEMA = "path string, offset long, fields map<string, string>, payload binary"


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List ``path, size`` of ``.warc`` and ``.warc.gz`` files in a directory with no manifest."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc{,.gz}")
        .load(path)
    )
    return files.select(
        F.col("_metadata.file_path").alias("path"), F.col("length").alias("size")
    )


def read_warc(
    archives: DataFrame, split_bytes: int = 8 << 20, strict: bool = True
) -> DataFrame:
    """Read the files listed as ``path, size`` into ``path, offset, fields, payload`` records.

    ``fields`` maps lower-case header names to values, and ``payload`` is the content block without
    any HTTP header. A record may span many splits. Empty files or an empty listing produce no rows,
    and a file listed twice is read once. A record chain that breaks before the end of its file
    raises an error; if ``strict`` is false, the records before the break are returned instead.
    """
    unique_archives = (
        archives.select("path", "size").dropna().filter("size > 0").distinct()
    )
    files = checkpoint(
        unique_archives.withColumn("file", F.monotonically_increasing_id())
    )
    n_bytes, max_size = files.agg(
        F.zeroifnull(F.sum("size")), F.zeroifnull(F.max("size"))
    ).first()
    n_tasks = max(
        files.sparkSession.sparkContext.defaultParallelism, n_bytes // _BYTES_PER_TASK
    )

    def prepare_ranges(ranges: DataFrame) -> DataFrame:
        split_end = F.col("offset") - F.col("offset") % split_bytes + split_bytes
        return ranges.withColumn("end", F.least(split_end, "size")).repartition(n_tasks)

    starts = F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes)))
    splits = prepare_ranges(files.withColumn("offset", starts))
    candidates = checkpoint(map_partitions(splits, _find_candidates, _CANDIDATE_SCHEMA))
    entries = _reachable_entries(
        candidates, max_hops=max(max_size - 1, 0) // split_bytes
    )
    if strict:
        _validate_record_chains(files, entries)
    ranges = prepare_ranges(entries.join(files, "file"))
    return map_partitions(
        ranges, lambda batches: _read_records(batches, strict), _RECORD_SCHEMA
    )


def page_inventory(records: DataFrame) -> DataFrame:
    """List the response and revisit records, resolving each revisit to its original response.

    The columns are ``page_id, payload_bytes, payload_digest, record_type, refers_to``. Sizes and
    SHA-256 digests are computed from the payloads as read, and are null for an unmatched revisit.
    """
    fields = F.col("fields")
    pages = checkpoint(
        records.filter(fields["warc-type"].isin("response", "revisit")).select(
            fields[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            fields["warc-type"].alias("record_type"),
            F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response"
            ),
        )
    )
    responses = pages.filter("record_type = 'response'")
    revisits = pages.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "response"
    )
    originals = (
        join_lookup(
            responses, revisits.select("response").distinct(), ["response"], "left_semi"
        )
        .select(
            "response",
            "payload_bytes",
            "payload_digest",
            F.col("page_id").alias("refers_to"),
        )
        .distinct()
    )
    resolved = join_lookup(revisits, originals, ["response"])
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response")


def _open_ranges(batches: Batches) -> Iterator[tuple[dict, ArchiveReader]]:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        with task_files.open_for_reading(split["path"]) as source:
            yield split, ArchiveReader(source, split["size"])


def _find_candidates(batches: Batches) -> Iterator[Columns]:
    """Yield candidates with their successor and ``exit`` (where the chain ends or leaves a split)."""
    for split, archive in _open_ranges(batches):
        magic_offsets = archive.magic_offsets(split["offset"], split["end"])
        links = [
            (start, end)
            for start in magic_offsets
            if (end := archive.successor_of(start))
        ]
        if not links:
            continue
        offsets, successors = np.array(links).T
        next_idx = np.searchsorted(offsets, successors).clip(max=len(links) - 1)
        last_idx = np.where(
            offsets[next_idx] == successors, next_idx, np.arange(len(links))
        )
        while not np.array_equal(last_idx, last_idx[last_idx]):
            last_idx = last_idx[last_idx]
        yield {
            "file": np.full(len(links), split["file"]),
            "offset": offsets,
            "successor": successors,
            "exit": successors[last_idx],
        }


def _reachable_entries(candidates: DataFrame, max_hops: int) -> DataFrame:
    """Find the first real record that starts in each split, if any, with its ``exit`` offset.

    Each pointer-jumping round marks the targets of reached nodes and doubles every jump distance.
    """

    def get_targets(nodes: DataFrame, pointer_col: str) -> DataFrame:
        targets = nodes.select("file", F.col(pointer_col).alias("offset")).distinct()
        return targets.withColumn("hit", F.lit(True))

    nodes = checkpoint(
        candidates.join(get_targets(candidates, "exit"), _NODE_KEY, "left")
        .filter("hit OR offset = 0")
        .select(
            *_NODE_KEY,
            "exit",
            F.col("exit").alias("jump"),
            F.expr("offset = 0").alias("reached"),
        )
    )
    for _ in range(max_hops.bit_length()):
        next_hops = nodes.select(
            "file", F.col("offset").alias("jump"), F.col("jump").alias("further")
        )
        reached = F.col("reached") | F.col("hit").isNotNull()
        nodes = checkpoint(
            nodes.join(get_targets(nodes.filter("reached"), "jump"), _NODE_KEY, "left")
            .join(next_hops, ["file", "jump"], "left")
            .select(
                *_NODE_KEY,
                "exit",
                F.col("further").alias("jump"),
                reached.alias("reached"),
            )
        )
    return nodes.filter("reached").select(*_NODE_KEY, "exit")


def _validate_record_chains(files: DataFrame, entries: DataFrame) -> None:
    chain_ends = entries.groupBy("file").agg(F.max("exit").alias("end"))
    files_with_end = files.join(chain_ends, "file", "left").withColumn(
        "end", F.zeroifnull("end")
    )
    for corrupt in files_with_end.filter("end < size").orderBy("path").take(1):
        raise ValueError(
            f"{corrupt.path} has no well-formed record at byte {corrupt.end}"
        )


def _read_records(batches: Batches, strict: bool) -> Iterator[Columns]:
    """Read the records that start in each split, beginning at its first real record."""
    for split, archive in _open_ranges(batches):
        offset, records = split["offset"], {}
        while offset < split["end"] and (record := archive.record_at(offset)):
            records[offset], offset = record, record.successor
        if strict and offset < split["end"]:
            raise ValueError(
                f"{split['path']} has no well-formed record at byte {offset}"
            )
        yield {
            "path": [split["path"]] * len(records),
            "offset": list(records),
            "fields": [record.fields for record in records.values()],
            "payload": [record.payload() for record in records.values()],
        }
