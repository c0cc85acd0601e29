"""Store token ids as fixed-length sequences in Arrow stream files that trainers can memory-map.

Documents are concatenated in ``doc_id`` order or in packing order. Each ends with an
end-of-document id and may span multiple sequences. Every task writes one file, in which only the
last sequence is padded. A record batch has these columns:

- ``input_ids``: a fixed-size list of 16-bit ids, or of 32-bit ids if the vocabulary needs them;
- ``attention_mask``: a fixed-size list of bits, false for padding;
- ``doc_ids`` and ``doc_starts``: the ids and offsets of the documents that start in the sequence.

The manifest records the byte offset of each batch, so any sequence can be read with a single seek.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quotevane.llm import task_files
from quotevane.llm.documents import select_id_and_text, number_duplicate_ids
from quotevane.llm.tasks import Batches, Columns, map_partitions, text_chunks
from quotevane.llm.tokens import ID_TYPE, Encoder, encoder_for, broadcast_tokenizer
from quotevane.operators.groups import global_group
from quotevane.operators.ordered import with_lookback_columns, sum_before
from quotevane.runtime import checkpoint

_TEXT_PER_ENCODING = 4 << 20
_FILE_SCHEMA = (
    "file string, first_doc_id long, n_tokens long, n_sequences long, "
    "length int, sequences_per_batch int, batch_offsets array<long>"
)


@dataclass(frozen=True)
class SequenceFormat:
    """The end-of-document token id, record batch shape and padding token id."""

    end_id: int
    length: int = 2_048
    sequences_per_batch: int = 256
    pad_id: int = 0


class Run(NamedTuple):
    """A contiguous run of token ids, with the ids and offsets of the documents that start in it."""

    ids: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray

    def then(self, other: "Run") -> "Run":
        shifted = other._replace(starts=other.starts + len(self.ids))
        return Run(*map(np.concatenate, zip(self, shifted)))

    def cut(self, offset: int) -> tuple["Run", "Run"]:
        n_docs = np.searchsorted(self.starts, offset)
        head = Run(self.ids[:offset], self.doc_ids[:n_docs], self.starts[:n_docs])
        return head, Run(
            self.ids[offset:], self.doc_ids[n_docs:], self.starts[n_docs:] - offset
        )

    def pieces(
        self, seq_length: int, run_offset: int = 0
    ) -> tuple[np.ndarray, Columns]:
        """Split complete documents at sequence boundaries; return the pieces' bounds and columns.

        ``run_offset`` is the number of tokens preceding the run.
        """
        doc_bounds = np.append(self.starts, len(self.ids))
        bounds = np.union1d(
            doc_bounds, np.arange(-run_offset % seq_length, len(self.ids), seq_length)
        )
        doc_indices = np.searchsorted(doc_bounds, bounds[:-1], side="right") - 1
        return bounds, {
            "doc_id": self.doc_ids[doc_indices],
            "start": bounds[:-1] - doc_bounds[doc_indices],
            "length": np.diff(bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_indices],
            "offset": (run_offset + bounds[:-1]) % seq_length,
        }


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_path: str, seq_format: SequenceFormat
) -> DataFrame:
    """Tokenize ``doc_id, text`` into files in a new folder, and return their manifest.

    A null or empty text produces only the end id, and a long text spans multiple sequences. Rows
    with duplicate ids are all written, ordered by text, and may span several files if there are
    many. Rows with a null id are dropped. Empty input writes no token files. In the manifest,
    ``first_token`` and ``first_sequence`` are each file's global offsets.
    """

    def encode_batches(batches: Batches, encoder: Encoder) -> Iterator[Run]:
        for chunk in text_chunks(batches, _TEXT_PER_ENCODING):
            ids, offsets = encoder.encode(chunk["text"].to_pylist(), seq_format.end_id)
            yield Run(ids, chunk["doc_id"].to_numpy(), offsets[:-1])

    texts = number_duplicate_ids(select_id_and_text(documents))
    sort_keys = ["doc_id", "repeat"]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return write_runs(sorted_texts, encode_batches, folder, tokenizer_path, seq_format)


def write_runs(
    df: DataFrame,
    build_runs: Callable[[Batches, Encoder], Iterable[Run]],
    folder: str,
    tokenizer_path: str,
    seq_format: SequenceFormat,
) -> DataFrame:
    """Write each partition's runs to one file, in order, and return the manifest."""
    spark = df.sparkSession
    output_uri = task_files.resolve_output_uri(spark, folder)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        encoder = encoder_for(tokenizer.value)
        return _write_file(
            _rebatch_runs(build_runs(batches, encoder), encoder.n_ids, seq_format),
            output_uri,
            seq_format,
        )

    written_files = map_partitions(df, write_partition, _FILE_SCHEMA)
    manifest = with_lookback_columns(
        checkpoint(written_files.withColumn("part", F.spark_partition_id())),
        global_group(distinct=True),
        ["part"],
        first_token=sum_before("n_tokens"),
        first_sequence=sum_before("n_sequences"),
    )
    task_files.write_manifest(manifest, folder)
    return task_files.read_manifest(spark, folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's ``doc_id``, global token offset ``start`` and ``token_ids``.

    The token ids include the end id and are encoded as little-endian unsigned 32-bit integers.
    """

    def extract_documents(file_info: dict, run_offset: int, run: Run) -> Columns:
        spans = pairwise([*run.starts, len(run.ids)])
        return {
            "doc_id": run.doc_ids,
            "start": file_info["first_token"] + run_offset + run.starts,
            "token_ids": [run.ids[start:end].tobytes() for start, end in spans],
        }

    return _map_documents(
        spark, folder, extract_documents, "doc_id long, start long, token_ids binary"
    )


def read_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents split at sequence boundaries, one row per piece with its ``token_ids``.

    ``start`` is the piece's offset in its document, which has ``doc_tokens`` tokens. ``offset`` is
    its offset in the sequence ``sequence_id``.
    """

    def extract_pieces(file_info: dict, run_offset: int, run: Run) -> Columns:
        bounds, columns = run.pieces(file_info["length"], run_offset)
        return columns | {
            "sequence_id": file_info["first_sequence"]
            + (run_offset + bounds[:-1]) // file_info["length"],
            "token_ids": [
                run.ids[start:end].tobytes() for start, end in pairwise(bounds)
            ],
        }

    piece_schema = "doc_id long, start long, length long, doc_tokens long, offset long, sequence_id long"
    return _map_documents(
        spark, folder, extract_pieces, f"{piece_schema}, token_ids binary"
    )


def read_sequence(file_info: Row, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
    """Return zero-copy views of a sequence's ids and mask, given its file's manifest row."""
    if not 0 <= index < file_info.n_sequences:
        raise IndexError(f"{file_info.path} has no sequence {index}")
    batch_index, row_index = divmod(index, file_info.sequences_per_batch)
    with task_files.open_for_reading(file_info.path) as source:
        schema = pa.ipc.read_schema(pa.ipc.read_message(source))
        source.seek(file_info.batch_offsets[batch_index])
        batch = pa.ipc.read_record_batch(pa.ipc.read_message(source), schema)
    return (
        batch["input_ids"][row_index].values.to_numpy(),
        batch["attention_mask"][row_index].values,
    )


def _rebatch_runs(
    runs: Iterable[Run], vocab_size: int, seq_format: SequenceFormat
) -> Iterator[Run]:
    """Rebatch runs to the record batch size, downcasting ids to 16 bits when possible."""
    tokens_per_batch = seq_format.length * seq_format.sequences_per_batch
    fits_16_bits = max(vocab_size - 1, seq_format.end_id, seq_format.pad_id) < 1 << 16
    pending = _empty_run(np.dtype("<u2") if fits_16_bits else ID_TYPE)
    for run in runs:
        pending = pending.then(run._replace(ids=run.ids.astype(pending.ids.dtype)))
        while len(pending.ids) >= tokens_per_batch:
            full_batch, pending = pending.cut(tokens_per_batch)
            yield full_batch
    if len(pending.ids):
        yield pending


def _write_file(
    runs: Iterator[Run], folder: str, seq_format: SequenceFormat
) -> Iterator[Columns]:
    """Write the runs to one Arrow stream file and yield its manifest row. No-op for empty input."""
    first_run = next(runs, None)
    if first_run is None:
        return
    file_name = task_files.new_file_name(".arrows")
    schema = _to_record_batch(first_run, seq_format).schema
    offsets, n_tokens = [schema.serialize().size], 0
    with task_files.create(f"{folder}/{file_name}") as sink, pa.ipc.new_stream(
        sink, schema
    ) as writer:
        for run in chain([first_run], runs):
            writer.write_batch(_to_record_batch(run, seq_format))
            offsets.append(sink.tell())
            n_tokens += len(run.ids)
    yield {
        "file": [file_name],
        "first_doc_id": first_run.doc_ids[:1],
        "n_tokens": [n_tokens],
        "n_sequences": [-(-n_tokens // seq_format.length)],
        "length": [seq_format.length],
        "sequences_per_batch": [seq_format.sequences_per_batch],
        "batch_offsets": [offsets[:-1]],
    }


def _to_record_batch(run: Run, seq_format: SequenceFormat) -> pa.RecordBatch:
    ids = np.pad(
        run.ids,
        (0, -len(run.ids) % seq_format.length),
        constant_values=seq_format.pad_id,
    )
    mask = np.ones(len(ids), bool)
    mask[len(run.ids) :] = False
    list_offsets = np.searchsorted(
        run.starts, np.arange(0, len(ids) + 1, seq_format.length)
    ).astype(np.int32)
    doc_starts = (run.starts % seq_format.length).astype(np.int32)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(ids, seq_format.length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                mask, seq_format.length
            ),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, run.doc_ids),
            "doc_starts": pa.ListArray.from_arrays(list_offsets, doc_starts),
        }
    )


def _map_documents(
    spark: SparkSession,
    folder: str,
    func: Callable[[dict, int, Run], Columns],
    schema: str,
) -> DataFrame:
    """Call ``func(manifest_row, token_offset_in_file, run)`` on each run of complete documents."""

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for file_info in chain.from_iterable(batch.to_pylist() for batch in batches):
            run_offset = 0
            for run in _align_runs_to_documents(_read_runs(file_info["path"])):
                yield func(file_info, run_offset, run)
                run_offset += len(run.ids)

    manifest = task_files.read_manifest(spark, folder).drop("batch_offsets")
    return map_partitions(
        manifest.repartition(max(1, manifest.count())), read_partition, schema
    )


def _read_runs(path: str) -> Iterator[Run]:
    with task_files.open_for_reading(path) as source:
        for batch in pa.ipc.open_stream(source):
            sequences, doc_starts = batch["input_ids"], batch["doc_starts"]
            ids = sequences.flatten()[: batch["attention_mask"].flatten().true_count]
            row_starts = (
                pc.list_parent_indices(doc_starts).to_numpy() * sequences.type.list_size
            )
            yield Run(
                ids.to_numpy().astype(ID_TYPE),
                batch["doc_ids"].flatten().to_numpy(),
                row_starts + doc_starts.flatten().to_numpy(),
            )


def _align_runs_to_documents(runs: Iterable[Run]) -> Iterator[Run]:
    """Rebatch runs at document boundaries, so that no document spans two runs."""
    pending = _empty_run(ID_TYPE)
    for run in runs:
        pending = pending.then(run)
        complete_docs, pending = pending.cut(pending.starts[-1])
        yield complete_docs
    yield pending


def _empty_run(dtype: np.dtype) -> Run:
    return Run(np.empty(0, dtype), np.empty(0, np.int64), np.empty(0, np.int64))
