"""Run NumPy and Arrow functions inside Spark tasks, on a bounded amount of text at a time."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from quotevane.shipping import ship_library

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, object]

_CHUNK_BYTES = 1 << 20
_SUM_SLICE = 1 << 14


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = _CHUNK_BYTES
) -> Batches:
    """Split batches between rows into chunks of at most ``chunk_bytes`` of text plus one row."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        chunk_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // chunk_bytes
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def row_blocks(
    batches: Iterable[pa.RecordBatch], block_size: int
) -> Iterator[pa.Table]:
    """Rebatch the input into tables of ``block_size`` rows; only the last may have fewer."""
    buffered, n_buffered = [], 0
    for batch in batches:
        while n_buffered + len(batch) >= block_size:
            yield pa.Table.from_batches(
                [*buffered, batch.slice(0, block_size - n_buffered)]
            )
            batch = batch.slice(block_size - n_buffered)
            buffered = []
            n_buffered = 0
        buffered.append(batch)
        n_buffered += len(batch)
    if n_buffered:
        yield pa.Table.from_batches(buffered)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Batches]:
    """Yield each group's batch slices. Input must be sorted by a non-negative numeric ``key``."""

    def split_by_key(batch: pa.RecordBatch) -> Batches:
        starts = np.flatnonzero(np.diff(batch[key].to_numpy(), prepend=-1))
        return (
            batch.slice(start, end - start)
            for start, end in pairwise([*starts, len(batch)])
        )

    chunks = (chunk for batch in batches for chunk in split_by_key(batch))
    return (group for _, group in groupby(chunks, lambda chunk: chunk[key][0].as_py()))


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns as lists, NumPy or Arrow arrays."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(columns, schema=arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Like ``map_partitions``, but for entire groups. The caller must bound the group size."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    grouped = df.groupBy(*keys)
    return grouped.applyInArrow(
        lambda group: pa.table(func(group), schema=arrow_schema), schema
    )


def map_texts(
    text: Column, func: Callable[[list[bytes]], Iterable], data_type: str
) -> Column:
    """Apply ``func`` to chunks of a ``to_utf8`` column. It must return one value per text."""
    ship_library(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    def apply(texts: pa.Array) -> pa.Array:
        chunks = text_chunks([pa.record_batch({"text": texts})])
        values = [
            pa.array(func(chunk["text"].to_pylist()), arrow_type) for chunk in chunks
        ]
        return pa.chunked_array(values, arrow_type).combine_chunks()

    # Mark as nondeterministic, or Spark would rerun the UDF in each filter and projection using it.
    return F.arrow_udf(apply, data_type).asNondeterministic()(text)


def sum_over_partitions(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum a fixed-shape array over all rows; ``accumulate(total, batch)`` adds a batch in place.

    Each partition computes a partial sum. These are shuffled in slices and merged incrementally,
    so the driver collects only one array regardless of the number of partitions.
    """

    def compute_partial_sums(batches: Batches) -> Iterator[Columns]:
        total = np.zeros(shape)
        for batch in batches:
            accumulate(total, batch)
        for start in range(0, total.size, _SUM_SLICE):
            values = total.ravel()[start : start + _SUM_SLICE]
            if values.any():
                yield {"start": [start], "values": [values.tobytes()]}

    def merge_partial_sums(batches: Batches) -> Iterator[Columns]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["values"]):
                sums[start] = sums.get(start, 0) + np.frombuffer(values.as_py())
        yield {
            "start": list(sums),
            "values": [values.tobytes() for values in sums.values()],
        }

    schema = "start long, values binary"
    partial_sums = map_partitions(df, compute_partial_sums, schema).repartition("start")
    total = np.zeros(shape)
    for start, values in map_partitions(
        partial_sums, merge_partial_sums, schema
    ).collect():
        total.ravel()[start : start + _SUM_SLICE] = np.frombuffer(values)
    return total
