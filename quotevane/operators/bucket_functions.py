"""Apply a user-defined Python function to each bucket's ticks in time order.

Use this for logic that window functions cannot express, such as a recursive statistic. The function
takes an Arrow record batch of ticks from one bucket and a state, which is initially ``None``.
It returns a mapping of output column names to values, and the updated state::

    def smooth(ticks, level):
        levels = []
        for price in ticks["price"].to_pylist():
            level = price if level is None else 0.9 * level + 0.1 * price
            levels.append(level)
        return {"level": levels}, level

    transform_buckets(trades, smooth, "level double")

An ordinary bucket is passed in a single call. A hot bucket cannot be split across tasks, because
the function must process it in order. It is sorted in a separate stage, spilling as needed, and
passed in chunks of about ``spark.quotevane.maxGroupRows`` rows to keep memory bounded.

The ticks are shuffled once, by an Arrow UDTF with ``PARTITION BY`` and ``ORDER BY``. With
``distinct``, ticks are deduplicated on ``seq``, and hot buckets drop exact duplicates beforehand.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Any, Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotevane.operators.groups import Groups, find_groups
from quotevane.runtime import get_max_group_rows
from quotevane.schemas import BUCKET_KEY, TICK_ORDER
from quotevane.shipping import ship_library

BucketFunction = Callable[[pa.RecordBatch, Any], tuple[Mapping[str, Any], Any]]

_OutputShape = Literal["one per tick", "one per bucket", "any"]
# A slice of one bucket within a batch: (start offset, end offset, whether it ends the bucket).
_Segment = tuple[int, int, bool]
_SHARD = "_lot"
# Partitioning directly by bucket would create a UDTF instance and a batch for every few rows.
_SHARDS_PER_PARTITION = 16


def transform_buckets(
    ticks: DataFrame, function: BucketFunction, output_ddl: str, distinct: bool = False
) -> DataFrame:
    """Append the columns in ``output_ddl``. The function must return one value per tick."""
    return _apply_to_buckets(ticks, function, output_ddl, "one per tick", distinct)


def aggregate_buckets(
    ticks: DataFrame, function: BucketFunction, output_ddl: str, distinct: bool = False
) -> DataFrame:
    """Return one row per bucket, with the scalars from the function's last call on that bucket."""
    return _apply_to_buckets(ticks, function, output_ddl, "one per bucket", distinct)


def expand_buckets(
    ticks: DataFrame, function: BucketFunction, output_ddl: str, distinct: bool = False
) -> DataFrame:
    """Return the zero or more rows the function emits per bucket, each with its bucket key."""
    return _apply_to_buckets(ticks, function, output_ddl, "any", distinct)


@dataclass
class _BucketBatchProcessor:
    """Applies a function to each bucket in sorted batches, buffering the incomplete last bucket."""

    function: BucketFunction
    shape: _OutputShape
    carried: list[str]
    outputs: pa.Schema
    distinct: bool
    piece_rows: int
    held: pa.RecordBatch | None = None
    state: Any = None

    def eval(self, ticks: pa.RecordBatch) -> Iterator[pa.Table]:
        """Process the next batch and yield the output for any completed buckets or chunks."""
        ticks = ticks.drop_columns(_SHARD)
        ticks = ticks if self.held is None else pa.concat_batches([self.held, ticks])
        if self.distinct:
            ticks = ticks.filter(_differs_from_previous(ticks["seq"]))
        is_bucket_start = np.logical_or(
            *(_differs_from_previous(ticks[name]) for name in BUCKET_KEY)
        )
        bucket_starts = np.flatnonzero(is_bucket_start).tolist()
        segments = [(start, end, True) for start, end in pairwise(bucket_starts)]
        if len(ticks) - bucket_starts[-1] > self.piece_rows:
            # Keep one tick buffered so that the bucket always has a final segment.
            segments.append((bucket_starts[-1], len(ticks) - 1, False))
        self.held = ticks.slice(segments[-1][1] if segments else 0)
        yield from self._run(ticks, segments)

    def terminate(self) -> Iterator[pa.Table]:
        """Flush the buffer and yield the output for the last bucket."""
        if self.held is not None:
            yield from self._run(self.held, [(0, len(self.held), True)])

    def _run(
        self, ticks: pa.RecordBatch, segments: list[_Segment]
    ) -> Iterator[pa.Table]:
        source_indices, output_batches = [], []
        for start, end, ends_bucket in segments:
            values, state = self.function(ticks.slice(start, end - start), self.state)
            self.state = None if ends_bucket else state
            if self.shape == "one per bucket":
                values = {name: [value] * ends_bucket for name, value in values.items()}
            output_batches.append(pa.record_batch(dict(values), schema=self.outputs))
            if self.shape != "one per tick":
                source_indices += [start] * len(output_batches[-1])
            elif len(output_batches[-1]) == end - start:
                source_indices += range(start, end)
            else:
                raise ValueError(
                    f"got {len(output_batches[-1])} values for {end - start} ticks"
                )
        if source_indices:
            columns = [
                *ticks.select(self.carried).take(source_indices),
                *pa.concat_batches(output_batches),
            ]
            yield pa.table(columns, [*self.carried, *self.outputs.names])


def _apply_to_buckets(
    ticks: DataFrame,
    function: BucketFunction,
    output_ddl: str,
    shape: _OutputShape,
    distinct: bool,
) -> DataFrame:
    spark = ticks.sparkSession
    output_schema = StructType.fromDDL(output_ddl)
    passthrough_columns = ticks.columns if shape == "one per tick" else BUCKET_KEY
    if conflicts := set(passthrough_columns) & set(output_schema.names):
        raise ValueError(
            f"the result already has the columns {', '.join(sorted(conflicts))}"
        )
    processor_args = (
        function,
        shape,
        passthrough_columns,
        to_arrow_schema(output_schema),
        distinct,
        get_max_group_rows(spark),
    )
    result_schema = StructType(
        [*(ticks.schema[name] for name in passthrough_columns), *output_schema]
    ).toNullable()
    n_shards = _SHARDS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )

    @F.arrow_udtf(returnType=result_schema)
    class BucketUDTF(_BucketBatchProcessor):
        def __init__(self):
            super().__init__(*processor_args)

    def apply_udtf(df: DataFrame, buckets: Groups) -> DataFrame:
        df = df.distinct() if distinct and buckets.all_hot else df
        sharded = df.withColumn(_SHARD, F.pmod(F.xxhash64(*BUCKET_KEY), n_shards))
        return BucketUDTF(
            sharded.asTable().partitionBy(_SHARD).orderBy(*BUCKET_KEY, *TICK_ORDER)
        )

    ship_library(spark)
    return find_groups(ticks, BUCKET_KEY).separately(ticks, apply_udtf)


def _differs_from_previous(values: pa.Array) -> np.ndarray:
    differs = pc.not_equal(values[1:], values[:-1]).fill_null(True)
    return np.concatenate([[True], differs.to_numpy(zero_copy_only=False)])
