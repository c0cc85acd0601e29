"""Distribute ticks evenly across write tasks, regardless of skew between stocks.

Stocks are concatenated and split into *chunks* (also called lots) of whole buckets, with similar,
bounded sizes. More ticks produce more chunks, not larger ones, and each stock spans as few chunks
as possible.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotevane.functions.records import named
from quotevane.operators.groups import global_group
from quotevane.operators.joins import join_lookup
from quotevane.operators.ordered import with_lookback_columns, sum_before
from quotevane.runtime import checkpoint
from quotevane.schemas import BUCKET_KEY, STOCK_KEY

LOT_ROWS = 1_000_000
# With this many candidate ids per task, every task almost certainly has one that hashes to it.
_HASH_CANDIDATES_PER_TASK = 32


def split_into_chunks(
    ticks: DataFrame, sizes: DataFrame, rows_per_chunk: int, chunk_column: str
) -> tuple[DataFrame, int]:
    """Return the ticks with a chunk id in ``chunk_column``, and the number of tasks to use.

    Hash partitioning on the chunk id gives each task one chunk. ``sizes`` holds the row ``count``
    of each stock or bucket, and only affects how balanced the chunks are.
    """
    spark = ticks.sparkSession
    stock_sizes = checkpoint(
        sizes.groupBy(*STOCK_KEY).agg(F.sum("count").alias("n_rows"))
    )
    n_rows = stock_sizes.agg(F.zeroifnull(F.sum("n_rows"))).first()[0]
    n_tasks = min(
        max(math.ceil(n_rows / rows_per_chunk), spark.sparkContext.defaultParallelism),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    stock_offsets = with_lookback_columns(
        stock_sizes, global_group(distinct=True), STOCK_KEY, start=sum_before("n_rows")
    )
    stock_ranges = stock_offsets.select(
        *STOCK_KEY, F.struct("start", "n_rows").alias("_span")
    )
    bucket_offset = F.col("_span.start") + F.pmod(
        F.xxhash64(*BUCKET_KEY), F.col("_span.n_rows")
    )
    chunked_ticks = (
        join_lookup(ticks, stock_ranges, STOCK_KEY)
        .withColumn(
            "_task", F.floor(bucket_offset / max(1, math.ceil(n_rows / n_tasks)))
        )
        .join(F.broadcast(_map_tasks_to_chunk_ids(spark, n_tasks)), "_task", "left")
        .select(*map(named, ticks.columns), F.zeroifnull("_lot").alias(chunk_column))
    )
    return chunked_ticks, n_tasks


def _map_tasks_to_chunk_ids(spark: SparkSession, n_tasks: int) -> DataFrame:
    """Map each ``_task`` to a ``_lot`` id that hashes to it. Consecutive ids would collide."""
    candidate_ids = spark.range(_HASH_CANDIDATES_PER_TASK * n_tasks).select(
        F.col("id").cast("int")
    )
    task_id = F.pmod(F.hash("id"), n_tasks).alias("_task")
    return candidate_ids.groupBy(task_id).agg(F.min("id").alias("_lot"))
