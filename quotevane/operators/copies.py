"""Collapse duplicate rows into counted distinct rows, and expand them back."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotevane.runtime import get_max_group_rows

# Rows with at most this many copies are exploded within their partition, without a shuffle.
_MAX_INLINE_COPIES = 16


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once. Only the key columns are read and shuffled."""
    return (
        collapse_duplicates(df.select(*keys)).filter(F.col("copies") > 1).drop("copies")
    )


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their counts in ``copies``, using map-side aggregation."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def expand_duplicates(collapsed: DataFrame) -> DataFrame:
    """Reverse ``collapse_duplicates``, adding a zero-based ``copy`` index to each row's copies.

    Heavily duplicated rows are first split into bounded chunks and repartitioned to avoid skew.
    """
    spark = collapsed.sparkSession
    copies = F.col("copies")
    chunk_start = F.col("_lot_start")
    chunk_size = get_max_group_rows(spark)
    chunks = (
        collapsed.filter(copies > _MAX_INLINE_COPIES).withColumn(
            "_lot_start", F.explode(F.sequence(F.lit(0), copies - 1, F.lit(chunk_size)))
        )
        # Set the partition count explicitly, or AQE would coalesce this small input into one task.
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    chunked_rows = _explode_copy_indices(
        chunks, chunk_start, F.least(chunk_start + chunk_size, copies)
    ).drop("_lot_start")
    inline_rows = _explode_copy_indices(
        collapsed.filter(copies <= _MAX_INLINE_COPIES), F.lit(0), copies
    )
    return inline_rows.unionByName(chunked_rows).drop("copies")


def _explode_copy_indices(df: DataFrame, start: Column, stop: Column) -> DataFrame:
    return df.withColumn("copy", F.explode(F.sequence(start, stop - 1)))
