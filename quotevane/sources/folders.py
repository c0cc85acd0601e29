"""Parquet datasets partitioned by stock, with one ``stock_id=N`` directory each.

Files are read with a fixed schema. The Parquet reader widens narrower numeric types.
Every column is required except ``seq``, which is read as null when missing.
"""

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotevane.operators.missing import nullify_non_finite
from quotevane.runtime import create_small_dataframe
from quotevane.schemas import BUCKET_KEY, STOCK_KEY, TICK_ORDER
from quotevane.sources import files
from quotevane.sources.lots import LOT_ROWS, split_into_chunks
from quotevane.sources.required import read_parquet

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def repartition_by_stock(
    ticks: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition ticks by stock and sort them by time, ready for a partitioned write.

    Input larger than one chunk is split into balanced chunks, so a large stock gets several files.
    Adaptive query execution (AQE) splits chunks skewed by a hot bucket. AQE alone is not enough, as
    it never splits one map task's output. Sorting by time lets readers skip row groups by period.

    This triggers jobs to count rows per stock. If ``ticks`` is expensive to compute, set
    ``sized_like`` to a table that is cheap to read and has similar row counts per stock.
    """
    sizing_df = ticks if sized_like is None else sized_like
    if sizing_df.count() <= LOT_ROWS:
        rebalanced_ticks = ticks.hint("rebalance", *STOCK_KEY)
    else:
        chunked_ticks, n_tasks = split_into_chunks(
            ticks, sizing_df.groupBy(*STOCK_KEY).count(), LOT_ROWS, "_lot"
        )
        rebalanced_ticks = chunked_ticks.hint("rebalance", n_tasks, "_lot").drop("_lot")
    return rebalanced_ticks.sortWithinPartitions(*BUCKET_KEY, *TICK_ORDER)


def repartition_by_period(
    df: DataFrame, secondary_sort_key: str = "stock_id"
) -> DataFrame:
    """Repartition and sort by period, so each period is written to as few files as possible."""
    return df.hint("rebalance", "time_id").sortWithinPartitions(
        "time_id", secondary_sort_key
    )


def write_stock_folders(
    ticks: DataFrame, root: str, one_file_per_stock: bool = False
) -> None:
    """Write a book or trade table to a new dataset at ``root``, partitioned by stock.

    ``one_file_per_stock`` writes each stock from one task, and skips the sort to limit its load.
    """
    if one_file_per_stock:
        writer = ticks.repartition("stock_id").write.option("maxRecordsPerFile", 0)
    else:
        writer = repartition_by_stock(ticks).write
    writer.partitionBy("stock_id").parquet(root)


def read_stock_partitions(
    spark: SparkSession, root: str, schema: StructType, stock_id: int | None = None
) -> DataFrame:
    """Read all stocks, or a single stock without listing the other partitions.

    Return an empty DataFrame if the stock has no partition directory.
    """
    if stock_id is None:
        return _read(spark, root, root, schema)
    if not files.exists(spark, root):
        raise FileNotFoundError(root)
    partition_path = _stock_partition_path(root, stock_id)
    if not files.exists(spark, partition_path):
        return create_small_dataframe(spark, [], schema)
    return _read(spark, root, partition_path, schema)


def part_files(spark: SparkSession, root: str, stock_id: int) -> list[str]:
    """Return the paths of the data files in a stock's partition directory."""
    partition_path = _stock_partition_path(root, stock_id)
    return [
        f"{partition_path}/{name}" for name in files.list_names(spark, partition_path)
    ]


def read_part_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a single data file, taking the stock id from its partition directory."""
    root, partition_name = posixpath.split(posixpath.dirname(path))
    if not partition_name.startswith("stock_id="):
        raise ValueError(f"{path} does not lie in a stock_id=N folder")
    return _read(spark, root, path, schema)


def _stock_partition_path(root: str, stock_id: int) -> str:
    return f"{root}/stock_id={stock_id:d}"


def _read(spark: SparkSession, root: str, path: str, schema: StructType) -> DataFrame:
    escaped_path = _GLOB_CHARACTER.sub(r"\\\g<0>", path)
    reader = spark.read.option("basePath", root)
    return nullify_non_finite(
        read_parquet(reader, escaped_path, schema, from_path=STOCK_KEY)
    )
