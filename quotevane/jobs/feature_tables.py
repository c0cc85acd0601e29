"""Build and persist feature tables so they can be reused after a restart."""

import logging
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotevane.operators.exploration import profile
from quotevane.operators.features import book_features
from quotevane.operators.joins import filter_by_listed_ids
from quotevane.runtime import checkpoint
from quotevane.schemas import STOCK_KEY
from quotevane.sources.stored import StoredTable

logger = logging.getLogger(__name__)

# A few minutes of work per core, to limit the progress lost when a job is interrupted.
_BATCH_ROWS_PER_CORE = 50_000_000


def load_or_build_table(
    spark: SparkSession,
    path: str,
    build_fn: Callable[[], DataFrame],
    refresh: bool = False,
) -> DataFrame:
    """Load the table at ``path``, building it if needed, and log its row and non-null counts.

    ``build_fn`` is called only if the table has no completed write or ``refresh`` is set.
    Otherwise its inputs are not read and no longer need to exist.
    """
    table = StoredTable(spark, path)
    reuse_existing = table.exists() and not refresh
    if not reuse_existing:
        table.replace(build_fn())
    df = table.read()
    column_stats = profile(df).collect()
    logger.info(
        "%s %s: %d rows; non-null: %s",
        "Reused" if reuse_existing else "Built",
        path,
        column_stats[0].n_rows,
        ", ".join(f"{stats.column_name}={stats.n_present}" for stats in column_stats),
    )
    return df


def build_in_batches(
    listing_df: DataFrame, book_df: DataFrame, path: str, n_batches: int | None = None
) -> DataFrame:
    """Compute and store features for all buckets of the listed stocks, batched by stock id range.

    Each batch records its range on commit. A restart batches only the stocks outside the committed
    ranges, so it may use a different batch count. By default, the count is derived from the order
    book's row count and the cluster's parallelism.
    """
    if n_batches is None:
        rows_per_batch = (
            _BATCH_ROWS_PER_CORE * book_df.sparkSession.sparkContext.defaultParallelism
        )
        n_batches = max(2, math.ceil(book_df.count() / rows_per_batch))
    table = StoredTable(book_df.sparkSession, path)
    pending_df = listing_df.select(*STOCK_KEY).distinct()
    for commit in table.commits():
        if "stock_range" in commit.notes:
            pending_df = pending_df.filter(
                ~F.col("stock_id").between(*commit.notes["stock_range"])
            )
    pending_df = checkpoint(pending_df)

    for min_id, max_id in _split_stock_ranges(pending_df, n_batches):
        batch_stocks_df = pending_df.filter(F.col("stock_id").between(min_id, max_id))
        batch_book_df = book_df.filter(F.col("stock_id").between(min_id, max_id))
        features_df = book_features(
            filter_by_listed_ids(batch_book_df, batch_stocks_df, "stock_id")
        )
        table.append(features_df, stock_range=[min_id, max_id])
        logger.info(
            "Stored the features of stocks %d to %d in %s", min_id, max_id, path
        )
    if not table.exists():
        table.append(book_features(book_df.limit(0)))
    return table.read()


def _split_stock_ranges(stocks_df: DataFrame, n_ranges: int) -> list[tuple[int, int]]:
    """Partition stock ids into at most ``n_ranges`` ranges with roughly equal stock counts."""
    ranges_df = (
        stocks_df.repartitionByRange(n_ranges, *STOCK_KEY)
        .groupBy(F.spark_partition_id().alias("range"))
        .agg(F.min("stock_id").alias("lowest"), F.max("stock_id").alias("highest"))
    )
    return sorted((row.lowest, row.highest) for row in ranges_df.collect())
