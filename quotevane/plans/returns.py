"""Snapshot-level queries for ordering, prices and returns."""

from pyspark.sql import DataFrame, SparkSession

from quotevane.functions.ticks import row_id
from quotevane.operators import returns
from quotevane.sources.tables import TableReader


def order_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign chronological row numbers to snapshots within each stock and each bucket."""
    return returns.number_snapshots(TableReader(spark, data_dir).book())


def snapshot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's two weighted prices, spread and ask-to-bid log ratios."""
    return returns.snapshot_measures(TableReader(spark, data_dir).book())


def log_return_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots with their weighted price and log return within the bucket."""
    return returns.snapshot_returns(TableReader(spark, data_dir).book()).withColumn(
        "row_id", row_id()
    )


def volatility_row_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots with their log return and their bucket's realized volatility."""
    book_df = TableReader(spark, data_dir).book()
    return returns.returns_with_volatility(book_df).withColumn("row_id", row_id())


def quote_log_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log changes in top-of-book prices and sizes over each stock's full history."""
    return returns.quote_log_changes(TableReader(spark, data_dir).book())
