"""Market data in its delivery layout: Parquet partitioned by stock, plus label and key CSV files.

::

    book_train.parquet/stock_id=N/    trade_train.parquet/stock_id=N/    train.csv
    book_test.parquet/stock_id=N/     trade_test.parquet/stock_id=N/     test.csv
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotevane.schemas import (
    BOOK_SCHEMA,
    SCORING_KEY_SCHEMA,
    TARGET_SCHEMA,
    TRADE_SCHEMA,
)
from quotevane.sources import files
from quotevane.sources.csv_files import read_csv
from quotevane.sources.folders import read_stock_partitions


@dataclass(frozen=True)
class MarketData:
    """Paths and readers for one delivery directory."""

    spark: SparkSession
    folder: str

    def book_path(self, split: str) -> str:
        """Return the path to a split's order book."""
        return f"{self.folder}/book_{split}.parquet"

    def trade_path(self, split: str) -> str:
        """Return the path to a split's trades."""
        return f"{self.folder}/trade_{split}.parquet"

    def listing_path(self, split: str) -> str:
        """Return the path to the labels (``train``) or the scoring keys (``test``)."""
        return f"{self.folder}/{split}.csv"

    def book(self, split: str = "train", stock_id: int | None = None) -> DataFrame:
        """Read the order-book snapshots for all stocks or a single stock."""
        return read_stock_partitions(
            self.spark, self.book_path(split), BOOK_SCHEMA, stock_id
        )

    def trades(self, split: str = "train", stock_id: int | None = None) -> DataFrame:
        """Read the trades for all stocks or a single stock."""
        return read_stock_partitions(
            self.spark, self.trade_path(split), TRADE_SCHEMA, stock_id
        )

    def book_and_trades(
        self, stock_id: int, split: str = "train", time_id: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Read one stock's snapshots and trades, optionally filtered to one period."""
        book = self.book(split, stock_id)
        trades = self.trades(split, stock_id)
        if time_id is None:
            return book, trades
        in_period = F.col("time_id") == time_id
        return book.filter(in_period), trades.filter(in_period)

    def targets(self) -> DataFrame:
        """Read the labels of the training buckets."""
        return read_csv(self.spark, self.listing_path("train"), TARGET_SCHEMA)

    def scoring_keys(self) -> DataFrame:
        """Read the test buckets to predict. In a CSV directory, a ``row_id`` may span lines."""
        path = self.listing_path("test")
        return read_csv(
            self.spark, path, SCORING_KEY_SCHEMA, files.is_directory(self.spark, path)
        )
