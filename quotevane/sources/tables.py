"""Read the input tables from a directory in either the warehouse or the delivery layout."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotevane.operators.missing import nullify_non_finite
from quotevane.schemas import (
    BOOK_SCHEMA,
    LABEL_LINE_SCHEMA,
    SCORING_KEY_SCHEMA,
    TARGET_SCHEMA,
    TRADE_SCHEMA,
)
from quotevane.sources import files
from quotevane.sources.market_data import MarketData
from quotevane.sources.required import read_parquet

_CSV_SPLIT_BY_TABLE = {"targets": "train", "scoring_keys": "test"}


@dataclass(frozen=True)
class TableReader:
    """Readers for ``<folder>/<table>.parquet``, with fixed schemas.

    Delivery directories are also supported: their ticks use the same paths, and ``train.csv`` and
    ``test.csv`` provide the labels and the scoring keys.
    """

    spark: SparkSession
    folder: str

    def book(self, split: str = "train") -> DataFrame:
        """Read a split's order-book snapshots."""
        return nullify_non_finite(self.raw_book(split))

    def raw_book(self, split: str = "train") -> DataFrame:
        """Read the snapshots, preserving NaN and infinite values."""
        return read_parquet(self.spark.read, self._path(f"book_{split}"), BOOK_SCHEMA)

    def late_book(self) -> DataFrame:
        """Read new and corrected snapshots that arrived after the training book was finalised."""
        return self.book("late")

    def trades(self, split: str = "train") -> DataFrame:
        """Read a split's executed trades."""
        return nullify_non_finite(self.raw_trades(split))

    def raw_trades(self, split: str = "train") -> DataFrame:
        """Read the trades, preserving NaN and infinite values."""
        return read_parquet(self.spark.read, self._path(f"trade_{split}"), TRADE_SCHEMA)

    def targets(self) -> DataFrame:
        """Read the labels: each training bucket's realized volatility over the next ten minutes."""
        if self._is_delivered("targets"):
            return MarketData(self.spark, self.folder).targets()
        return nullify_non_finite(
            read_parquet(self.spark.read, self._path("targets"), TARGET_SCHEMA)
        )

    def scoring_keys(self) -> DataFrame:
        """Read the test buckets to predict."""
        if self._is_delivered("scoring_keys"):
            return MarketData(self.spark, self.folder).scoring_keys()
        return read_parquet(
            self.spark.read, self._path("scoring_keys"), SCORING_KEY_SCHEMA
        )

    def listed_buckets(self, split: str) -> DataFrame:
        """Read the table that lists a split's buckets: the labels or the scoring keys."""
        return {"train": self.targets, "test": self.scoring_keys}[split]()

    def label_lines(self) -> DataFrame:
        """Read the raw lines of label files that arrived after the labels were stored."""
        return read_parquet(
            self.spark.read, self._path("target_lines"), LABEL_LINE_SCHEMA
        )

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its columns, types and values as stored in its files."""
        if self._is_delivered(name):
            return self.listed_buckets(_CSV_SPLIT_BY_TABLE[name])
        return self.spark.read.parquet(self._path(name))

    def is_delivery(self) -> bool:
        """Return whether the directory uses the delivery layout described by ``MarketData``."""
        return any(map(self._is_delivered, _CSV_SPLIT_BY_TABLE))

    def _is_delivered(self, name: str) -> bool:
        if name not in _CSV_SPLIT_BY_TABLE or files.exists(
            self.spark, self._path(name)
        ):
            return False
        csv_path = MarketData(self.spark, self.folder).listing_path(
            _CSV_SPLIT_BY_TABLE[name]
        )
        return files.exists(self.spark, csv_path)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
