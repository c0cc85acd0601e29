"""Export the input tables to the market data delivery layout and read them back."""

from pyspark.sql import DataFrame, SparkSession

from quotevane.jobs.export import export_market_data
from quotevane.jobs.stored_labels import parse_and_quarantine
from quotevane.operators.joins import union_tagged
from quotevane.runtime import new_work_dir, create_small_dataframe
from quotevane.schemas import BOOK_SCHEMA, SPLITS
from quotevane.sources.folders import part_files, read_part_file, write_stock_folders
from quotevane.sources.tables import TableReader


def scan_book_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both order books partitioned by stock, and read them back."""
    folder = new_work_dir(spark, "book-folders")
    market_data = export_market_data(TableReader(spark, data_dir), folder, books=SPLITS)
    return union_tagged("split", {split: market_data.book(split) for split in SPLITS})


def scan_trade_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both trade tables partitioned by stock, and read them back."""
    folder = new_work_dir(spark, "trade-folders")
    market_data = export_market_data(
        TableReader(spark, data_dir), folder, trades=SPLITS
    )
    return union_tagged("split", {split: market_data.trades(split) for split in SPLITS})


def scan_part_file(spark: SparkSession, data_dir: str, stock_id: int = 0) -> DataFrame:
    """Write the test book with one file per stock, and read one stock's file by its path."""
    root = new_work_dir(spark, "part-files")
    write_stock_folders(
        TableReader(spark, data_dir).book("test"), root, one_file_per_stock=True
    )
    paths = part_files(spark, root, stock_id)
    if not paths:
        return create_small_dataframe(spark, [], BOOK_SCHEMA)
    return read_part_file(spark, paths[0], BOOK_SCHEMA)


def load_book_and_trade(
    spark: SparkSession,
    data_dir: str,
    stock_id: int = 0,
    split: str = "train",
    time_id: int | None = None,
) -> DataFrame:
    """Write a split's book and trades partitioned by stock, and read one stock's partitions."""
    folder = new_work_dir(spark, "tick-folders")
    market_data = export_market_data(
        TableReader(spark, data_dir), folder, books=[split], trades=[split]
    )
    book, trades = market_data.book_and_trades(stock_id, split, time_id)
    return union_tagged("kind", {"book": book, "trade": trades})


def read_targets_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw lines of the label CSV files and quarantine invalid records."""
    lines = TableReader(spark, data_dir).label_lines()
    return parse_and_quarantine(lines, new_work_dir(spark, "label-quarantine"))


def read_scoring_keys_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scoring keys as CSV with a header, and read them back with an explicit schema."""
    folder = new_work_dir(spark, "scoring-keys")
    return export_market_data(
        TableReader(spark, data_dir), folder, listings=["test"]
    ).scoring_keys()
