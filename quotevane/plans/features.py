"""Feature tables and pre-training feature diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from quotevane.jobs.feature_tables import build_in_batches, load_or_build_table
from quotevane.jobs.forecast import (
    load_or_build_scoring_table,
    load_or_build_training_table,
)
from quotevane.operators import correlations, distributions, features
from quotevane.operators.joins import union_tagged
from quotevane.operators.splits import ordered_split
from quotevane.runtime import map_concurrently, new_work_dir
from quotevane.schemas import BUCKET_KEY, FEATURES, SPLITS
from quotevane.sources.bucketed import BucketedBook, BucketedTrades
from quotevane.sources.tables import TableReader


def book_features(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> DataFrame:
    """The nine model features of every quoted bucket."""
    return features.book_features(TableReader(spark, data_dir).book(split))


def bucketed_book_features(
    spark: SparkSession, data_dir: str, split: str = "train", folder: str | None = None
) -> DataFrame:
    """Compute the nine features from a book bucketed once in ``folder`` to avoid later shuffles."""
    book = BucketedBook(
        spark, f"{folder or new_work_dir(spark, 'bucketed-book')}/{split}"
    )
    if not book.exists():
        book.replace(TableReader(spark, data_dir).book(split))
    return book.features().select(*BUCKET_KEY, *FEATURES)


def bucketed_book_trade_features(
    spark: SparkSession, data_dir: str, split: str = "train", folder: str | None = None
) -> DataFrame:
    """Compute book features and trade statistics from ticks bucketed once to avoid later shuffles.

    Reuses the book table if ``bucketed_book_features`` has already written it to ``folder``.
    """
    reader = TableReader(spark, data_dir)
    folder = folder or new_work_dir(spark, "bucketed-ticks")
    book = BucketedBook(spark, f"{folder}/{split}")
    trades = BucketedTrades(spark, f"{folder}/{split}-trades")
    for bucketed_table, read_source in (book, reader.book), (trades, reader.trades):
        if not bucketed_table.exists():
            bucketed_table.replace(read_source(split))
    return features.join_feeds(book.features(), trades.statistics())


def quote_change_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four quote-change volatilities without crossing period boundaries."""
    return features.quote_change_volatility(TableReader(spark, data_dir).book())


def quote_change_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of each quote-change feature due to the jump from the previous period."""
    return features.quote_change_leakage(TableReader(spark, data_dir).book())


def training_table(
    spark: SparkSession, data_dir: str, folder: str | None = None, refresh: bool = False
) -> DataFrame:
    """Write the labels joined with their features, or reuse a completed table in ``folder``."""
    folder = folder or new_work_dir(spark, "training-table")
    return load_or_build_training_table(TableReader(spark, data_dir), folder, refresh)


def scoring_table(
    spark: SparkSession, data_dir: str, folder: str | None = None, refresh: bool = False
) -> DataFrame:
    """Write the scoring keys with their features, or reuse a completed table in ``folder``."""
    folder = folder or new_work_dir(spark, "scoring-table")
    return load_or_build_scoring_table(TableReader(spark, data_dir), folder, refresh)


def feature_dataset(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    n_batches: int | None = None,
) -> DataFrame:
    """Write features for the stocks listed in each split, in resumable batches."""
    reader, folder = TableReader(spark, data_dir), folder or new_work_dir(
        spark, "feature-dataset"
    )

    def build_split(split: str) -> DataFrame:
        listed_buckets = reader.listed_buckets(split)
        book = reader.book(split)
        return build_in_batches(
            listed_buckets, book, f"{folder}/split={split}", n_batches
        )

    return union_tagged(
        "split", dict(zip(SPLITS, map_concurrently(spark, build_split, SPLITS)))
    )


def book_trade_features(
    spark: SparkSession, data_dir: str, folder: str | None = None, refresh: bool = False
) -> DataFrame:
    """Load or build a single table of book features and trade statistics per bucket."""
    reader = TableReader(spark, data_dir)
    return load_or_build_table(
        spark,
        folder or new_work_dir(spark, "book-trade-features"),
        lambda: features.book_trade_features(reader.book(), reader.trades()),
        refresh,
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input for both splits: nine features per row, plus the label if available."""
    reader = TableReader(spark, data_dir)

    def build_split_features(split: str) -> DataFrame:
        return features.with_features(reader.listed_buckets(split), reader.book(split))

    return features.feature_matrix(
        *map_concurrently(spark, build_split_features, SPLITS)
    )


def ordered_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the labels in bucket key order and mark the last 20% as the holdout set."""
    return ordered_split(TableReader(spark, data_dir).targets())


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's Pearson and Spearman correlation with the label."""
    targets = TableReader(spark, data_dir).targets()
    return correlations.feature_correlations(book_features(spark, data_dir), targets)


def feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution shift between the train and test periods."""
    feature_dfs = map_concurrently(
        spark, lambda split: book_features(spark, data_dir, split), SPLITS
    )
    return distributions.feature_shift(*feature_dfs)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each feature, for histograms and outlier thresholds."""
    return distributions.feature_quantiles(book_features(spark, data_dir))
