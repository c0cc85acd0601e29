"""Upserts of late-arriving data into stored tables. Reruns on the same folder are idempotent."""

from pyspark.sql import DataFrame, SparkSession

from quotevane.jobs.layered_book import LayeredBook
from quotevane.jobs.live_features import LiveFeatures
from quotevane.jobs.stored_book import StoredBook
from quotevane.jobs.stored_labels import StoredLabels
from quotevane.runtime import new_work_dir
from quotevane.schemas import BUCKET_KEY, FEATURES
from quotevane.sources.tables import TableReader


def merge_late_snapshots(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store the order book, and upsert the late and corrected snapshots into it."""
    tables = TableReader(spark, data_dir)
    book = StoredBook(spark, folder or new_work_dir(spark, "stored-book"))
    book.load(tables.book())
    book.upsert(tables.late_book())
    return book.read()


def refresh_features(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store the features, and incrementally update those affected by late snapshots."""
    tables = TableReader(spark, data_dir)
    folder = folder or new_work_dir(spark, "live-features")
    features = LiveFeatures(spark, folder, count_copies=False)
    features.load(tables.book())
    features.apply_delivery(tables.book(), tables.late_book())
    return features.read()


def layered_book_features(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert late snapshots, rewriting only affected book buckets, and return the nine features."""
    tables = TableReader(spark, data_dir)
    book = LayeredBook(spark, folder or new_work_dir(spark, "layered-book"))
    book.load(tables.book())
    book.upsert(tables.late_book())
    return book.features().select(*BUCKET_KEY, *FEATURES)


def merge_label_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store the labels, and upsert revised and new labels from raw CSV files."""
    tables = TableReader(spark, data_dir)
    labels = StoredLabels(spark, folder or new_work_dir(spark, "stored-labels"))
    labels.load(tables.targets())
    labels.apply_delivery(tables.label_lines())
    return labels.read()
