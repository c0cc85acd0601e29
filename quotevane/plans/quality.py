"""Data quality checks that run on the input feeds before downstream processing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotevane.jobs.quarantine import ValidatedTicks
from quotevane.operators import quality
from quotevane.operators.joins import union_tagged
from quotevane.operators.spikes import flag_spikes
from quotevane.runtime import checkpoint, new_work_dir
from quotevane.schemas import SPLITS, TICK_COLUMNS
from quotevane.sources.tables import TableReader


def validate_book(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store valid snapshots; quarantine invalid ones and return them with a rejection reason."""
    checked_df = quality.check_book(TableReader(spark, data_dir).raw_book())
    return _write_and_list_faults(
        checked_df, folder or new_work_dir(spark, "checked-book")
    )


def validate_trades(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store valid trades; quarantine invalid ones and return them with a rejection reason."""
    tables = TableReader(spark, data_dir)
    checked_df = quality.check_trades(tables.raw_trades(), tables.book())
    return _write_and_list_faults(
        checked_df, folder or new_work_dir(spark, "checked-trades")
    )


def filter_price_spikes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine isolated price spikes, store the rest and return each priced snapshot's flag."""
    book_df = TableReader(spark, data_dir).raw_book()
    flagged_df = checkpoint(flag_spikes(book_df))
    reason = F.when(F.col("is_spike"), "spike").alias("reason")
    validated_ticks = ValidatedTicks(
        spark, folder or new_work_dir(spark, "book-without-spikes")
    )
    validated_ticks.store(flagged_df.select(*book_df.columns, reason))
    priced_df = flagged_df.dropna(subset=["wap"])
    return priced_df.select(
        *TICK_COLUMNS, "wap", "local_median", "local_deviation", "is_spike"
    )


def stock_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the periods in the key, book and trade tables for each stock and split."""
    tables = TableReader(spark, data_dir)

    def compute_coverage(split: str) -> DataFrame:
        keys_df = tables.listed_buckets(split)
        return quality.stock_coverage(keys_df, tables.book(split), tables.trades(split))

    return union_tagged("split", {split: compute_coverage(split) for split in SPLITS})


def arrival_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buckets with out-of-order snapshots and measure the effect on their volatility."""
    return quality.audit_arrival_order(TableReader(spark, data_dir).book())


def _write_and_list_faults(checked_df: DataFrame, folder: str) -> DataFrame:
    validated_ticks = ValidatedTicks(checked_df.sparkSession, folder)
    validated_ticks.store(checked_df)
    return validated_ticks.quarantined().select(*TICK_COLUMNS, "reason", "copies")
