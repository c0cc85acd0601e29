"""Exploratory analysis and profiling of the input tables."""

from pyspark.sql import DataFrame, SparkSession

from quotevane.jobs import inspection
from quotevane.jobs.export import ensure_market_data
from quotevane.operators import distributions, exploration, statistics
from quotevane.operators.joins import union_tagged
from quotevane.runtime import new_work_dir
from quotevane.schemas import SPLITS
from quotevane.sources.tables import TableReader

_PROFILED_TABLES = (
    "book_train",
    "book_test",
    "trade_train",
    "trade_test",
    "targets",
    "scoring_keys",
)
_SAMPLE_STOCK, _SAMPLE_PERIOD = 0, 5


def explore_delivery(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    split: str | None = None,
    stock_id: int | None = None,
    time_id: int | None = None,
) -> DataFrame:
    """Write exploration reports and list each bucket with its label, row counts and baselines.

    If ``data_dir`` already uses the delivery layout, it is read in place; otherwise the tables are
    exported to that layout first. Reports are written to ``reports`` under ``folder``.
    """
    folder = folder or new_work_dir(spark, "exploration")
    splits_by_dataset = dict.fromkeys(["books", "trades", "listings"], SPLITS)
    market_data = ensure_market_data(
        TableReader(spark, data_dir), f"{folder}/delivery", **splits_by_dataset
    )
    delivery_reader = TableReader(spark, market_data.folder)
    inspection.write_reports(
        delivery_reader,
        f"{folder}/reports",
        split or "train",
        _SAMPLE_STOCK if stock_id is None else stock_id,
        _SAMPLE_PERIOD if time_id is None else time_id,
    )
    return inspection.list_buckets(delivery_reader, split, stock_id, time_id)


def preview_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five rows of the label, order book and trade tables."""
    return inspection.preview_inputs(TableReader(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input table's row count and each column's data type and non-missing count."""
    reader = TableReader(spark, data_dir)
    profiles = {
        name: exploration.profile(reader.as_stored(name)) for name in _PROFILED_TABLES
    }
    return union_tagged("table_name", profiles)


def missingness_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which prices and sizes are non-null in each snapshot."""
    return exploration.missingness(TableReader(spark, data_dir).book())


def missingness_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each combination of missing prices and sizes; the result is small enough to plot."""
    return exploration.missingness_patterns(TableReader(spark, data_dir).book())


def bucket_lookup(
    spark: SparkSession,
    data_dir: str,
    stock_id: int = _SAMPLE_STOCK,
    time_id: int = _SAMPLE_PERIOD,
    split: str = "train",
) -> DataFrame:
    """Return the label, snapshots and trades of one bucket."""
    return inspection.look_up_bucket(
        TableReader(spark, data_dir), split, stock_id, time_id
    )


def bucket_drilldown(
    spark: SparkSession,
    data_dir: str,
    stock_id: int | None = None,
    time_id: int | None = None,
    split: str = "train",
) -> DataFrame:
    """Return snapshots with WAP, log return and their bucket's volatility and quote statistics."""
    return exploration.drilldown(
        TableReader(spark, data_dir).book(split), stock_id, time_id
    )


def target_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, standard deviation, count and sum of labels per stock."""
    return statistics.target_stats(TableReader(spark, data_dir).targets())


def quote_stats(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Compute twelve bid and ask price statistics per bucket."""
    return statistics.quote_stats(TableReader(spark, data_dir).book(split))


def trade_stats(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Compute fourteen statistics of trade timing, price, size and order count per bucket."""
    return statistics.trade_stats(TableReader(spark, data_dir).trades(split))


def approx_liquidity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of spread and top-of-book depth per stock."""
    return distributions.liquidity_quantiles(TableReader(spark, data_dir).book())


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct periods, prices and sizes per stock; low counts indicate a stale feed."""
    return distributions.distinct_profile(TableReader(spark, data_dir).book())
