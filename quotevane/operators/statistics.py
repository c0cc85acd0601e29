"""Descriptive statistics of trades, quotes and labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotevane.operators.aggregates import Median, Statistics, summarise
from quotevane.operators.groups import Groups, find_groups
from quotevane.schemas import BUCKET_KEY, STOCK_KEY

# Output column names, in order. Each name encodes the aggregate function and its source column.
TRADE_STATISTICS = """
    mean_sec_in_bucket mean_price mean_size mean_order
    max_sec_in_bucket max_price max_size max_order
    min_sec_in_bucket min_price
    median_sec_in_bucket median_price median_size median_order
""".split()
QUOTE_STATISTICS = """
    bid_price1_min bid_price2_max bid_price1_mean bid_price2_mean
    bid_price1_median bid_price2_median
    ask_price1_min ask_price2_max ask_price1_mean ask_price2_mean
    ask_price1_median ask_price2_median
""".split()

_AGGREGATES = {"mean": F.avg, "max": F.max, "min": F.min, "median": Median}
_ABBREVIATIONS = {"sec_in_bucket": "seconds_in_bucket", "order": "order_count"}


def _trade_statistics() -> Statistics:
    name_parts = {name: name.split("_", 1) for name in TRADE_STATISTICS}
    return {
        name: _AGGREGATES[aggregate](_ABBREVIATIONS.get(column, column))
        for name, (aggregate, column) in name_parts.items()
    }


def quote_statistics() -> Statistics:
    """Build the aggregate expressions for the twelve bid and ask price statistics."""
    name_parts = {name: name.rsplit("_", 1) for name in QUOTE_STATISTICS}
    return {
        name: _AGGREGATES[aggregate](column)
        for name, (column, aggregate) in name_parts.items()
    }


def trade_stats(
    trades: DataFrame, count_as: str | None = None, buckets: Groups | None = None
) -> DataFrame:
    """Compute fourteen trade statistics per bucket, plus a row count named ``count_as`` if set."""
    count_agg = {count_as: F.count("*")} if count_as else {}
    buckets = buckets or find_groups(trades, BUCKET_KEY)
    return summarise(trades, buckets, {**_trade_statistics(), **count_agg})


def quote_stats(book: DataFrame, buckets: Groups | None = None) -> DataFrame:
    """Compute twelve bid and ask price statistics per bucket."""
    return summarise(book, buckets or find_groups(book, BUCKET_KEY), quote_statistics())


def target_stats(targets: DataFrame) -> DataFrame:
    """Compute the mean, median, sample standard deviation, count and sum of labels per stock."""
    statistics = {
        "mean": F.avg("target"),
        "median": Median("target"),
        "std": F.stddev_samp("target"),
        "count": F.count("target"),
        "sum": F.coalesce(F.sum("target"), F.lit(0.0)),
    }
    return summarise(targets, find_groups(targets, STOCK_KEY), statistics)
