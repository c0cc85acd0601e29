"""Data quality checks for invalid ticks, coverage gaps between tables and out-of-order arrivals."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotevane.functions import quotes
from quotevane.functions.numeric import finite_or_null, root_sum_squares
from quotevane.functions.ticks import is_first_occurrence, is_within_period
from quotevane.operators.copies import collapse_duplicates
from quotevane.operators.groups import Groups, find_groups
from quotevane.operators.joins import join_lookup, union_tagged
from quotevane.operators.ordered import (
    max_before,
    with_lookback_columns,
    previous_value,
)
from quotevane.schemas import (
    BOOK_VALUE_COLUMNS,
    BUCKET_KEY,
    STOCK_KEY,
    TICK_COLUMNS,
    TICK_ORDER,
    TRADE_VALUE_COLUMNS,
)


def _common_faults(value_columns: Sequence[str]) -> Column:
    """Return the validation rules shared by all ticks as the start of a ``when`` chain."""
    return (
        F.when(~is_within_period(), "bad_second")
        .when(
            reduce(or_, (finite_or_null(name).isNull() for name in value_columns)),
            "missing",
        )
        .when(F.least(*value_columns) <= 0, "not_positive")
    )


def check_book(book: DataFrame) -> DataFrame:
    """Return each distinct snapshot with its failure ``reason``, if any, and ``copies`` count."""
    bid = F.col("bid_price1")
    ask = F.col("ask_price1")
    reason = (
        _common_faults(BOOK_VALUE_COLUMNS)
        .when(bid > ask, "crossed")
        .when((F.col("bid_price2") > bid) | (F.col("ask_price2") < ask), "level_order")
    )
    return collapse_duplicates(book).select(
        *book.columns, reason.alias("reason"), "copies"
    )


def check_trades(trades: DataFrame, book: DataFrame) -> DataFrame:
    """Return each distinct trade with its failure ``reason``, if any, and ``copies`` count."""
    unquoted = (
        _flag_bucket_presence(traded=trades, quoted=book)
        .filter(~F.col("quoted"))
        .select(*BUCKET_KEY, F.lit(True).alias("unquoted"))
    )
    reason = _common_faults(TRADE_VALUE_COLUMNS).when(F.col("unquoted"), "no_book")
    checked = join_lookup(trades, unquoted, BUCKET_KEY).select(
        *trades.columns, reason.alias("reason")
    )
    return collapse_duplicates(checked)


def _flag_bucket_presence(**tables: DataFrame) -> DataFrame:
    """Return every bucket found in any of the tables, with one presence flag per table."""
    tagged = union_tagged(
        "source", {name: df.select(*BUCKET_KEY) for name, df in tables.items()}
    )
    return tagged.groupBy(*BUCKET_KEY).agg(
        *(F.bool_or(F.col("source") == name).alias(name) for name in tables)
    )


def stock_coverage(keys: DataFrame, book: DataFrame, trades: DataFrame) -> DataFrame:
    """Count each stock's listed, quoted and traded periods, and the mismatches between them."""
    listed = F.col("listed")
    quoted = F.col("quoted")
    traded = F.col("traded")
    return (
        _flag_bucket_presence(listed=keys, quoted=book, traded=trades)
        .groupBy(*STOCK_KEY)
        .agg(
            F.count_if(listed).alias("n_keys"),
            F.count_if(quoted).alias("n_book"),
            F.count_if(traded).alias("n_trade"),
            F.count_if(listed & ~quoted).alias("keys_without_book"),
            F.count_if(listed & ~traded).alias("keys_without_trade"),
            F.count_if(quoted & ~listed).alias("book_without_key"),
        )
    )


def audit_arrival_order(book: DataFrame) -> DataFrame:
    """Return buckets with late snapshots, and their volatility in event-time and arrival order.

    A snapshot is late if it arrived after a snapshot with a later event time.
    """
    priced = book.select(*TICK_COLUMNS, F.log(quotes.pooled_wap()).alias("log_wap"))
    audited = find_groups(book, BUCKET_KEY).separately(priced, _compare_orders)
    return audited.filter(F.col("n_late") > 0)


def _compare_orders(priced: DataFrame, buckets: Groups) -> DataFrame:
    by_event_time = with_lookback_columns(
        priced, buckets, TICK_ORDER, earlier_log_wap=previous_value("log_wap")
    )
    by_arrival = with_lookback_columns(
        by_event_time,
        buckets,
        ["seq"],
        previous_seq=previous_value("seq"),
        previous_log_wap=previous_value("log_wap"),
        latest_second=max_before("seconds_in_bucket"),
    )
    is_late = F.col("latest_second") > F.col("seconds_in_bucket")
    log_wap = F.col("log_wap")
    return by_arrival.groupBy(*BUCKET_KEY).agg(
        F.count_if(is_late & is_first_occurrence()).alias("n_late"),
        root_sum_squares(log_wap - F.col("earlier_log_wap")).alias("volatility"),
        root_sum_squares(log_wap - F.col("previous_log_wap")).alias(
            "arrival_volatility"
        ),
    )
