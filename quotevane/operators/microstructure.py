"""Intra-bucket microstructure: trade-quote matching, spreads, OHLC bars and sampled volatility."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotevane.functions import quotes
from quotevane.functions.numeric import realized_volatility, root_sum_squares
from quotevane.functions.records import explode_structs, make_struct
from quotevane.functions.ticks import is_first_occurrence, is_within_period
from quotevane.operators.groups import Groups, find_groups
from quotevane.operators.joins import union_all
from quotevane.operators.ordered import (
    last_non_null,
    with_lookback_columns,
    previous_value,
    count_before,
)
from quotevane.operators.returns import with_log_returns
from quotevane.schemas import (
    BUCKET_KEY,
    PERIOD_SECONDS,
    STOCK_KEY,
    TICK_COLUMNS,
    TICK_ORDER,
)


def _latest_first() -> list[Column]:
    return [F.desc(name) for name in TICK_ORDER]


def trade_volatility(trades: DataFrame) -> DataFrame:
    """Compute each bucket's volume, VWAP and volatility from its valid, deduplicated trades."""
    valid_trades = trades.filter((F.col("price") > 0) & (F.col("size") > 0))
    ordered = with_lookback_columns(
        valid_trades.withColumn("log_price", F.log("price")),
        find_groups(trades, BUCKET_KEY),
        TICK_ORDER,
        previous_seq=previous_value("seq"),
        previous_log_price=previous_value("log_price"),
    )
    log_return = F.col("log_price") - F.col("previous_log_price")
    return (
        ordered.filter(is_first_occurrence())
        .groupBy(*BUCKET_KEY)
        .agg(
            F.count("*").alias("n_trades"),
            F.sum("size").alias("volume"),
            (F.sum(F.col("price") * F.col("size")) / F.sum("size")).alias("vwap"),
            realized_volatility(log_return).alias("volatility"),
        )
    )


def window_volatility(
    book: DataFrame, start_seconds: Sequence[int] = (0, 150, 300, 450)
) -> DataFrame:
    """Compute volatility from each of ``start_seconds`` to the end of each bucket."""

    def aggregate_window(start: int) -> Column:
        log_return = F.when(F.col("seconds_in_bucket") >= start, F.col("log_return"))
        return make_struct(
            start_second=start,
            n_returns=F.count(log_return),
            volatility=realized_volatility(log_return),
        )

    priced = book.select(*TICK_COLUMNS, quotes.pooled_wap().alias("wap"))
    returns = with_log_returns(priced, find_groups(book, BUCKET_KEY), log_return="wap")
    return returns.groupBy(*BUCKET_KEY).agg(
        explode_structs(map(aggregate_window, start_seconds))
    )


def volatility_signature(
    book: DataFrame, intervals: Sequence[int] = (1, 5, 15, 30, 60, 120)
) -> DataFrame:
    """Compute each stock's mean bucket volatility at each price sampling interval."""
    priced = book.select(*TICK_COLUMNS, F.log(quotes.pooled_wap()).alias("log_wap"))
    volatilities = find_groups(book, BUCKET_KEY).separately(
        priced.dropna(subset=["log_wap"]),
        partial(_sampled_volatilities, intervals=intervals),
    )
    return (
        volatilities.dropna(subset=["volatility"])
        .groupBy(*STOCK_KEY, "interval_seconds")
        .agg(
            F.count("*").alias("n_buckets"),
            F.avg("volatility").alias("mean_volatility"),
        )
    )


def _sampled_volatilities(
    priced: DataFrame, buckets: Groups, intervals: Sequence[int]
) -> DataFrame:
    """Compute each bucket's close-to-close volatility at each sampling interval.

    In reverse time order, a snapshot closes its bar if the preceding row is in a different bar.
    All intervals share this one sort, and reversing the order does not affect squared returns.
    """

    def log_close(interval: int) -> Column:
        bar = F.floor(F.col("seconds_in_bucket") / interval)
        return F.when(
            ~bar.eqNullSafe(F.floor(F.col("next_second") / interval)), F.col("log_wap")
        )

    def aggregate_interval(interval: int) -> Column:
        log_return = F.col(f"next_close_{interval}") - log_close(interval)
        return make_struct(
            interval_seconds=interval, volatility=root_sum_squares(log_return)
        )

    ordered = with_lookback_columns(
        priced,
        buckets,
        _latest_first(),
        next_second=previous_value("seconds_in_bucket"),
    )
    closes = with_lookback_columns(
        ordered.filter(log_close(1).isNotNull()),
        buckets,
        _latest_first(),
        **{
            f"next_close_{interval}": last_non_null(log_close(interval))
            for interval in intervals
        },
    )
    return closes.groupBy(*BUCKET_KEY).agg(
        explode_structs(map(aggregate_interval, intervals))
    )


def time_weighted_spread(book: DataFrame) -> DataFrame:
    """Compute each bucket's mean bid-ask spread, both weighted by quote duration and unweighted."""
    spreads = book.filter(is_within_period()).select(
        *TICK_COLUMNS, quotes.bid_ask_spread().alias("bas")
    )
    ordered = with_lookback_columns(
        spreads.filter(F.col("bas").isNotNull()),
        find_groups(book, BUCKET_KEY),
        _latest_first(),
        next_second=previous_value("seconds_in_bucket"),
    )
    duration = F.coalesce("next_second", F.lit(PERIOD_SECONDS)) - F.col(
        "seconds_in_bucket"
    )
    return ordered.groupBy(*BUCKET_KEY).agg(
        F.sum(duration).cast("int").alias("seconds_covered"),
        (F.sum(duration * F.col("bas")) / F.sum(duration)).alias("weighted_bas"),
        F.avg("bas").alias("mean_bas"),
    )


def match_trades_to_quotes(trades: DataFrame, book: DataFrame) -> DataFrame:
    """Return each distinct trade with its prevailing quote, side and effective spread.

    This as-of join unions both feeds into one timeline per bucket, sorts quotes before trades
    within each second, and forward-fills the latest valid quote. This avoids a range join.
    """
    quote_columns = {
        "quote_seq": "seq",
        "quote_second": "seconds_in_bucket",
        "bid": "bid_price1",
        "ask": "ask_price1",
    }
    valid_quotes = book.filter((F.col("bid_price1") > 0) & (F.col("ask_price1") > 0))
    timeline = _union_feeds(
        valid_quotes.select(
            *TICK_COLUMNS,
            *(F.col(column).alias(name) for name, column in quote_columns.items()),
        ),
        trades.select(*TICK_COLUMNS, "price"),
    )
    forward_filled = with_lookback_columns(
        timeline,
        find_groups(union_all([book, trades]), BUCKET_KEY),
        ["seconds_in_bucket", "is_trade", "seq"],
        previous_seq=previous_value(F.when(F.col("is_trade"), F.col("seq"))),
        **{name: last_non_null(name) for name in quote_columns},
    )
    price = F.when(F.col("price") > 0, F.col("price"))
    mid = (F.col("bid") + F.col("ask")) / 2
    side = (
        F.when(price >= F.col("ask"), "buy")
        .when(price <= F.col("bid"), "sell")
        .when(price < F.col("ask"), "inside")
    )
    return forward_filled.filter(F.col("is_trade") & is_first_occurrence()).select(
        *TICK_COLUMNS,
        "quote_seq",
        F.try_subtract("seconds_in_bucket", "quote_second").alias("quote_age"),
        side.alias("side"),
        (2 * F.abs(price - mid) / mid).alias("effective_spread"),
    )


def price_bars(book: DataFrame, trades: DataFrame, bar_seconds: int = 60) -> DataFrame:
    """Build OHLC bars of the weighted average price (WAP), with the traded volume of each bar."""
    priced = book.select(*TICK_COLUMNS, quotes.pooled_wap().alias("wap")).filter(
        F.col("wap") > 0
    )
    ticks = _union_feeds(
        priced, trades.filter(F.col("size") > 0).select(*TICK_COLUMNS, "size")
    )
    ordered = with_lookback_columns(
        ticks,
        find_groups(union_all([book, trades]), BUCKET_KEY),
        ["is_trade", *TICK_ORDER],
        position=count_before(),
        previous_seq=previous_value("seq"),
        follows_trade=previous_value("is_trade"),
    )
    # Each feed has its own sequence numbers, so the first trade never duplicates the last snapshot.
    deduplicated = ordered.filter(
        is_first_occurrence() | (F.col("is_trade") != F.col("follows_trade"))
    )
    bar = F.floor(F.col("seconds_in_bucket") / bar_seconds).cast("int")
    snapshot_position = F.when(~F.col("is_trade"), F.col("position"))
    return deduplicated.groupBy(*BUCKET_KEY, bar.alias("bar")).agg(
        F.min_by("wap", snapshot_position).alias("open_wap"),
        F.max("wap").alias("high_wap"),
        F.min("wap").alias("low_wap"),
        F.max_by("wap", snapshot_position).alias("close_wap"),
        F.count("wap").alias("n_snapshots"),
        F.zeroifnull(F.sum("size")).alias("volume"),
    )


def _union_feeds(snapshots: DataFrame, trades: DataFrame) -> DataFrame:
    return union_all(
        [
            snapshots.withColumn("is_trade", F.lit(False)),
            trades.withColumn("is_trade", F.lit(True)),
        ]
    )
