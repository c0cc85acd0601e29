"""Snapshot-level prices, returns and quote changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotevane.functions import quotes
from quotevane.functions.numeric import ColumnOrName, log_ratio, square
from quotevane.operators.aggregates import Statistics, with_group_statistics
from quotevane.operators.groups import Groups, find_groups, groups_from_sizes
from quotevane.operators.joins import join_lookup
from quotevane.operators.ordered import (
    Order,
    last_non_null,
    with_lookback_columns,
    with_row_number,
    previous_value,
    sum_before,
)
from quotevane.runtime import checkpoint
from quotevane.schemas import (
    BEST_QUOTE_COLUMNS,
    BUCKET_KEY,
    PERIOD_KEY,
    STOCK_KEY,
    TICK_COLUMNS,
    TICK_ORDER,
)


def snapshot_measures(book: DataFrame) -> DataFrame:
    """Compute both weighted prices, the spread and the two ask-to-bid log ratios per snapshot."""
    return book.select(
        *TICK_COLUMNS,
        quotes.level_mean_wap().alias("wap1"),
        quotes.pooled_wap().alias("wap2"),
        quotes.bid_ask_spread().alias("bas"),
        quotes.log_price_ratio().alias("log_ask_1_div_bid_1"),
        quotes.log_size_ratio().alias("log_ask_1_div_bid_1_size"),
    )


def with_log_returns(
    ticks: DataFrame, groups: Groups, order: Order = TICK_ORDER, **prices: ColumnOrName
) -> DataFrame:
    """Add the log return of each named price between consecutive ticks in a group.

    A return is null on a group's first tick and whenever the current or previous price is missing
    or not positive. Prices are not forward-filled.
    """
    log_prices = ticks.withColumns(
        {name: F.log(price) for name, price in prices.items()}
    )
    lag_columns = {f"_previous_{name}": previous_value(name) for name in prices}
    lagged = with_lookback_columns(log_prices, groups, order, **lag_columns)
    log_returns = {name: F.col(name) - F.col(f"_previous_{name}") for name in prices}
    return lagged.withColumns(log_returns).drop(*lag_columns)


def snapshot_returns(book: DataFrame, buckets: Groups | None = None) -> DataFrame:
    """Add ``wap`` and the within-bucket ``log_return``, dropping snapshots with a null return."""
    buckets = buckets or find_groups(book, BUCKET_KEY)
    priced = book.withColumn("wap", quotes.pooled_wap())
    returns = with_log_returns(priced, buckets, log_return="wap")
    return returns.filter(F.col("log_return").isNotNull())


def returns_with_volatility(
    book: DataFrame, statistics: Statistics | None = None
) -> DataFrame:
    """Return ``snapshot_returns`` with the bucket's ``realized_volatility`` added to each row.

    Any additional ``statistics`` over a bucket's output rows are added in the same pass.
    """
    bucket_stats = {
        "realized_volatility": F.sum(square("log_return")),
        **(statistics or {}),
    }
    with_stats = find_groups(book, BUCKET_KEY).separately(
        book,
        lambda subset, buckets: with_group_statistics(
            snapshot_returns(subset, buckets), buckets, bucket_stats
        ),
    )
    return with_stats.withColumn("realized_volatility", F.sqrt("realized_volatility"))


def number_snapshots(book: DataFrame) -> DataFrame:
    """Number the snapshots in time order, within their stock and within their bucket.

    Snapshots are sorted only within buckets. A running total of the bucket sizes gives each
    bucket's offset within its stock.
    """
    sizes = checkpoint(book.groupBy(*BUCKET_KEY).count())
    stocks = find_groups(sizes, STOCK_KEY, distinct=True)
    offsets = with_lookback_columns(
        sizes, stocks, PERIOD_KEY, start=sum_before("count")
    )

    def add_positions(subset: DataFrame, buckets: Groups) -> DataFrame:
        numbered = with_row_number(subset, buckets, TICK_ORDER, "bucket_position")
        return join_lookup(numbered, offsets.drop("count"), BUCKET_KEY, groups=buckets)

    numbered = groups_from_sizes(sizes, BUCKET_KEY).separately(
        book.select(*TICK_COLUMNS), add_positions
    )
    stock_position = F.col("start") + F.col("bucket_position")
    return numbered.select(
        *TICK_COLUMNS, stock_position.alias("stock_position"), "bucket_position"
    )


def quote_log_changes(book: DataFrame) -> DataFrame:
    """Compute log changes in the best bid and ask prices and sizes over each stock's full history.

    Missing values are forward-filled from within the snapshot's bucket where possible, and
    otherwise from the stock's earlier buckets.
    """
    closing_quotes = checkpoint(_closing_quotes(book))
    prior_quotes = with_forward_filled_quotes(closing_quotes).drop(
        "count", *(f"last_{n}" for n in BEST_QUOTE_COLUMNS)
    )

    def add_previous_quotes(subset: DataFrame, buckets: Groups) -> DataFrame:
        lookbacks = {
            f"known_{name}": last_non_null(name) for name in BEST_QUOTE_COLUMNS
        }
        with_last_known = with_lookback_columns(
            subset, buckets, TICK_ORDER, **lookbacks
        )
        return join_lookup(with_last_known, prior_quotes, BUCKET_KEY, groups=buckets)

    def log_change(name: str) -> Column:
        previous = F.coalesce(f"known_{name}", f"inherited_{name}")
        return log_ratio(F.coalesce(name, previous), previous).alias(
            f"log_return_{name}"
        )

    with_previous = groups_from_sizes(closing_quotes, BUCKET_KEY).separately(
        book.select(*TICK_COLUMNS, *BEST_QUOTE_COLUMNS), add_previous_quotes
    )
    return with_previous.select(*TICK_COLUMNS, *map(log_change, BEST_QUOTE_COLUMNS))


def with_forward_filled_quotes(closing_quotes: DataFrame) -> DataFrame:
    """Add the latest non-null ``last_*`` values of a stock's earlier buckets as ``inherited_*``."""
    closing_quotes = checkpoint(closing_quotes)
    return with_lookback_columns(
        closing_quotes,
        find_groups(closing_quotes, STOCK_KEY, distinct=True),
        PERIOD_KEY,
        **{
            f"inherited_{name}": last_non_null(f"last_{name}")
            for name in BEST_QUOTE_COLUMNS
        },
    )


def _closing_quotes(book: DataFrame) -> DataFrame:
    """Return each bucket's snapshot ``count`` and last non-null value of each best quote column."""

    def closing_value(name: str) -> Column:
        time_if_present = F.when(F.col(name).isNotNull(), F.struct(*TICK_ORDER))
        return F.max_by(name, time_if_present).alias(f"last_{name}")

    return book.groupBy(*BUCKET_KEY).agg(
        F.count("*").alias("count"), *map(closing_value, BEST_QUOTE_COLUMNS)
    )
