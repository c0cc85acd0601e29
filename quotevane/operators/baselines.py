"""Forecasts that need no fitted model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotevane.functions import quotes
from quotevane.functions.numeric import realized_volatility, root_sum_squares
from quotevane.functions.ticks import row_id
from quotevane.operators.groups import Groups, find_groups
from quotevane.operators.joins import join_lookup
from quotevane.operators.returns import with_log_returns
from quotevane.schemas import BUCKET_KEY, STOCK_KEY, TICK_ORDER

# The share of the level-mean price's volatility in the blend; the pooled price's has the rest.
LEVEL_MEAN_WEIGHT = 0.6


def bucket_volatilities(book: DataFrame, buckets: Groups | None = None) -> DataFrame:
    """Every bucket's ``n_snapshots`` and volatilities. Those that go unused are never computed.

    ``volatility`` is that of the pooled price, and ``level_mean_volatility`` that of the
    level-mean price; each is null if the price has no return. ``matched_volatility`` is that of
    the pooled price over just the snapshots at which the level-mean price has a return.

    Pass the ``buckets`` if they are known; their keys come first in the result.
    """
    buckets = buckets or find_groups(book, BUCKET_KEY)
    waps = quotes.level_mean_wap().alias("level_mean"), quotes.pooled_wap().alias(
        "pooled"
    )
    prices = book.select(*buckets.keys, *TICK_ORDER, *waps)
    returns = with_log_returns(
        prices, buckets, level_mean="level_mean", pooled="pooled"
    )
    matched = F.when(F.col("level_mean").isNotNull(), F.col("pooled"))
    return returns.groupBy(*buckets.keys).agg(
        F.count("*").alias("n_snapshots"),
        root_sum_squares("pooled").alias("volatility"),
        root_sum_squares("level_mean").alias("level_mean_volatility"),
        realized_volatility(matched).alias("matched_volatility"),
    )


def realized_volatilities(book: DataFrame) -> DataFrame:
    """The buckets whose pooled price has a ``volatility``, with that volatility."""
    return (
        bucket_volatilities(book)
        .select(*BUCKET_KEY, "volatility")
        .dropna(subset=["volatility"])
    )


def blended_volatility(weight: float = LEVEL_MEAN_WEIGHT) -> Column:
    """The blended volatility, from the columns of ``bucket_volatilities``."""
    return weight * F.col("level_mean_volatility") + (1 - weight) * F.col(
        "matched_volatility"
    )


def as_forecast(
    buckets: DataFrame, value: Column, name: str = "prediction"
) -> DataFrame:
    """The ``row_id`` and the forecast of each bucket that has one."""
    return buckets.filter(value.isNotNull()).select(
        row_id().alias("row_id"), value.alias(name)
    )


def naive_forecast(book: DataFrame, prediction_column: str = "prediction") -> DataFrame:
    """Forecast that the next ten minutes will be as volatile as the bucket itself."""
    return as_forecast(
        bucket_volatilities(book), F.col("volatility"), prediction_column
    )


def blended_forecast(
    book: DataFrame,
    prediction_column: str = "prediction",
    weight: float = LEVEL_MEAN_WEIGHT,
) -> DataFrame:
    """Forecast a blend of the volatilities of the two weighted prices."""
    return as_forecast(
        bucket_volatilities(book), blended_volatility(weight), prediction_column
    )


def with_fallback(buckets: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the ``fallback`` forecast: the stock's mean label, or else the overall mean or 0."""
    overall_mean = targets.agg(F.avg("target")).first()[0] or 0.0
    stock_means = targets.groupBy(*STOCK_KEY).agg(F.avg("target").alias("fallback"))
    return join_lookup(buckets, stock_means, STOCK_KEY).fillna(
        {"fallback": overall_mean}
    )


def naive_predictions(
    scoring_keys: DataFrame, book: DataFrame, targets: DataFrame
) -> DataFrame:
    """A prediction for every key: the bucket's volatility, or else the fallback."""
    keys = join_lookup(
        with_fallback(scoring_keys, targets), realized_volatilities(book), BUCKET_KEY
    )
    return keys.select("row_id", F.coalesce("volatility", "fallback").alias("target"))


def stock_mean_forecast(targets: DataFrame) -> DataFrame:
    """Forecast each labelled bucket by the mean label of its stock's other buckets.

    Taking a label back out of its stock's total would let a wild one wipe out the digits of the
    rest. Labels are therefore summed by order of magnitude, and each is taken only out of the
    sum of its peers.
    """
    magnitude = F.coalesce(F.floor(F.log10(F.abs("target"))), F.lit(0))
    labels = targets.distinct().withColumn("magnitude", magnitude)
    keys = [*STOCK_KEY, "magnitude"]
    sums = labels.groupBy(*keys).agg(
        F.zeroifnull(F.sum("target")).alias("peer_sum"),
        F.count("target").alias("n_peers"),
    )
    # Doubles span some 630 orders of magnitude, which bounds these windows.
    stock = Window.partitionBy(*STOCK_KEY)
    smaller = stock.orderBy("magnitude").rowsBetween(Window.unboundedPreceding, -1)
    larger = stock.orderBy("magnitude").rowsBetween(1, Window.unboundedFollowing)
    other_sum = sum(
        F.zeroifnull(F.sum("peer_sum").over(side)) for side in (smaller, larger)
    )
    totals = sums.withColumns(
        {"other_sum": other_sum, "n_labels": F.sum("n_peers").over(stock)}
    )

    n_others = F.col("n_labels") - F.col("target").isNotNull().cast("long")
    rest = F.col("other_sum") + (F.col("peer_sum") - F.zeroifnull("target"))
    return join_lookup(labels, totals, keys).select(
        *BUCKET_KEY,
        "target",
        n_others.alias("n_others"),
        F.try_divide(rest, n_others).alias("prediction"),
    )
