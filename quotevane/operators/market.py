"""Cross-sectional volatility statistics and pairwise correlations between stocks.

The functions expect ``volatilities`` as returned by ``baselines.realized_volatilities``.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotevane.functions.numeric import fast_round
from quotevane.operators import tiles
from quotevane.operators.aggregates import Median, with_group_statistics, rank
from quotevane.operators.groups import Groups, find_groups
from quotevane.operators.joins import join_lookup
from quotevane.runtime import checkpoint
from quotevane.schemas import BUCKET_KEY, PERIOD_KEY, STOCK_KEY

_PAIR = ["stock_a", "stock_b"]
_MIN_SHARED_PERIODS = 3
# Volatilities with a range below this threshold differ only by rounding noise.
_MIN_SPAN = 1e-12


def market_volatility(volatilities: DataFrame) -> DataFrame:
    """Return each bucket with its period's mean and median volatility and its descending rank."""
    df = checkpoint(volatilities.withColumn("calmness", -fast_round("volatility", 10)))
    market_stats = {
        "n_stocks": F.count("*"),
        "market_mean": F.avg("volatility"),
        "market_median": Median("volatility"),
    }

    def add_rank_and_stats(subset: DataFrame, periods: Groups) -> DataFrame:
        return with_group_statistics(
            rank(subset, periods, "calmness", "volatility_rank"), periods, market_stats
        )

    ranked = find_groups(df, PERIOD_KEY).separately(df, add_rank_and_stats)
    return ranked.select(
        *BUCKET_KEY, "volatility", *market_stats, F.col("volatility_rank").cast("int")
    )


def stock_correlations(
    volatilities: DataFrame, block_stocks: int = 128, shard_periods: int = 1024
) -> DataFrame:
    """Compute the Pearson correlation of each stock pair over periods where both have a value.

    To avoid a self-join on period, stocks are hashed into blocks and periods into shards. Each
    task processes two blocks of one shard as a matrix and returns one row of moments per pair.
    Those rows are then merged across shards.
    """
    volatilities = _centre_by_stock(checkpoint(volatilities))
    n_stocks, n_periods = volatilities.agg(
        *map(F.approx_count_distinct, BUCKET_KEY)
    ).first()
    n_blocks = max(1, math.ceil(n_stocks / block_stocks))
    n_shards = max(1, math.ceil(n_periods / shard_periods))
    sharded = volatilities.select(
        "*",
        F.pmod(F.xxhash64("time_id"), F.lit(n_shards)).alias("shard"),
        F.pmod(F.xxhash64("stock_id"), F.lit(n_blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("other_block"),
    )
    block_pair = F.least("block", "other_block") * n_blocks + F.greatest(
        "block", "other_block"
    )
    moments = (
        sharded.withColumn("block_pair", block_pair)
        .groupBy("shard", "block_pair")
        .applyInPandas(tiles.pair_moments, tiles.PAIR_MOMENTS_SCHEMA)
    )
    return _merge_moments(moments).where(F.col("n_periods") >= _MIN_SHARED_PERIODS)


def _centre_by_stock(volatilities: DataFrame) -> DataFrame:
    """Subtract each stock's approximate median to keep later sums numerically stable.

    Stocks with fewer than ``_MIN_SHARED_PERIODS`` periods cannot form a valid pair and are dropped.
    """
    stock_stats = volatilities.groupBy(*STOCK_KEY).agg(
        F.count("*").alias("n"),
        F.percentile_approx("volatility", 0.5, 100).alias("centre"),
    )
    eligible = stock_stats.where(F.col("n") >= _MIN_SHARED_PERIODS)
    centred = (F.col("volatility") - F.col("centre")).alias("volatility")
    return join_lookup(volatilities, eligible, STOCK_KEY, "inner").select(
        *BUCKET_KEY, centred
    )


def _merge_moments(moments: DataFrame) -> DataFrame:
    """Compute each pair's correlation by pooling its within-shard and between-shard scatter."""
    n = F.col("n")

    def pool_scatter(scatter: str, left: str, right: str) -> Column:
        x = F.col(f"mean_{left}")
        y = F.col(f"mean_{right}")
        between_shards = F.sum(n * x * y) - F.sum(n * x) * F.sum(n * y) / F.sum(n)
        return F.sum(scatter) + F.when(F.count("*") > 1, between_shards).otherwise(0.0)

    def has_variance(side: str) -> Column:
        return F.max(f"max_{side}") - F.min(f"min_{side}") >= _MIN_SPAN

    scale = F.sqrt(
        pool_scatter("scatter_a", "a", "a") * pool_scatter("scatter_b", "b", "b")
    )
    correlation = F.try_divide(pool_scatter("co_scatter", "a", "b"), scale)
    return moments.groupBy(*_PAIR).agg(
        F.sum(n).alias("n_periods"),
        F.when(has_variance("a") & has_variance("b"), correlation).alias("correlation"),
    )
