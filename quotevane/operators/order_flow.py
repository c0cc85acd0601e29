"""Order flow imbalance and its price impact (Cont, Kukanov and Stoikov, 2014)."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotevane.functions.ticks import is_first_occurrence
from quotevane.operators.aggregates import with_group_statistics
from quotevane.operators.groups import find_groups, assume_hot_groups
from quotevane.operators.ordered import (
    with_lookback_columns,
    previous_value,
    count_before,
)
from quotevane.schemas import (
    BEST_QUOTE_COLUMNS,
    BUCKET_KEY,
    STOCK_KEY,
    TICK_COLUMNS,
    TICK_ORDER,
)

# Minimum range of imbalances needed to fit a meaningful regression slope.
_MIN_IMBALANCE_SPAN = 1e-6


def order_flow_impact(book: DataFrame) -> DataFrame:
    """Compute each bucket's order flow imbalance and mid return, and its stock's price impact.

    ``net_flow`` is the size added at the best bid minus the size added at the best ask, and
    ``imbalance`` is its ratio to gross flow. ``stock_impact`` is the least-squares slope of
    ``mid_return`` on ``imbalance``. Only distinct snapshots with a valid best quote are used.
    """
    stock_stats = {
        "slope": F.regr_slope("mid_return", "imbalance"),
        "lowest": F.min("imbalance"),
        "highest": F.max("imbalance"),
    }
    has_variance = F.col("highest") - F.col("lowest") >= _MIN_IMBALANCE_SPAN
    fitted = with_group_statistics(
        bucket_flows(book), assume_hot_groups(STOCK_KEY), stock_stats
    )
    return fitted.withColumn("stock_impact", F.when(has_variance, F.col("slope"))).drop(
        *stock_stats
    )


def bucket_flows(book: DataFrame) -> DataFrame:
    """Compute ``net_flow, imbalance, mid_return`` for buckets with at least two valid snapshots."""
    is_valid = reduce(and_, (F.col(name) > 0 for name in BEST_QUOTE_COLUMNS))
    ordered = with_lookback_columns(
        book.select(*TICK_COLUMNS, *BEST_QUOTE_COLUMNS).filter(is_valid),
        find_groups(book, BUCKET_KEY),
        TICK_ORDER,
        position=count_before(),
        **{
            f"previous_{name}": previous_value(name)
            for name in ("seq", *BEST_QUOTE_COLUMNS)
        },
    )
    flows = ordered.filter(is_first_occurrence()).withColumns(
        {
            "flow": _size_added("bid", better=1) - _size_added("ask", better=-1),
            "mid": (F.col("bid_price1") + F.col("ask_price1")) / 2,
        }
    )
    gross_flow = F.sum(F.abs(F.col("flow").cast("double")))
    bucket_stats = flows.groupBy(*BUCKET_KEY).agg(
        F.sum("flow").alias("net_flow"),
        F.zeroifnull(F.try_divide(F.sum("flow"), gross_flow)).alias("imbalance"),
        F.log(F.max_by("mid", "position") / F.min_by("mid", "position")).alias(
            "mid_return"
        ),
    )
    return bucket_stats.dropna(subset=["net_flow"])


def _size_added(side: str, better: int) -> Column:
    """Return the net size added at the best quote on one side of the book.

    An improved price adds the full current size, and a worse price removes the full previous
    size. ``better`` is the sign of a price improvement: 1 for bids and -1 for asks.
    """
    improvement = better * (F.col(f"{side}_price1") - F.col(f"previous_{side}_price1"))
    size = F.col(f"{side}_size1")
    previous_size = F.col(f"previous_{side}_size1")
    return (
        F.when(improvement > 0, size)
        .when(improvement < 0, -previous_size)
        .otherwise(size - previous_size)
    )
