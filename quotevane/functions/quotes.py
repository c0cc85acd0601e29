"""Price and spread expressions for a single order-book snapshot.

The expressions reference order-book columns by name and expect non-finite prices to be null
already, which every reader in ``quotevane.sources`` guarantees.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotevane.functions.numeric import finite_or_null, log_ratio, ratio


def _level_wap_terms(level: int) -> tuple[Column, Column]:
    """Return a level's sum of prices weighted by opposite-side size, and its total size."""
    bid_size = F.col(f"bid_size{level}").cast("double")
    ask_size = F.col(f"ask_size{level}").cast("double")
    weighted_sum = (
        F.col(f"bid_price{level}") * ask_size + F.col(f"ask_price{level}") * bid_size
    )
    return weighted_sum, bid_size + ask_size


def level_mean_wap() -> Column:
    """Return the mean of the level 1 and level 2 weighted average prices (WAP)."""
    return finite_or_null(
        (F.try_divide(*_level_wap_terms(1)) + F.try_divide(*_level_wap_terms(2))) / 2
    )


def pooled_wap() -> Column:
    """Return the weighted average price pooled across both levels."""
    (weighted_sum1, size1), (weighted_sum2, size2) = _level_wap_terms(
        1
    ), _level_wap_terms(2)
    return ratio(weighted_sum1 + weighted_sum2, size1 + size2)


def bid_ask_spread() -> Column:
    """Return the relative spread of lowest ask over highest bid; negative for a crossed book."""
    return (
        ratio(
            F.least("ask_price1", "ask_price2"), F.greatest("bid_price1", "bid_price2")
        )
        - 1
    )


def log_price_ratio() -> Column:
    """Return the log ratio of the best ask price to the best bid price."""
    return log_ratio("ask_price1", "bid_price1")


def log_size_ratio() -> Column:
    """Return the log ratio of the best ask size to the best bid size."""
    return log_ratio("ask_size1", "bid_size1")
