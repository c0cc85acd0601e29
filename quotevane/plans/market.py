"""Market-wide queries that compare stocks and periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quotevane.jobs.period_extracts import TickStore, select_periods
from quotevane.models import clusters, effects, neighbours
from quotevane.operators import market
from quotevane.operators.baselines import realized_volatilities
from quotevane.operators.features import book_features
from quotevane.runtime import new_work_dir
from quotevane.schemas import SPLITS
from quotevane.sources.tables import TableReader


def market_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bucket's volatility with that of all stocks in the same period."""
    return market.market_volatility(
        realized_volatilities(TableReader(spark, data_dir).book())
    )


def stock_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise volatility correlations between stocks over their shared periods."""
    return market.stock_correlations(
        realized_volatilities(TableReader(spark, data_dir).book())
    )


def similar_periods(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each test period's nearest neighbours among the train periods, by volatility."""
    tables = TableReader(spark, data_dir)
    train_df, test_df = (realized_volatilities(tables.book(split)) for split in SPLITS)
    return neighbours.find_similar_periods(
        train_df, test_df, neighbours.SearchParams(count)
    )


def stock_clusters(
    spark: SparkSession, data_dir: str, n_clusters: int = 5
) -> DataFrame:
    """Cluster stocks by volatility, spread and order flow."""
    return clusters.cluster_stocks(
        book_features(TableReader(spark, data_dir).book()), n_clusters
    )


def stock_and_period_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the labels into multiplicative stock effects and market-wide period effects."""
    return effects.fit_stock_and_period_effects(TableReader(spark, data_dir).targets())


def extract_turbulent_periods(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    time_ids: Sequence[int] = (),
    folder: str | None = None,
) -> DataFrame:
    """Extract stored snapshots and trades for the ``k`` most volatile periods, or ``time_ids``."""
    tables = TableReader(spark, data_dir)
    store = TickStore(spark, folder or new_work_dir(spark, "tick-store"))
    store.load(tables.book(), tables.trades())
    return store.extract(select_periods(tables.targets(), k, time_ids))
