"""Market microstructure queries within each ten-minute bucket."""

from pyspark.sql import DataFrame, SparkSession

from quotevane.operators import microstructure, order_flow, price_paths
from quotevane.sources.tables import TableReader


def trade_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bucket's trade-price volatility, volume and VWAP."""
    return microstructure.trade_volatility(TableReader(spark, data_dir).trades())


def window_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bucket's volatility over progressively shorter trailing windows."""
    return microstructure.window_volatility(TableReader(spark, data_dir).book())


def volatility_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's volatility by sampling interval to reveal microstructure noise."""
    return microstructure.volatility_signature(TableReader(spark, data_dir).book())


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bucket's time-weighted and unweighted mean spread."""
    return microstructure.time_weighted_spread(TableReader(spark, data_dir).book())


def trade_quote_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the prevailing quote and derive its side and effective spread."""
    tables = TableReader(spark, data_dir)
    return microstructure.match_trades_to_quotes(tables.trades(), tables.book())


def price_bars(spark: SparkSession, data_dir: str, bar_seconds: int = 60) -> DataFrame:
    """Build OHLC bars of weighted price with traded volume for charts (one minute by default)."""
    tables = TableReader(spark, data_dir)
    return microstructure.price_bars(tables.book(), tables.trades(), bar_seconds)


def order_flow_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-of-book order flow imbalance per bucket and its price impact per stock."""
    return order_flow.order_flow_impact(TableReader(spark, data_dir).book())


def apply_bucket_function(
    spark: SparkSession, data_dir: str, step: float = 0.001
) -> DataFrame:
    """Apply a per-bucket function that samples a snapshot at each log price move >= ``step``."""
    return price_paths.price_marks(TableReader(spark, data_dir).book(), step)


def fill_second_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each bucket to one weighted price per second, filling any gaps."""
    return price_paths.second_grid(TableReader(spark, data_dir).book())
