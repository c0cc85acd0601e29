"""Per-bucket and per-period aggregates that remain exact with late and out-of-order data.

Each job appends a batch to its history, recomputes only the affected groups with the same operator
as the batch job, and upserts the results. Reprocessing a batch is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotevane.jobs.live_features import LiveFeatures
from quotevane.operators.baselines import (
    as_forecast,
    bucket_volatilities,
    realized_volatilities,
)
from quotevane.operators.evaluation import error_by_period
from quotevane.operators.statistics import trade_stats
from quotevane.schemas import (
    BOOK_SCHEMA,
    BUCKET_KEY,
    PERIOD_KEY,
    TARGET_SCHEMA,
    TRADE_SCHEMA,
)
from quotevane.sources.stored import KeyedTable
from quotevane.streaming.base import StreamJob
from quotevane.streaming.history import HistoryTable


class NaiveForecastStream(StreamJob):
    """Incrementally updates each bucket's realized volatility."""

    schema = BOOK_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._history = HistoryTable(spark, f"{folder}/history")
        self._forecasts = KeyedTable(spark, f"{folder}/forecasts", BUCKET_KEY)

    def process(self, batch: DataFrame, batch_id: str) -> None:
        snapshots = self._history.complete_groups(batch, batch_id, BUCKET_KEY)
        # Upsert nulls too: a late, invalid snapshot can nullify a bucket's only return.
        self._forecasts.upsert(
            bucket_volatilities(snapshots).select(*BUCKET_KEY, "volatility")
        )

    def read(self) -> DataFrame:
        return as_forecast(self._forecasts.read(), F.col("volatility"))


class BookFeatureStream(StreamJob):
    """Incrementally updates each bucket's nine order book features."""

    schema = BOOK_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._history = HistoryTable(spark, f"{folder}/history")
        self._features = LiveFeatures(spark, f"{folder}/features")

    def process(self, batch: DataFrame, batch_id: str) -> None:
        self._features.update(
            self._history.complete_groups(batch, batch_id, BUCKET_KEY)
        )

    def read(self) -> DataFrame:
        return self._features.read()


class TradeStatsStream(StreamJob):
    """Incrementally updates each bucket's fourteen trade statistics."""

    schema = TRADE_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._history = HistoryTable(spark, f"{folder}/history")
        self._statistics = KeyedTable(spark, f"{folder}/statistics", BUCKET_KEY)

    def process(self, batch: DataFrame, batch_id: str) -> None:
        self._statistics.upsert(
            trade_stats(self._history.complete_groups(batch, batch_id, BUCKET_KEY))
        )

    def read(self) -> DataFrame:
        return self._statistics.read()


class ForecastErrorStream(StreamJob):
    """Incrementally updates the naive forecast's per-period error as labels arrive."""

    schema = TARGET_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._forecasts = HistoryTable(spark, f"{folder}/forecasts")
        self._history = HistoryTable(spark, f"{folder}/history")
        self._errors = KeyedTable(spark, f"{folder}/errors", PERIOD_KEY)

    def prepare(self, book: DataFrame) -> None:
        """Store the forecasts to evaluate against the labels, unless they already exist."""
        if not self._forecasts.exists():
            self._forecasts.add(realized_volatilities(book), "whole book")

    def process(self, batch: DataFrame, batch_id: str) -> None:
        labels = self._history.complete_groups(batch, batch_id, PERIOD_KEY)
        forecasts = self._forecasts.rows_of(labels.select(*PERIOD_KEY))
        self._errors.upsert(error_by_period(forecasts, labels))

    def read(self) -> DataFrame:
        return self._errors.read()
