"""Streaming job backfills. Each replays a stored table as a series of micro-batches."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from quotevane.models.learners import LIGHT, fit_boosting
from quotevane.models.validation import split_holdout
from quotevane.operators.features import build_training_rows
from quotevane.runtime import new_work_dir
from quotevane.sources.tables import TableReader
from quotevane.streaming import summaries
from quotevane.streaming.base import StreamJob
from quotevane.streaming.feeds import replay
from quotevane.streaming.ingest import BookIngest
from quotevane.streaming.scoring import ModelScoringStream


def stream_book_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deduplicated snapshots with their price and spread, partitioned by stock."""
    job = BookIngest(spark, new_work_dir(spark, "book-ingest"))
    return _backfill(job, TableReader(spark, data_dir).book())


def stream_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each test bucket's realized volatility as snapshots arrive."""
    job = summaries.NaiveForecastStream(spark, new_work_dir(spark, "forecast-stream"))
    return _backfill(job, TableReader(spark, data_dir).book("test"))


def stream_book_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each test bucket's nine features as snapshots arrive."""
    job = summaries.BookFeatureStream(spark, new_work_dir(spark, "feature-stream"))
    return _backfill(job, TableReader(spark, data_dir).book("test"))


def stream_trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each test bucket's trade statistics as trades arrive."""
    job = summaries.TradeStatsStream(spark, new_work_dir(spark, "trade-stream"))
    return _backfill(job, TableReader(spark, data_dir).trades("test"))


def stream_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the naive forecast's error per period as labels arrive."""
    tables = TableReader(spark, data_dir)
    job = summaries.ForecastErrorStream(spark, new_work_dir(spark, "error-stream"))
    job.prepare(tables.book())
    return _backfill(job, tables.targets())


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the light model once, then generate predictions as scoring keys arrive."""
    tables = TableReader(spark, data_dir)

    def fit_model() -> PipelineModel:
        return fit_boosting(
            split_holdout(build_training_rows(tables.targets(), tables.book())).fitting,
            LIGHT,
        )

    job = ModelScoringStream(spark, new_work_dir(spark, "scoring-stream"))
    job.prepare(fit_model, tables.book("test"))
    return _backfill(job, tables.scoring_keys())


def _backfill(job: StreamJob, source_df: DataFrame) -> DataFrame:
    return job.catch_up(replay(source_df, f"{job.folder}/feed"))
