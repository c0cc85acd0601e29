"""Baseline forecasts that need no trained model, and their evaluation reports."""

from pyspark.sql import DataFrame, SparkSession

from quotevane.jobs.export import export_market_data
from quotevane.jobs.submission import write_submission
from quotevane.models.validation import split_holdout
from quotevane.operators import baselines, evaluation
from quotevane.operators.joins import filter_by_listed_ids
from quotevane.runtime import new_work_dir
from quotevane.sources.tables import TableReader


def naive_forecast(
    spark: SparkSession,
    data_dir: str,
    prediction_column: str = "prediction",
    split: str = "train",
) -> DataFrame:
    """Use each bucket's realized volatility as the forecast for the next ten minutes."""
    return baselines.naive_forecast(
        TableReader(spark, data_dir).book(split), prediction_column
    )


def blended_forecast(
    spark: SparkSession,
    data_dir: str,
    prediction_column: str = "prediction",
    split: str = "train",
) -> DataFrame:
    """Return a 60/40 blend of the realized volatilities of the level-mean and pooled WAPs."""
    return baselines.blended_forecast(
        TableReader(spark, data_dir).book(split), prediction_column
    )


def stock_mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with the stock's leave-one-out mean label, which requires no order book data."""
    return baselines.stock_mean_forecast(TableReader(spark, data_dir).targets())


def naive_submission(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a complete, validated ``submission.csv`` of naive forecasts to a new ``folder``."""
    reader = TableReader(spark, data_dir)
    folder = folder or new_work_dir(spark, "naive-submission")
    scoring_keys = export_market_data(reader, folder, listings=["test"]).scoring_keys()
    predictions = baselines.naive_predictions(
        scoring_keys, reader.book("test"), reader.targets()
    )
    return write_submission(predictions, scoring_keys, f"{folder}/submission.csv")


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R2 and RMSPE for the naive and blended forecasts."""
    return evaluation.forecast_metrics(*_load_volatilities_and_labels(spark, data_dir))


def baseline_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both baselines on the same holdout set as the models, to provide a benchmark."""
    reader = TableReader(spark, data_dir)
    label_split = split_holdout(reader.targets())
    book = filter_by_listed_ids(reader.book(), label_split.held_out, "stock_id")
    volatilities = baselines.bucket_volatilities(book)
    return evaluation.holdout_metrics(
        volatilities, label_split.fitting, label_split.held_out
    )


def forecast_error_by_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the naive forecast's error per stock and the scale factor that minimises it."""
    return evaluation.error_by_stock(*_load_volatilities_and_labels(spark, data_dir))


def worst_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten buckets per stock where the naive forecast has the largest relative error."""
    return evaluation.worst_forecasts(*_load_volatilities_and_labels(spark, data_dir))


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the naive forecast with the labels by forecast decile."""
    return evaluation.calibration(*_load_volatilities_and_labels(spark, data_dir))


def blend_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the blended forecast's error over a grid of weights from 0 to 100 percent."""
    return evaluation.search_blend_weights(
        *_load_volatilities_and_labels(spark, data_dir)
    )


def _load_volatilities_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    reader = TableReader(spark, data_dir)
    return baselines.bucket_volatilities(reader.book()), reader.targets()
