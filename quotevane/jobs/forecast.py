"""End-to-end forecasting pipeline, from raw market data to a submission file."""

import json
import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from quotevane.jobs.feature_tables import load_or_build_table
from quotevane.jobs.submission import submit_predictions
from quotevane.models.explain import feature_importance
from quotevane.models.learners import (
    COMPARED_MODELS,
    SEED,
    BoostingParams,
    fit_models,
    save_model,
)
from quotevane.models.validation import Holdout, split_holdout, score_models
from quotevane.operators.features import build_scoring_rows, build_training_rows
from quotevane.operators.splits import HOLDOUT_SHARE
from quotevane.runtime import checkpoint, map_concurrently, run_concurrently
from quotevane.sources import files
from quotevane.sources.csv_files import write_csv
from quotevane.sources.market_data import MarketData
from quotevane.sources.stored import StoredTable
from quotevane.sources.tables import TableReader

logger = logging.getLogger(__name__)

_FEATURE_TABLES = {"train": "training_table", "test": "scoring_table"}
# Written last to mark a run as complete. Holds the metadata needed to reproduce its holdout split.
_SUMMARY_FILE = "run.json"


@dataclass(frozen=True)
class ForecastResult:
    """Outputs of a forecast run.

    ``folder`` holds ``submission.csv``, ``scores.csv``, ``importances.csv`` and ``models/<name>``.
    """

    folder: str
    submission: DataFrame
    scores: DataFrame
    models: dict[str, PipelineModel]


@dataclass(frozen=True)
class SavedRun:
    """A completed run loaded from storage, with its models and train/holdout split."""

    folder: str
    models: dict[str, PipelineModel]
    holdout: Holdout


def load_or_build_training_table(
    source: MarketData | TableReader, path: str, refresh: bool = False
) -> DataFrame:
    """Load labels and features from ``path``, building the table if missing or on refresh."""
    return load_or_build_table(
        source.spark,
        path,
        lambda: build_training_rows(source.targets(), source.book("train")),
        refresh,
    )


def load_or_build_scoring_table(
    source: MarketData | TableReader, path: str, refresh: bool = False
) -> DataFrame:
    """Load scoring keys and features from ``path``, building the table if missing or on refresh."""
    return load_or_build_table(
        source.spark,
        path,
        lambda: build_scoring_rows(source.scoring_keys(), source.book("test")),
        refresh,
    )


def find_pending_splits(spark: SparkSession, work_dir: str) -> list[str]:
    """Return the splits that have no feature table yet and therefore need their source data."""
    table_paths = {
        split: f"{work_dir}/{name}" for split, name in _FEATURE_TABLES.items()
    }
    return [
        split
        for split, path in table_paths.items()
        if not StoredTable(spark, path).exists()
    ]


def run_forecast(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    *,
    seed: int = SEED,
    holdout_share: float = HOLDOUT_SHARE,
    presets: Mapping[str, BoostingParams] = COMPARED_MODELS,
    submit: str = "light",
    refresh: bool = False,
    single_file: bool = False,
) -> ForecastResult:
    """Build the features, fit and evaluate the models, and predict every scoring key.

    ``data_dir`` must follow the ``MarketData`` layout. The feature tables in ``work_dir`` are
    reused by later runs unless ``refresh`` is set, and each run writes its results to a new
    subfolder. The model named by ``submit`` is used without refitting, regardless of which model
    scored best.
    """
    if submit not in presets:
        raise ValueError(
            f"cannot submit {submit!r}: the models are {', '.join(presets)}"
        )
    market_data = MarketData(spark, data_dir)
    training_path, scoring_path = (
        f"{work_dir}/{name}" for name in _FEATURE_TABLES.values()
    )
    training_df, scoring_df = run_concurrently(
        spark,
        lambda: load_or_build_training_table(market_data, training_path, refresh),
        lambda: load_or_build_scoring_table(market_data, scoring_path, refresh),
    )

    holdout = split_holdout(training_df, holdout_share)
    models = fit_models(holdout.fitting, presets, seed)

    run_dir = (
        f"{work_dir}/runs/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    )
    importances_df = feature_importance(spark, models)
    scores_df, submission_df, *_ = run_concurrently(
        spark,
        partial(_report_scores, models, holdout, f"{run_dir}/scores.csv"),
        partial(submit_predictions, models[submit], scoring_df, run_dir, single_file),
        partial(
            write_csv, importances_df, f"{run_dir}/importances.csv", single_file=True
        ),
        *(
            partial(save_model, spark, models[name], f"{run_dir}/models/{name}")
            for name in models
        ),
    )
    summary = {
        "models": list(models),
        "submitted": submit,
        "holdout_share": holdout_share,
        "training_commit": StoredTable(spark, training_path).latest().number,
    }
    files.publish_text(spark, f"{run_dir}/{_SUMMARY_FILE}", json.dumps(summary))
    logger.info("Wrote the submission to %s/submission.csv", run_dir)
    return ForecastResult(run_dir, submission_df, scores_df, models)


def load_latest_run(spark: SparkSession, work_dir: str) -> SavedRun | None:
    """Load the latest completed run in ``work_dir`` without reading any order-book data."""
    training_table = StoredTable(spark, f"{work_dir}/{_FEATURE_TABLES['train']}")
    for run_name in reversed(files.list_names(spark, f"{work_dir}/runs")):
        run_dir = f"{work_dir}/runs/{run_name}"
        if files.exists(spark, f"{run_dir}/{_SUMMARY_FILE}"):
            return _load_run(run_dir, training_table)
    return None


def _load_run(run_dir: str, training_table: StoredTable) -> SavedRun:
    spark = training_table.spark
    summary = json.loads(files.read_text(spark, f"{run_dir}/{_SUMMARY_FILE}"))
    model_paths = [f"{run_dir}/models/{name}" for name in summary["models"]]
    models = dict(
        zip(summary["models"], map_concurrently(spark, PipelineModel.load, model_paths))
    )
    training_df = training_table.read_parts([f"commit={summary['training_commit']}"])
    return SavedRun(
        run_dir, models, split_holdout(training_df, summary["holdout_share"])
    )


def _report_scores(
    models: Mapping[str, PipelineModel], holdout: Holdout, path: str
) -> DataFrame:
    scores_df = checkpoint(score_models(models, holdout))
    for score in scores_df.collect():
        logger.info(
            "Holdout of the %s model: R2 %s, RMSPE %s",
            score.model,
            score.r2,
            score.rmspe,
        )
    write_csv(scores_df, path, single_file=True)
    return scores_df
