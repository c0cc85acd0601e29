"""Write predictions to a submission file and validate its completeness."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotevane.models.learners import predict
from quotevane.operators.joins import union_tagged
from quotevane.schemas import SUBMISSION_SCHEMA
from quotevane.sources.csv_files import read_csv, write_csv

_MAX_REPORTED_ERRORS = 5


def submit_predictions(
    model: PipelineModel, scoring: DataFrame, folder: str, single_file: bool = False
) -> DataFrame:
    """Predict every row of a scoring table, and write ``submission.csv`` in ``folder``."""
    predictions = predict(model, scoring).withColumnRenamed("prediction", "target")
    return write_submission(
        predictions, scoring, f"{folder}/submission.csv", single_file
    )


def write_submission(
    predictions: DataFrame,
    scoring_keys: DataFrame,
    path: str,
    single_file: bool = False,
) -> DataFrame:
    """Write ``row_id,target`` to a new folder and return the rows read back from it.

    Raises ``ValueError`` unless the files have exactly one finite prediction for every key.
    """
    write_csv(predictions.select(*SUBMISSION_SCHEMA.names), path, single_file)
    written = read_csv(
        predictions.sparkSession, path, SUBMISSION_SCHEMA, multi_line=True
    )

    is_key = F.col("source") == "keys"
    is_valid = (
        (F.count_if(is_key) == 1)
        & (F.count_if(~is_key) == 1)
        & (F.count("target") == 1)
    )
    invalid_rows = (
        union_tagged("source", {"keys": scoring_keys.select("row_id"), "file": written})
        .groupBy("row_id")
        .agg(is_valid.alias("is_sound"))
        .filter(~F.col("is_sound"))
        .take(_MAX_REPORTED_ERRORS)
    )
    if invalid_rows:
        examples = ", ".join(repr(row.row_id) for row in invalid_rows)
        raise ValueError(f"{path} does not hold one prediction per key; see {examples}")
    return written
