"""Split conformal prediction intervals based on the label-to-prediction ratio."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotevane.models.learners import predict
from quotevane.models.validation import predict_buckets
from quotevane.operators.ordered import add_global_row_number
from quotevane.runtime import checkpoint
from quotevane.schemas import BUCKET_KEY


def predict_intervals(
    model: PipelineModel,
    holdout_df: DataFrame,
    scoring_df: DataFrame,
    coverage_percent: int = 90,
) -> DataFrame:
    """Return each row's prediction and a prediction interval with ``coverage_percent`` coverage.

    The bounds are the prediction multiplied by two exact order statistics of the holdout ratios.
    They are null if there are too few calibration buckets or the prediction is not positive.
    """
    is_positive = F.col("prediction") > 0
    calibration_df = predict_buckets(model, holdout_df).filter(is_positive)
    ratios_df = checkpoint(
        calibration_df.select(*BUCKET_KEY, F.expr("target / prediction").alias("ratio"))
    )
    ranked_df, n = add_global_row_number(
        ratios_df, ["ratio", *BUCKET_KEY], "position", distinct=True
    )
    k = (n + 1) * (100 - coverage_percent) // 200
    bounds_df = ranked_df.filter(F.col("position").isin(k, n + 1 - k))
    ratio_by_rank = dict(bounds_df.select("position", "ratio").collect())
    low, high = (
        F.lit(ratio_by_rank.get(rank)).cast("double") for rank in (k, n + 1 - k)
    )
    return predict(model, scoring_df).select(
        "row_id",
        "prediction",
        F.when(is_positive, F.col("prediction") * low).alias("lower_bound"),
        F.when(is_positive, F.col("prediction") * high).alias("upper_bound"),
        F.lit(n).cast("long").alias("n_calibration"),
        low.alias("low_ratio"),
        high.alias("high_ratio"),
    )
