"""Evaluate realized volatility as a forecast of the labels.

The ``volatilities`` argument of each function is the output of ``baselines.bucket_volatilities``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotevane.functions.metrics import r2_score, relative_error, rmspe, round_metric
from quotevane.functions.numeric import fast_round, square
from quotevane.functions.records import explode_structs, make_struct
from quotevane.operators.baselines import blended_volatility, with_fallback
from quotevane.operators.joins import join_lookup
from quotevane.operators.ordered import add_global_row_number
from quotevane.runtime import checkpoint
from quotevane.schemas import BUCKET_KEY, PERIOD_KEY, STOCK_KEY

# Volatility below this threshold is floating-point noise from a constant price.
_NO_MOVEMENT = 1e-12


def _join_labels(volatilities: DataFrame, targets: DataFrame) -> DataFrame:
    """Inner join the volatilities to the non-null labels, deduplicated by bucket."""
    return volatilities.join(
        targets.dropna(subset=["target"]).dropDuplicates(BUCKET_KEY), BUCKET_KEY
    )


def _get_scorable_pairs(volatilities: DataFrame, targets: DataFrame) -> DataFrame:
    """Return buckets with a defined relative error: a non-null volatility and a non-zero label."""
    labelled = _join_labels(volatilities, targets.filter(F.col("target") != 0))
    return labelled.select(*BUCKET_KEY, "target", "volatility").dropna(
        subset=["volatility"]
    )


def forecast_metrics(volatilities: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute R2 and RMSPE for the naive and blended forecasts."""
    return _compute_scores(
        _join_labels(volatilities, targets),
        naive=F.col("volatility"),
        blended=blended_volatility(),
    )


def holdout_metrics(
    volatilities: DataFrame, train_targets: DataFrame, holdout_targets: DataFrame
) -> DataFrame:
    """Score both baselines on all holdout labels, including duplicates, to match model scoring.

    Buckets without a forecast use the fallback, which is computed from ``train_targets`` only.
    """
    joined = join_lookup(
        with_fallback(holdout_targets, train_targets), volatilities, BUCKET_KEY
    )
    naive, blended = (
        F.coalesce(forecast, "fallback")
        for forecast in ("volatility", blended_volatility())
    )
    return _compute_scores(joined, naive=naive, blended=blended)


def _compute_scores(df: DataFrame, **predictions: Column) -> DataFrame:
    def score_model(model: str, prediction: Column) -> Column:
        return make_struct(
            model=model,
            n_pairs=F.count(prediction),
            n_nonzero=F.count(F.when(F.col("target") != 0, prediction)),
            r2=round_metric(r2_score("target", prediction)),
            rmspe=round_metric(rmspe("target", prediction)),
        )

    return df.agg(explode_structs(map(score_model, predictions, predictions.values())))


def error_by_stock(volatilities: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each stock's error metrics and the volatility multiplier that minimises its RMSPE."""
    ratio = F.col("volatility") / F.col("target")
    best_scale = F.try_divide(F.sum(ratio), F.sum(square(ratio)))
    return (
        _get_scorable_pairs(volatilities, targets)
        .groupBy(*STOCK_KEY)
        .agg(
            F.count("*").alias("n_pairs"),
            rmspe("target", "volatility").alias("rmspe"),
            F.avg(ratio).alias("mean_ratio"),
            F.when(F.max("volatility") >= _NO_MOVEMENT, best_scale).alias("best_scale"),
            r2_score("target", "volatility").alias("r2"),
        )
    )


def error_by_period(volatilities: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the label count, scorable pair count and RMSPE for each labelled period."""
    return (
        targets.dropDuplicates(BUCKET_KEY)
        .join(volatilities, BUCKET_KEY, "left")
        .groupBy(*PERIOD_KEY)
        .agg(
            F.count("*").alias("n_labels"),
            F.count(relative_error("target", "volatility")).alias("n_pairs"),
            rmspe("target", "volatility").alias("rmspe"),
        )
    )


def worst_forecasts(
    volatilities: DataFrame, targets: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return the ``top_k`` buckets with the largest absolute relative error for each stock.

    Spark also applies the rank limit before the shuffle, so no task receives an entire stock.
    """
    error_window = Window.partitionBy(*STOCK_KEY).orderBy(
        F.desc("rounded_error"), "time_id"
    )
    return (
        _get_scorable_pairs(volatilities, targets)
        .withColumn("relative_error", F.abs(relative_error("target", "volatility")))
        .withColumn("rounded_error", fast_round("relative_error", 9))
        .withColumn("error_rank", F.row_number().over(error_window))
        .filter(F.col("error_rank") <= top_k)
        .select(*BUCKET_KEY, "error_rank", "target", "volatility", "relative_error")
    )


def calibration(volatilities: DataFrame, targets: DataFrame) -> DataFrame:
    """Compare forecasts with labels by volatility decile, numbered from lowest to highest."""
    sort_keys = [fast_round("volatility", 10), *BUCKET_KEY]
    pairs = checkpoint(_get_scorable_pairs(volatilities, targets))
    ranked, n_pairs = add_global_row_number(pairs, sort_keys, "position", distinct=True)
    decile = F.floor(10 * (F.col("position") - 1) / max(n_pairs, 1)) + 1
    return ranked.groupBy(decile.cast("int").alias("decile")).agg(
        F.count("*").alias("n_pairs"),
        F.avg("volatility").alias("mean_volatility"),
        F.avg("target").alias("mean_target"),
        rmspe("target", "volatility").alias("rmspe"),
    )


def search_blend_weights(
    volatilities: DataFrame,
    targets: DataFrame,
    weight_percents: Sequence[int] = range(0, 101, 10),
) -> DataFrame:
    """Grid search the blend weights by RMSPE in a single pass. Ties go to the lowest weight."""
    pairs = _join_labels(volatilities, targets.filter(F.col("target") != 0))
    trials = [
        make_struct(
            weight_percent=percent,
            n_pairs=F.count("level_mean_volatility"),
            rmspe=rmspe("target", blended_volatility(percent / 100)),
        )
        for percent in weight_percents
    ]

    def sort_key(trial: Column) -> Column:
        return make_struct(
            error=fast_round(trial["rmspe"], 9), percent=trial["weight_percent"]
        )

    best_percent = F.array_min(F.transform("trials", sort_key))["percent"]
    return (
        pairs.agg(F.array(*trials).alias("trials"))
        .select(F.inline("trials"), best_percent.alias("best"))
        .withColumn("is_best", F.col("weight_percent") == F.col("best"))
        .drop("best")
    )
