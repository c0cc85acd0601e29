"""Significance tests for differences in forecast error, using a cluster bootstrap by period.

Stocks are correlated within a period, so its buckets are not independent. Each resample therefore
draws whole periods with replacement. Errors are pre-aggregated by period, and the periods are
partitioned into blocks. Each block computes its part of every resample from a shared seed, so no
task holds all periods and individual draws are never shuffled.
"""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotevane.functions.metrics import relative_error
from quotevane.functions.numeric import square
from quotevane.functions.records import explode_structs, make_struct
from quotevane.models.learners import SEED
from quotevane.operators.ordered import add_global_row_number
from quotevane.schemas import PERIOD_KEY
from quotevane.shipping import ship_library

_PAIR = ["model_a", "model_b"]


def compare_forecasts(
    buckets: DataFrame,
    models: Sequence[str],
    *,
    confidence: float = 0.95,
    n_resamples: int = 4_000,
    seed: int = SEED,
    block_periods: int = 2_000,
) -> DataFrame:
    """Compare each pair of ``models`` by RMSPE, with a confidence interval for the ``difference``.

    ``buckets`` has one row per bucket, with its ``target`` and one prediction column per model.
    Rows with a missing prediction or a null or zero label are excluded. ``is_significant`` is
    true when the interval excludes zero.
    """
    scored = buckets.dropna(subset=list(models)).filter(F.col("target") != 0)
    squared_errors = [
        F.sum(square(relative_error("target", name))).alias(name) for name in models
    ]
    by_period = scored.groupBy(*PERIOD_KEY).agg(
        F.count("*").cast("double").alias("n"), *squared_errors
    )
    periods, n_periods = add_global_row_number(
        by_period, PERIOD_KEY, "place", distinct=True
    )
    sum_columns = ["n", *models]
    pairs = list(combinations(sorted(models), 2))

    def rmspe(name: str) -> Column:
        return F.sqrt(F.sum(name) / F.sum("n"))

    def compare_pair(a: str, b: str) -> Column:
        return make_struct(
            model_a=a,
            model_b=b,
            n_buckets=F.zeroifnull(F.sum("n")).cast("long"),
            n_periods=F.lit(n_periods).cast("long"),
            rmspe_a=rmspe(a),
            rmspe_b=rmspe(b),
            difference=rmspe(a) - rmspe(b),
        )

    def resample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        block_start = block["place"][0].as_py() - 1
        draw_counts = draw_block_resample_counts(
            block_start, block_periods, n_periods, n_resamples, seed
        )
        totals = draw_counts @ np.column_stack([block[name] for name in sum_columns])
        return pa.table(
            {"resample": np.arange(n_resamples), **dict(zip(sum_columns, totals.T))}
        )

    ship_library(buckets.sparkSession)
    comparisons = explode_structs(compare_pair(*pair) for pair in pairs)
    blocks = periods.withColumn("block", F.floor((F.col("place") - 1) / block_periods))
    schema = ", ".join(["resample long", *(f"`{name}` double" for name in sum_columns)])
    resampled = (
        blocks.groupBy("block").applyInArrow(resample_block, schema).groupBy("resample")
    )
    tail_prob = (1 - confidence) / 2
    intervals = (
        resampled.agg(comparisons)
        .groupBy(*_PAIR)
        .agg(
            F.percentile("difference", tail_prob).alias("lower_bound"),
            F.percentile("difference", 1 - tail_prob).alias("upper_bound"),
        )
    )
    excludes_zero = (F.col("lower_bound") > 0) | (F.col("upper_bound") < 0)
    observed = periods.agg(comparisons).join(intervals, _PAIR, "left")
    return observed.withColumn(
        "is_significant", F.coalesce(excludes_zero, F.lit(False))
    )


def draw_block_resample_counts(
    block_start: int, block_periods: int, n_periods: int, n_resamples: int, seed: int
) -> np.ndarray:
    """Return draw counts per resample and period for the block starting at ``block_start``.

    Each resample's draws are split binomially between two halves of the period range until only
    the block remains. All blocks reproduce the same splits, so each resample's counts sum to
    exactly ``n_periods`` across blocks.
    """
    start = 0
    end = n_periods
    n_draws = np.full(n_resamples, n_periods)
    while True:
        rng = np.random.default_rng([seed, start, end])
        if end - start <= block_periods:
            return rng.multinomial(n_draws, np.full(end - start, 1 / (end - start)))
        middle = start + max(1, (end - start) // block_periods // 2) * block_periods
        n_lower = rng.binomial(n_draws, (middle - start) / (end - start))
        if block_start < middle:
            end, n_draws = middle, n_lower
        else:
            start, n_draws = middle, n_draws - n_lower
