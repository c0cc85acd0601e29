"""Distribution statistics: approximate quantiles, distinct counts and drift.

Sketches have a fixed size and are merged before the shuffle, so a large stock adds scan time
but does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotevane.functions import quotes
from quotevane.functions.numeric import fast_round
from quotevane.functions.records import explode_structs, make_struct
from quotevane.operators.joins import union_tagged
from quotevane.runtime import checkpoint
from quotevane.schemas import BOOK_VALUE_COLUMNS, FEATURES, PERIOD_KEY, STOCK_KEY

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_500
# With 2 ** 14 HyperLogLog registers, a distinct count has a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# The quantile grid approximates the CDF to within half a step plus the rank error.
_GRID_STEPS, _GRID_ACCURACY = 2_000, 10_000


def _quantiles(column: str, probabilities: Sequence[float], accuracy: int) -> Column:
    # One string literal is much faster to plan than an array of thousands of literals.
    probability_array = F.split(F.lit(",".join(map(str, probabilities))), ",").cast(
        "array<double>"
    )
    return F.percentile_approx(
        F.col(column).cast("double"), probability_array, accuracy
    )


def _percentiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Return one row per group, ``measure`` and percentile, omitting all-null measures."""
    probabilities = [percent / 100 for percent in percentiles]
    sketches = (
        make_struct(
            measure=name,
            n_values=F.count(name),
            estimate=_quantiles(name, probabilities, _PERCENTILE_ACCURACY),
        )
        for name in columns
    )
    return (
        df.groupBy(*keys)
        .agg(explode_structs(sketches))
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(
            *keys,
            "measure",
            "n_values",
            F.inline(F.arrays_zip("percentile", "estimate")),
        )
        .select(*keys, "measure", "percentile", "n_values", "estimate")
    )


def feature_quantiles(
    features: DataFrame, percentiles: Sequence[int] = range(1, 100)
) -> DataFrame:
    """Estimate percentiles of each feature over all buckets."""
    return _percentiles(features, [], FEATURES, percentiles).withColumnRenamed(
        "measure", "feature"
    )


def liquidity_quantiles(
    book: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles of the spread and best bid and ask sizes over each stock's history."""
    book_with_spread = book.withColumn("bas", quotes.bid_ask_spread())
    return _percentiles(
        book_with_spread, STOCK_KEY, ["bas", "bid_size1", "ask_size1"], percentiles
    )


def distinct_profile(book: DataFrame) -> DataFrame:
    """Return the non-null count and approximate distinct count for each stock and column."""

    def count_values(name: str) -> Column:
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        estimate = F.hll_sketch_estimate(
            F.hll_sketch_agg(hashed, _DISTINCT_SKETCH_BITS)
        )
        return make_struct(
            column_name=name,
            n_values=F.count(name),
            n_distinct=F.least(estimate, F.count(name)),
        )

    return book.groupBy(*STOCK_KEY).agg(
        explode_structs(map(count_values, [*PERIOD_KEY, *BOOK_VALUE_COLUMNS]))
    )


def feature_shift(train_features: DataFrame, test_features: DataFrame) -> DataFrame:
    """Compare each feature's count, mean and distribution between the train and test splits.

    ``max_gap`` is the Kolmogorov-Smirnov statistic, accurate to within 0.0007. It is computed from
    two fixed-size quantile grids, which avoids sorting the feature values.
    """
    probabilities = [(step + 0.5) / _GRID_STEPS for step in range(_GRID_STEPS)]
    combined = union_tagged("split", {"train": train_features, "test": test_features})
    split_stats = checkpoint(
        combined.unpivot("split", FEATURES, "feature", "value")
        .dropna(subset=["value"])
        .groupBy("feature", "split")
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            _quantiles("value", probabilities, _GRID_ACCURACY).alias("grid"),
        )
    )
    is_train = F.col("split") == "train"
    feature_stats = split_stats.groupBy("feature").agg(
        F.max(F.when(is_train, F.col("n"))).alias("n_train"),
        F.max(F.when(~is_train, F.col("n"))).alias("n_test"),
        F.max(F.when(is_train, F.col("mean"))).alias("mean_train"),
        F.max(F.when(~is_train, F.col("mean"))).alias("mean_test"),
    )
    cumulative_window = Window.partitionBy("feature").orderBy(fast_round("point", 10))
    ks_stats = (
        split_stats.select("feature", "split", F.explode("grid").alias("point"))
        .withColumn(
            "lead", F.sum(F.when(is_train, 1).otherwise(-1)).over(cumulative_window)
        )
        .groupBy("feature")
        .agg((F.max(F.abs("lead")) / _GRID_STEPS).alias("gap"))
    )
    max_gap = F.when(
        F.col("n_train").isNotNull() & F.col("n_test").isNotNull(), F.col("gap")
    )
    report = (
        feature_stats.join(ks_stats, "feature")
        .withColumn("max_gap", max_gap)
        .drop("gap")
    )
    all_features = report.sparkSession.tvf.explode(F.lit(FEATURES)).toDF("feature")
    return all_features.join(report, "feature", "left").fillna(0, ["n_train", "n_test"])
