"""Weighted quantile binning of features for histogram-based tree models."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotevane.functions.numeric import finite_or_null, ratio, square
from quotevane.functions.records import explode_structs, make_struct
from quotevane.operators.joins import union_tagged
from quotevane.operators.missing import nullify_non_finite
from quotevane.operators.sketches import sketch_columns
from quotevane.runtime import map_concurrently
from quotevane.schemas import FEATURES

MAX_BINS = 256


def weightings() -> Mapping[str, Column]:
    """Return the sample weight expressions for squared error and squared relative error."""
    return {"plain": F.lit(1.0), "relative": ratio(F.lit(1.0), square("target"))}


def with_weights(
    df: DataFrame, weighting: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the features, ``target`` and ``weight`` for labelled rows with a positive weight."""
    numeric_df = df.select(
        *(F.col(name).cast("double") for name in (*features, "target"))
    )
    weighted_df = nullify_non_finite(numeric_df).withColumn(
        "weight", finite_or_null(weightings()[weighting])
    )
    return weighted_df.filter(F.isnotnull("target") & (F.col("weight") > 0))


def compute_quantile_bins(
    weighted_df: DataFrame, features: Sequence[str] = FEATURES, n_bins: int = MAX_BINS
) -> DataFrame:
    """Compute up to ``n_bins`` bins per feature, numbered from 1, plus bin 0 for any nulls.

    The first pass estimates bin edges with quantile sketches; equal values always share a bin.
    The second computes each bin's exact ``lowest`` value, ``upper_edge``, ``n_rows``, ``weight``
    and weighted ``mean_target``. Neither pass shuffles the input rows.
    """
    sketches = sketch_columns(weighted_df, features, "weight")

    def get_splits(name: str) -> list[float]:
        edges = sketches[name].thinned(n_bins).values if name in sketches else [0.0]
        # Bucketizer splits are inclusive lower bounds, but these edges are inclusive upper bounds.
        return [-math.inf, *np.nextafter(edges, math.inf).tolist(), math.inf]

    def make_bin_struct(name: str) -> Column:
        bin_index = F.zeroifnull(F.col(f"_bin_{name}") + 1).cast("int")
        return make_struct(feature=name, bin=bin_index, value=F.col(name))

    binned_df = Bucketizer(
        splitsArray=[get_splits(name) for name in features],
        inputCols=list(features),
        outputCols=[f"_bin_{name}" for name in features],
    ).transform(weighted_df)
    return (
        binned_df.select(
            explode_structs(map(make_bin_struct, features)), "target", "weight"
        )
        .groupBy("feature", "bin")
        .agg(
            F.min("value").alias("lowest"),
            F.max("value").alias("upper_edge"),
            F.count("*").alias("n_rows"),
            F.sum("weight").alias("weight"),
            (F.sum(F.col("weight") * F.col("target")) / F.sum("weight")).alias(
                "mean_target"
            ),
        )
    )


def feature_bins(df: DataFrame, n_bins: int = MAX_BINS) -> DataFrame:
    """Bin all features under each ``weighting``. Expects labelled, materialised input."""

    def compute_bins(weighting: str) -> DataFrame:
        return compute_quantile_bins(with_weights(df, weighting), n_bins=n_bins).drop(
            "lowest"
        )

    weighting_names = list(weightings())
    bin_dfs = map_concurrently(df.sparkSession, compute_bins, weighting_names)
    return union_tagged("weighting", dict(zip(weighting_names, bin_dfs)))
