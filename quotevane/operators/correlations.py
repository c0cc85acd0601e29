"""Correlations between each feature and the label."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotevane.functions.metrics import correlation
from quotevane.functions.numeric import fast_round, square
from quotevane.functions.records import explode_structs, make_struct
from quotevane.operators.groups import assume_hot_groups, global_group
from quotevane.operators.joins import join_lookup
from quotevane.operators.ordered import with_lookback_columns, sum_before
from quotevane.runtime import checkpoint
from quotevane.schemas import BUCKET_KEY, FEATURES


def feature_correlations(features: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the Pearson and exact Spearman correlation of each feature with the label."""
    labels = targets.dropna(subset=["target"]).dropDuplicates(BUCKET_KEY)
    rounded_features = (fast_round(name, 10).alias(name) for name in FEATURES)
    pairs = checkpoint(
        features.join(labels, BUCKET_KEY).select("target", *rounded_features)
    )
    pair_counts = (
        pairs.agg(*(F.count(name).alias(name) for name in FEATURES)).first().asDict()
    )
    pearson_stats = explode_structs(
        make_struct(
            feature=name, n_pairs=F.count(name), pearson=correlation(name, "target")
        )
        for name in FEATURES
    )
    return pairs.agg(pearson_stats).join(
        _rank_correlations(pairs, pair_counts), "feature", "left"
    )


def _rank_correlations(pairs: DataFrame, pair_counts: Mapping[str, int]) -> DataFrame:
    """Compute each feature's ``spearman`` correlation from cumulative counts of distinct values.

    Labels are ranked for all features in one pass. The pairs are then aggregated by feature
    value, which avoids joining the feature ranks back to the rows.
    """
    label_counts = pairs.groupBy("target").agg(
        *(F.count(name).alias(name) for name in pair_counts)
    )
    counts_below = {f"below_{name}": sum_before(name) for name in pair_counts}
    label_ranks = with_lookback_columns(
        label_counts, global_group(distinct=True), ["target"], **counts_below
    ).select(
        "target",
        *(
            _centred_rank(f"below_{name}", name, F.lit(n)).alias(f"label_rank_{name}")
            for name, n in pair_counts.items()
        ),
    )
    unpivoted_features = explode_structs(
        make_struct(
            feature=name, value=F.col(name), label_rank=F.col(f"label_rank_{name}"), n=n
        )
        for name, n in pair_counts.items()
    )
    value_stats = (
        join_lookup(pairs, label_ranks, ["target"])
        .select(unpivoted_features)
        .dropna(subset=["value"])
        .groupBy("feature", "n", "value")
        .agg(
            F.count("*").alias("equal"),
            F.sum("label_rank").alias("label_sum"),
            F.sum(square("label_rank")).alias("label_scatter"),
        )
    )
    feature_groups = assume_hot_groups(["feature"], distinct=True)
    ranked = with_lookback_columns(
        value_stats, feature_groups, ["value"], below=sum_before("equal")
    )
    value_rank = _centred_rank("below", "equal", F.col("n"))
    denominator = F.sqrt(
        F.sum(F.col("equal") * square(value_rank)) * F.sum("label_scatter")
    )
    spearman = F.try_divide(F.sum(value_rank * F.col("label_sum")), denominator)
    return ranked.groupBy("feature").agg(spearman.alias("spearman"))


def _centred_rank(count_below: str, tie_count: str, n: Column) -> Column:
    """Return the average rank of a group of tied values, minus the mean of all ``n`` ranks."""
    return F.col(count_below) + (F.col(tie_count) - n) / 2
