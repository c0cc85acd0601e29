"""Detect isolated price spikes using a rolling median (Barndorff-Nielsen et al., 2009)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotevane.functions import quotes
from quotevane.functions.numeric import median_of_sorted
from quotevane.operators.groups import Groups, find_groups, assume_hot_groups
from quotevane.operators.ordered import with_neighbouring_values
from quotevane.schemas import BUCKET_KEY, TICK_ORDER

# Tolerance that avoids flagging rounding noise when all neighbouring prices are equal.
_MIN_JUMP = 1e-9


@dataclass(frozen=True)
class SpikeRule:
    """Thresholds for spike detection.

    A spike is a price more than ``deviations`` mean absolute deviations from its neighbours'
    median. Neighbours are the ``reach`` snapshots with a valid price on either side, within the
    same bucket. Snapshots with fewer than ``min_neighbours`` neighbours are never flagged.
    """

    reach: int = 25
    min_neighbours: int = 10
    deviations: float = 10.0


def flag_spikes(book: DataFrame, rule: SpikeRule = SpikeRule()) -> DataFrame:
    """Deduplicate snapshots and add ``wap, local_median, local_deviation`` and ``is_spike``.

    Snapshots without a positive ``wap`` are never flagged and are excluded from the rolling window.
    """
    pooled_wap = quotes.pooled_wap()

    def with_neighbours(df: DataFrame, groups: Groups) -> DataFrame:
        wap_df = df.distinct().withColumn("wap", F.when(pooled_wap > 0, pooled_wap))
        flagged_df = wap_df.withColumn("is_priced", F.col("wap").isNotNull())
        return with_neighbouring_values(
            flagged_df, groups, TICK_ORDER, "wap", rule.reach, "around"
        )

    keys = [*BUCKET_KEY, "is_priced"]
    neighbours_df = find_groups(book, BUCKET_KEY).route(
        book,
        # Repartition by bucket so that deduplication and the window share a single shuffle.
        ordinary=lambda df: with_neighbours(df.repartition(*BUCKET_KEY), Groups(keys)),
        hot=lambda df: with_neighbours(df, assume_hot_groups(keys, distinct=True)),
    )

    n_neighbours = F.size("around")
    median = F.col("local_median")
    abs_deviation_sum = F.aggregate(
        "around", F.lit(0.0), lambda acc, wap: acc + F.abs(wap - median)
    )
    threshold = rule.deviations * F.col("local_deviation") + _MIN_JUMP
    return (
        neighbours_df.withColumn(
            "around",
            F.when(n_neighbours >= rule.min_neighbours, F.sort_array("around")),
        )
        .withColumn("local_median", median_of_sorted("around"))
        .withColumn("local_deviation", abs_deviation_sum / n_neighbours)
        .withColumn(
            "is_spike",
            F.coalesce(F.abs(F.col("wap") - median) > threshold, F.lit(False)),
        )
        .drop("around", "is_priced")
    )
