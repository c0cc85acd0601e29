"""Group statistics, exact medians and ranks that do not need a group to fit in one task."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotevane.functions.numeric import median_of_sorted
from quotevane.functions.records import explode_structs, make_struct
from quotevane.operators.groups import Groups, assume_hot_groups
from quotevane.operators.joins import join_lookup
from quotevane.operators.ordered import with_lookback_columns, sum_before
from quotevane.runtime import checkpoint


@dataclass(frozen=True)
class Median:
    """The exact median of a column, averaging the two middle values when the count is even."""

    column: str


Statistics = Mapping[str, Column | Median]


def summarise(df: DataFrame, groups: Groups, statistics: Statistics) -> DataFrame:
    """Return one row per group with the named statistics."""
    return groups.route(
        df,
        ordinary=lambda subset: _summarise_by_sorting(subset, groups.keys, statistics),
        hot=lambda subset: _summarise_by_counting(subset, groups.keys, statistics),
    )


def with_group_statistics(
    df: DataFrame, groups: Groups, statistics: Statistics
) -> DataFrame:
    """Add group statistics to every row. Each statistic must be a bare aggregate expression."""

    def add_with_window(subset: DataFrame) -> DataFrame:
        window = Window.partitionBy(*groups.keys)
        medians = {
            name: F.median(column)
            for name, column in _get_median_inputs(statistics).items()
        }
        aggregates = {**statistics, **medians}
        return subset.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )

    def add_with_join(subset: DataFrame) -> DataFrame:
        subset = checkpoint(subset)
        summary = _summarise_by_counting(subset, groups.keys, statistics)
        return join_lookup(subset, summary, groups.keys).select(
            *subset.columns, *statistics
        )

    return groups.route(df, add_with_window, add_with_join)


def rank(df: DataFrame, groups: Groups, column: str, output_column: str) -> DataFrame:
    """Rank rows within each group by a non-null column, starting at 1. Ties share a rank."""

    def rank_with_window(subset: DataFrame) -> DataFrame:
        window = Window.partitionBy(*groups.keys).orderBy(column)
        return subset.withColumn(output_column, F.rank().over(window).cast("long"))

    def rank_with_counts(subset: DataFrame) -> DataFrame:
        join_keys = [*groups.keys, column]
        cumulative_counts = _count_values(subset, groups.keys, column)
        ranks = cumulative_counts.select(
            *join_keys, (F.col("_below") + 1).alias(output_column)
        )
        return join_lookup(subset, ranks, join_keys).select(
            *subset.columns, output_column
        )

    return groups.route(df, rank_with_window, rank_with_counts)


def _get_median_inputs(statistics: Statistics) -> dict[str, Column]:
    """Return the input column of each ``Median`` statistic, cast to double."""
    return {
        name: F.col(statistic.column).cast("double")
        for name, statistic in statistics.items()
        if isinstance(statistic, Median)
    }


def _aggregate(
    df: DataFrame, keys: list[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def _summarise_by_sorting(
    df: DataFrame, keys: list[str], statistics: Statistics
) -> DataFrame:
    """Aggregate small groups, using sorted arrays for medians (twice as fast as ``F.median``)."""
    medians = _get_median_inputs(statistics)
    arrays = {
        name: F.sort_array(F.collect_list(values)) for name, values in medians.items()
    }
    summary = _aggregate(df, keys, {**statistics, **arrays})
    return summary.withColumns({name: median_of_sorted(name) for name in medians})


def _summarise_by_counting(
    df: DataFrame, keys: list[str], statistics: Statistics
) -> DataFrame:
    """Aggregate groups of any size, finding medians where cumulative counts reach half the total."""
    medians = _get_median_inputs(statistics)
    if not medians:
        return _aggregate(df, keys, statistics)
    counts = {name: F.count(values) for name, values in medians.items()}
    totals = checkpoint(_aggregate(df, keys, {**statistics, **counts}))

    unpivoted = explode_structs(
        make_struct(_median=name, _value=values) for name, values in medians.items()
    )
    values = df.select(*keys, unpivoted).dropna(subset=["_value"])
    cumulative_counts = _count_values(values, [*keys, "_median"], "_value")
    counts_with_totals = join_lookup(
        cumulative_counts, totals.select(*keys, *counts), keys
    )
    n_below = F.col("_below")
    n_at_or_below = F.col("_below") + F.col("_equal")

    def compute_median(name: str) -> Column:
        spans_midpoint = F.col(name).between(2 * n_below, 2 * n_at_or_below)
        return F.avg(
            F.when((F.col("_median") == name) & spans_midpoint, F.col("_value"))
        )

    medians_df = _aggregate(
        counts_with_totals, keys, {name: compute_median(name) for name in medians}
    )
    return (
        totals.drop(*counts).join(medians_df, keys, "left").select(*keys, *statistics)
    )


def _count_values(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Count rows equal to (``_equal``) and less than (``_below``) each distinct value per group."""
    frequencies = _aggregate(df, [*keys, column], {"_equal": F.count("*")})
    groups = assume_hot_groups(keys, distinct=True)
    return with_lookback_columns(
        frequencies, groups, [column], _below=sum_before("_equal")
    )
