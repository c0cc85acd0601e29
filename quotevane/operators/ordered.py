"""Skew-aware lookbacks over ordered groups: lagged values, running totals and row numbers.

Ordinary groups use a standard window. Hot (skewed) groups are range-partitioned into consecutive
slices. Each slice is aggregated to one row, a window over those summaries computes the state
accumulated before each slice, and that state is prepended to the slice as a seed row. The same
standard window then runs over each slice independently.

Range partitioning cannot split identical rows, so duplicates in a hot group are collapsed into one
row first and expanded again at the end.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotevane.functions.numeric import ColumnOrName, as_column
from quotevane.operators.copies import collapse_duplicates, expand_duplicates
from quotevane.operators.groups import Groups
from quotevane.runtime import checkpoint, get_max_group_rows, create_small_dataframe

_SLICE = "_slice"
_PLACE = "_place"
_ONLY_GROUP = "_only_group"


@dataclass(frozen=True)
class LookBack:
    """A window computation over the ``value`` of the preceding rows.

    ``over(value, window)`` evaluates it over a window. ``reduce(value)`` aggregates a slice into
    a single value that represents all of its rows. ``extend(acc, value, n)`` returns the
    accumulated result after ``n`` more rows with the same value.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    reduce: Callable[[Column], Column]
    extend: Callable[[Column, Column, Column], Column]


Order = Sequence[ColumnOrName]
LookBacks = Mapping[str, LookBack]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous_value(column: ColumnOrName) -> LookBack:
    """Return a lookback for the previous row's value, even if it is null."""
    return LookBack(
        as_column(column),
        over=lambda value, window: F.lag(value).over(window),
        reduce=lambda value: F.max_by(value, _PLACE),
        extend=lambda acc, value, n: value,
    )


def last_non_null(column: ColumnOrName) -> LookBack:
    """Return a lookback for the last non-null value in the preceding rows."""
    return LookBack(
        as_column(column),
        over=lambda value, window: F.last(value, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        reduce=lambda value: F.max_by(value, F.when(value.isNotNull(), F.col(_PLACE))),
        extend=lambda acc, value, n: F.coalesce(value, acc),
    )


def max_before(column: ColumnOrName) -> LookBack:
    """Return a lookback for the maximum over the preceding rows."""
    return LookBack(
        as_column(column),
        over=lambda value, window: F.max(value).over(_preceding_rows_frame(window)),
        reduce=F.max,
        extend=lambda acc, value, n: F.greatest(value, acc),
    )


def sum_before(column: ColumnOrName) -> LookBack:
    """Return a lookback for the sum over the preceding rows, or 0 if there are none."""
    return LookBack(
        as_column(column),
        over=lambda value, window: F.coalesce(
            F.sum(value).over(_preceding_rows_frame(window)), F.lit(0)
        ),
        reduce=F.sum,
        extend=lambda acc, value, n: F.zeroifnull(acc) + n * F.zeroifnull(value),
    )


def count_before() -> LookBack:
    """Return a lookback for the number of preceding rows."""
    return sum_before(F.lit(1))


def with_lookback_columns(
    rows: DataFrame, groups: Groups, order: Order, **columns: LookBack
) -> DataFrame:
    """Add columns computed from the preceding rows in each row's group.

    Only identical rows may tie in ``order``.
    """
    hot_strategy = _look_back_in_slices if groups.distinct else _look_back_deduplicated
    return groups.route(
        rows,
        ordinary=lambda subset: _look_back_with_window(
            subset, groups.keys, order, columns
        ),
        hot=lambda subset: hot_strategy(subset, groups.keys, order, columns),
    )


def with_row_number(
    rows: DataFrame, groups: Groups, order: Order, name: str
) -> DataFrame:
    """Add a 1-based, 64-bit row number within each group."""
    counted = with_lookback_columns(rows, groups, order, **{name: count_before()})
    return counted.withColumn(name, F.col(name) + 1)


def with_neighbouring_values(
    rows: DataFrame, groups: Groups, order: Order, value: str, radius: int, name: str
) -> DataFrame:
    """Add an array of the values of up to ``radius`` rows before and after each row in its group.

    Hot groups are numbered and split into slices, with boundary rows replicated to adjacent slices.
    """

    def collect_neighbours(
        subset: DataFrame, keys: Sequence[str], order_by: Order
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        frames = window.rowsBetween(-radius, -1), window.rowsBetween(1, radius)
        return subset.withColumn(
            name, F.concat(*(F.collect_list(value).over(w) for w in frames))
        )

    def collect_in_slices(subset: DataFrame) -> DataFrame:
        slice_size = max(get_max_group_rows(subset.sparkSession), radius)
        first_slice, own_slice, last_slice = (
            F.floor((F.col(_PLACE) + n) / slice_size) for n in (-radius, 0, radius)
        )
        numbered = with_row_number(subset, replace(groups, all_hot=True), order, name)
        replicated = numbered.withColumnRenamed(name, _PLACE).withColumn(
            _SLICE, F.explode(F.sequence(first_slice, last_slice))
        )
        with_neighbours = collect_neighbours(
            replicated, [*groups.keys, _SLICE], [_PLACE]
        )
        return with_neighbours.filter(F.col(_SLICE) == own_slice).drop(_SLICE, _PLACE)

    return groups.route(
        rows,
        lambda subset: collect_neighbours(subset, groups.keys, order),
        collect_in_slices,
    )


def add_global_row_number(
    rows: DataFrame, order: Order, name: str, distinct: bool = False
) -> tuple[DataFrame, int]:
    """Return the rows with a 1-based global row number, and the total row count.

    Set ``distinct`` only if the input has no duplicates. A row's number is its position in its
    slice plus the total size of the preceding slices, so no window is needed.
    """
    if not distinct:
        with_copy_index = expand_duplicates(collapse_duplicates(rows))
        numbered, n_rows = add_global_row_number(
            with_copy_index, [*order, "copy"], name, distinct=True
        )
        return numbered.drop("copy"), n_rows

    sliced = _partition_into_slices(rows, order)
    # Safe to collect: there is at most one slice per shuffle partition.
    slice_stats = sorted(
        sliced.groupBy(_SLICE).agg(F.min(_PLACE), F.count("*")).collect()
    )
    offsets, n_rows = [], 0
    for slice_id, first_position, slice_size in slice_stats:
        offsets.append((slice_id, n_rows + 1 - first_position))
        n_rows += slice_size
    offsets_df = create_small_dataframe(
        rows.sparkSession, offsets, f"{_SLICE} int, _shift long"
    )
    joined = sliced.join(F.broadcast(offsets_df), _SLICE)
    return (
        joined.select(*rows.columns, (F.col(_PLACE) + F.col("_shift")).alias(name)),
        n_rows,
    )


def _partition_into_slices(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition the rows, add slice ids and positions, and checkpoint to keep both stable."""
    return checkpoint(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {_SLICE: F.spark_partition_id(), _PLACE: F.monotonically_increasing_id()}
        )
    )


def _look_back_with_window(
    rows: DataFrame, keys: Sequence[str], order: Order, columns: LookBacks
) -> DataFrame:
    """Compute lookbacks with a standard window, which processes each group in a single task."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {
            name: lookback.over(lookback.value, window)
            for name, lookback in columns.items()
        }
    )


def _look_back_deduplicated(
    rows: DataFrame, keys: Sequence[str], order: Order, columns: LookBacks
) -> DataFrame:
    """Compute lookbacks on deduplicated rows, then restore each duplicate with its own result."""
    n_copies = F.col("copies")
    copy_index = F.col("copy")
    first_copy_lookbacks = {
        f"_first_{name}": replace(
            lookback, value=lookback.extend(F.lit(None), lookback.value, n_copies)
        )
        for name, lookback in columns.items()
    }

    def compute_copy_result(name: str, lookback: LookBack) -> Column:
        acc = F.col(f"_first_{name}")
        return F.when(copy_index == 0, acc).otherwise(
            lookback.extend(acc, lookback.value, copy_index)
        )

    return (
        expand_duplicates(
            _look_back_in_slices(
                collapse_duplicates(rows), keys, order, first_copy_lookbacks
            )
        )
        .withColumns(
            {
                name: compute_copy_result(name, lookback)
                for name, lookback in columns.items()
            }
        )
        .drop("copy", *first_copy_lookbacks)
    )


def _look_back_in_slices(
    rows: DataFrame, keys: Sequence[str], order: Order, columns: LookBacks
) -> DataFrame:
    """Compute lookbacks over groups of distinct rows, with one task per slice."""
    if not keys:
        # Spark warns about an unpartitioned window, even over the few summary rows.
        keyed = rows.withColumn(_ONLY_GROUP, F.lit(0))
        return _look_back_in_slices(keyed, [_ONLY_GROUP], order, columns).drop(
            _ONLY_GROUP
        )
    sliced = _partition_into_slices(rows, [*keys, *order])
    # Store each value in its own column so a seed row can supply the state of earlier slices.
    with_values = sliced.withColumns(
        {name: lookback.value for name, lookback in columns.items()}
    )
    bound_lookbacks = {
        name: replace(lookback, value=F.col(name)) for name, lookback in columns.items()
    }
    summaries = with_values.groupBy(*keys, _SLICE).agg(
        *(
            lookback.reduce(lookback.value).alias(name)
            for name, lookback in bound_lookbacks.items()
        )
    )
    # A group has at most one summary row per shuffle partition, regardless of its size.
    seeds = _look_back_with_window(summaries, keys, [_SLICE], bound_lookbacks)
    # Seed rows have a null position, so they sort first. Partition directly by slice id, because
    # hash partitioning would put several slices in the same partition.
    seeded = with_values.unionByName(seeds, allowMissingColumns=True)
    n_slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    seeded = seeded.repartitionById(n_slices, _SLICE)
    return (
        _look_back_with_window(seeded, [*keys, _SLICE], [_PLACE], bound_lookbacks)
        .filter(F.col(_PLACE).isNotNull())
        .drop(_SLICE, _PLACE)
    )
