"""Sample each bucket's weighted average price (WAP) by price threshold or on a fixed time grid."""

import math
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotevane.functions import quotes
from quotevane.functions.ticks import is_within_period
from quotevane.operators.bucket_functions import expand_buckets
from quotevane.operators.groups import Groups, find_groups
from quotevane.runtime import get_max_group_rows
from quotevane.schemas import BUCKET_KEY, PERIOD_SECONDS, TICK_COLUMNS

_MARK_COLUMNS = (
    "seq long, seconds_in_bucket int, wap double, mark_no long, log_move double, "
    "seconds_waited long"
)
# A task buffers every observed second of its buckets, so limit its input to a few full-size groups.
_GROUPS_PER_TASK = 5


class Mark(NamedTuple):
    """A snapshot that reached the price threshold, with the move and time since the last mark."""

    seq: int
    seconds_in_bucket: int
    wap: float
    mark_no: int = 0
    log_move: float | None = None
    seconds_waited: int | None = None


def price_marks(book: DataFrame, step: float = 0.001) -> DataFrame:
    """Mark each bucket's first price and every log move of at least ``step`` from the last mark.

    Each mark depends on all earlier marks, so a window function cannot compute them. Snapshots
    without a positive WAP are ignored, and duplicates are counted once.
    """
    find_marks = partial(_mark_moves, step)
    marks = expand_buckets(
        _get_priced_snapshots(book), find_marks, _MARK_COLUMNS, distinct=True
    )
    return marks.select(*TICK_COLUMNS, "mark_no", "wap", "log_move", "seconds_waited")


def second_grid(book: DataFrame) -> DataFrame:
    """Resample each bucket's WAP to one value per second of its period, as the array ``waps``.

    Each second uses the price of its last snapshot. Gaps are forward-filled, and seconds before
    ``first_second`` are back-filled. ``n_observed`` counts the seconds with an observed price.
    """
    spark = book.sparkSession
    rows_per_task = _GROUPS_PER_TASK * get_max_group_rows(spark)
    n_tasks = max(
        math.ceil(book.count() / rows_per_task), spark.sparkContext.defaultParallelism
    )

    def collect_closes(subset: DataFrame, buckets: Groups) -> DataFrame:
        # Both aggregations share one shuffle, except for hot buckets, which pre-aggregate map-side.
        subset = subset if buckets.all_hot else subset.repartition(n_tasks, *BUCKET_KEY)
        second = F.col("seconds_in_bucket").alias("second")
        closes = subset.groupBy(*BUCKET_KEY, second).agg(
            F.max_by("wap", "seq").alias("wap")
        )
        observed = F.sort_array(F.collect_list(F.struct("second", "wap")))
        return closes.groupBy(*BUCKET_KEY).agg(observed.alias("observed"))

    def forward_fill(close: Column, index: Column) -> Column:
        start = F.when(index > 0, close["second"]).otherwise(0)
        end = F.coalesce(F.get("observed", index + 1)["second"], F.lit(PERIOD_SECONDS))
        return F.array_repeat(close["wap"], end - start)

    # A book without seq has one snapshot per second. Fill the null seq so max_by does not skip it.
    prices = _get_priced_snapshots(book.filter(is_within_period())).fillna(0, "seq")
    bucket_closes = find_groups(book, BUCKET_KEY).separately(prices, collect_closes)
    return bucket_closes.select(
        *BUCKET_KEY,
        F.col("observed")[0]["second"].alias("first_second"),
        F.size("observed").alias("n_observed"),
        F.flatten(F.transform("observed", forward_fill)).alias("waps"),
    )


def _get_priced_snapshots(book: DataFrame) -> DataFrame:
    return book.select(*TICK_COLUMNS, quotes.pooled_wap().alias("wap")).filter(
        F.col("wap") > 0
    )


def _mark_moves(
    step: float, ticks: pa.RecordBatch, last: Mark | None
) -> tuple[dict, Mark]:
    marks = []
    for seq, second, wap in zip(
        *(ticks[name].to_pylist() for name in Mark._fields[:3])
    ):
        if last is None:
            marks.append(last := Mark(seq, second, wap))
        elif abs(log_move := math.log(wap) - math.log(last.wap)) >= step:
            elapsed = second - last.seconds_in_bucket
            marks.append(
                last := Mark(seq, second, wap, last.mark_no + 1, log_move, elapsed)
            )
    return {
        name: [mark[i] for mark in marks] for i, name in enumerate(Mark._fields)
    }, last
