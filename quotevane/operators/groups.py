"""Detect skewed groups that are too large for a single task.

Windows, exact medians and shuffle joins process each group in a single task. This is the
cheapest plan for small groups, but creates a straggler when one stock, bucket or duplicated
row dominates a table. Operators therefore count group sizes first, reading only the key
columns, and route the few *hot* groups to a path that distributes them across many tasks. Both
paths produce the same result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotevane.functions.records import named
from quotevane.runtime import (
    get_max_broadcast_rows,
    get_max_group_rows,
    create_small_dataframe,
)

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Groups:
    """A table's grouping columns and hot keys.

    An instance remains valid after row-wise transformations of the table, including filters.
    ``distinct`` declares that the table has no duplicate rows, so hot groups can skip a shuffle.
    """

    keys: list[str]
    hot_keys: DataFrame | None = None
    all_hot: bool = False
    distinct: bool = False

    def hot_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``hot_keys``."""
        return self._match(rows, "left_semi")

    def split(self, rows: DataFrame) -> list[tuple[DataFrame, "Groups"]]:
        """Split rows into ordinary and hot subsets, as applicable, each with its own ``Groups``."""
        ordinary = Groups(self.keys)
        hot = replace(self, all_hot=True)
        if self.all_hot:
            return [(rows, hot)]
        if self.hot_keys is None:
            return [(rows, ordinary)]
        return [(self._match(rows, "left_anti"), ordinary), (self.hot_rows(rows), hot)]

    def route(self, rows: DataFrame, ordinary: Transform, hot: Transform) -> DataFrame:
        """Apply ``hot`` to the rows of hot groups and ``ordinary`` to all others."""
        return self.separately(
            rows,
            lambda subset, groups: hot(subset) if groups.all_hot else ordinary(subset),
        )

    def separately(
        self, rows: DataFrame, transform: Callable[[DataFrame, "Groups"], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to each (subset, groups) pair from ``split`` and union the results.

        Splitting once lets a multi-step transform avoid a union and another split between steps.
        """
        return reduce(
            lambda acc, df: acc.unionByName(df),
            (transform(*branch) for branch in self.split(rows)),
        )

    def _match(self, rows: DataFrame, how: str) -> DataFrame:
        joined = rows.join(F.broadcast(self.hot_keys), self.keys, how)
        return joined.select(*map(named, rows.columns))


def assume_hot_groups(keys: Sequence[str], distinct: bool = False) -> Groups:
    """Mark every group as hot without counting group sizes."""
    return Groups(list(keys), all_hot=True, distinct=distinct)


def global_group(distinct: bool = False) -> Groups:
    """Treat all rows as a single hot group."""
    return assume_hot_groups([], distinct)


def find_groups(rows: DataFrame, keys: Sequence[str], distinct: bool = False) -> Groups:
    """Count the rows in each group and identify the hot keys.

    This triggers a Spark job, so ``rows`` should be cheap to read: stored or checkpointed.
    """
    return groups_from_sizes(rows.groupBy(*keys).count(), keys, distinct)


def groups_from_sizes(
    group_sizes: DataFrame, keys: Sequence[str], distinct: bool = False
) -> Groups:
    """Identify the hot keys from the precomputed ``count`` column of ``group_sizes``.

    If there are too many hot keys to broadcast, every group is treated as hot.
    """
    spark, keys = group_sizes.sparkSession, list(keys)
    broadcast_limit = get_max_broadcast_rows(spark)
    hot_keys = group_sizes.filter(F.col("count") > get_max_group_rows(spark)).select(
        *keys
    )
    # With orderBy, take runs as one parallel job instead of scanning a few partitions at a time.
    key_rows = hot_keys.orderBy(*keys).take(broadcast_limit + 1)
    if not key_rows:
        return Groups(keys)
    if len(key_rows) > broadcast_limit:
        return assume_hot_groups(keys, distinct)
    return Groups(
        keys,
        hot_keys=create_small_dataframe(spark, key_rows, hot_keys.schema),
        distinct=distinct,
    )
