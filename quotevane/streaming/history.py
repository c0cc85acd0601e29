"""Append-only stream history from which each micro-batch reads only the groups it affects.

Ticks can arrive arbitrarily late and out of order, so no watermark can safely evict state. Instead
of using a state store, which assigns each key to a single task, rows are stored as Parquet: sorted
by period, written in small pages, and indexed by the files that contain each period.

A file is read in full when a large fraction of it is needed. Other files are scanned with a
pushed-down predicate on the group keys, or on the period if much of it is needed, so that Parquet
decodes only the matching pages. Each scan has a bounded number of predicates, and their keys are
collected to the driver for only a few scans at a time.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quotevane.operators.joins import join_lookup, union_all
from quotevane.runtime import checkpoint, create_small_dataframe
from quotevane.schemas import PERIOD_KEY
from quotevane.sources.folders import repartition_by_period
from quotevane.sources.indexed import IndexedTable

# Roughly the number of snapshots in a typical bucket.
PAGE_ROWS = 32

_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": PAGE_ROWS,
    "parquet.block.size": 2 << 20,
}
# A group lookup reads up to two pages in addition to the group's own rows.
_ROWS_PER_LOOKUP = 2 * PAGE_ROWS
_GROUPS_PER_SCAN, _SCANS_PER_JOB = 128, 32


class HistoryTable:
    """An append-only table sorted by period and by the secondary sort column ``then``.

    Groups are keyed by ``time_id``, either alone or together with the secondary column.
    """

    def __init__(self, spark: SparkSession, path: str, then: str = "stock_id"):
        self._table = IndexedTable(spark, path, "time_id", options=_SMALL_PAGE_OPTIONS)
        self._then = then

    def exists(self) -> bool:
        """Return whether any rows have been appended."""
        return self._table.exists()

    def add(self, df: DataFrame, batch_id: str) -> DataFrame:
        """Append ``df`` and return the stored rows. A retry of ``batch_id`` skips the write."""
        return self._table.append(repartition_by_period(df, self._then), batch_id)

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows that match a row of ``keys_df`` on all of its columns."""
        matched_df = self._find(keys_df, self._table.entries())
        return self._table.read_parts([]) if matched_df is None else matched_df

    def complete_groups(
        self, batch: DataFrame, batch_id: str, keys: Sequence[str]
    ) -> DataFrame:
        """Append a batch and return all rows of the affected groups, materialized for reuse."""
        new_df = self.add(batch, batch_id)
        existing_df = self._find(
            new_df.select(*keys), self._table.entries(but_last=True)
        )
        return (
            new_df
            if existing_df is None
            else checkpoint(new_df.unionByName(existing_df))
        )

    def _find(self, keys_df: DataFrame, index_df: DataFrame) -> DataFrame | None:
        """Look up the keys in the files in ``index_df``. Return None if none has their periods."""
        lookup_keys = checkpoint(keys_df.dropna().distinct())
        cost = (F.count("*") * _ROWS_PER_LOOKUP).alias("cost")
        matched_entries = index_df.join(
            lookup_keys.groupBy(*PERIOD_KEY).agg(cost), PERIOD_KEY
        )
        use_full_scan = 2 * F.sum(F.least("cost", "n_rows")) >= F.max("part_rows")
        parts = sorted(matched_entries.groupBy("part").agg(use_full_scan).collect())
        if not parts:
            return None
        scans = [
            self._table.read_parts([part for part, full_scan in parts if full_scan])
        ]
        if parts_to_filter := [(part,) for part, full_scan in parts if not full_scan]:
            search_entries = matched_entries.join(
                create_small_dataframe(
                    keys_df.sparkSession, parts_to_filter, "part string"
                ),
                "part",
            )
            scans += self._search(search_entries, lookup_keys)
        return join_lookup(union_all(scans), lookup_keys, keys_df.columns, "left_semi")

    def _search(
        self, entries: DataFrame, lookup_keys: DataFrame
    ) -> Iterator[DataFrame]:
        full_scan = (F.max("cost") >= F.max("n_rows")).alias("whole")
        periods = entries.groupBy(*PERIOD_KEY).agg(
            F.collect_set("part").alias("parts"), full_scan
        )
        periods = checkpoint(periods)
        point_lookups = join_lookup(
            lookup_keys, periods.filter("NOT whole"), PERIOD_KEY, "inner"
        )
        lookups = (
            union_all([periods.filter("whole"), point_lookups])
            .drop("whole")
            .orderBy(*PERIOD_KEY)
        )
        for chunks in batched(
            batched(lookups.toLocalIterator(), _GROUPS_PER_SCAN), _SCANS_PER_JOB
        ):
            yield checkpoint(union_all(map(self._scan, chunks)))

    def _scan(self, lookups: Sequence[Row]) -> DataFrame:
        def build_predicate(lookup: Row) -> str:
            fields = lookup.asDict().items()
            return " AND ".join(
                f"{name} = {key}" for name, key in fields if isinstance(key, int)
            )

        parts = sorted({part for lookup in lookups for part in lookup.parts})
        # Use OR because Parquet would prune pages using only the min and max of an IN list.
        return self._table.read_parts(parts).filter(
            " OR ".join(map(build_predicate, lookups))
        )
