"""Extract whole periods from snapshots and trades that are partitioned by stock.

Any stock partition may contain a given period, and because period ids are opaque, a row group's
min/max statistics often cover ids that it does not contain. Each row group therefore has a Parquet
Bloom filter on its periods, which the scan checks before reading any rows. In the remaining row
groups, ticks are sorted by time in small pages, and only pages containing the period are decoded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotevane.operators.joins import filter_by_listed_ids, join_lookup, union_tagged
from quotevane.operators.ordered import add_global_row_number
from quotevane.runtime import checkpoint, map_concurrently, create_small_dataframe
from quotevane.schemas import (
    BOOK_VALUE_COLUMNS,
    PERIOD_KEY,
    STOCK_KEY,
    TICK_COLUMNS,
    TRADE_VALUE_COLUMNS,
)
from quotevane.sources.folders import repartition_by_stock
from quotevane.sources.stored import StoredTable

PERIOD_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#time_id": True,
    "parquet.bloom.filter.adaptive.enabled": True,
    # Parquet omits the Bloom filter for a dictionary-encoded column.
    "parquet.enable.dictionary#time_id": False,
    "parquet.block.size": 8 << 20,
    "parquet.page.row.count.limit": 1_000,
}


class TickStore:
    """Book and trade tables partitioned by ``stock_id`` and optimised for extracting periods."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._tables = {
            kind: StoredTable(
                spark, f"{folder}/{kind}", STOCK_KEY, PERIOD_BLOOM_FILTER_OPTIONS
            )
            for kind in ("book", "trade")
        }

    def load(self, book: DataFrame, trades: DataFrame) -> None:
        """Write each table in full, including duplicates, unless it already exists."""

        def write_table(kind: str) -> None:
            if not self._tables[kind].exists():
                self._tables[kind].replace(
                    repartition_by_stock(book if kind == "book" else trades)
                )

        map_concurrently(self._spark, write_table, self._tables)

    def extract(self, periods: DataFrame) -> DataFrame:
        """Return all ticks in the given distinct periods, with ``kind`` and the period columns."""
        periods = checkpoint(periods)
        ticks = union_tagged(
            "kind", {kind: table.read() for kind, table in self._tables.items()}
        )
        enriched = join_lookup(
            filter_by_listed_ids(ticks, periods, "time_id"), periods, PERIOD_KEY
        )
        period_columns = periods.drop(*PERIOD_KEY).columns
        return enriched.select(
            *period_columns,
            "kind",
            *TICK_COLUMNS,
            *BOOK_VALUE_COLUMNS,
            *TRADE_VALUE_COLUMNS,
        )


def rank_periods(targets: DataFrame) -> DataFrame:
    """Rank labelled periods by descending ``mean_target``, with ``period_rank`` starting at 1."""
    labels = targets.distinct().dropna(subset=["target"])
    means = labels.groupBy(*PERIOD_KEY).agg(F.avg("target").alias("mean_target"))
    sort_keys = [F.round("mean_target", 12).desc(), *PERIOD_KEY]
    ranked, _ = add_global_row_number(means, sort_keys, "period_rank", distinct=True)
    return ranked.select(F.col("period_rank").cast("int"), "mean_target", *PERIOD_KEY)


def select_periods(
    targets: DataFrame, k: int, time_ids: Sequence[int] = ()
) -> DataFrame:
    """Select the given periods, or else the ``k`` most volatile. Rank is null if unlabelled."""
    ranked = rank_periods(targets)
    if not time_ids:
        return ranked.filter(F.col("period_rank") <= k)
    requested = create_small_dataframe(
        targets.sparkSession, zip(set(time_ids)), "time_id long"
    )
    return requested.join(ranked, PERIOD_KEY, "left")
