"""A persisted order book that supports upserts of late and corrected snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotevane.operators.copies import find_duplicate_keys
from quotevane.operators.joins import split_by_bloom_filter, union_all
from quotevane.runtime import checkpoint
from quotevane.schemas import STOCK_KEY
from quotevane.sources.folders import repartition_by_stock
from quotevane.sources.indexed import IndexedTable
from quotevane.sources.required import require_seq


class StoredBook:
    """An order book partitioned by ``stock_id``, with one row per ``seq`` and its ``origin``.

    The origin is ``kept`` for a row from the initial load, ``replaced`` for a correction of one and
    ``inserted`` for a row seen only in later batches. An upsert writes new partitions for all
    affected stocks and leaves the others unchanged. The new partitions are committed atomically,
    so an interrupted write never loses or duplicates a row.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = IndexedTable(spark, path, "stock_id", partition_by=STOCK_KEY)

    def load(self, book: DataFrame) -> None:
        """Deduplicate and write ``book``, unless the initial load has already completed."""
        if not self._table.exists():
            duplicate_keys = find_duplicate_keys(require_seq(book), ["seq"])
            possible_duplicates, unique = split_by_bloom_filter(
                book, duplicate_keys, ["seq"]
            )
            deduplicated = repartition_by_stock(
                unique.unionByName(possible_duplicates.distinct()), sized_like=book
            )
            self._table.append(
                deduplicated.withColumn("origin", F.lit("kept")), "first load"
            )

    def read(self) -> DataFrame:
        """Return the book, using the latest version of each stock's partition."""
        return self._table.read()

    def upsert(self, updates: DataFrame) -> None:
        """Upsert late snapshots, replacing any stored row with the same ``seq``."""
        updates = checkpoint(require_seq(updates).distinct())
        # A correction may move a snapshot to another stock, so match on seq across all stocks.
        existing_keys = self.read().select("seq", *STOCK_KEY, "origin")
        outdated = checkpoint(existing_keys.join(updates, "seq", "left_semi"))
        affected_stocks = checkpoint(
            union_all([updates, outdated]).select(*STOCK_KEY).distinct()
        )

        origin = F.when(F.col("origin") != "inserted", "replaced").otherwise("inserted")
        incoming = updates.join(outdated.drop(*STOCK_KEY), "seq", "left").withColumn(
            "origin", origin
        )
        stored = self._table.read_for(affected_stocks)
        merged = stored.join(outdated, "seq", "left_anti").unionByName(incoming)
        repartitioned = repartition_by_stock(
            merged, sized_like=union_all([stored, updates])
        )
        self._table.replace_keys(affected_stocks, repartitioned)
