"""Streaming ingestion of order book snapshots into a table partitioned by stock."""

from pyspark.sql import DataFrame, SparkSession

from quotevane.functions import quotes
from quotevane.operators.copies import find_duplicate_keys
from quotevane.operators.joins import split_by_bloom_filter
from quotevane.runtime import checkpoint
from quotevane.schemas import BOOK_SCHEMA, PERIOD_KEY, STOCK_KEY
from quotevane.sources.folders import repartition_by_stock
from quotevane.sources.required import require_seq
from quotevane.sources.stored import StoredTable
from quotevane.streaming.base import StreamJob
from quotevane.streaming.history import HistoryTable

_DEDUP_KEY = [*PERIOD_KEY, "seq"]


class BookIngest(StreamJob):
    """Appends deduplicated snapshots, with ``wap`` and ``bas``, to ``stock_id=N`` partitions.

    Redelivered snapshots are detected, regardless of age, by looking up their period and ``seq``
    in a separate key-only history table, so the book itself is never searched. A batch is rejected
    if any snapshot is missing its ``seq``.
    """

    schema = BOOK_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._book = StoredTable(spark, f"{folder}/book", partition_by=STOCK_KEY)
        self._seen = HistoryTable(spark, f"{folder}/seen", then="seq")

    def process(self, batch: DataFrame, batch_id: str) -> None:
        if not self._book.just_wrote(batch_id):
            new_df = repartition_by_stock(
                self._unseen(require_seq(batch)), sized_like=batch
            )
            price_columns = {"wap": quotes.pooled_wap(), "bas": quotes.bid_ask_spread()}
            # Add the price columns last to keep them out of the shuffle and sort.
            self._book.append(new_df.withColumns(price_columns), batch_id)
        self._seen.add(
            self._book.read([self._book.latest()]).select(*_DEDUP_KEY), batch_id
        )

    def read(self) -> DataFrame:
        return self._book.read()

    def _unseen(self, batch: DataFrame) -> DataFrame:
        """Return the new snapshots, deduplicated. Only candidate duplicates are shuffled."""
        seen_keys = batch.select("seq").limit(0)
        if self._seen.exists():
            seen_keys = checkpoint(
                self._seen.rows_of(batch.select(*_DEDUP_KEY)).select("seq")
            )
        duplicate_keys = find_duplicate_keys(batch, ["seq"]).unionByName(seen_keys)
        candidates_df, new_df = split_by_bloom_filter(batch, duplicate_keys, ["seq"])
        return new_df.unionByName(
            candidates_df.dropDuplicates(["seq"]).join(seen_keys, "seq", "left_anti")
        )
