"""Bucketed book and trade tables that support repeated per-bucket aggregation without a shuffle.

Stocks are concatenated and split into *chunks* (the ``lot`` column) of whole buckets, with similar,
bounded sizes. Each stock's partition directory has one time-sorted file per chunk that it spans.
Files are written with ``bucketBy`` on the chunk id, so Spark knows at read time that all ticks of a
bucket are in one task. Each task reads one chunk, so a large stock is spread over many tasks.

Hot buckets would skew the chunks. They are detected once, at write time, and stored separately in
files with arbitrary boundaries, from which they are read in slices.

Spark keeps bucketing metadata only in its catalog. The files are therefore registered as an
external table, which later sessions re-register automatically.
"""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotevane.operators.baselines import bucket_volatilities
from quotevane.operators.features import link_buckets, summarise_buckets
from quotevane.operators.groups import Groups, groups_from_sizes, assume_hot_groups
from quotevane.operators.joins import union_all
from quotevane.operators.statistics import quote_stats, trade_stats
from quotevane.runtime import checkpoint, get_max_group_rows
from quotevane.schemas import (
    BOOK_SCHEMA,
    BUCKET_KEY,
    PERIOD_KEY,
    STOCK_KEY,
    TICK_ORDER,
    TRADE_SCHEMA,
)
from quotevane.sources import files
from quotevane.sources.folders import repartition_by_stock
from quotevane.sources.lots import LOT_ROWS, split_into_chunks
from quotevane.sources.stored import StoredTable

_CHUNK_COLUMN = "lot"
_TIME_ORDER = [*PERIOD_KEY, *TICK_ORDER]


class BucketedTicks:
    """A bucketed tick table, duplicates included, with up to about ``lot_rows`` rows per task."""

    kind: str
    schema: StructType

    def __init__(self, spark: SparkSession, path: str, lot_rows: int = LOT_ROWS):
        self._spark, self._lot_rows = spark, lot_rows
        self._ordinary_path = files.to_absolute_path(spark, f"{path}/ordinary")
        # The hot table is written last, so its commit also names the completed non-hot table.
        self._hot = StoredTable(spark, f"{path}/hot", partition_by=STOCK_KEY)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._hot.exists()

    def replace(self, ticks: DataFrame) -> None:
        """Replace the table's contents with ``ticks``. Non-hot buckets are shuffled only here."""
        ticks, sizes = ticks.select(*self.schema.names), checkpoint(
            ticks.groupBy(*BUCKET_KEY).count()
        )
        ticks_by_is_hot = {
            groups.all_hot: df
            for df, groups in groups_from_sizes(sizes, BUCKET_KEY).split(ticks)
        }
        non_hot_ticks, hot_ticks = (
            ticks_by_is_hot.get(is_hot, ticks.limit(0)) for is_hot in (False, True)
        )
        table_name = f"quotevane_{self.kind}_{uuid.uuid4().hex}"
        non_hot_sizes = sizes.filter(F.col("count") <= get_max_group_rows(self._spark))
        n_tasks = self._write_in_lots(non_hot_ticks, non_hot_sizes, table_name)
        metadata = {
            "table": table_name,
            "n_tasks": n_tasks,
            "any_hot": any(ticks_by_is_hot),
        }
        self._hot.replace(repartition_by_stock(hot_ticks), **metadata)

    def parts(self) -> list[tuple[DataFrame, Groups]]:
        """Return the non-hot ticks and any hot ticks, each with the grouping for operators."""
        if not self.exists():
            raise FileNotFoundError(f"no finished write in {self._hot.path}")
        metadata = self._hot.latest().notes
        parts = [
            (
                self._declared(metadata["table"], metadata["n_tasks"]),
                Groups([_CHUNK_COLUMN, *BUCKET_KEY]),
            )
        ]
        if metadata["any_hot"]:
            parts.append((self._hot.read(), assume_hot_groups(BUCKET_KEY)))
        return parts

    def read(self) -> DataFrame:
        """Read all ticks."""
        return union_all(df for df, _ in self.parts()).select(*self.schema.names)

    def per_bucket(self, operator: Callable[..., DataFrame]) -> DataFrame:
        """Apply an operator that takes ticks and ``buckets``, in one scan with no count job."""
        return union_all(
            operator(df, buckets=groups).drop(_CHUNK_COLUMN)
            for df, groups in self.parts()
        )

    def _write_in_lots(
        self, ticks: DataFrame, sizes: DataFrame, table_name: str
    ) -> int:
        """Write the non-hot ticks in chunks and return the number of tasks that will read them."""
        chunked_ticks, n_tasks = split_into_chunks(
            ticks, sizes, self._lot_rows, _CHUNK_COLUMN
        )
        # repartition uses the same hash as bucketBy, so each chunk is written by a single task.
        writer = chunked_ticks.repartition(n_tasks, _CHUNK_COLUMN).write.partitionBy(
            *STOCK_KEY
        )
        writer.bucketBy(n_tasks, _CHUNK_COLUMN).sortBy(*_TIME_ORDER).saveAsTable(
            table_name, "parquet", path=f"{self._ordinary_path}/{table_name}"
        )
        return n_tasks

    def _declared(self, table_name: str, n_tasks: int) -> DataFrame:
        if not self._spark.catalog.tableExists(table_name):
            self._spark.sql(
                f"""CREATE TABLE {table_name} ({self.schema.toDDL()}, {_CHUNK_COLUMN} INT) USING parquet
                PARTITIONED BY (stock_id) CLUSTERED BY ({_CHUNK_COLUMN})
                SORTED BY ({", ".join(_TIME_ORDER)}) INTO {n_tasks} BUCKETS LOCATION :path""",
                {"path": f"{self._ordinary_path}/{table_name}"},
            )
            self._spark.catalog.recoverPartitions(table_name)
        return self._spark.table(table_name)


class BucketedBook(BucketedTicks):
    """A bucketed table of order-book snapshots."""

    kind, schema = "book", BOOK_SCHEMA

    def summaries(self) -> DataFrame:
        """Return the per-bucket aggregates needed to compute the features."""
        return self.per_bucket(summarise_buckets)

    def features(self) -> DataFrame:
        """Return each bucket's summary with its nine features."""
        return link_buckets(self.summaries())

    def volatilities(self) -> DataFrame:
        """Return each bucket's volatilities, used by the naive and blended forecasts."""
        return self.per_bucket(bucket_volatilities)

    def statistics(self) -> DataFrame:
        """Return the twelve bid and ask price statistics for each bucket."""
        return self.per_bucket(quote_stats)


class BucketedTrades(BucketedTicks):
    """A bucketed table of trades."""

    kind, schema = "trades", TRADE_SCHEMA

    def statistics(self) -> DataFrame:
        """Return each bucket's fourteen trade statistics, plus its trade count as ``n_trades``."""
        return self.per_bucket(partial(trade_stats, count_as="n_trades"))
