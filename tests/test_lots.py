"""Test that stored ticks are partitioned evenly across tasks, even when stock sizes are skewed."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from quotevane.jobs.feature_store import FeatureStore
from quotevane.jobs.layered_book import LayeredBook
from quotevane.sources import bucketed
from quotevane.sources.folders import repartition_by_stock, write_stock_folders
from tests.compare import assert_same_rows
from tests.made_up import book
from tests.measures import measured
from tests.settings import settings

N_ROWS = 24_000


@pytest.fixture
def ticks(spark):
    """Return single-snapshot buckets for one large stock and five small ones."""
    return book(spark, *((n, max(0, n % 12 - 6), n, 0, 1.0) for n in range(N_ROWS)))


def assert_balanced_tasks(output_dir, n_tasks):
    row_counts = [0] * n_tasks
    for path in output_dir.glob("**/ordinary/**/*.parquet"):
        # Spark appends the bucket ID to the file name.
        bucket_id = int(path.name.partition(".")[0].rpartition("_")[2])
        row_counts[bucket_id] += pq.read_metadata(path).num_rows
    assert sum(row_counts) == N_ROWS and max(row_counts) < 1.25 * N_ROWS / n_tasks


def test_sync_writes_book_in_balanced_tasks(spark, ticks, tmp_path):
    write_stock_folders(ticks, str(tmp_path / "delivery"))
    FeatureStore(spark, str(tmp_path / "store")).sync(str(tmp_path / "delivery"))
    assert_balanced_tasks(tmp_path, spark.sparkContext.defaultParallelism)


def test_bucketed_book_respects_target_partition_size(spark, ticks, tmp_path):
    bucketed.BucketedBook(spark, str(tmp_path), lot_rows=1_000).replace(ticks)
    assert_balanced_tasks(tmp_path, max(24, spark.sparkContext.defaultParallelism))


def test_bucketed_trades_respect_target_partition_size(spark, ticks, tmp_path):
    trades = ticks.selectExpr(
        "*", "bid_price1 AS price", "bid_size1 AS size", "1L AS order_count"
    )
    bucketed.BucketedTrades(spark, str(tmp_path), lot_rows=1_000).replace(trades)
    assert_balanced_tasks(tmp_path, max(24, spark.sparkContext.defaultParallelism))


def test_layer_is_written_in_balanced_tasks(spark, ticks, tmp_path):
    LayeredBook(spark, str(tmp_path)).load(ticks)
    assert_balanced_tasks(tmp_path, spark.sparkContext.defaultParallelism)


def test_large_stock_in_one_input_partition_is_written_by_multiple_tasks(
    spark, tmp_path
):
    ticks = spark.range(2_400_000, numPartitions=1).selectExpr(
        "id AS seq",
        "greatest(0, id % 24 - 20) AS stock_id",
        "id % 5003 AS time_id",
        "0 AS seconds_in_bucket",
    )
    with measured(spark) as metrics:
        write_stock_folders(ticks, str(tmp_path / "book"))
    assert metrics.most_rows_in_a_task < 1_000_000

    paths = list(tmp_path.glob("book/*/*.parquet"))
    periods_by_file = [
        pq.ParquetFile(path).read(["time_id"])["time_id"].to_pandas() for path in paths
    ]
    assert sum(map(len, periods_by_file)) == 2_400_000
    assert all(periods.is_monotonic_increasing for periods in periods_by_file)
    assert sum(periods.nunique() for periods in periods_by_file) == 4 * 5003
    assert len(paths) < 4 + max(3, spark.sparkContext.defaultParallelism)


def test_hot_bucket_in_one_partition_is_split_across_tasks(spark, tmp_path):
    ticks = spark.range(N_ROWS, numPartitions=8).selectExpr(
        "xxhash64(id) AS seq", "0 AS stock_id", "0 AS time_id", "0 AS seconds_in_bucket"
    )
    with (
        patch("quotevane.sources.folders.LOT_ROWS", N_ROWS // 8),
        settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}),
        measured(spark) as metrics,
    ):
        write_stock_folders(ticks, str(tmp_path / "book"))
    assert metrics.most_rows_in_a_task == N_ROWS // 8


@pytest.mark.usefixtures("both_paths")
def test_repartition_preserves_duplicates_null_keys_and_uncounted_stocks(spark):
    unique_df = spark.range(300).selectExpr(
        "id AS seq",
        "nullif(id % 13, 0) AS stock_id",
        "nullif(id % 7, 0) AS time_id",
        "0 AS seconds_in_bucket",
        "-id AS lot",
    )
    ticks = unique_df.union(unique_df)
    with patch("quotevane.sources.folders.LOT_ROWS", 50):
        repartitioned_df = repartition_by_stock(
            ticks, sized_like=ticks.where("NOT stock_id <=> 5")
        )
    assert repartitioned_df.dtypes == ticks.dtypes
    assert_same_rows(repartitioned_df, ticks)
