"""Test that period extraction skips row groups that do not contain the requested periods."""

from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quotevane import cli
from quotevane.jobs.period_extracts import PERIOD_BLOOM_FILTER_OPTIONS, TickStore
from quotevane.schemas import BOOK_VALUE_COLUMNS, TRADE_SCHEMA
from tests.compare import run_sql
from tests.made_up import table
from tests.measures import measured
from tests.settings import settings


def test_bloom_filters_skip_row_groups_that_min_max_stats_cannot(spark, tmp_path):
    # Each stock has every 16th period, so each has a row group whose min/max covers the queried one.
    key_exprs = (
        "id AS seq",
        "id % 16 AS stock_id",
        "id % 1600 AS time_id",
        "0 AS seconds_in_bucket",
    )
    book_df = (
        spark.range(64_000)
        .selectExpr(*key_exprs)
        .withColumns(dict.fromkeys(BOOK_VALUE_COLUMNS, F.lit(1)))
    )
    with patch.dict(
        PERIOD_BLOOM_FILTER_OPTIONS, {"parquet.block.row.count.limit": 1_000}
    ):
        store = TickStore(spark, str(tmp_path))
        store.load(book_df, table(spark, TRADE_SCHEMA, []))

    footers = [pq.read_metadata(path) for path in tmp_path.glob("book/**/*.parquet")]
    time_id_stats = [
        f.row_group(i).column(1).statistics
        for f in footers
        for i in range(f.num_row_groups)
    ]
    assert (
        len(time_id_stats) == 64
        and sum(stats.min <= 601 <= stats.max for stats in time_id_stats) == 16
    )

    def count_rows_read(bloom_enabled):
        with settings(spark, {"parquet.filter.bloom.enabled": bloom_enabled}):
            extract_df = store.extract(table(spark, "time_id long", [(601,)]))
            with measured(spark) as metrics:
                assert {row.seq for row in extract_df.collect()} == set(
                    range(601, 64_000, 1_600)
                )
        return metrics.rows_read

    assert (count_rows_read(False), count_rows_read(True)) == (16_000, 1_000)


def test_cli_extracts_requested_time_ids(spark, odd_dir, tmp_path):
    options = ["--time-ids", "0", "77", "0", "123", "--output", str(tmp_path / "out")]
    cli.main(["query", "extract_turbulent_periods", odd_dir, *options])
    actual = (
        spark.read.parquet(str(tmp_path / "out")).filter("kind = 'trade'").collect()
    )
    expected = run_sql("FROM trade_train WHERE time_id IN (0, 77)", odd_dir)[
        "seq"
    ].to_pylist()
    assert sorted(row.seq for row in actual) == sorted(expected)
    assert len({row.period_rank for row in actual} - {None}) == 2
