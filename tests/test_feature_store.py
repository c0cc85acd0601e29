"""Tests for shuffle-free features from a bucketed book and incremental feature store syncs."""

import os
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from quotevane import cli
from quotevane.jobs.feature_store import FeatureStore
from quotevane.operators.baselines import bucket_volatilities
from quotevane.operators.features import book_features
from quotevane.operators.statistics import quote_stats, trade_stats
from quotevane.runtime import MAX_GROUP_ROWS
from quotevane.schemas import BOOK_SCHEMA, BUCKET_KEY, FEATURES, PERIOD_KEY, TICK_ORDER
from quotevane.sources.bucketed import BucketedBook, BucketedTrades
from quotevane.sources.folders import read_stock_partitions
from quotevane.sources.tables import TableReader
from tests.compare import assert_same_rows
from tests.made_up import (
    book,
    generate_edge_case_tables,
    make_snapshot,
    write_parquet_file,
)
from tests.measures import measured
from tests.settings import settings
from tests.stops import get_parquet_mtimes, stopped_at_write


def write_stock_partitions(output_dir, rows, file_name="part-0.parquet"):
    for stock_id, stock_rows in groupby(
        sorted(rows, key=lambda row: row[1]), lambda row: row[1]
    ):
        write_parquet_file(
            output_dir / f"stock_id={stock_id}" / file_name, BOOK_SCHEMA, stock_rows
        )


def collect_changes(report_df):
    return {
        row.stock_id: row.action for row in report_df.collect() if row.action != "kept"
    }


def test_only_skewed_buckets_are_shuffled_and_split_across_tasks(spark, tmp_path):
    regular_ticks = [
        (n, max(0, n % 8 - 4), n % 301, n % 600, 1 + n % 7 / 100) for n in range(8_000)
    ]
    skewed_ticks = [
        (n, 1, 150, n % 600, 1 + n % 11 / 100) for n in range(8_000, 12_000)
    ]
    conf = {MAX_GROUP_ROWS: 500, "spark.sql.adaptive.coalescePartitions.enabled": False}
    for scenario, ticks in {
        "calm": regular_ticks,
        "a hot one": regular_ticks + skewed_ticks,
    }.items():
        book_df = book(spark, *ticks)
        with settings(spark, conf):
            BucketedBook(spark, str(tmp_path / scenario)).replace(book_df)
            # Drop the catalog entry to simulate a new session that has only the table's files.
            (table_dir,) = (tmp_path / scenario / "ordinary").iterdir()
            spark.sql(f"DROP TABLE {table_dir.name}")
            bucketed_book = BucketedBook(spark, str(tmp_path / scenario))
            with measured(spark) as metrics:
                bucketed_book.summaries().collect()
        assert (
            metrics.shuffled_rows == 0
            if scenario == "calm"
            else 0 < metrics.most_rows_in_a_task < 1_000
        )
        assert_same_rows(
            bucketed_book.features().select(*BUCKET_KEY, *FEATURES),
            book_features(book_df),
        )
        assert_same_rows(bucketed_book.read(), book_df)

    largest_stock_tables = [
        pq.ParquetFile(path).read() for path in table_dir.glob("stock_id=0/*.parquet")
    ]
    sort_keys = [(col_name, "ascending") for col_name in (*PERIOD_KEY, *TICK_ORDER)]
    assert len(largest_stock_tables) > 2 and all(
        t.equals(t.sort_by(sort_keys)) for t in largest_stock_tables
    )


@pytest.mark.parametrize("any_hot", [False, True], ids=["calm", "hot"])
def test_bucketed_volatilities_and_statistics_match_unbucketed(
    spark, odd_dir, tmp_path, any_hot
):
    book_df = TableReader(spark, odd_dir).book()
    trades_df = TableReader(spark, odd_dir).trades()
    bucketed_book = BucketedBook(spark, str(tmp_path / "book"))
    bucketed_trades = BucketedTrades(spark, str(tmp_path / "trades"))
    with settings(spark, {MAX_GROUP_ROWS: 8} if any_hot else {}):
        bucketed_book.replace(book_df)
        bucketed_trades.replace(trades_df)
        with measured(spark) as metrics:
            report_dfs = (
                bucketed_book.volatilities(),
                bucketed_book.statistics(),
                bucketed_trades.statistics(),
            )
            results = [report_df.toArrow() for report_df in report_dfs]
    assert (metrics.shuffled_rows > 0) == any_hot
    expected_dfs = (
        bucket_volatilities(book_df),
        quote_stats(book_df),
        trade_stats(trades_df, "n_trades"),
    )
    for result, expected_df in zip(results, expected_dfs):
        assert_same_rows(result, expected_df)


def test_sync_applies_added_modified_and_deleted_files_after_failures(spark, tmp_path):
    rows = generate_edge_case_tables()["book_train"]
    source_dir = tmp_path / "book"
    work_dir = tmp_path / "work"
    store = FeatureStore(spark, str(work_dir))
    write_stock_partitions(source_dir, rows)
    write_stock_partitions(
        source_dir, [make_snapshot(50_000, 5, 0, 1, 1.0)], "extra.parquet"
    )
    cli.main(["sync", str(source_dir), str(work_dir)])
    initial_mtimes = get_parquet_mtimes(work_dir)
    assert (
        collect_changes(store.sync(str(source_dir))) == {}
        and get_parquet_mtimes(work_dir) == initial_mtimes
    )

    write_stock_partitions(
        source_dir,
        [row for row in rows if row[1] == 2][:-9]
        + [make_snapshot(50_001, 4, 0, 1, 1.0)],
    )
    write_stock_partitions(
        source_dir, [make_snapshot(50_002, 3, 0, 1, 1.0)], "extra.parquet"
    )
    for relative_path in ("stock_id=5/extra.parquet", "stock_id=8/part-0.parquet"):
        (source_dir / relative_path).unlink()
    for fail_at in (1, 3):
        with stopped_at_write(fail_at):
            FeatureStore(spark, str(work_dir)).sync(str(source_dir))
    assert store.book().count() == len(rows) + 1

    report_df = store.sync(str(source_dir))
    assert collect_changes(report_df) == {
        2: "rebuilt",
        3: "rebuilt",
        4: "added",
        5: "rebuilt",
        8: "removed",
    }
    source_df = read_stock_partitions(spark, str(source_dir), BOOK_SCHEMA)
    assert_same_rows(store.book(), source_df)
    assert_same_rows(store.features(), book_features(source_df))
    assert initial_mtimes.items() <= get_parquet_mtimes(work_dir).items()
    written_dirs = {
        path.parent.name
        for path in get_parquet_mtimes(work_dir).keys() - initial_mtimes.keys()
    }
    assert {name for name in written_dirs if "stock" in name} == {
        f"stock_id={n}" for n in (2, 3, 4, 5)
    }


def test_sync_by_contents_detects_change_with_same_name_size_and_mtime(spark, tmp_path):
    source_dir = tmp_path / "book"
    store = FeatureStore(spark, str(tmp_path / "work"))
    path = source_dir / "stock_id=0" / "part-0.parquet"
    file_sizes = set()
    for second, action in [(1, "added"), (2, "rebuilt")]:
        write_stock_partitions(source_dir, [make_snapshot(1, 0, 0, second, 1.0)])
        os.utime(path, (1_000, 1_000))
        file_sizes.add(path.stat().st_size)
        assert collect_changes(store.sync(str(source_dir), by_contents=True)) == {
            0: action
        }
    assert len(file_sizes) == 1


def test_sync_raises_on_missing_source_dir(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        FeatureStore(spark, str(tmp_path)).sync(str(tmp_path / "mistyped"))
