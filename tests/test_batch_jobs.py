"""Tests for jobs that persist tables: output reuse, incremental writes and failure recovery."""

import logging

import pytest

from quotevane.jobs.feature_tables import build_in_batches
from quotevane.jobs.live_features import LiveFeatures
from quotevane.jobs.quarantine import ValidatedTicks
from quotevane.jobs.stored_book import StoredBook
from quotevane.jobs.stored_labels import StoredLabels, quarantine_table
from quotevane.jobs.submission import write_submission
from quotevane.operators.features import book_features
from quotevane.plans import (
    features,
    features_sql,
    inputs_sql,
    quality,
    revisions,
    revisions_sql,
)
from quotevane.runtime import MAX_BROADCAST_ROWS
from quotevane.schemas import BUCKET_KEY, SUBMISSION_SCHEMA
from quotevane.sources.stored import StoredTable
from quotevane.sources.tables import TableReader
from tests.compare import assert_same_rows, run_sql
from tests.made_up import book, table
from tests.settings import settings
from tests.stops import get_parquet_mtimes, stopped_at_write


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            features.training_table, features_sql.TRAINING_TABLE, id="training"
        ),
        pytest.param(features.scoring_table, features_sql.SCORING_TABLE, id="scoring"),
    ],
)
def test_feature_table_is_rebuilt_reused_and_refreshed(
    spark, odd_dir, empty_dir, tmp_path, caplog, job, statement
):
    output_dir = str(tmp_path)
    expected = run_sql(statement, odd_dir)
    with stopped_at_write(1):
        job(spark, empty_dir, output_dir)
    assert_same_rows(job(spark, odd_dir, output_dir), expected)

    with caplog.at_level(logging.INFO, logger="quotevane"):
        assert_same_rows(job(spark, f"{tmp_path}/no-inputs", output_dir), expected)
    n_spreads = expected.num_rows - expected["bas"].null_count
    assert f"Reused {output_dir}: {expected.num_rows} rows" in caplog.text
    assert f" bas={n_spreads}," in caplog.text

    assert job(spark, empty_dir, output_dir, refresh=True).isEmpty()


def test_restart_builds_only_uncommitted_batches(spark, odd_dir, tmp_path):
    reader = TableReader(spark, odd_dir)
    output_dir = str(tmp_path)
    with stopped_at_write(2):
        build_in_batches(reader.targets(), reader.book(), output_dir, n_batches=3)
    (first_commit,) = StoredTable(spark, output_dir).commits()

    result_df = build_in_batches(
        reader.targets(), reader.book(), output_dir, n_batches=2
    )
    expected_df = book_features(reader.book()).join(
        reader.targets(), "stock_id", "left_semi"
    )
    assert_same_rows(result_df, expected_df)
    commits = StoredTable(spark, output_dir).commits()
    assert len(commits) == 3 and commits[0] == first_commit

    mtimes_before = get_parquet_mtimes(tmp_path)
    build_in_batches(reader.targets(), reader.book(), output_dir)
    assert get_parquet_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(
    ("job", "ticks"),
    [
        (quality.validate_book, TableReader.raw_book),
        (quality.validate_trades, TableReader.raw_trades),
        (quality.filter_price_spikes, TableReader.raw_book),
    ],
)
def test_every_tick_is_accepted_or_quarantined_unmodified(
    spark, odd_dir, tmp_path, job, ticks
):
    job(spark, odd_dir, str(tmp_path))
    store = ValidatedTicks(spark, str(tmp_path))
    combined_df = store.sound().unionByName(
        store.quarantined().drop("reason", "copies")
    )
    assert_same_rows(combined_df, ticks(TableReader(spark, odd_dir)).distinct())
    assert not combined_df.filter(f"isnan({combined_df.columns[4]})").isEmpty()


@pytest.mark.parametrize(
    ("job", "statement", "stop_at"),
    [
        pytest.param(
            revisions.merge_late_snapshots, revisions_sql.MERGED_BOOK, 2, id="book"
        ),
        pytest.param(
            revisions.refresh_features, revisions_sql.MERGED_BOOK_FEATURES, 2, id="nine"
        ),
        pytest.param(
            revisions.merge_label_files, revisions_sql.MERGED_LABELS, 3, id="labels"
        ),
    ],
)
def test_merge_is_restartable_and_idempotent(
    spark, odd_dir, tmp_path, job, statement, stop_at
):
    with stopped_at_write(stop_at):
        job(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            job(spark, odd_dir, str(tmp_path)), run_sql(statement, odd_dir)
        )


def test_upsert_writes_only_affected_stock_partitions(spark, tmp_path):
    stored_book = StoredBook(spark, str(tmp_path))
    stored_book.load(
        book(spark, (1, 0, 0, 0, 1.0), (2, 1, 0, 0, 1.0), (3, 2, 0, 0, 1.0))
    )
    mtimes_before = get_parquet_mtimes(tmp_path / "rows")
    stored_book.upsert(book(spark, (3, 1, 9, 0, None)))
    stored_book.upsert(book(spark, (4, 1, 9, 0, 1.0)))

    mtimes_after = get_parquet_mtimes(tmp_path / "rows")
    assert mtimes_before.items() <= mtimes_after.items()
    assert {path.parent.name for path in mtimes_after.keys() - mtimes_before} == {
        "stock_id=1"
    }
    assert sorted(stored_book.read().select("seq", "stock_id", "origin").collect()) == [
        (1, 0, "kept"),
        (2, 1, "kept"),
        (3, 1, "replaced"),
        (4, 1, "inserted"),
    ]


def test_merge_skips_unaffected_partitions_with_low_broadcast_limit(
    spark, odd_dir, tmp_path
):
    with settings(spark, {MAX_BROADCAST_ROWS: 2}):
        merged_df = revisions.merge_late_snapshots(spark, odd_dir, str(tmp_path))
    assert_same_rows(merged_df, run_sql(revisions_sql.MERGED_BOOK, odd_dir))
    expected_partitions = run_sql(
        "SELECT DISTINCT 'stock_id=' || stock_id FROM book_late", odd_dir
    )
    rewritten_partitions = {
        path.name for path in tmp_path.glob("rows/commit=1/stock_id=*")
    }
    assert rewritten_partitions == set(expected_partitions[0].to_pylist())
    assert len(rewritten_partitions) < len(
        list(tmp_path.glob("rows/commit=0/stock_id=*"))
    )


def test_merge_rejects_snapshots_with_null_seq(spark, tmp_path):
    valid_df = book(spark, (1, 0, 0, 0, 1.0))
    null_seq_df = book(spark, (None, 0, 0, 1, 1.0))
    stored_book = StoredBook(spark, f"{tmp_path}/book")
    live_features = LiveFeatures(spark, f"{tmp_path}/live")
    with pytest.raises(ValueError, match="by seq"):
        stored_book.load(null_seq_df)
    stored_book.load(valid_df)
    with pytest.raises(ValueError, match="by seq"):
        stored_book.upsert(null_seq_df)
    for base_df, late_df in [(valid_df, null_seq_df), (null_seq_df, valid_df)]:
        with pytest.raises(ValueError, match="by seq"):
            live_features.apply_delivery(base_df, late_df)


def test_late_snapshot_rewrites_only_affected_buckets(spark, tmp_path):
    mid_prices = {1: 1.0, 2: 1.1, 3: None, 4: 1.2, 5: 1.3}
    base_df = book(
        spark, *((t, 0, t, 0, mid) for t, mid in mid_prices.items()), (9, 1, 2, 0, 1.0)
    )
    late_df = book(spark, (20, 0, 2, 30, 1.5))
    live_features = LiveFeatures(spark, str(tmp_path))
    live_features.load(base_df)
    live_features.apply_delivery(base_df, late_df)

    assert_same_rows(live_features.read(), book_features(base_df.union(late_df)))
    stored_table = StoredTable(spark, str(tmp_path))
    upserted_df = stored_table.read(stored_table.commits()[1:]).select(*BUCKET_KEY)
    assert sorted(upserted_df.collect()) == [(0, 2), (0, 4)]


def test_features_stay_consistent_with_book_across_upserts(spark, odd_dir, tmp_path):
    reader = TableReader(spark, odd_dir)
    stored_book = StoredBook(spark, str(tmp_path / "book"))
    live_features = LiveFeatures(spark, str(tmp_path / "features"), count_copies=False)
    stored_book.load(reader.book())
    live_features.load(stored_book.read())
    rollback_df = reader.book().filter("stock_id IN (1, 55)")
    for updates_df in (reader.late_book(), rollback_df):
        live_features.apply_delivery(stored_book.read(), updates_df)
        stored_book.upsert(updates_df)
        assert_same_rows(live_features.read(), book_features(stored_book.read()))


def test_label_merge_is_independent_of_file_order(spark, odd_dir, tmp_path):
    reader = TableReader(spark, odd_dir)
    stored_labels = StoredLabels(spark, str(tmp_path))
    stored_labels.load(reader.targets())
    lines_df = reader.label_lines()
    for predicate in (
        "file_name = 'also_good.csv'",
        "file_name <> 'also_good.csv'",
        "line_no < 9",
    ):
        stored_labels.apply_delivery(lines_df.filter(predicate))

    assert_same_rows(
        stored_labels.read(), run_sql(revisions_sql.MERGED_LABELS, odd_dir)
    )
    rejected_sql = f"""
        SELECT target_lines.*, status
        FROM target_lines JOIN ({inputs_sql.PARSED_LABEL_LINES}) USING (line_id)
        WHERE status <> 'ok'"""
    quarantined_df = quarantine_table(spark, stored_labels.quarantine_path).read()
    assert_same_rows(quarantined_df, run_sql(rejected_sql, odd_dir))


def test_submission_has_header_and_two_columns(spark, tmp_path):
    predictions_df = table(
        spark, "target double, extra int, row_id string", [(0.25, 1, "0-4")]
    )
    write_submission(
        predictions_df, predictions_df, str(tmp_path / "out"), single_file=True
    )
    (part_file,) = (tmp_path / "out").glob("*.csv")
    assert part_file.read_text() == "row_id,target\n0-4,0.25\n"


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([("a", 1.0)], id="missing"),
        pytest.param([("a", 1.0), ("b", 1.0), ("b", 1.0)], id="doubled"),
        pytest.param([("a", 1.0), ("b", 1.0), ("c", 1.0)], id="unasked"),
        pytest.param([("a", 1.0), ("b", float("nan"))], id="not finite"),
    ],
)
def test_invalid_submission_raises(spark, tmp_path, rows):
    keys_df = table(spark, "row_id string", [("a",), ("b",)])
    with pytest.raises(ValueError, match="one prediction per key"):
        write_submission(
            table(spark, SUBMISSION_SCHEMA, rows), keys_df, str(tmp_path / "out")
        )
