"""Tests that streaming jobs match batch results regardless of micro-batch boundaries or crashes."""

import random
from collections import defaultdict
from pathlib import Path
from unittest.mock import patch

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.types import StructType

from quotevane.models.learners import BoostingParams, fit_boosting, predict
from quotevane.operators.features import build_scoring_rows, build_training_rows
from quotevane.plans import streams_sql
from quotevane.schemas import BOOK_SCHEMA, BUCKET_KEY, TARGET_SCHEMA, TRADE_SCHEMA
from quotevane.sources.tables import TableReader
from quotevane.streaming.feeds import Feed, replay
from quotevane.streaming.history import PAGE_ROWS, HistoryTable
from quotevane.streaming.ingest import BookIngest
from quotevane.streaming.scoring import ModelScoringStream
from quotevane.streaming.summaries import (
    BookFeatureStream,
    ForecastErrorStream,
    NaiveForecastStream,
    TradeStatsStream,
)
from tests.compare import assert_same_rows, run_sql
from tests.made_up import (
    TABLE_SCHEMAS,
    book,
    generate_edge_case_tables,
    make_snapshot,
    table,
    write_parquet_file,
)
from tests.measures import measured
from tests.settings import TIGHT_LIMITS, settings
from tests.stops import stopped_at_write


def run_stream_with_crash(job_factory, table_name, feed_dir, stop_at):
    """Stream a table's randomly ordered rows in three batches, crashing during the second."""
    rows = generate_edge_case_tables()[table_name]
    schema = TABLE_SCHEMAS[table_name]
    feed = Feed(str(feed_dir), files_per_batch=1)
    write_parquet_file(feed_dir / "first.parquet", schema, rows[0::3])
    job_factory().catch_up(feed)
    write_parquet_file(feed_dir / "second.parquet", schema, rows[1::3])
    with stopped_at_write(stop_at):
        job_factory().catch_up(feed)
    write_parquet_file(feed_dir / "third.parquet", schema, rows[2::3])
    return job_factory().catch_up(feed)


@pytest.mark.parametrize(
    ("job", "table_name", "statement", "stop_at"),
    [
        (BookIngest, "book_train", streams_sql.INGESTED_BOOK, 1),
        (BookIngest, "book_train", streams_sql.INGESTED_BOOK, 2),
        (NaiveForecastStream, "book_test", streams_sql.TEST_FORECASTS, 1),
        (BookFeatureStream, "book_test", streams_sql.TEST_FEATURES, 3),
        (TradeStatsStream, "trade_test", streams_sql.TEST_TRADE_STATS, 2),
    ],
    ids=["ingest", "ingest index", "forecasts", "features", "trade stats"],
)
def test_stream_resumes_after_crash(
    spark, odd_dir, tmp_path, job, table_name, statement, stop_at
):
    result_df = run_stream_with_crash(
        lambda: job(spark, str(tmp_path / "job")),
        table_name,
        tmp_path / "feed",
        stop_at,
    )
    assert_same_rows(result_df, run_sql(statement, odd_dir))


def test_labels_are_counted_once_across_batches_and_restarts(spark, odd_dir, tmp_path):
    def create_job():
        job = ForecastErrorStream(spark, str(tmp_path / "job"))
        job.prepare(TableReader(spark, odd_dir).book())
        return job

    result_df = run_stream_with_crash(
        create_job, "targets", tmp_path / "feed", stop_at=3
    )
    assert_same_rows(result_df, run_sql(streams_sql.ERROR_BY_PERIOD, odd_dir))


def test_scoring_reuses_saved_model_across_restarts(spark, odd_dir, tmp_path):
    tables = TableReader(spark, odd_dir)
    fitted_models = []

    def fit_model():
        train_df = build_training_rows(tables.targets().dropna(), tables.book())
        fitted_models.append(
            fit_boosting(train_df, BoostingParams(trees=3, depth=3, learning_rate=0.3))
        )
        return fitted_models[-1]

    def create_job():
        job = ModelScoringStream(spark, str(tmp_path / "job"))
        job.prepare(fit_model, tables.book("test"))
        return job

    result_df = run_stream_with_crash(
        create_job, "scoring_keys", tmp_path / "feed", stop_at=1
    )
    (model,) = fitted_models
    expected_df = predict(
        model, build_scoring_rows(tables.scoring_keys(), tables.book("test"))
    )
    assert sorted(result_df.collect()) == sorted(
        expected_df.select("row_id", "prediction").collect()
    )


@pytest.mark.parametrize(
    "job_type", [BookIngest, NaiveForecastStream, BookFeatureStream]
)
def test_batch_processing_is_idempotent(spark, tmp_path, job_type):
    job = job_type(spark, str(tmp_path))
    batch_df = book(spark, (1, 0, 0, 0, 1.0), (2, 0, 0, 1, 2.0))
    job.process(batch_df, "the batch")
    first_result = job.read().toArrow()
    job.process(batch_df, "the batch")
    assert_same_rows(job.read(), first_result)


def test_late_invalid_snapshot_retracts_forecast(spark, tmp_path):
    job = NaiveForecastStream(spark, str(tmp_path / "job"))
    feed_dir = tmp_path / "feed"
    write_parquet_file(
        feed_dir / "a.parquet",
        BOOK_SCHEMA,
        [make_snapshot(1, 0, 0, 0, 1), make_snapshot(2, 0, 0, 9, 2)],
    )
    query = job.start(Feed(str(feed_dir), poll_interval="100 milliseconds"))
    try:
        query.processAllAvailable()
        assert job.read().count() == 1
        write_parquet_file(
            tmp_path / "b.parquet", BOOK_SCHEMA, [make_snapshot(3, 0, 0, 5, None)]
        )
        (feed_dir / "b.parquet").hardlink_to(tmp_path / "b.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.catch_up(Feed(str(feed_dir))).isEmpty()


def count_rows_in_opened_files(action):
    """Run an action, and count the rows in the stored tick and label files that it opens."""
    read_parquet = DataFrameReader.parquet
    with patch.object(
        DataFrameReader, "parquet", autospec=True, side_effect=read_parquet
    ) as read_spy:
        action()
    paths = {Path(path) for call in read_spy.call_args_list for path in call.args[1:]}
    opened_files = {
        file
        for path in paths
        for file in [path, *path.rglob("*.parquet")]
        if file.is_file()
    }
    return sum(
        ds.dataset(file).count_rows() for file in opened_files if "rows" in file.parts
    )


def test_history_lookup_reads_only_affected_periods(spark, tmp_path):
    history = HistoryTable(spark, str(tmp_path))
    affected_rows = []
    history.complete_groups(book(spark, (1, 0, 1, 0, 1.0)), "a", BUCKET_KEY)
    history.complete_groups(
        book(spark, (2, 0, 2, 0, 1.0), (3, 1, 2, 0, 1.0)), "b", BUCKET_KEY
    )
    late_df = book(spark, (4, 0, 2, 5, 1.0))
    n_opened_rows = count_rows_in_opened_files(
        lambda: affected_rows.extend(
            history.complete_groups(late_df, "c", BUCKET_KEY).collect()
        )
    )
    assert sorted(row.seq for row in affected_rows) == [2, 4]
    assert n_opened_rows == 3


def test_history_lookup_handles_overlapping_batches_with_many_periods(spark, tmp_path):
    history = HistoryTable(spark, str(tmp_path))
    with settings(spark, TIGHT_LIMITS):
        for start in (0, 20, 39):
            batch_df = book(
                spark, *((100 * start + n, 0, start + n, 0, 1.0) for n in range(20))
            )
            affected_df = history.complete_groups(batch_df, f"from {start}", BUCKET_KEY)
        assert sorted(row.time_id for row in affected_df.collect()) == [
            39,
            *range(39, 59),
        ]


@pytest.mark.parametrize(
    "job_type",
    [
        BookIngest,
        NaiveForecastStream,
        BookFeatureStream,
        TradeStatsStream,
        ForecastErrorStream,
    ],
)
def test_large_batches_of_disjoint_random_periods_do_not_rescan_history(
    spark, tmp_path, job_type
):
    make_row = {
        BOOK_SCHEMA: lambda time_id: make_snapshot(time_id, 0, time_id, 0, 1.0),
        TRADE_SCHEMA: lambda time_id: (time_id, 0, time_id, 0, 1.0, 1, 1),
        TARGET_SCHEMA: lambda time_id: (0, time_id, 0.1),
    }[job_type.schema]
    job = job_type(spark, str(tmp_path))
    time_ids = random.Random(1).sample(range(10**9), 6_000)
    if job_type is ForecastErrorStream:
        job.prepare(book(spark, (1, 0, -1, 0, 1.0), (2, 0, -1, 1, 1.1)))

    def process_and_count_opened_rows(batch_id):
        batch_df = table(spark, job.schema, map(make_row, time_ids[batch_id::5]))
        return count_rows_in_opened_files(
            lambda: job.process(batch_df, f"batch {batch_id}")
        )

    rows_per_batch = 1_200
    assert list(map(process_and_count_opened_rows, range(5))) == [rows_per_batch] * 5


def test_read_amplification_is_bounded_with_late_rows(spark, tmp_path):
    rng, batches = random.Random(2), defaultdict(list)
    time_ids = rng.sample(range(10**9), 100)
    for seq in range(100_000):
        on_time_batch_id = seq // 10_000
        batch_id = (
            rng.randint(on_time_batch_id, 9)
            if rng.random() < 0.01
            else on_time_batch_id
        )
        batches[batch_id].append((seq, seq % 50, time_ids[seq // 1_000]))

    history, delivered_rows = HistoryTable(spark, str(tmp_path)), []
    for batch_id, rows in sorted(batches.items()):
        delivered_rows += rows
        bucket_keys = {row[1:] for row in rows}
        affected_rows = [row for row in delivered_rows if row[1:] in bucket_keys]
        batch_df = table(spark, "seq long, stock_id long, time_id long", rows)
        history.add(batch_df, f"batch {batch_id}")
        with measured(spark) as metrics:
            result_df = history.complete_groups(
                batch_df, f"batch {batch_id}", BUCKET_KEY
            )
        assert sorted(result_df.collect()) == sorted(affected_rows)
        # The current batch is read twice; subtract those reads to bound reads of earlier batches.
        assert metrics.rows_read - 2 * len(rows) <= 8 * (len(affected_rows) - len(rows))


def test_ingest_deduplicates_without_full_book_scan(spark, tmp_path):
    job = BookIngest(spark, str(tmp_path))
    ticks = [(n, n % 4, n // 500, 0, 1.0) for n in range(40_000)]
    job.process(book(spark, *ticks), "first")
    with measured(spark) as metrics:
        job.process(book(spark, *ticks[7::4_000], (40_000, 0, 3, 0, 1.0)), "resends")
    assert job.read().count() == 40_001
    assert metrics.rows_read < 11 * 3 * PAGE_ROWS


def test_ingested_snapshots_are_shuffled_once_and_stored_in_time_order(spark, tmp_path):
    rng = random.Random(5)
    job = BookIngest(spark, str(tmp_path))
    ticks = [
        (n, n % 2, n % 7, rng.randrange(600), 1 + rng.random()) for n in range(20_000)
    ]
    batch_df = book(spark, *ticks, *ticks[::200])
    with measured(spark) as baseline_metrics:
        batch_df.repartition("stock_id").toArrow()
    with measured(spark) as metrics:
        job.process(batch_df, "first")
    assert (
        job.read().count() == 20_000
        and metrics.shuffled_bytes < 1.6 * baseline_metrics.shuffled_bytes
    )

    stored_parts = [
        ds.dataset(path).to_table() for path in tmp_path.glob("book/**/*.parquet")
    ]
    sort_keys = [
        (name, "ascending") for name in ("time_id", "seconds_in_bucket", "seq")
    ]
    assert stored_parts and all(
        part.equals(part.sort_by(sort_keys)) for part in stored_parts
    )


def test_ingest_raises_on_snapshots_without_seq(spark, tmp_path):
    rows = [make_snapshot(None, 0, 0, second, 1.0)[1:] for second in range(3)]
    write_parquet_file(
        tmp_path / "feed" / "a.parquet", StructType(BOOK_SCHEMA.fields[1:]), rows
    )
    job = BookIngest(spark, str(tmp_path / "job"))
    with pytest.raises(Exception, match="by seq, but 3 have none"):
        job.catch_up(Feed(str(tmp_path / "feed")))
    assert not list(tmp_path.glob("job/book/**/*.parquet"))


def test_stream_fails_if_feed_file_is_missing_a_column(spark, tmp_path):
    rows = [make_snapshot(1, 0, 0, 0, 1.0)[:-1]]
    write_parquet_file(
        tmp_path / "feed" / "a.parquet", StructType(BOOK_SCHEMA.fields[:-1]), rows
    )
    with pytest.raises(Exception, match="lacks the column ask_size2"):
        NaiveForecastStream(spark, str(tmp_path / "job")).catch_up(
            Feed(str(tmp_path / "feed"))
        )


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        pytest.param(BookIngest, streams_sql.INGESTED_BOOK, id="ingest"),
        pytest.param(BookFeatureStream, streams_sql.TEST_FEATURES, id="features"),
    ],
)
def test_empty_feed_returns_empty_table(
    spark, empty_dir, tmp_path, job_type, statement
):
    (tmp_path / "feed").mkdir()
    job = job_type(spark, str(tmp_path / "job"))
    feed = Feed(str(tmp_path / "feed"))
    assert_same_rows(job.catch_up(feed), run_sql(statement, empty_dir))
    write_parquet_file(
        tmp_path / "feed" / "a.parquet", BOOK_SCHEMA, [make_snapshot(1, 0, 0, 0, 1.0)]
    )
    assert job.catch_up(feed).count() == 1


def test_replay_produces_multiple_micro_batches(spark, small_dir, tmp_path):
    trades_df = TableReader(spark, small_dir).trades("test")
    query = TradeStatsStream(spark, str(tmp_path)).start(
        replay(trades_df, str(tmp_path / "feed"))
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
