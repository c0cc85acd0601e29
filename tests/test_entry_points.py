"""End-to-end tests for the forecast pipeline and the CLI."""

import logging
from unittest.mock import Mock

import pytest

from quotevane import cli
from quotevane.jobs.export import ensure_market_data, export_market_data
from quotevane.jobs.forecast import load_latest_run, run_forecast
from quotevane.models.learners import BoostingParams
from quotevane.plans import common_sql, exploration_sql, streams_sql
from quotevane.runtime import new_work_dir, get_shared_dir
from quotevane.schemas import FEATURES, SPLITS
from quotevane.sources.stored import StoredTable
from quotevane.sources.tables import TableReader
from quotevane.streaming.summaries import TradeStatsStream
from tests.compare import assert_same_rows, run_sql
from tests.stops import get_parquet_mtimes, stopped_at_write

TINY_MODELS = {
    "deep": BoostingParams(3, 3, 0.3, min_leaf_rows=1),
    "light": BoostingParams(3, 2, 0.1),
}


def test_forecast_rerun_needs_only_stored_features(spark, odd_dir, tmp_path, caplog):
    reader = TableReader(spark, odd_dir)
    work_dir = str(tmp_path / "work")
    market_data = export_market_data(
        reader, str(tmp_path / "data"), books=SPLITS, listings=SPLITS
    )
    with caplog.at_level(logging.INFO, logger="quotevane"):
        first_run = run_forecast(
            spark, market_data.folder, work_dir, presets=TINY_MODELS, holdout_share=0.3
        )
    assert_same_rows(
        first_run.submission.select("row_id"), reader.scoring_keys().select("row_id")
    )
    assert all(
        f"Holdout of the {name} model: R2" in caplog.text for name in TINY_MODELS
    )
    assert spark.read.csv(f"{first_run.folder}/scores.csv", header=True).count() == 2
    importances_df = spark.read.csv(f"{first_run.folder}/importances.csv", header=True)
    assert set(importances_df.select("model", "feature").collect()) == {
        (name, feature) for name in TINY_MODELS for feature in FEATURES
    }
    saved_run = load_latest_run(spark, work_dir)
    assert all(
        saved_run.models[name].uid == model.uid
        for name, model in first_run.models.items()
    )
    assert saved_run.holdout.held_out.count() == first_run.scores.first().n_holdout

    second_run = run_forecast(
        spark, f"{tmp_path}/gone", work_dir, presets=TINY_MODELS, holdout_share=0.3
    )
    assert second_run.folder != first_run.folder
    assert_same_rows(second_run.submission, first_run.submission)


def test_export_is_reused_only_if_committed_with_all_requested_datasets(
    spark, odd_dir, tmp_path
):
    reader = TableReader(spark, odd_dir)
    output_dir = str(tmp_path)
    with stopped_at_write(1):
        ensure_market_data(reader, output_dir, listings=SPLITS)
    export = ensure_market_data(reader, output_dir, listings=SPLITS)
    assert export.folder == f"{output_dir}/attempt-1"
    assert ensure_market_data(reader, output_dir, listings=["test"]) == export
    assert ensure_market_data(reader, output_dir, books=["test"]) != export
    assert (
        ensure_market_data(
            TableReader(spark, export.folder), f"{output_dir}/unused", books=SPLITS
        )
        == export
    )


def test_forecast_rejects_unknown_submission_model(spark, tmp_path):
    with pytest.raises(ValueError, match="the models are deep, light"):
        run_forecast(spark, str(tmp_path), str(tmp_path), submit="linear")


def test_list_command_describes_each_query(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == cli.available_queries().keys()
    assert (
        descriptions["book_features"]
        == "The nine model features of every quoted bucket."
    )


def test_query_command_writes_to_output_path(spark, odd_dir, tmp_path):
    cli.main(["query", "target_stats", odd_dir, "--output", str(tmp_path / "out")])
    expected = run_sql(exploration_sql.TARGET_STATS, odd_dir)
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), expected)


@pytest.fixture(scope="module")
def delivery(spark, odd_dir, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("delivery")
    datasets = {"books": SPLITS, "trades": SPLITS, "listings": SPLITS}
    export_market_data(TableReader(spark, odd_dir), str(export_dir), **datasets)
    return export_dir


@pytest.mark.parametrize(
    ("arguments", "statement"),
    [
        (
            ["bucket_lookup", "--stock-id", "1", "--time-id", "0"],
            exploration_sql.ROWS_OF_ONE_BUCKET.replace(
                "0 AND time_id = 5", "1 AND time_id = 0"
            ),
        ),
        (
            ["naive_forecast", "--split", "test"],
            f"FROM {common_sql.naive_forecasts(common_sql.TEST_BOOK)}",
        ),
        (["target_stats"], exploration_sql.TARGET_STATS),
    ],
    ids=["bucket", "split", "labels"],
)
def test_query_command_accepts_options_and_exported_data(
    spark, odd_dir, delivery, tmp_path, arguments, statement
):
    cli.main(["query", *arguments, str(delivery), "--output", str(tmp_path / "out")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")), run_sql(statement, odd_dir)
    )


def test_explore_delivery_reads_source_in_place(spark, odd_dir, delivery, tmp_path):
    mtimes_before = get_parquet_mtimes(delivery)
    work_dir = tmp_path / "work"
    output_dir = str(tmp_path / "out")
    options = [
        "--folder",
        str(work_dir),
        "--split",
        "train",
        "--stock-id",
        "0",
        "--output",
        output_dir,
    ]
    cli.main(["query", "explore_delivery", str(delivery), *options])

    expected_sql = f"FROM ({exploration_sql.BUCKET_CATALOGUE}) WHERE split = 'train' AND stock_id = 0"
    assert_same_rows(spark.read.parquet(output_dir), run_sql(expected_sql, odd_dir))
    for name, statement in {
        "target_stats": exploration_sql.TARGET_STATS,
        "preview_inputs": exploration_sql.INPUT_PREVIEWS,
        "bucket_lookup": exploration_sql.ROWS_OF_ONE_BUCKET,
    }.items():
        report_df = StoredTable(spark, f"{work_dir}/reports/{name}").read()
        assert_same_rows(report_df, run_sql(statement, odd_dir))
    assert (
        get_parquet_mtimes(delivery) == mtimes_before
        and not (work_dir / "delivery").exists()
    )


def test_follow_command_processes_all_available_data(spark, odd_dir, tmp_path):
    feed_dir = str(tmp_path / "feed")
    work_dir = str(tmp_path / "work")
    TableReader(spark, odd_dir).as_stored("trade_test").write.parquet(feed_dir)
    cli.main(["follow", "trade-stats", feed_dir, work_dir])
    expected = run_sql(streams_sql.TEST_TRADE_STATS, odd_dir)
    assert_same_rows(TradeStatsStream(spark, work_dir).read(), expected)


def test_work_dirs_are_unique_and_under_shared_dir(spark):
    work_dirs = {new_work_dir(spark, "job") for _ in range(2)}
    assert len(work_dirs) == 2
    assert all(work_dir.startswith(get_shared_dir(spark)) for work_dir in work_dirs)


def make_stub_session(master, conf):
    """Create a mock SparkSession with no checkpoint directory set."""
    session = Mock(conf=conf)
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_session_requires_configured_shared_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert get_shared_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_dir(make_stub_session("yarn", {}))


def test_local_session_defaults_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert get_shared_dir(make_stub_session("local[2]", {})).startswith(str(tmp_path))
