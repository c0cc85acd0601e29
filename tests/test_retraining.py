"""Test that a retrained model is promoted only if it scores better, even after an interruption."""

import math

from pyspark.sql import functions as F

from quotevane.jobs.live_features import LiveFeatures
from quotevane.jobs.retraining import ModelRegistry, retrain
from quotevane.jobs.stored_book import StoredBook
from quotevane.models.learners import BoostingParams, fit_boosting, predict
from quotevane.operators.features import build_scoring_rows
from quotevane.plans.features_sql import ORDERED_SPLIT
from quotevane.plans.revisions_sql import MERGED_BOOK_FEATURES, MERGED_LABELS
from quotevane.schemas import FEATURES, SUBMISSION_SCHEMA
from quotevane.sources.csv_files import read_csv
from quotevane.sources.tables import TableReader
from tests.compare import assert_same_rows, run_sql
from tests.made_up import (
    book,
    label_lines,
    generate_edge_case_tables,
    make_snapshot,
    write_tables,
)
from tests.measures import measured
from tests.stops import stopped_at_write

TINY_BOOSTING_PARAMS = BoostingParams(
    trees=2, depth=2, learning_rate=0.3, min_leaf_rows=1
)


def create_constant_target_df(spark, target):
    return spark.range(2).withColumns(
        dict.fromkeys(["target", *FEATURES], F.lit(target))
    )


def test_only_strictly_better_model_is_promoted(spark, tmp_path):
    def make_trainer(constant_target):
        return lambda: fit_boosting(
            create_constant_target_df(spark, constant_target), TINY_BOOSTING_PARAMS
        )

    registry = ModelRegistry(spark, str(tmp_path))
    holdout_df = create_constant_target_df(spark, 2.0)
    registry.start_with(make_trainer(1.0))
    with stopped_at_write(1):
        registry.challenge("better", make_trainer(1.5), holdout_df)
    assert predict(registry.serving(), holdout_df).first().prediction == 1.0

    registry.challenge("tie", make_trainer(3.0), holdout_df)
    registry.challenge(
        "nothing to judge by", make_trainer(2.0), create_constant_target_df(spark, 0.0)
    )
    registry.challenge("better", make_trainer(1.5), holdout_df)
    decisions = [
        (d.old_rmspe, d.new_rmspe, d.promoted) for d in registry.decisions()[1:]
    ]
    assert decisions == [(0.5, 0.5, False), (None, None, False), (0.5, 0.25, True)]
    assert predict(registry.serving(), holdout_df).first().prediction == 1.5

    rerun_row = registry.challenge("better", make_trainer(math.nan), holdout_df).first()
    assert (rerun_row.old_prediction, rerun_row.new_prediction, rerun_row.promoted) == (
        1.0,
        1.5,
        True,
    )


def test_retraining_resumes_and_writes_submission_with_serving_model(
    spark, odd_dir, tmp_path
):
    reader = TableReader(spark, odd_dir)
    work_dir = str(tmp_path)
    with stopped_at_write(3):
        retrain(reader, work_dir, TINY_BOOSTING_PARAMS)
    result = retrain(reader, work_dir, TINY_BOOSTING_PARAMS)

    feature_exprs = ", ".join(f"coalesce({name}, -999)" for name in FEATURES)
    updated_holdout_sql = f"""
        SELECT stock_id, time_id, target, [{feature_exprs}] AS features
        FROM ({MERGED_LABELS}) LEFT JOIN ({MERGED_BOOK_FEATURES}) USING (stock_id, time_id)
        WHERE target IS NOT NULL AND [stock_id, time_id] > (
            SELECT max([stock_id, time_id]) FROM ({ORDERED_SPLIT}) WHERE split = 'train')"""
    assert_same_rows(
        result.select(result.columns[:4]), run_sql(updated_holdout_sql, odd_dir)
    )

    serving_model = ModelRegistry(spark, f"{work_dir}/models").serving()
    expected = predict(
        serving_model, build_scoring_rows(reader.scoring_keys(), reader.book("test"))
    )
    (submission_path,) = tmp_path.glob("submissions/*/submission.csv")
    assert_same_rows(
        read_csv(spark, str(submission_path), SUBMISSION_SCHEMA),
        expected.select("row_id", F.col("prediction").alias("target")),
    )
    assert_same_rows(retrain(reader, work_dir, TINY_BOOSTING_PARAMS), result)


def test_retraining_is_incremental_and_idempotent_per_delivery(
    spark, odd_dir, tmp_path
):
    base_tables = generate_edge_case_tables()
    work_dir = tmp_path / "work"
    # The first delivery also adds a snapshot to this bucket.
    late_rows = [make_snapshot(30_000, 3, 9, 31, 1.05)]
    revised_labels = [
        f"{stock_id},{time_id},0.5"
        for stock_id, time_id, _ in set(base_tables["targets"])
    ]
    lines = label_lines(
        {"later.csv": ["stock_id,time_id,target", *revised_labels]}, first_id=1_000
    )
    second_delivery = {"book_late": late_rows, "target_lines": lines}
    second_dir = write_tables(tmp_path / "second", base_tables | second_delivery)
    combined_dir = write_tables(
        tmp_path / "both",
        base_tables | {"book_late": base_tables["book_late"] + late_rows},
    )

    def retrain_and_average(data_dir):
        comparison_df = retrain(
            TableReader(spark, data_dir), str(work_dir), TINY_BOOSTING_PARAMS
        )
        return comparison_df.agg(F.avg("new_prediction")).first()[0]

    assert retrain_and_average(odd_dir) < 0.05 and retrain_and_average(second_dir) > 0.4
    _, first_decision, second_decision = ModelRegistry(
        spark, f"{work_dir}/models"
    ).decisions()
    assert (
        second_decision.promoted
        and second_decision.old_model == first_decision.serving_model
    )
    features_df = LiveFeatures(spark, f"{work_dir}/features").read()
    assert_same_rows(features_df, run_sql(MERGED_BOOK_FEATURES, combined_dir))

    paths_before = set(work_dir.rglob("*"))
    assert retrain_and_average(odd_dir) < 0.05
    assert set(work_dir.rglob("*")) == paths_before


def test_initial_book_load_shuffles_once(spark, tmp_path):
    ticks = [(i, i % 2, i % 7, i % 600, 2 + math.sin(i)) for i in range(20_000)]
    book_df = book(spark, *ticks, *ticks[::200])
    stored_book = StoredBook(spark, str(tmp_path))
    with measured(spark) as baseline_metrics:
        book_df.repartition("stock_id").toArrow()
    with measured(spark) as load_metrics:
        stored_book.load(book_df)
    assert (
        stored_book.read().count() == 20_000
        and load_metrics.shuffled_bytes < 1.5 * baseline_metrics.shuffled_bytes
    )
