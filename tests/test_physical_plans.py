"""Test the physical plan properties that let the queries scale."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from quotevane.operators.features import summarise_buckets
from quotevane.operators.groups import find_groups
from quotevane.operators.joins import filter_by_listed_ids, join_lookup
from quotevane.operators.order_flow import bucket_flows
from quotevane.operators.spikes import flag_spikes
from quotevane.plans import (
    baselines,
    exploration,
    market,
    microstructure,
    quality,
    returns,
)
from quotevane.runtime import checkpoint
from quotevane.schemas import BOOK_SCHEMA
from quotevane.sources.folders import read_stock_partitions, write_stock_folders
from quotevane.sources.tables import TableReader
from tests.settings import TIGHT_LIMITS, settings


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        baselines.naive_forecast,
        baselines.blended_forecast,
        returns.log_return_table,
        returns.volatility_row_table,
        exploration.bucket_drilldown,
        exploration.quote_stats,
        exploration.trade_stats,
        microstructure.price_bars,
        microstructure.time_weighted_spread,
        microstructure.trade_quote_match,
        microstructure.trade_volatility,
        microstructure.window_volatility,
        quality.arrival_order_audit,
    ],
)
def test_tick_queries_shuffle_once_without_python_udfs(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    assert steps(plan, "Exchange") == 1
    assert not re.search("Join|Python|Pandas|SinglePartition", plan)


def test_all_features_share_one_scan_shuffle_and_sort(spark, small_dir, plan_of):
    plan = plan_of(summarise_buckets(TableReader(spark, small_dir).book()))
    assert [steps(plan, name) for name in ("Scan", "Exchange", "Sort", "Window")] == [
        1,
        1,
        1,
        1,
    ]


@pytest.mark.parametrize("operator", [flag_spikes, bucket_flows])
def test_deduplication_adds_no_extra_shuffle(spark, small_dir, plan_of, operator):
    assert (
        steps(plan_of(operator(TableReader(spark, small_dir).book())), "Exchange") == 1
    )


def test_pair_moments_are_partially_aggregated_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(market.stock_correlations(spark, small_dir))
    assert steps(plan, "Window") == 0 and "partial_sum(co_scatter" in plan


@pytest.mark.parametrize("one_file_per_stock", [False, True])
def test_writing_one_file_per_stock_skips_sort(
    spark, small_dir, plan_of, one_file_per_stock
):
    with patch.object(DataFrameWriter, "parquet", autospec=True) as mock_write:
        write_stock_folders(
            TableReader(spark, small_dir).book(), "unused", one_file_per_stock
        )
    assert steps(plan_of(mock_write.call_args.args[0]._df), "Sort") == (
        not one_file_per_stock
    )


@pytest.mark.parametrize("query", [returns.order_snapshots, returns.quote_log_changes])
def test_hot_bucket_detection_does_not_rescan_input(spark, small_dir, query):
    with patch(
        "quotevane.operators.returns.find_groups", wraps=find_groups
    ) as find_groups_spy:
        query(spark, small_dir)
    assert not any(call.args[0].inputFiles() for call in find_groups_spy.call_args_list)


def test_bucketed_book_needs_no_shuffle(spark, small_dir, plan_of):
    book_df = TableReader(spark, small_dir).book()
    book_df.write.bucketBy(4, "stock_id", "time_id").saveAsTable("bucketed_book")
    assert (
        steps(plan_of(summarise_buckets(spark.table("bucketed_book"))), "Exchange") == 0
    )


def test_bucket_filter_is_pushed_down_to_every_scan(spark, small_dir, plan_of):
    plan = plan_of(exploration.bucket_lookup(spark, small_dir))
    assert plan.count("EqualTo(stock_id,0), EqualTo(time_id,5)") == 3


def test_unused_columns_are_pruned(spark, small_dir, plan_of):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)", plan_of(exploration.quote_stats(spark, small_dir))
    )
    assert "size" not in read_schema and "seq" not in read_schema


def test_unlisted_stock_partitions_are_pruned(spark, odd_dir, tmp_path, plan_of):
    root = str(tmp_path / "book")
    write_stock_folders(TableReader(spark, odd_dir).book(), root)
    stock_ids_df = spark.range(2).toDF("stock_id")
    plan = plan_of(
        filter_by_listed_ids(
            read_stock_partitions(spark, root, BOOK_SCHEMA), stock_ids_df, "stock_id"
        )
    )
    assert re.search(r"PartitionFilters: \[stock_id#\w+ IN \(0,1\)\]", plan)


def test_worst_forecasts_applies_group_limit_before_shuffle(spark, small_dir, plan_of):
    assert (
        steps(plan_of(baselines.worst_forecasts(spark, small_dir)), "WindowGroupLimit")
        == 2
    )


@pytest.mark.parametrize(("n_rows", "broadcasts"), [(9, 1), (10, 0)])
def test_lookup_table_is_broadcast_only_within_limit(
    spark, plan_of, n_rows, broadcasts
):
    with settings(spark, TIGHT_LIMITS):
        joined_df = join_lookup(
            spark.range(50), spark.range(n_rows).withColumn("x", F.lit(1)), ["id"]
        )
        assert steps(plan_of(joined_df), "BroadcastExchange") == broadcasts


def test_effects_iterations_do_not_reshuffle_labels(spark, small_dir, plan_of):
    plans = []

    def record_plan(df):
        plans.append(plan_of(df))
        return checkpoint(df)

    with patch.multiple(
        "quotevane.models.effects", checkpoint=record_plan, _LABELS_PER_TASK=50
    ):
        market.stock_and_period_effects(spark, small_dir)
    _, *later_plans = [plan for plan in plans if steps(plan, "Window")]
    assert len(later_plans) > 1
    for plan in later_plans:
        assert not re.search(r"hashpartitioning\(time_id.*ENSURE_REQUIREMENTS", plan)
