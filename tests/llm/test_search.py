"""Tests for top-k vector search, checked against all-pairs scoring."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotevane.llm import queries_sql
from quotevane.llm.__main__ import main
from quotevane.llm.search import (
    MultiResolutionBlock,
    SearchConfig,
    segment_statistics,
    survivors,
    top_k,
)
from quotevane.llm.vectors import quantise
from tests.compare import assert_same_rows, run_sql
from tests.llm.made_up import with_clashing_columns
from tests.made_up import table
from tests.measures import measured

SCORE_FUNCTIONS = {
    "inner_product": lambda x, y: x @ y,
    "euclidean": lambda x, y: -(x - y) @ (x - y),
}


def create_vectors_df(spark, element_type, rows):
    return with_clashing_columns(
        table(spark, f"vec_id long, embedding array<{element_type}>", rows)
    )


def test_lower_bounds_tighten_and_never_exceed_distance():
    x, y = np.random.default_rng(1).normal(size=(2, 500, 37))
    bounds = [
        np.square(segment_statistics(x, length) - segment_statistics(y, length)).sum(
            axis=1
        )
        for length in (16, 4, 2)
    ]
    assert (np.diff([*bounds, np.square(x - y).sum(axis=1)], axis=0) >= -1e-9).all()


def test_coarsest_level_prunes_most_smooth_vectors():
    walks = np.random.default_rng(2).normal(size=(2_000, 64)).cumsum(axis=1)
    ids = np.arange(2_000)
    fifth_best_scores = np.sort(-np.square(walks[:20, None] - walks).sum(axis=2))[:, -6]
    config = SearchConfig(metric="euclidean", segment_lengths=(16,))
    blocks = MultiResolutionBlock(
        ids[:20], walks[:20], config, True
    ), MultiResolutionBlock(ids, walks, config, False)
    unpruned, _ = survivors(*blocks, slice(0, 2_000), fifth_best_scores)
    assert 20 * 5 <= len(unpruned) < 0.05 * 20 * 2_000


@pytest.mark.parametrize("metric", SCORE_FUNCTIONS)
@pytest.mark.parametrize("number", ["long", "double"])
def test_multi_pass_blocked_search_with_pruning_matches_brute_force(
    spark, metric, number
):
    values = np.random.default_rng(3).integers(-2, 3, (1_500, 7)).cumsum(axis=1)
    values[::3] = values[0]
    values = values if number == "long" else values / 4
    expected = []
    for query_id in range(0, 1_500, 50):
        scores = [
            (-SCORE_FUNCTIONS[metric](values[query_id], vector), n)
            for n, vector in enumerate(values)
        ]
        nearest = sorted(pair for pair in scores if pair[1] != query_id)[:5]
        expected += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(nearest, 1)
        ]
    df = create_vectors_df(spark, number, enumerate(values.tolist()))
    config = SearchConfig(metric=metric, first_wave=40, block_values=7 * 600)
    assert sorted(top_k(df.filter("vec_id % 50 = 0"), df, config).collect()) == expected


def test_shuffle_size_scales_linearly_with_many_blocks_on_both_sides(spark):
    def measure_shuffle_bytes(n_rows):
        values = np.random.default_rng(4).integers(-99, 99, (n_rows, 32))
        df = create_vectors_df(spark, "long", enumerate(values.tolist()))
        config = SearchConfig(first_wave=100, block_values=32 * 100)
        with measured(spark) as metrics:
            assert top_k(df.filter("vec_id % 5 = 0"), df, config).count() == n_rows
        return metrics.shuffled_bytes

    assert measure_shuffle_bytes(6_000) < 4.5 * measure_shuffle_bytes(1_500)


def test_results_are_unchanged_when_long_vector_shrinks_blocks(spark):
    df = create_vectors_df(
        spark, "long", [(0, [1] * 500), *((n, [n % 7, -n]) for n in range(1, 12))]
    )
    large_block_rows, small_block_rows = (
        top_k(df, df, SearchConfig(block_values=n)).collect() for n in (10**6, 1_500)
    )
    assert len(large_block_rows) == 12 * 5 and sorted(small_block_rows) == sorted(
        large_block_rows
    )


def test_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, [2.0]),
        (2, []),
        (3, [0.5, 1.0, 9.0]),
    ]
    rows += [
        (4, None),
        (5, [None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (None, [1.0]),
        (8, [1e30]),
    ]
    df = create_vectors_df(spark, "float", rows).withColumn(
        "embedding", quantise(F.col("embedding"), 256)
    )
    query_df = df.filter("vec_id IN (0, 4, 6)")
    config = SearchConfig(k=9)
    assert sorted(top_k(query_df, df, config).collect()) == [
        (0, 1, 8, 2**63 - 1),
        (0, 2, 1, 256 * 512),
        (0, 3, 3, 256 * 128 - 256),
        (0, 4, 2, 0),
    ]
    assert (
        top_k(query_df, query_df, replace(config, exclude_own_id=False)).first().score
        == 256**2 + 1
    )
    for input_dfs in [(query_df, query_df), (query_df, df.limit(0)), (df.limit(0), df)]:
        assert top_k(*input_dfs).collect() == []


def test_nearest_embeddings_cli_output_matches_sql(spark, large_dir, tmp_path):
    main(["nearest_embeddings", large_dir, "--output", str(tmp_path / "out")])
    result_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(result_df, run_sql(queries_sql.NEAREST_EMBEDDINGS, large_dir))
