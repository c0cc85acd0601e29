"""Tests that user-defined functions receive each bucket in order, for any output shape or size."""

import random
from itertools import accumulate, groupby

import pytest

from quotevane.operators.bucket_functions import (
    aggregate_buckets,
    expand_buckets,
    transform_buckets,
)
from quotevane.operators.price_paths import price_marks, second_grid
from quotevane.runtime import MAX_GROUP_ROWS
from tests.made_up import book, table
from tests.measures import measured
from tests.settings import settings

SMALL_BATCH_CONF = {
    MAX_GROUP_ROWS: 40,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}


@pytest.fixture(scope="module")
def rows():
    """Unordered ticks with tied seconds, duplicates and one bucket holding a third of the rows."""
    rng = random.Random(1)
    ticks = [(n % 5, n % 13, rng.randrange(9), n, rng.random()) for n in range(600)]
    ticks += [(9, 0, rng.randrange(9), n, rng.random()) for n in range(600, 900)]
    ticks += ticks[::50] + ticks[-1:] * 60
    return rng.sample(ticks, len(ticks))


@pytest.fixture
def ticks(spark, rows):
    schema = (
        "stock_id long, time_id long, seconds_in_bucket int, seq long, price double"
    )
    with settings(spark, SMALL_BATCH_CONF):
        yield table(spark, schema, rows)


def group_by_bucket(rows):
    return {
        bucket: list(group)
        for bucket, group in groupby(sorted(rows), lambda row: row[:2])
    }


def test_stateful_transform_matches_sequential_reference(ticks, rows):
    def compute_decaying_max(batch, level):
        levels = []
        for price in batch["price"].to_pylist():
            levels.append(level := price if level is None else max(price, 0.9 * level))
        return {"level": levels}, level

    expected = []
    for bucket_rows in group_by_bucket(rows).values():
        levels = accumulate(
            (row[-1] for row in bucket_rows),
            lambda level, price: max(price, 0.9 * level),
        )
        expected += [(*row, level) for row, level in zip(bucket_rows, levels)]
    assert sorted(
        transform_buckets(ticks, compute_decaying_max, "level double").collect()
    ) == sorted(expected)


@pytest.mark.parametrize("distinct", [False, True])
def test_only_skewed_buckets_are_split_into_bounded_batches(ticks, rows, distinct):
    def record_batches(batch, batches):
        batches = [*(batches or []), batch["seq"].to_pylist()]
        return {"pieces": batches}, batches

    actual = aggregate_buckets(
        ticks, record_batches, "pieces array<array<long>>", distinct
    ).collect()
    expected = group_by_bucket(set(rows) if distinct else rows)
    assert sorted(row[:2] for row in actual) == list(expected)
    for *bucket, batches in actual:
        assert sum(batches, []) == [row[3] for row in expected[tuple(bucket)]]
        assert (len(batches) > 1) == (bucket == [9, 0]) and max(
            map(len, batches)
        ) < 40 + 7


def test_expand_buckets_allows_any_number_of_output_rows(ticks, rows):
    def emit_stock_id_range(batch, emitted):
        return {"n": [] if emitted else range(batch["stock_id"][0].as_py())}, True

    expected = [
        (*bucket, n) for bucket in group_by_bucket(rows) for n in range(bucket[0])
    ]
    assert (
        sorted(expand_buckets(ticks, emit_stock_id_range, "n int").collect())
        == expected
    )


def test_transform_rejects_column_collision_and_length_mismatch(ticks):
    with pytest.raises(ValueError, match="already has the columns price"):
        transform_buckets(ticks, None, "price double")
    with pytest.raises(Exception, match="got 0 values for"):
        transform_buckets(
            ticks, lambda batch, state: ({"x": []}, state), "x int"
        ).collect()


def test_price_marks_are_relative_to_previous_mark_not_previous_tick(spark):
    mid_prices = [1.0, 1.0006, 1.0012, None, 1.0018, 0.99, 0.9905]
    marks_df = price_marks(
        book(spark, *((n, 0, 0, 10 * n, mid) for n, mid in enumerate(mid_prices)))
    )
    actual = marks_df.select("seq", "mark_no", "seconds_waited").collect()
    assert sorted(actual) == [(0, 0, None), (2, 1, 20), (5, 2, 30)]


def test_second_grid_forward_fills_and_backfills_first_price(spark):
    ticks = [
        (1, 0, 0, 2, 9.0),
        (2, 0, 0, 2, 2.0),
        (3, 0, 0, 5, None),
        (4, 0, 0, 598, 3.0),
    ]
    (grid,) = second_grid(
        book(spark, *ticks, (5, 0, 0, 600, 7.0), (6, 0, 1, -1, 7.0))
    ).collect()
    assert grid[:4] == (0, 0, 2, 2) and grid.waps == pytest.approx(
        [2.0] * 598 + [3.0] * 2
    )


def test_second_grid_bounds_rows_per_task_on_large_input(spark):
    book_df = book(spark, *((n, 0, n // 4, n % 4, 1.0) for n in range(20_000)))
    with settings(spark, {MAX_GROUP_ROWS: 200}):
        grid_df = second_grid(book_df)
        with measured(spark) as metrics:
            observed_counts = grid_df.select("n_observed").collect()
    assert observed_counts == [(4,)] * 5_000 and metrics.most_rows_in_a_task < 1_500
