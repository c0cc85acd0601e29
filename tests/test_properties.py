"""Property-based tests for invariants that hold for any order book."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotevane.operators.baselines import naive_forecast
from quotevane.operators.features import book_features
from quotevane.operators.returns import snapshot_measures
from quotevane.schemas import BOOK_PRICE_COLUMNS, BOOK_SCHEMA
from tests.compare import assert_same_rows
from tests.made_up import table

few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)

_price = st.floats(0.5, 2)
_size = st.integers(1, 2**40)
_snapshot = st.tuples(
    *[st.integers(0, 1)] * 2, st.integers(0, 4), *[_price] * 4, *[_size] * 4
)
books = st.lists(_snapshot, min_size=8, max_size=25).map(
    lambda rows: [(seq, *row) for seq, row in enumerate(rows)]
)


@few_examples
@given(rows=books, factor=st.floats(0.01, 100))
def test_volatility_is_invariant_to_price_scale(spark, rows, factor):
    book_df = table(spark, BOOK_SCHEMA, rows)
    scaled_df = book_df.withColumns(
        {name: F.col(name) * factor for name in BOOK_PRICE_COLUMNS}
    )
    assert_same_rows(naive_forecast(scaled_df), naive_forecast(book_df))


@few_examples
@given(rows=books)
def test_wap_is_within_quoted_price_range(spark, rows):
    for measures in snapshot_measures(table(spark, BOOK_SCHEMA, rows)).collect():
        prices = rows[measures.seq][4:8]
        for wap in (measures.wap1, measures.wap2):
            assert min(max(wap, min(prices)), max(prices)) == pytest.approx(wap)


@few_examples
@given(rows=books.flatmap(st.permutations))
def test_features_are_independent_of_row_order_and_other_stocks(spark, rows):
    single_stock_df = table(
        spark, BOOK_SCHEMA, sorted(row for row in rows if row[1] == 1)
    )
    all_features_df = book_features(table(spark, BOOK_SCHEMA, rows).repartition(3))
    assert_same_rows(
        all_features_df.filter("stock_id = 1"), book_features(single_stock_df)
    )
