"""Test that results stay correct when all executor state is lost between steps."""

import pytest

from quotevane.plans import exploration, exploration_sql, features, features_sql
from tests.compare import assert_same_rows, run_sql
from tests.settings import TIGHT_LIMITS, settings
from tests.stops import simulate_executor_loss, losing_executors


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(features.book_features, features_sql.BOOK_FEATURES, id="slices"),
        pytest.param(
            features.ordered_holdout_split, features_sql.ORDERED_SPLIT, id="copies"
        ),
        pytest.param(
            exploration.trade_stats, exploration_sql.TRADE_STATS, id="medians"
        ),
    ],
)
def test_executor_loss_after_every_checkpoint_preserves_results(
    spark, odd_dir, query, statement
):
    with settings(spark, TIGHT_LIMITS), losing_executors(spark):
        result = query(spark, odd_dir)
        for _ in range(2):
            assert_same_rows(result, run_sql(statement, odd_dir))
            simulate_executor_loss(spark)
