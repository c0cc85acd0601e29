"""Tests that split search runs on the executors, so histograms are not collected to the driver."""

from unittest.mock import patch

import numpy as np
import pytest

from quotevane.jobs.tree_export import fit_with_checkpoints
from quotevane.models import blocks
from quotevane.models.early_stopping import fit_with_early_stopping
from quotevane.models.fold_boosting import fit_folds
from quotevane.models.histogram_boosting import Booster
from quotevane.models.shapley import with_shapley_values
from quotevane.models.tree_growth import TreeBoostingParams
from tests.made_up import create_labelled_df
from tests.measures import measured

FEATURES = list("abcdefghi")
DEPTHWISE_PARAMS = TreeBoostingParams(2, 0.3, max_depth=5, penalty=1.0)
# Collecting the histograms for one model with these parameters would transfer 7 MB.
MAX_COLLECTED_BYTES = 3_000_000


@pytest.fixture
def rows(spark):
    """Yield a labelled DataFrame with two folds, capping task size so training uses four tasks."""
    rng = np.random.default_rng(3)
    feature_values = rng.integers(0, 12, (2_000, len(FEATURES)))
    targets = feature_values.sum(axis=1) + rng.normal(size=2_000)
    data = np.column_stack([feature_values, np.arange(2_000) % 2, targets])
    with patch("quotevane.models.learners._MAX_TASK_ROWS", 500):
        yield create_labelled_df(spark, data.tolist(), [*FEATURES, "fold"])


def test_cross_validation_does_not_collect_histograms(spark, rows):
    with measured(spark) as metrics:
        results = fit_folds(rows, {"deep": DEPTHWISE_PARAMS}, FEATURES)
    assert (
        len(results["deep"].errors) == 2
        and metrics.collected_bytes < MAX_COLLECTED_BYTES
    )


def test_multi_stage_histogram_aggregation_matches_single_stage(rows):
    booster = Booster(rows, FEATURES)
    single_stage_preds = (
        booster.fit(DEPTHWISE_PARAMS).predict(rows).toArrow()["prediction"]
    )
    with patch.object(blocks, "_FAN_IN", 2):
        multi_stage_preds = (
            booster.fit(DEPTHWISE_PARAMS).predict(rows).toArrow()["prediction"]
        )
    np.testing.assert_allclose(multi_stage_preds, single_stage_preds)


def test_early_stopping_does_not_collect_histograms(spark, rows):
    with measured(spark) as metrics:
        result = fit_with_early_stopping(
            Booster(rows, FEATURES), DEPTHWISE_PARAMS, rows.filter("fold = 0")
        )
    assert len(result.errors) == 2 and metrics.collected_bytes < MAX_COLLECTED_BYTES


def test_checkpointed_fit_does_not_collect_histograms(spark, rows, tmp_path):
    with measured(spark) as metrics:
        models = fit_with_checkpoints(
            rows, str(tmp_path), {"deep": DEPTHWISE_PARAMS}, FEATURES
        )
    assert (
        len(models["deep"].trees) == 2 and metrics.collected_bytes < MAX_COLLECTED_BYTES
    )


def test_leafwise_fit_and_shapley_values_do_not_collect_histograms(spark, rows):
    with measured(spark) as metrics:
        model = Booster(rows, FEATURES).fit(TreeBoostingParams(2, 0.1, max_leaves=20))
        shapley_rows = with_shapley_values(model, rows.limit(10)).collect()
    assert len(shapley_rows) == 10 and metrics.collected_bytes < MAX_COLLECTED_BYTES
