"""Test that the additional models meet accuracy thresholds when trained on over 10,000 rows."""

import pytest

from quotevane.plans import models
from quotevane.runtime import map_concurrently
from tests.compare import r2, rmspe

pytestmark = pytest.mark.slow

ACCURACY_QUERIES = [
    models.light_trees_holdout,
    models.forest_holdout,
    models.trade_features_holdout,
    models.cross_validated_forecast,
]


@pytest.fixture(scope="module")
def results(spark, large_dir):
    queries = [
        models.retrain_and_promote,
        models.relative_error_holdout,
        *ACCURACY_QUERIES,
    ]
    tables = map_concurrently(
        spark, lambda query: query(spark, large_dir).toArrow(), queries
    )
    return {query: table.to_pandas() for query, table in zip(queries, tables)}


@pytest.mark.parametrize("query", ACCURACY_QUERIES)
def test_models_exceed_min_holdout_r2(results, query):
    assert r2(results[query]["target"], results[query]["prediction"]) > 0.4


@pytest.mark.parametrize("prediction", ["old_prediction", "new_prediction"])
def test_old_and_retrained_models_exceed_min_r2(results, prediction):
    pdf = results[models.retrain_and_promote]
    assert r2(pdf["target"], pdf[prediction]) > 0.4


def test_relative_error_boosting_has_lower_rmspe_than_light_model(results):
    weighted = results[models.relative_error_holdout]
    unweighted = results[models.light_trees_holdout]
    errors = [rmspe(pdf["target"], pdf["prediction"]) for pdf in (weighted, unweighted)]
    assert errors[0] < errors[1]
