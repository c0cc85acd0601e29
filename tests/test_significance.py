"""Test the distributed bootstrap over periods against a local NumPy bootstrap."""

import numpy as np
import pytest

from quotevane.models.significance import compare_forecasts, draw_block_resample_counts
from tests.compare import rmspe
from tests.made_up import table

FORECASTS_SCHEMA = (
    "time_id long, target double, worse double, better double, alike double"
)
MODELS = ["worse", "better", "alike"]


def test_combined_blocks_sample_uniformly_with_replacement():
    counts = np.hstack(
        [
            draw_block_resample_counts(start, 4, 23, 20_000, seed=1)
            for start in range(0, 23, 4)
        ]
    )
    assert (counts.sum(axis=1) == 23).all()
    np.testing.assert_allclose(counts.mean(axis=0), 1, atol=0.03)
    np.testing.assert_allclose(np.cov(counts.T), np.eye(23) - 1 / 23, atol=0.04)


def test_confidence_intervals_match_local_bootstrap_over_periods(spark):
    rng = np.random.default_rng(2)
    period_noise = rng.normal(0, [0.5, 0.2, 0.2], (60, 1, 3))
    predictions = 1 + period_noise + rng.normal(0, 0.05, (60, 20, 3))
    rows = [
        (7 * i, 1.0, *preds)
        for i, period_preds in enumerate(predictions.tolist())
        for preds in period_preds
    ]
    forecasts_df = table(
        spark,
        FORECASTS_SCHEMA,
        [*rows, (1, 0.0, 1.0, 1.0, 1.0), (2, 1.0, 9.0, None, 9.0)],
    )
    actual = sorted(compare_forecasts(forecasts_df, MODELS, block_periods=16).collect())

    period_mspe = np.square(1 - predictions).mean(axis=1)
    sample_indices = rng.integers(0, 60, (40_000, 60))
    resampled_rmspe = dict(
        zip(MODELS, np.sqrt(period_mspe[sample_indices].mean(axis=1)).T)
    )
    overall_rmspe = {
        name: rmspe(np.ones_like(preds), preds)
        for name, preds in zip(MODELS, predictions.T)
    }
    assert [(*row[:4], row.is_significant) for row in actual] == [
        ("alike", "better", 1_200, 60, False),
        ("alike", "worse", 1_200, 60, True),
        ("better", "worse", 1_200, 60, True),
    ]
    for a, b, _, _, *metrics, lower, upper, _ in actual:
        assert metrics == pytest.approx(
            [overall_rmspe[a], overall_rmspe[b], overall_rmspe[a] - overall_rmspe[b]]
        )
        differences = resampled_rmspe[a] - resampled_rmspe[b]
        assert 0.015 < np.mean(differences < lower) < 0.035
        assert 0.015 < np.mean(differences > upper) < 0.035
    repartitioned = compare_forecasts(
        forecasts_df.repartition(3), MODELS, block_periods=16
    ).collect()
    assert all(
        row == pytest.approx(original_row)
        for row, original_row in zip(sorted(repartitioned), actual)
    )


def test_empty_input_yields_no_significant_differences(spark):
    actual = compare_forecasts(table(spark, FORECASTS_SCHEMA, []), MODELS).collect()
    assert [row[2:] for row in actual] == [(0, 0, *[None] * 5, False)] * 3
