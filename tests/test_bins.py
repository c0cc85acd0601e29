"""Tests for weighted quantile sketch error bounds and approximately equal-weight binning."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from quotevane.operators.bins import compute_quantile_bins, with_weights
from quotevane.operators.sketches import WeightedSketch, sketch_columns
from quotevane.plans import features_sql, models
from quotevane.schemas import FEATURES
from tests.compare import run_sql
from tests.made_up import table

POINTS = st.lists(
    st.tuples(st.integers(-30, 30), st.floats(1e-6, 1e6)), min_size=1, max_size=60
)


def max_rank_error(sketch, values, weights):
    exact_sketch = WeightedSketch.of(values, weights)
    indices = sketch.values.searchsorted(exact_sketch.values, "right")
    estimated_ranks = np.append(0, sketch.weights.cumsum())[indices]
    return np.abs(exact_sketch.weights.cumsum() - estimated_ranks).max()


@given(st.lists(POINTS, min_size=1, max_size=9), st.integers(1, 12))
def test_sketch_error_grows_with_merge_depth_not_fan_in(partitions, max_size):
    sketches = (
        WeightedSketch.of(*np.array(points).T).thinned(max_size)
        for points in partitions
    )
    merged = WeightedSketch.merged(sketches).thinned(max_size)
    values, weights = np.concatenate(partitions).T
    tolerance = 1e-12 * weights.sum()
    assert len(merged.values) <= max_size and set(merged.values) <= set(values)
    assert max_rank_error(merged, values, weights) <= merged.error + tolerance
    assert merged.error <= 2 * weights.sum() / max_size + tolerance


def test_multi_partition_sketch_meets_error_bound_with_relative_weights(spark):
    df = spark.range(200_000, numPartitions=12).selectExpr(
        "exp(randn(1)) AS y",
        "1 / (y * y) AS weight",
        "if(id % 3 = 0, 7, id) AS tied",
        "null AS absent",
    )
    sketches = sketch_columns(df, ["y", "tied", "absent"], "weight", max_error=0.01)
    pdf = df.drop("absent").toArrow().to_pandas()
    assert sketches.keys() == {"y", "tied"}
    for col_name, sketch in sketches.items():
        error = max_rank_error(sketch, pdf[col_name], pdf["weight"])
        assert 0 < error <= sketch.error <= 0.01 * pdf["weight"].sum()


def test_ties_share_a_bin_and_missing_values_get_a_separate_bin(spark):
    rows = [
        (1.0, 1.0),
        *[(2.0, 0.5)] * 3,
        (3.0, 1.0),
        (4.0, 0.5),
        (5.0, 0.0),
        (6.0, None),
    ]
    labelled_df = table(
        spark, "x double, target double", [*rows, (None, 1.0), (np.nan, 0.5)]
    )
    bins_df = compute_quantile_bins(
        with_weights(labelled_df, "relative", ["x"]), ["x"], n_bins=3
    )
    assert sorted(bins_df.collect()) == [
        ("x", 0, None, None, 2, 5, 3 / 5),
        ("x", 1, 1, 2, 4, 13, 7 / 13),
        ("x", 2, 3, 4, 2, 5, 3 / 5),
    ]


def test_feature_bin_edges_match_weighted_quantiles(spark, large_dir):
    pdf = run_sql(f"{features_sql.TRAINING_TABLE} ORDER BY ALL", large_dir).to_pandas()
    train_pdf = pdf[: 4 * len(pdf) // 5].dropna(subset="target")
    weighted_pdfs = {
        "plain": train_pdf.assign(weight=1.0),
        "relative": train_pdf.query("target != 0").eval("weight = 1 / target ** 2"),
    }
    result_pdf = (
        models.feature_bins(spark, large_dir).toArrow().to_pandas().sort_values("bin")
    )
    groups = result_pdf.groupby(["weighting", "feature"])
    quantiles = np.arange(1, 256)[:, None] / 256
    assert len(groups) == 2 * len(FEATURES)
    for (weighting, feature), bins in groups:
        values, weights = (
            weighted_pdfs[weighting][[feature, "weight"]].dropna().to_numpy().T
        )
        assert bins["n_rows"].sum() == len(weighted_pdfs[weighting])
        bins = bins.query("bin > 0")
        assert list(bins["bin"]) == list(range(1, len(bins) + 1)) and len(bins) <= 256
        edges = bins["upper_edge"].to_numpy()[:, None]
        below, at_or_below = values < edges - 1e-12, values <= edges + 1e-12
        assert (
            bins["n_rows"]
            .cumsum()
            .between(below.sum(axis=1), at_or_below.sum(axis=1))
            .all()
        )
        below, at_or_below = (
            mask @ weights / weights.sum() for mask in (below, at_or_below)
        )
        assert (
            ((below <= quantiles + 0.001) & (at_or_below >= quantiles - 0.001))
            .any(axis=1)
            .all()
        )
