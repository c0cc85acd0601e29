"""DuckDB reference SQL for the queries in ``baselines``."""

from quotevane.plans.common_sql import (
    BOOK,
    DISTINCT_TARGETS,
    TARGETS,
    TEST_BOOK,
    blend_components,
    naive_forecasts,
    volatilities,
)
from quotevane.plans.features_sql import ORDERED_SPLIT

_BLEND_COMPONENTS = blend_components(BOOK)
_SCORABLE_PAIRS = f"""(
    SELECT *, volatility AS prediction
    FROM {volatilities(BOOK)} JOIN {DISTINCT_TARGETS} USING (stock_id, time_id)
    WHERE target <> 0)"""
_RMSPE = "sqrt(avg(pow(1 - prediction / nullif(target, 0), 2)))"
_R2 = "1 - avg(pow(target - prediction, 2)) / nullif(var_pop(target), 0)"

NAIVE_FORECAST = f"SELECT * FROM {naive_forecasts(BOOK)}"

BLENDED_FORECAST = f"""
SELECT concat(stock_id, '-', time_id) AS row_id, 0.6 * level_mean + 0.4 * pooled AS prediction
FROM {_BLEND_COMPONENTS}
"""

STOCK_MEAN_FORECAST = f"""
SELECT *, count(target) OVER rest AS n_others, avg(target) OVER rest AS prediction
FROM {DISTINCT_TARGETS}
WINDOW rest AS (
    PARTITION BY stock_id ORDER BY time_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
"""

NAIVE_SUBMISSION = f"""
SELECT row_id, coalesce(volatility, stock_mean, (SELECT avg(target) FROM {TARGETS}), 0) AS target
FROM scoring_keys
LEFT JOIN {volatilities(TEST_BOOK)} USING (stock_id, time_id)
LEFT JOIN (SELECT stock_id, avg(target) AS stock_mean FROM {TARGETS} GROUP BY ALL) USING (stock_id)
"""


def _build_metrics_query(labels: str) -> str:
    return f"""
    WITH forecasts AS (
        SELECT 'naive' AS model, * FROM ({NAIVE_FORECAST})
        UNION ALL SELECT 'blended', * FROM ({BLENDED_FORECAST})
    ), wanted AS (
        SELECT *, unnest(['naive', 'blended']) AS model, concat(stock_id, '-', time_id) AS row_id
        FROM {labels}
    ), pairs AS (
        SELECT model, target, coalesce(forecasts.prediction, fallback) AS prediction
        FROM wanted LEFT JOIN forecasts USING (model, row_id)
        WHERE coalesce(forecasts.prediction, fallback) IS NOT NULL
    )
    SELECT model, count(target) AS n_pairs, count(nullif(target, 0)) AS n_nonzero,
        round_even({_R2}, 6) AS r2, round_even({_RMSPE}, 6) AS rmspe
    FROM unnest(['naive', 'blended']) AS models(model) LEFT JOIN pairs USING (model)
    GROUP BY model"""


FORECAST_METRICS = _build_metrics_query(
    f"(SELECT *, NULL AS fallback FROM {DISTINCT_TARGETS})"
)

HOLDOUT_METRICS = _build_metrics_query(f"""(
    SELECT *, coalesce(
        avg(target) FILTER (split = 'train') OVER (PARTITION BY stock_id),
        avg(target) FILTER (split = 'train') OVER (), 0) AS fallback
    FROM ({ORDERED_SPLIT}) QUALIFY split = 'holdout')""")

ERROR_BY_STOCK = f"""
SELECT stock_id, count(*) AS n_pairs, {_RMSPE} AS rmspe, avg(ratio) AS mean_ratio,
    if(max(volatility) >= 1e-12, sum(ratio) / sum(ratio * ratio), NULL) AS best_scale, {_R2} AS r2
FROM (SELECT *, volatility / target AS ratio FROM {_SCORABLE_PAIRS}) GROUP BY stock_id
"""

WORST_FORECASTS = f"""
SELECT stock_id, time_id,
    row_number() OVER (
        PARTITION BY stock_id ORDER BY round(relative_error, 9) DESC, time_id)::INT AS error_rank,
    target, volatility, relative_error
FROM (SELECT *, abs(1 - volatility / target) AS relative_error FROM {_SCORABLE_PAIRS})
QUALIFY error_rank <= 10
"""

CALIBRATION = f"""
WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY round(volatility, 10), stock_id, time_id) AS position,
        count(*) OVER () AS n
    FROM {_SCORABLE_PAIRS}
)
SELECT (10 * (position - 1) // n + 1)::INT AS decile, count(*) AS n_pairs,
    avg(volatility) AS mean_volatility, avg(target) AS mean_target, {_RMSPE} AS rmspe
FROM placed GROUP BY decile
"""

BLEND_WEIGHT_ERRORS = f"""
WITH weights AS (
    SELECT range::INT AS weight_percent FROM range(0, 101, 10)
), pairs AS (
    SELECT unnest(range(0, 101, 10))::INT AS weight_percent, *
    FROM {_BLEND_COMPONENTS} JOIN {DISTINCT_TARGETS} USING (stock_id, time_id) WHERE target <> 0
), errors AS (
    SELECT weight_percent, count(target) AS n_pairs, {_RMSPE} AS rmspe
    FROM (
        SELECT *, (weight_percent * level_mean + (100 - weight_percent) * pooled) / 100 prediction
        FROM weights LEFT JOIN pairs USING (weight_percent))
    GROUP BY weight_percent
)
SELECT *, row_number() OVER (ORDER BY round(rmspe, 9), weight_percent) = 1 AS is_best FROM errors
"""
