"""DuckDB reference SQL for the results of the ``streams`` queries once all rows have arrived."""

from quotevane.plans.common_sql import (
    BOOK,
    DISTINCT_TARGETS,
    POOLED_WAP,
    SPREAD,
    TEST_BOOK,
    TEST_TRADES,
    features,
    naive_forecasts,
    trade_statistics,
    volatilities,
)

INGESTED_BOOK = f"SELECT DISTINCT *, {POOLED_WAP} AS wap, {SPREAD} AS bas FROM {BOOK}"

TEST_FORECASTS = f"SELECT * FROM {naive_forecasts(TEST_BOOK)}"

TEST_FEATURES = f"SELECT * FROM {features(TEST_BOOK)}"

TEST_TRADE_STATS = f"SELECT * FROM {trade_statistics(TEST_TRADES)}"

ERROR_BY_PERIOD = f"""
SELECT time_id, count(*) AS n_labels, count(miss) AS n_pairs, sqrt(avg(miss * miss)) AS rmspe
FROM (
    SELECT time_id, 1 - volatility / nullif(target, 0) AS miss
    FROM {DISTINCT_TARGETS} LEFT JOIN {volatilities(BOOK)} USING (stock_id, time_id))
GROUP BY time_id
"""
