"""DuckDB reference SQL for the queries in ``market``."""

from quotevane.plans.common_sql import (
    BOOK,
    DISTINCT_TARGETS,
    TICK,
    TRADES,
    volatilities,
)
from quotevane.schemas import BOOK_VALUE_COLUMNS, TRADE_VALUE_COLUMNS

MARKET_VOLATILITY = f"""
SELECT *, count(*) OVER period AS n_stocks,
    avg(volatility) OVER period AS market_mean, median(volatility) OVER period AS market_median,
    rank() OVER (period ORDER BY round(volatility, 10) DESC)::INT AS volatility_rank
FROM {volatilities(BOOK)} WINDOW period AS (PARTITION BY time_id)
"""

STOCK_CORRELATIONS = f"""
WITH buckets AS {volatilities(BOOK)}
SELECT a.stock_id AS stock_a, b.stock_id AS stock_b, count(*) AS n_periods,
    CASE WHEN max(a.volatility) - min(a.volatility) >= 1e-12
        AND max(b.volatility) - min(b.volatility) >= 1e-12
        THEN corr(a.volatility, b.volatility) END AS correlation
FROM buckets a JOIN buckets b ON a.time_id = b.time_id AND a.stock_id < b.stock_id
GROUP BY stock_a, stock_b HAVING count(*) >= 3
"""

TICKS_OF_TURBULENT_PERIODS = f"""
WITH periods AS (
    SELECT time_id, avg(target) AS mean_target,
        (row_number() OVER (ORDER BY round(avg(target), 12) DESC, time_id))::INT AS period_rank
    FROM {DISTINCT_TARGETS} WHERE target IS NOT NULL GROUP BY time_id
), ticks AS (
    SELECT 'book' AS kind, * FROM {BOOK} UNION ALL BY NAME SELECT 'trade' AS kind, * FROM {TRADES}
)
SELECT period_rank, mean_target, kind, {TICK}, {", ".join([*BOOK_VALUE_COLUMNS, *TRADE_VALUE_COLUMNS])}
FROM ticks JOIN periods USING (time_id) WHERE period_rank <= 5
"""
