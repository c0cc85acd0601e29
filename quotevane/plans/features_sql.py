"""DuckDB reference SQL for the queries in ``features``."""

from quotevane.plans.common_sql import (
    BOOK,
    DISTINCT_TARGETS,
    PRECEDING_ROWS_FRAME,
    FEATURE_COLUMNS,
    BUCKET_WINDOW,
    TARGETS,
    TEST_BOOK,
    TRADES,
    expand_template,
    features,
    safe_ln,
    norm,
    trade_statistics,
)
from quotevane.schemas import BEST_QUOTE_COLUMNS, FEATURES

BOOK_FEATURES = f"SELECT * FROM {features(BOOK)}"

QUOTE_CHANGE_VOLATILITY = f"""
WITH ratios AS (
    SELECT stock_id, time_id,
        {expand_template("# / nullif(last_value(# IGNORE NULLS) OVER earlier, 0) AS #", BEST_QUOTE_COLUMNS)}
    FROM {BOOK} WINDOW earlier AS ({BUCKET_WINDOW} {PRECEDING_ROWS_FRAME})
)
SELECT stock_id, time_id, {expand_template(f"coalesce({norm(safe_ln('#'))}, 0) AS log_return_#", BEST_QUOTE_COLUMNS)}
FROM ratios GROUP BY ALL
"""

QUOTE_CHANGE_LEAKAGE = f"""
WITH inside AS (
    UNPIVOT ({QUOTE_CHANGE_VOLATILITY}) ON COLUMNS('^log') INTO NAME feature VALUE part
), overall AS (
    UNPIVOT ({BOOK_FEATURES}) ON COLUMNS('^log') INTO NAME feature VALUE whole
)
SELECT stock_id, feature, count(nullif(whole, 0)) AS n_buckets,
    avg(1 - pow(part / nullif(whole, 0), 2)) AS mean_share
FROM inside JOIN overall USING (stock_id, time_id, feature) GROUP BY ALL
"""

TRAINING_TABLE = (
    f"SELECT * FROM {TARGETS} LEFT JOIN {features(BOOK)} USING (stock_id, time_id)"
)

SCORING_TABLE = f"""
SELECT stock_id, time_id, row_id, {expand_template("coalesce(#, -999) AS #", FEATURES)}
FROM scoring_keys LEFT JOIN {features(TEST_BOOK)} USING (stock_id, time_id)
"""

LISTED_STOCK_FEATURES = f"""
SELECT 'train' AS split, * FROM {features(BOOK)} SEMI JOIN targets USING (stock_id)
UNION ALL
SELECT 'test', * FROM {features(TEST_BOOK)} SEMI JOIN scoring_keys USING (stock_id)
"""

BOOK_AND_TRADE_FEATURES = f"""
WITH sizes AS (
    SELECT stock_id, time_id, count(quoted) AS n_snapshots, count(traded) AS n_trades
    FROM (
        SELECT stock_id, time_id, 1 AS quoted FROM book_train
        UNION ALL BY NAME SELECT stock_id, time_id, 1 AS traded FROM trade_train)
    GROUP BY ALL
)
SELECT * FROM sizes
LEFT JOIN {features(BOOK)} USING (stock_id, time_id)
LEFT JOIN {trade_statistics(TRADES)} USING (stock_id, time_id)
"""

FEATURE_MATRIX = f"""
SELECT 'train' AS split, stock_id, time_id,
    [{expand_template("coalesce(#, -999)", FEATURES)}] AS features, target AS label
FROM ({TRAINING_TABLE})
UNION ALL
SELECT 'test', stock_id, time_id, [{FEATURE_COLUMNS}], NULL FROM ({SCORING_TABLE})
"""

ORDERED_SPLIT = f"""
SELECT row_number() OVER (ORDER BY stock_id, time_id) AS row_position, *,
    if(row_position <= 4 * count(*) OVER () // 5, 'train', 'holdout') AS split
FROM {TARGETS}
"""

FEATURE_CORRELATIONS = f"""
WITH pairs AS (
    SELECT feature, round(value, 10) AS value, target
    FROM (UNPIVOT {features(BOOK)} ON {FEATURE_COLUMNS} INTO NAME feature VALUE value)
    JOIN {DISTINCT_TARGETS} USING (stock_id, time_id) WHERE target IS NOT NULL
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY feature ORDER BY value)
            + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS value_rank,
        rank() OVER (PARTITION BY feature ORDER BY target)
            + (count(*) OVER (PARTITION BY feature, target) - 1) / 2 AS target_rank
    FROM pairs
)
SELECT feature, count(value) AS n_pairs,
    nullif(corr(value, target), 'NaN') AS pearson,
    nullif(corr(value_rank, target_rank), 'NaN') AS spearman
FROM unnest({FEATURES}) AS names(feature) LEFT JOIN ranked USING (feature) GROUP BY ALL
"""
