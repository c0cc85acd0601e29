"""DuckDB reference SQL for the queries in ``returns``."""

from quotevane.plans.common_sql import (
    BOOK,
    STOCK_WINDOW,
    LEVEL_MEAN_WAP,
    LOG_PRICE_RATIO,
    LOG_SIZE_RATIO,
    POOLED_WAP,
    SPREAD,
    TICK,
    expand_template,
    safe_ln,
    returns,
)
from quotevane.schemas import BEST_QUOTE_COLUMNS

SNAPSHOT_POSITIONS = f"""
SELECT *, row_number() OVER (PARTITION BY stock_id, time_id ORDER BY stock_position) bucket_position
FROM (SELECT {TICK}, row_number() OVER ({STOCK_WINDOW}) AS stock_position FROM book_train)
"""

SNAPSHOT_MEASURES = f"""
SELECT {TICK}, {LEVEL_MEAN_WAP} AS wap1, {POOLED_WAP} AS wap2, {SPREAD} AS bas,
    {LOG_PRICE_RATIO} AS log_ask_1_div_bid_1, {LOG_SIZE_RATIO} AS log_ask_1_div_bid_1_size
FROM {BOOK}
"""

LOG_RETURNS = f"""
SELECT * EXCLUDE (level_mean_return), concat(stock_id, '-', time_id) AS row_id
FROM {returns(BOOK)} WHERE log_return IS NOT NULL
"""

RETURNS_WITH_VOLATILITY = f"""
SELECT * EXCLUDE (row_id),
    sqrt(sum(pow(log_return, 2)) OVER (PARTITION BY stock_id, time_id)) AS realized_volatility,
    row_id
FROM ({LOG_RETURNS})
"""

QUOTE_LOG_CHANGES = f"""
WITH filled AS (
    SELECT {TICK}, {expand_template("last_value(# IGNORE NULLS) OVER stock AS #", BEST_QUOTE_COLUMNS)}
    FROM {BOOK} WINDOW stock AS ({STOCK_WINDOW})
), ratios AS (
    SELECT {TICK}, {expand_template("# / nullif(lag(#) OVER stock, 0) AS #", BEST_QUOTE_COLUMNS)}
    FROM filled WINDOW stock AS ({STOCK_WINDOW})
)
SELECT {TICK}, {expand_template(safe_ln("#") + " AS log_return_#", BEST_QUOTE_COLUMNS)} FROM ratios
"""
