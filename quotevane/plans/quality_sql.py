"""DuckDB reference SQL for the queries in ``quality``."""

from quotevane.plans.common_sql import (
    BOOK,
    PRECEDING_ROWS_FRAME,
    BUCKET_WINDOW,
    POOLED_WAP,
    TICK,
    TRADES,
    expand_template,
    safe_ln,
    norm,
    returns,
)
from quotevane.schemas import BOOK_VALUE_COLUMNS, TRADE_VALUE_COLUMNS


def _build_faults_query(table: str, value_cols: list[str], extra_cases: str) -> str:
    return f"""
    SELECT {TICK}, CASE
            WHEN seconds_in_bucket NOT BETWEEN 0 AND 599 THEN 'bad_second'
            WHEN {expand_template("# IS NULL", value_cols, " OR ")} THEN 'missing'
            WHEN {expand_template("# <= 0", value_cols, " OR ")} THEN 'not_positive'
            {extra_cases} END AS reason,
        copies
    FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL)
    LEFT JOIN (SELECT DISTINCT stock_id, time_id, true AS quoted FROM book_train)
        USING (stock_id, time_id)
    WHERE reason IS NOT NULL"""


def _build_coverage_query(split: str, keys_table: str) -> str:
    return f"""
    SELECT '{split}' AS split, stock_id,
        count(listed) AS n_keys, count(quoted) AS n_book, count(traded) AS n_trade,
        count(listed) FILTER (quoted IS NULL) AS keys_without_book,
        count(listed) FILTER (traded IS NULL) AS keys_without_trade,
        count(quoted) FILTER (listed IS NULL) AS book_without_key
    FROM (SELECT DISTINCT stock_id, time_id, 1 AS listed FROM {keys_table})
    NATURAL FULL JOIN (SELECT DISTINCT stock_id, time_id, 1 AS quoted FROM book_{split})
    NATURAL FULL JOIN (SELECT DISTINCT stock_id, time_id, 1 AS traded FROM trade_{split})
    GROUP BY stock_id"""


FAULTY_SNAPSHOTS = _build_faults_query(
    BOOK,
    BOOK_VALUE_COLUMNS,
    """WHEN bid_price1 > ask_price1 THEN 'crossed'
    WHEN bid_price2 > bid_price1 OR ask_price2 < ask_price1 THEN 'level_order'""",
)

FAULTY_TRADES = _build_faults_query(
    TRADES, TRADE_VALUE_COLUMNS, "WHEN quoted IS NULL THEN 'no_book'"
)

PRICE_SPIKES = f"""
WITH priced AS (
    SELECT DISTINCT {TICK}, {POOLED_WAP} AS wap FROM {BOOK} WHERE wap > 0
), surrounded AS (
    SELECT *, list(wap) OVER around AS neighbours,
        if(count(*) OVER around >= 10, median(wap) OVER around, NULL) AS local_median
    FROM priced
    WINDOW around AS ({BUCKET_WINDOW} ROWS BETWEEN 25 PRECEDING AND 25 FOLLOWING EXCLUDE CURRENT ROW)
), measured AS (
    SELECT *, list_avg([abs(other - local_median) FOR other IN neighbours]) AS local_deviation
    FROM surrounded
)
SELECT {TICK}, wap, local_median, local_deviation,
    coalesce(abs(wap - local_median) > 10 * local_deviation + 1e-9, false) AS is_spike
FROM measured
"""

STOCK_COVERAGE = f"{_build_coverage_query('train', 'targets')} UNION ALL {_build_coverage_query('test', 'scoring_keys')}"

LATE_ARRIVALS = f"""
WITH arrived AS (
    SELECT *, {safe_ln("wap")} - lag({safe_ln("wap")}) OVER arrival AS arrival_return,
        max(seconds_in_bucket) OVER (arrival {PRECEDING_ROWS_FRAME}) > seconds_in_bucket AS is_late
    FROM {returns(BOOK)} WINDOW arrival AS (PARTITION BY stock_id, time_id ORDER BY seq)
)
SELECT stock_id, time_id, count(DISTINCT seq) FILTER (is_late) AS n_late,
    {norm("log_return")} AS volatility, {norm("arrival_return")} AS arrival_volatility
FROM arrived GROUP BY ALL HAVING n_late > 0
"""
