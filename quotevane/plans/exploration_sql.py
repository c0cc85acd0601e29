"""DuckDB reference SQL for the queries in ``exploration``."""

from quotevane.plans.common_sql import (
    BOOK,
    TARGETS,
    TEST_BOOK,
    TEST_TRADES,
    TICK,
    TRADES,
    blend_components,
    expand_template,
    norm,
    returns,
    trade_statistics,
    volatilities,
)
from quotevane.schemas import BOOK_VALUE_COLUMNS

_INPUT_COLUMNS = (
    f"{TICK}, target, {', '.join(BOOK_VALUE_COLUMNS)}, price, size, order_count"
)
_QUOTE_STATISTICS = expand_template(
    """min(#_price1) AS #_price1_min, max(#_price2) AS #_price2_max,
    avg(#_price1) AS #_price1_mean, avg(#_price2) AS #_price2_mean,
    median(#_price1) AS #_price1_median, median(#_price2) AS #_price2_median""",
    ["bid", "ask"],
)


def _ends(
    table_name: str,
    table: str,
    order_by: str = "stock_id, time_id, seconds_in_bucket, seq",
) -> str:
    return f"""(
        SELECT '{table_name}' AS table_name, row_number() OVER (ORDER BY {order_by}) AS row_position, *
        FROM {table} QUALIFY row_position <= 5 OR row_position > count(*) OVER () - 5)"""


def _catalogue(split: str, listed_buckets: str, book: str) -> str:
    def count_by_bucket(table: str, columns: str) -> str:
        return f"(SELECT stock_id, time_id, count(*) AS {columns} FROM {table} GROUP BY ALL)"

    return f"""
    SELECT '{split}' AS split, stock_id, time_id,
        {expand_template("coalesce(#, 0) AS #", ["n_listed", "n_snapshots", "n_trades"])}, target,
        volatility AS naive_prediction, 0.6 * level_mean + 0.4 * pooled AS blended_prediction
    FROM {count_by_bucket(listed_buckets, "n_listed, max(target) AS target")}
    NATURAL FULL JOIN {count_by_bucket(book, "n_snapshots")}
    NATURAL FULL JOIN {count_by_bucket(f"trade_{split}", "n_trades")}
    NATURAL LEFT JOIN {volatilities(book)} NATURAL LEFT JOIN {blend_components(book)}"""


BUCKET_CATALOGUE = f"""
{_catalogue("train", TARGETS, BOOK)} UNION ALL
{_catalogue("test", "(SELECT *, NULL::DOUBLE AS target FROM scoring_keys)", TEST_BOOK)}
"""

INPUT_PREVIEWS = f"""
SELECT table_name, row_position, {_INPUT_COLUMNS} FROM (
    {_ends("targets", TARGETS, "stock_id, time_id")}
    UNION ALL BY NAME {_ends("book_train", BOOK)}
    UNION ALL BY NAME {_ends("book_test", TEST_BOOK)}
    UNION ALL BY NAME {_ends("trade_train", TRADES)}
    UNION ALL BY NAME {_ends("trade_test", TEST_TRADES)})
"""

TABLE_PROFILES = expand_template(
    """SELECT table_name, column_name, ordinal_position::INT AS column_position,
        CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            ELSE lower(data_type) END AS data_type,
        (SELECT count(*) FROM #) AS n_rows,
        (SELECT count(*) FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM #) ON COLUMNS(*))
            WHERE name = column_name
                AND NOT (columns.data_type = 'DOUBLE' AND ltrim(value, '-') IN ('nan', 'inf'))
        ) AS n_present
    FROM information_schema.columns WHERE table_name = '#'""",
    ["book_train", "book_test", "trade_train", "trade_test", "targets", "scoring_keys"],
    " UNION ALL ",
)

MISSINGNESS = f"""
SELECT {TICK}, {expand_template("(# IS NOT NULL)::INT AS has_#", BOOK_VALUE_COLUMNS)},
    {expand_template("has_#", BOOK_VALUE_COLUMNS, " + ")} AS n_present
FROM {BOOK}
"""

MISSINGNESS_PATTERNS = f"""
SELECT concat_ws(',', {expand_template("CASE WHEN # IS NULL THEN '#' END", BOOK_VALUE_COLUMNS)}) AS missing,
    count(*) AS n_snapshots, count(DISTINCT stock_id) AS n_stocks
FROM {BOOK} GROUP BY ALL
"""

ROWS_OF_ONE_BUCKET = f"""
SELECT kind, {_INPUT_COLUMNS} FROM (
    SELECT 'target' AS kind, * FROM {TARGETS}
    UNION ALL BY NAME SELECT 'book' AS kind, * FROM {BOOK}
    UNION ALL BY NAME SELECT 'trade' AS kind, * FROM {TRADES})
WHERE stock_id = 0 AND time_id = 5
"""

DRILLDOWN = f"""
WITH kept AS (
    SELECT * EXCLUDE (level_mean_return) FROM {returns(BOOK)} WHERE log_return IS NOT NULL
)
SELECT * FROM kept JOIN (
    SELECT stock_id, time_id, {norm("log_return")} AS realized_volatility, {_QUOTE_STATISTICS}
    FROM kept GROUP BY ALL) USING (stock_id, time_id)
"""

TARGET_STATS = f"""
SELECT stock_id, avg(target) AS mean, median(target) AS median, stddev_samp(target) AS std,
    count(target) AS count, coalesce(sum(target), 0) AS sum
FROM {TARGETS} GROUP BY ALL
"""

QUOTE_STATS = f"SELECT stock_id, time_id, {_QUOTE_STATISTICS} FROM {BOOK} GROUP BY ALL"

TRADE_STATS = f"SELECT * FROM {trade_statistics(TRADES)}"
