"""DuckDB reference SQL for the queries in ``inputs``."""

from quotevane.plans.common_sql import BOOK, TEST_BOOK, TEST_TRADES, TRADES

BOTH_BOOKS = f"""
SELECT 'train' AS split, * FROM {BOOK} UNION ALL SELECT 'test', * FROM {TEST_BOOK}
"""

BOTH_TRADE_TABLES = f"""
SELECT 'train' AS split, * FROM {TRADES} UNION ALL SELECT 'test', * FROM {TEST_TRADES}
"""

TEST_BOOK_OF_ONE_STOCK = f"SELECT * FROM {TEST_BOOK} WHERE stock_id = 0"

TICKS_OF_ONE_STOCK = f"""
SELECT 'book' AS kind, * FROM {BOOK} WHERE stock_id = 0
UNION ALL BY NAME
SELECT 'trade' AS kind, * FROM {TRADES} WHERE stock_id = 0
"""

SCORING_KEYS = "SELECT stock_id, time_id, row_id FROM scoring_keys"

PARSED_LABEL_LINES = r"""
WITH trimmed AS (
    SELECT *, [trim(field, E' \t\r') FOR field IN string_split(
        if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text), ',')] AS bare
    FROM target_lines
), lines AS (
    SELECT *, [if(field LIKE '"%"', field[2:-2], field) FOR field IN bare] AS fields FROM trimmed
), judged AS (
    SELECT *, CASE
        WHEN file_name NOT IN (
            SELECT file_name FROM lines
            WHERE line_no = 1 AND fields = ['stock_id', 'time_id', 'target']) THEN 'bad_header'
        WHEN len(fields) = 3
            AND regexp_full_match(fields[1], '[0-9]{1,18}')
            AND regexp_full_match(fields[2], '[0-9]{1,18}')
            AND (fields[3] IN ('', 'NaN') OR isfinite(try_cast(fields[3] AS DOUBLE)) AND
                regexp_full_match(fields[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
            THEN 'ok'
        ELSE 'malformed' END AS status
    FROM lines WHERE line_no <> 1 AND trim(line_text, E' \t\r') <> ''
)
SELECT line_id, file_name, status,
    if(status = 'ok', try_cast(fields[1] AS BIGINT), NULL) AS stock_id,
    if(status = 'ok', try_cast(fields[2] AS BIGINT), NULL) AS time_id,
    if(status = 'ok', try_cast(nullif(fields[3], 'NaN') AS DOUBLE), NULL) AS target
FROM judged
"""
