"""DuckDB reference SQL for the queries in ``revisions``."""

from quotevane.plans.common_sql import BOOK, DISTINCT_TARGETS, LATE_BOOK, features
from quotevane.plans.inputs_sql import PARSED_LABEL_LINES

MERGED_BOOK = f"""
SELECT *, 'kept' AS origin FROM {BOOK} ANTI JOIN book_late USING (seq)
UNION
SELECT *, if(seq IN (SELECT seq FROM book_train), 'replaced', 'inserted') FROM {LATE_BOOK}
"""

MERGED_BOOK_FEATURES = f"SELECT * FROM {features(f'({MERGED_BOOK})')}"

MERGED_LABELS = f"""
WITH revisions AS (
    SELECT stock_id, time_id, arg_max(target, line_id) AS revised, max(line_id) AS line_id
    FROM ({PARSED_LABEL_LINES}) WHERE target IS NOT NULL GROUP BY ALL
)
SELECT stock_id, time_id, coalesce(revised, target) AS target, line_id,
    CASE WHEN line_id IS NULL THEN 'kept' WHEN known THEN 'replaced' ELSE 'inserted' END AS origin
FROM (SELECT *, true AS known FROM {DISTINCT_TARGETS}) FULL JOIN revisions USING (stock_id, time_id)
"""
