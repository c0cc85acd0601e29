"""Building blocks for the DuckDB reference SQL: cleaned tables and shared subqueries."""

from quotevane.schemas import BEST_QUOTE_COLUMNS, BOOK_PRICE_COLUMNS, FEATURES

TICK = "seq, stock_id, time_id, seconds_in_bucket"
FEATURE_COLUMNS = ", ".join(FEATURES)
BUCKET_WINDOW = "PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket, seq"
STOCK_WINDOW = "PARTITION BY stock_id ORDER BY time_id, seconds_in_bucket, seq"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def expand_template(template: str, names: list[str], separator: str = ", ") -> str:
    """Render the template once per name, replacing every ``#``, and join the results."""
    return separator.join(template.replace("#", name) for name in names)


def safe_ln(expr: str) -> str:
    """Build a natural log expression that is null unless ``expr`` is finite and positive."""
    return f"ln(CASE WHEN isfinite({expr}) AND {expr} > 0 THEN {expr} END)"


def norm(expr: str) -> str:
    """Build an aggregate expression for the L2 norm of ``expr``."""
    return f"sqrt(sum(pow({expr}, 2)))"


def _nullify_non_finite(table: str, columns: list[str]) -> str:
    replacements = expand_template("CASE WHEN isfinite(#) THEN # END AS #", columns)
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


BOOK = _nullify_non_finite("book_train", BOOK_PRICE_COLUMNS)
TEST_BOOK = _nullify_non_finite("book_test", BOOK_PRICE_COLUMNS)
LATE_BOOK = _nullify_non_finite("book_late", BOOK_PRICE_COLUMNS)
TRADES = _nullify_non_finite("trade_train", ["price"])
TEST_TRADES = _nullify_non_finite("trade_test", ["price"])
TARGETS = _nullify_non_finite("targets", ["target"])
DISTINCT_TARGETS = f"(SELECT DISTINCT * FROM {TARGETS})"

_VALUE = "(bid_price# * ask_size# + ask_price# * bid_size#)"
_SIZE = "(bid_size#::DOUBLE + ask_size#)"
_LEVELS = ["1", "2"]
LEVEL_MEAN_WAP = (
    "((" + expand_template(f"{_VALUE} / nullif({_SIZE}, 0)", _LEVELS, " + ") + ") / 2)"
)
POOLED_WAP = f"(({expand_template(_VALUE, _LEVELS, ' + ')}) / nullif({expand_template(_SIZE, _LEVELS, ' + ')}, 0))"
SPREAD = (
    "(least(ask_price1, ask_price2) / nullif(greatest(bid_price1, bid_price2), 0) - 1)"
)
LOG_PRICE_RATIO = safe_ln("ask_price1 / nullif(bid_price1, 0)")
LOG_SIZE_RATIO = safe_ln("ask_size1 / nullif(bid_size1, 0)")


def returns(book: str) -> str:
    """Build a subquery adding ``wap``, ``log_return`` and ``level_mean_return`` to each snapshot."""
    return f"""(
        SELECT *, {POOLED_WAP} AS wap,
            {safe_ln(POOLED_WAP)} - lag({safe_ln(POOLED_WAP)}) OVER bucket AS log_return,
            {safe_ln(LEVEL_MEAN_WAP)} - lag({safe_ln(LEVEL_MEAN_WAP)}) OVER bucket AS level_mean_return
        FROM {book} WINDOW bucket AS ({BUCKET_WINDOW}))"""


def volatilities(book: str) -> str:
    """Build a subquery for the realized ``volatility`` of each bucket with a non-null return."""
    return f"""(
        SELECT stock_id, time_id, {norm("log_return")} AS volatility
        FROM {returns(book)} WHERE log_return IS NOT NULL GROUP BY ALL)"""


def naive_forecasts(book: str) -> str:
    """Build a subquery that uses each bucket's volatility as its ``prediction``."""
    return f"""(
        SELECT concat(stock_id, '-', time_id) AS row_id, volatility AS prediction
        FROM {volatilities(book)})"""


def blend_components(book: str) -> str:
    """Build a subquery for both blend volatilities of each bucket with a level-mean return."""
    return f"""(
        SELECT stock_id, time_id,
            {norm("level_mean_return")} AS level_mean, coalesce({norm("log_return")}, 0) AS pooled
        FROM {returns(book)} WHERE level_mean_return IS NOT NULL GROUP BY ALL)"""


def features(book: str) -> str:
    """Build a subquery for the nine features, using a window over each stock's full history."""
    previous_quotes = expand_template(
        f"last_value(# IGNORE NULLS) OVER ({STOCK_WINDOW} {PRECEDING_ROWS_FRAME}) known_#",
        BEST_QUOTE_COLUMNS,
    )
    log_change = safe_ln("# / nullif(known_#, 0)")
    return f"""(
        SELECT stock_id, time_id,
            coalesce({norm("level_mean_return")}, 0) AS log_return1,
            avg({SPREAD}) AS bas,
            coalesce({norm("log_return")}, 0) AS log_return2,
            {expand_template(f"coalesce({norm(log_change)}, 0) AS log_return_#", BEST_QUOTE_COLUMNS)},
            coalesce({norm(LOG_PRICE_RATIO)}, 0) AS log_ask_1_div_bid_1,
            coalesce({norm(LOG_SIZE_RATIO)}, 0) AS log_ask_1_div_bid_1_size
        FROM (SELECT *, {previous_quotes} FROM {returns(book)}) GROUP BY ALL)"""


def trade_statistics(trades: str) -> str:
    """Build a subquery for the fourteen trade statistics per bucket."""
    return f"""(
        SELECT stock_id, time_id,
            avg(seconds_in_bucket) AS mean_sec_in_bucket, avg(price) AS mean_price,
            avg(size) AS mean_size, avg(order_count) AS mean_order,
            max(seconds_in_bucket) AS max_sec_in_bucket, max(price) AS max_price,
            max(size) AS max_size, max(order_count) AS max_order,
            min(seconds_in_bucket) AS min_sec_in_bucket, min(price) AS min_price,
            median(seconds_in_bucket) AS median_sec_in_bucket, median(price) AS median_price,
            median(size) AS median_size, median(order_count) AS median_order
        FROM {trades} GROUP BY ALL)"""
