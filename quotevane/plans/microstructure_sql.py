"""DuckDB reference SQL for the queries in ``microstructure``."""

from quotevane.plans.common_sql import (
    BOOK,
    BUCKET_WINDOW,
    POOLED_WAP,
    SPREAD,
    TICK,
    TRADES,
    norm,
    returns,
)

_PRICED_SNAPSHOTS = (
    f"(SELECT DISTINCT {TICK}, {POOLED_WAP} AS wap FROM {BOOK} WHERE wap > 0)"
)

TRADE_VOLATILITY = f"""
WITH kept AS (
    SELECT *, ln(price) - lag(ln(price)) OVER ({BUCKET_WINDOW}) AS log_return
    FROM (SELECT DISTINCT * FROM {TRADES} WHERE price > 0 AND size > 0)
)
SELECT stock_id, time_id, count(*) AS n_trades, sum(size)::BIGINT AS volume,
    sum(price * size) / sum(size) AS vwap, coalesce({norm("log_return")}, 0) AS volatility
FROM kept GROUP BY ALL
"""

WINDOW_VOLATILITY = f"""
WITH stretches AS (
    SELECT *, if(seconds_in_bucket >= start_second, log_return, NULL) AS counted
    FROM (SELECT *, unnest([0, 150, 300, 450]) AS start_second FROM {returns(BOOK)})
)
SELECT stock_id, time_id, start_second,
    count(counted) AS n_returns, coalesce({norm("counted")}, 0) AS volatility
FROM stretches GROUP BY ALL
"""

VOLATILITY_SIGNATURE = f"""
WITH slots AS (
    SELECT stock_id, time_id, interval_seconds, floor(seconds_in_bucket / interval_seconds) AS slot,
        ln(last(wap ORDER BY seconds_in_bucket, seq)) AS log_price
    FROM (SELECT *, unnest([1, 5, 15, 30, 60, 120]) AS interval_seconds FROM {_PRICED_SNAPSHOTS})
    GROUP BY ALL
), changes AS (
    SELECT *, log_price - lag(log_price) OVER (
        PARTITION BY stock_id, time_id, interval_seconds ORDER BY slot) AS change
    FROM slots
), buckets AS (
    SELECT stock_id, time_id, interval_seconds, {norm("change")} AS volatility
    FROM changes WHERE change IS NOT NULL GROUP BY ALL
)
SELECT stock_id, interval_seconds, count(*) AS n_buckets, avg(volatility) AS mean_volatility
FROM buckets GROUP BY ALL
"""

TIME_WEIGHTED_SPREAD = f"""
WITH quotes AS (
    SELECT *, lead(seconds_in_bucket, 1, 600) OVER ({BUCKET_WINDOW}) - seconds_in_bucket AS duration
    FROM (SELECT *, {SPREAD} AS bas FROM {BOOK})
    WHERE bas IS NOT NULL AND seconds_in_bucket BETWEEN 0 AND 599
)
SELECT stock_id, time_id, sum(duration)::INT AS seconds_covered,
    sum(duration * bas) / sum(duration) AS weighted_bas, avg(bas) AS mean_bas
FROM quotes GROUP BY ALL
"""

TRADES_WITH_QUOTES = f"""
WITH quotes AS (
    SELECT stock_id, time_id, seconds_in_bucket, seconds_in_bucket AS quote_second,
        seq AS quote_seq, bid_price1, ask_price1, (bid_price1 + ask_price1) / 2 AS mid
    FROM {BOOK} WHERE bid_price1 > 0 AND ask_price1 > 0
    QUALIFY row_number() OVER (
        PARTITION BY stock_id, time_id, seconds_in_bucket ORDER BY seq DESC) = 1
)
SELECT {TICK}, quote_seq, seconds_in_bucket - quote_second AS quote_age,
    CASE WHEN mid IS NULL OR paid IS NULL THEN NULL
        WHEN paid >= ask_price1 THEN 'buy' WHEN paid <= bid_price1 THEN 'sell' ELSE 'inside'
    END AS side,
    2 * abs(paid - mid) / mid AS effective_spread
FROM (SELECT DISTINCT *, if(price > 0, price, NULL) AS paid FROM {TRADES})
ASOF LEFT JOIN quotes USING (stock_id, time_id, seconds_in_bucket)
"""

PRICE_BARS = f"""
WITH quoted AS (
    SELECT stock_id, time_id, floor(seconds_in_bucket / 60)::INT AS bar,
        first(wap ORDER BY seconds_in_bucket, seq) AS open_wap,
        max(wap) AS high_wap, min(wap) AS low_wap,
        last(wap ORDER BY seconds_in_bucket, seq) AS close_wap,
        count(*) AS n_snapshots
    FROM {_PRICED_SNAPSHOTS} GROUP BY ALL
), traded AS (
    SELECT stock_id, time_id, floor(seconds_in_bucket / 60)::INT AS bar, sum(size)::BIGINT AS volume
    FROM (SELECT DISTINCT * FROM trade_train WHERE size > 0) GROUP BY ALL
)
SELECT * REPLACE (coalesce(n_snapshots, 0) AS n_snapshots, coalesce(volume, 0) AS volume)
FROM quoted FULL JOIN traded USING (stock_id, time_id, bar)
"""

ORDER_FLOW_IMPACT = f"""
WITH kept AS (
    SELECT DISTINCT * FROM {BOOK}
    WHERE bid_price1 > 0 AND ask_price1 > 0 AND bid_size1 > 0 AND ask_size1 > 0
), flows AS (
    SELECT *, (bid_price1 + ask_price1) / 2 AS mid, row_number() OVER bucket AS position,
        (bid_price1 >= lag(bid_price1) OVER bucket)::INT * bid_size1
        - (bid_price1 <= lag(bid_price1) OVER bucket)::INT * lag(bid_size1) OVER bucket
        - (ask_price1 <= lag(ask_price1) OVER bucket)::INT * ask_size1
        + (ask_price1 >= lag(ask_price1) OVER bucket)::INT * lag(ask_size1) OVER bucket AS flow
    FROM kept WINDOW bucket AS ({BUCKET_WINDOW})
), buckets AS (
    SELECT stock_id, time_id, sum(flow)::BIGINT AS net_flow,
        coalesce(sum(flow) / nullif(sum(abs(flow)), 0), 0) AS imbalance,
        ln(arg_max(mid, position) / arg_min(mid, position)) AS mid_return
    FROM flows GROUP BY stock_id, time_id HAVING count(flow) > 0
)
SELECT *, if(
    max(imbalance) OVER stock - min(imbalance) OVER stock >= 1e-6,
    regr_slope(mid_return, imbalance) OVER stock, NULL) AS stock_impact
FROM buckets WINDOW stock AS (PARTITION BY stock_id)
"""

PRICE_MARKS = f"""
WITH RECURSIVE ticks AS MATERIALIZED (
    SELECT *, row_number() OVER ({BUCKET_WINDOW}) AS place FROM {_PRICED_SNAPSHOTS}
), onward AS MATERIALIZED (
    SELECT stock_id, time_id, mark.place, min(later.place) AS next_place
    FROM ticks AS mark JOIN ticks AS later USING (stock_id, time_id)
    WHERE later.place > mark.place AND abs(ln(later.wap / mark.wap)) >= 0.001 GROUP BY ALL
), marks(stock_id, time_id, place) AS (
    SELECT stock_id, time_id, place FROM ticks WHERE place = 1
    UNION ALL
    SELECT stock_id, time_id, next_place FROM marks JOIN onward USING (stock_id, time_id, place)
)
SELECT {TICK}, row_number() OVER bucket - 1 AS mark_no, wap,
    ln(wap / lag(wap) OVER bucket) AS log_move,
    seconds_in_bucket::BIGINT - lag(seconds_in_bucket) OVER bucket AS seconds_waited
FROM ticks JOIN marks USING (stock_id, time_id, place) WINDOW bucket AS ({BUCKET_WINDOW})
"""

SECOND_GRID = f"""
WITH closes AS (
    SELECT stock_id, time_id, seconds_in_bucket AS second, arg_max(wap, seq) AS wap
    FROM {_PRICED_SNAPSHOTS} WHERE seconds_in_bucket BETWEEN 0 AND 599 GROUP BY ALL
), buckets AS (
    SELECT stock_id, time_id, min(second) AS first_second, count(*)::INT AS n_observed,
        arg_min(wap, second) AS first_wap
    FROM closes GROUP BY ALL
)
SELECT stock_id, time_id, first_second, n_observed,
    list(coalesce(wap, first_wap) ORDER BY grid.second) AS waps
FROM (SELECT *, unnest(range(600))::INT AS second FROM buckets) AS grid
    ASOF LEFT JOIN closes USING (stock_id, time_id, second)
GROUP BY ALL
"""
