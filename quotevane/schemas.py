"""Table schemas and named column groups used across the library.

A *period* is one ``time_id``: ten minutes of trading, shared by all stocks. A *bucket* is one
stock in one period. A *tick* is a row of the order book or trade feed; ticks with the same
``seq`` are duplicates.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

PERIOD_SECONDS = 600
SPLITS = ("train", "test")

STOCK_KEY = ["stock_id"]
PERIOD_KEY = ["time_id"]
BUCKET_KEY = ["stock_id", "time_id"]
TICK_COLUMNS = ["seq", "stock_id", "time_id", "seconds_in_bucket"]
TICK_ORDER = ["seconds_in_bucket", "seq"]

BOOK_PRICE_COLUMNS = ["bid_price1", "ask_price1", "bid_price2", "ask_price2"]
BOOK_SIZE_COLUMNS = ["bid_size1", "ask_size1", "bid_size2", "ask_size2"]
BOOK_VALUE_COLUMNS = [*BOOK_PRICE_COLUMNS, *BOOK_SIZE_COLUMNS]
BEST_QUOTE_COLUMNS = ["bid_price1", "ask_price1", "bid_size1", "ask_size1"]
TRADE_VALUE_COLUMNS = ["price", "size", "order_count"]

# Feature columns in model input order, and the sentinel value for a missing feature.
FEATURES = [
    "log_return1",
    "bas",
    "log_return2",
    "log_return_bid_price1",
    "log_return_ask_price1",
    "log_return_bid_size1",
    "log_return_ask_size1",
    "log_ask_1_div_bid_1",
    "log_ask_1_div_bid_1_size",
]
MISSING_FEATURE = -999.0

_BUCKET_FIELDS = [StructField(name, LongType()) for name in BUCKET_KEY]
_TICK_FIELDS = [
    StructField("seq", LongType()),
    *_BUCKET_FIELDS,
    StructField("seconds_in_bucket", IntegerType()),
]

BOOK_SCHEMA = StructType(
    [
        *_TICK_FIELDS,
        *(StructField(name, DoubleType()) for name in BOOK_PRICE_COLUMNS),
        *(StructField(name, LongType()) for name in BOOK_SIZE_COLUMNS),
    ]
)
TRADE_SCHEMA = StructType(
    [
        *_TICK_FIELDS,
        StructField("price", DoubleType()),
        StructField("size", LongType()),
        StructField("order_count", LongType()),
    ]
)
TARGET_SCHEMA = StructType([*_BUCKET_FIELDS, StructField("target", DoubleType())])
SCORING_KEY_SCHEMA = StructType([*_BUCKET_FIELDS, StructField("row_id", StringType())])
SUBMISSION_SCHEMA = StructType(
    [StructField("row_id", StringType()), StructField("target", DoubleType())]
)
LABEL_LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line_text", StringType()),
    ]
)
