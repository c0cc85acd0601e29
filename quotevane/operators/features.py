"""Compute the nine model features per bucket and build the model input tables.

Four features track a stock's best quote across bucket boundaries. Sorting each stock's full
history would put a large stock into a single task, so they are computed in two phases:
``summarise_buckets`` aggregates each bucket independently, and ``link_buckets`` adds each
bucket's one cross-boundary change, using the much smaller summary table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotevane.functions import quotes
from quotevane.functions.numeric import log_ratio, realized_volatility, square
from quotevane.functions.records import explode_structs, make_struct
from quotevane.functions.ticks import is_first_occurrence
from quotevane.operators.groups import Groups, find_groups
from quotevane.operators.joins import filter_by_listed_ids, join_lookup, union_tagged
from quotevane.operators.missing import fill_missing
from quotevane.operators.ordered import (
    last_non_null,
    with_lookback_columns,
    previous_value,
    count_before,
)
from quotevane.operators.returns import with_forward_filled_quotes
from quotevane.operators.statistics import TRADE_STATISTICS, trade_stats
from quotevane.schemas import (
    BEST_QUOTE_COLUMNS,
    BUCKET_KEY,
    FEATURES,
    STOCK_KEY,
    TICK_COLUMNS,
    TICK_ORDER,
)

QUOTE_CHANGE_FEATURES = [f"log_return_{name}" for name in BEST_QUOTE_COLUMNS]


def summarise_buckets(
    book: DataFrame, count_copies: bool = True, buckets: Groups | None = None
) -> DataFrame:
    """Aggregate each bucket into the summary statistics needed to compute its features.

    The result has ``n_snapshots``, the five within-bucket features and, for each best quote
    column, its ``first_*`` and ``last_*`` non-null values and ``inner_*``, the volatility of the
    changes between them. If ``count_copies`` is false, resent snapshots are deduplicated.

    Pass ``buckets`` if the groups are already known. Their keys may include a storage partition
    column of the book, provided it is constant within each bucket.
    """
    buckets = buckets or find_groups(book, BUCKET_KEY)
    partition_columns = [key for key in buckets.keys if key not in BUCKET_KEY]
    tick_metrics = book.select(
        *partition_columns,
        *TICK_COLUMNS,
        *BEST_QUOTE_COLUMNS,
        F.log(quotes.level_mean_wap()).alias("log_wap1"),
        F.log(quotes.pooled_wap()).alias("log_wap2"),
        quotes.bid_ask_spread().alias("bas"),
    )
    lagged = with_lookback_columns(
        tick_metrics,
        buckets,
        TICK_ORDER,
        position=count_before(),
        previous_seq=previous_value("seq"),
        previous_log_wap1=previous_value("log_wap1"),
        previous_log_wap2=previous_value("log_wap2"),
        **{f"known_{name}": last_non_null(name) for name in BEST_QUOTE_COLUMNS},
    )
    if not count_copies:
        lagged = lagged.filter(is_first_occurrence())
    summaries = lagged.groupBy(*buckets.keys).agg(
        F.count("*").alias("n_snapshots"),
        realized_volatility(F.col("log_wap1") - F.col("previous_log_wap1")).alias(
            "log_return1"
        ),
        F.avg("bas").alias("bas"),
        realized_volatility(F.col("log_wap2") - F.col("previous_log_wap2")).alias(
            "log_return2"
        ),
        realized_volatility(quotes.log_price_ratio()).alias("log_ask_1_div_bid_1"),
        realized_volatility(quotes.log_size_ratio()).alias("log_ask_1_div_bid_1_size"),
        *(
            aggregate
            for name in BEST_QUOTE_COLUMNS
            for aggregate in _quote_aggregates(name)
        ),
    )
    return summaries.drop(*partition_columns)


def _quote_aggregates(name: str) -> list[Column]:
    value = F.col(name)
    previous_non_null = F.col(f"known_{name}")
    return [
        F.max(F.when(previous_non_null.isNull(), value)).alias(f"first_{name}"),
        F.max_by(value, F.when(value.isNotNull(), F.col("position"))).alias(
            f"last_{name}"
        ),
        realized_volatility(log_ratio(value, previous_non_null)).alias(f"inner_{name}"),
    ]


def link_buckets(summaries: DataFrame) -> DataFrame:
    """Add the four features that depend on earlier buckets to the bucket summaries."""

    def compute_volatility(name: str) -> Column:
        opening_change = log_ratio(f"first_{name}", f"inherited_{name}")
        return F.hypot(f"inner_{name}", F.coalesce(opening_change, F.lit(0.0)))

    return (
        with_forward_filled_quotes(summaries)
        .withColumns(
            {
                f"log_return_{name}": compute_volatility(name)
                for name in BEST_QUOTE_COLUMNS
            }
        )
        .drop(*(f"inherited_{name}" for name in BEST_QUOTE_COLUMNS))
    )


def book_features(book: DataFrame) -> DataFrame:
    """Compute the nine features for every bucket. Only ``bas`` can be null."""
    return link_buckets(summarise_buckets(book)).select(*BUCKET_KEY, *FEATURES)


def quote_change_volatility(book: DataFrame) -> DataFrame:
    """Compute the four quote-change features using only within-bucket changes."""
    return summarise_buckets(book).select(
        *BUCKET_KEY,
        *(
            F.col(f"inner_{name}").alias(f"log_return_{name}")
            for name in BEST_QUOTE_COLUMNS
        ),
    )


def quote_change_leakage(book: DataFrame) -> DataFrame:
    """Measure how much the jump between periods contributes to each quote-change feature.

    ``mean_share`` is the jump's fraction of the squared feature, averaged over the stock's
    ``n_buckets`` buckets in which the feature is non-zero.
    """

    def compute_leakage(name: str) -> Column:
        feature = f"log_return_{name}"
        jump_share = 1 - square(F.try_divide(f"inner_{name}", feature))
        return make_struct(
            feature=feature, n_buckets=F.count(jump_share), mean_share=F.avg(jump_share)
        )

    features = link_buckets(summarise_buckets(book))
    return features.groupBy(*STOCK_KEY).agg(
        explode_structs(map(compute_leakage, BEST_QUOTE_COLUMNS))
    )


def book_trade_features(book: DataFrame, trades: DataFrame) -> DataFrame:
    """Compute book features and trade statistics for every bucket with snapshots or trades."""
    book_summaries = link_buckets(summarise_buckets(book))
    return join_feeds(book_summaries, trade_stats(trades, count_as="n_trades"))


def join_feeds(book_summaries: DataFrame, trade_summaries: DataFrame) -> DataFrame:
    """Full outer join book features and trade statistics by bucket. Missing counts become 0."""
    joined = book_summaries.join(trade_summaries, BUCKET_KEY, "full")
    count_columns = ["n_snapshots", "n_trades"]
    return joined.select(
        *BUCKET_KEY, *count_columns, *FEATURES, *TRADE_STATISTICS
    ).fillna(0, count_columns)


def with_features(df: DataFrame, book: DataFrame) -> DataFrame:
    """Left join the features to ``df`` by bucket, reading only the stocks that occur in ``df``."""
    return join_lookup(
        df, book_features(filter_by_listed_ids(book, df, "stock_id")), BUCKET_KEY
    )


def with_trade_stats(df: DataFrame, trades: DataFrame) -> DataFrame:
    """Left join trade statistics to ``df`` by bucket; they are null for buckets with no trades."""
    return join_lookup(df, trade_stats(trades), BUCKET_KEY)


def build_training_rows(targets: DataFrame, book: DataFrame) -> DataFrame:
    """Join every label to its bucket's features, which are null if the bucket has no snapshots."""
    return with_features(targets, book).select(*BUCKET_KEY, "target", *FEATURES)


def build_scoring_rows(scoring_keys: DataFrame, book: DataFrame) -> DataFrame:
    """Join every scoring key to its bucket's features and impute missing values."""
    return fill_missing(with_features(scoring_keys, book)).select(
        *BUCKET_KEY, "row_id", *FEATURES
    )


def feature_matrix(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Union both tables into model input: an array of nine features and a nullable label."""
    return fill_missing(
        union_tagged("split", {"train": training, "test": scoring})
    ).select(
        "split",
        *BUCKET_KEY,
        F.array(*FEATURES).alias("features"),
        F.col("target").alias("label"),
    )
