"""Exploratory data analysis: previews, profiles, missing values and bucket lookups."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quotevane.functions.records import explode_structs, make_struct
from quotevane.operators.baselines import blended_volatility, bucket_volatilities
from quotevane.operators.joins import union_tagged
from quotevane.operators.missing import nullify_non_finite
from quotevane.operators.returns import returns_with_volatility
from quotevane.operators.statistics import quote_statistics
from quotevane.runtime import map_concurrently
from quotevane.schemas import (
    BOOK_VALUE_COLUMNS,
    BUCKET_KEY,
    STOCK_KEY,
    TICK_COLUMNS,
    TICK_ORDER,
    TRADE_VALUE_COLUMNS,
)

# The combined label, book and trade columns, in display order.
INPUT_COLUMNS = [*TICK_COLUMNS, "target", *BOOK_VALUE_COLUMNS, *TRADE_VALUE_COLUMNS]


def filter_by_ids(
    df: DataFrame, stock_id: int | None = None, time_id: int | None = None
) -> DataFrame:
    """Filter to one stock, period or bucket. ``None`` disables a filter; 0 is a valid id."""
    for column, id_value in zip(BUCKET_KEY, (stock_id, time_id)):
        if id_value is not None:
            df = df.filter(F.col(column) == id_value)
    return df


def bucket_lookup(
    targets: DataFrame, book: DataFrame, trades: DataFrame, stock_id: int, time_id: int
) -> DataFrame:
    """Return the label, snapshots and trades of one bucket, tagged by source in ``kind``."""
    combined = union_tagged("kind", {"target": targets, "book": book, "trade": trades})
    return filter_by_ids(combined, stock_id, time_id).select("kind", *INPUT_COLUMNS)


def catalogue_buckets(
    bucket_keys: DataFrame, book: DataFrame, trades: DataFrame
) -> DataFrame:
    """Return every bucket found in any input, with its row counts, label and baseline forecasts."""
    target = (
        F.max("target")
        if "target" in bucket_keys.columns
        else F.lit(None).cast("double")
    )
    key_stats = bucket_keys.groupBy(*BUCKET_KEY).agg(
        F.count("*").alias("n_listed"), target.alias("target")
    )
    trade_counts = trades.groupBy(*BUCKET_KEY).agg(F.count("*").alias("n_trades"))
    buckets = key_stats.join(trade_counts, BUCKET_KEY, "full").join(
        bucket_volatilities(book), BUCKET_KEY, "full"
    )
    return buckets.select(
        *BUCKET_KEY,
        *(
            F.zeroifnull(name).alias(name)
            for name in ("n_listed", "n_snapshots", "n_trades")
        ),
        "target",
        F.col("volatility").alias("naive_prediction"),
        blended_volatility().alias("blended_prediction"),
    )


def drilldown(
    book: DataFrame, stock_id: int | None = None, time_id: int | None = None
) -> DataFrame:
    """Enrich matching snapshots with price, return, and bucket volatility and quote statistics."""
    return returns_with_volatility(
        filter_by_ids(book, stock_id, time_id), quote_statistics()
    )


def missingness(book: DataFrame) -> DataFrame:
    """Flag and count the non-null prices and sizes in each snapshot."""
    flags = {
        f"has_{name}": F.col(name).isNotNull().cast("int")
        for name in BOOK_VALUE_COLUMNS
    }
    flagged = book.withColumns(flags).select(*TICK_COLUMNS, *flags)
    return flagged.withColumn("n_present", sum(map(F.col, flags)))


def missingness_patterns(book: DataFrame) -> DataFrame:
    """Count the snapshots and stocks for each combination of ``missing`` columns."""
    flags = [f"has_{name}" for name in BOOK_VALUE_COLUMNS]
    missing_names = (
        F.when(F.col(flag) == 0, name) for flag, name in zip(flags, BOOK_VALUE_COLUMNS)
    )
    counts_by_stock = missingness(book).groupBy(*STOCK_KEY, *flags).count()
    return counts_by_stock.groupBy(
        F.concat_ws(",", *missing_names).alias("missing")
    ).agg(F.sum("count").alias("n_snapshots"), F.count("*").alias("n_stocks"))


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, row count and non-missing count."""
    column_stats = (
        make_struct(
            column_name=name,
            column_position=position,
            data_type=dtype,
            n_rows=F.count("*"),
            n_present=F.count(name),
        )
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    )
    return nullify_non_finite(df).agg(explode_structs(column_stats))


def preview(df: DataFrame, edge_rows: int = 5) -> DataFrame:
    """Return the first and last rows of a table in time order, each with its ``row_position``.

    This avoids a global sort. Positions come from per-stock row counts, and the head and tail are
    top-k scans that read only the first or last stock, unless that stock has too few rows.
    """
    sort_keys = [name for name in (*BUCKET_KEY, *TICK_ORDER) if name in df.columns]
    value_columns = [name for name in df.columns if name not in sort_keys]

    def take_top_k(
        stock: Row, direction: Callable[[str], Column], k: int, start: int
    ) -> DataFrame:
        candidates = filter_by_ids(df, stock.stock_id) if stock.n_rows >= k else df
        top_rows = candidates.orderBy(*map(direction, sort_keys)).limit(k)
        numbered = top_rows.agg(
            F.posexplode(
                F.sort_array(F.collect_list(F.struct(*sort_keys, *value_columns)))
            )
        )
        return numbered.select(
            (F.col("pos").cast("long") + start).alias("row_position"), "col.*"
        )

    stock_counts = df.groupBy(*STOCK_KEY).agg(F.count("*").alias("n_rows"))
    stock = F.struct(*stock_counts.columns)
    n_rows, first_stock, last_stock = stock_counts.agg(
        F.sum("n_rows"), F.min(stock), F.max(stock)
    ).first()
    if n_rows is None:
        return df.select(
            F.lit(0).cast("long").alias("row_position"), *sort_keys, *value_columns
        )
    n_tail = max(0, min(edge_rows, n_rows - edge_rows))
    head = take_top_k(first_stock, F.asc, k=edge_rows, start=1)
    return head.unionByName(
        take_top_k(last_stock, F.desc, k=n_tail, start=n_rows - n_tail + 1)
    )


def preview_tables(tables: Mapping[str, DataFrame], edge_rows: int = 5) -> DataFrame:
    """Union the previews of several tables, tagged by source in ``table_name``."""
    spark = next(iter(tables.values())).sparkSession
    previews = map_concurrently(
        spark, lambda df: preview(df, edge_rows), tables.values()
    )
    return union_tagged("table_name", dict(zip(tables, previews)))
