"""Export warehouse tables in the market data delivery layout."""

import json
from collections.abc import Sequence
from functools import partial

from quotevane.runtime import run_concurrently
from quotevane.sources import files
from quotevane.sources.csv_files import write_csv
from quotevane.sources.folders import write_stock_folders
from quotevane.sources.market_data import MarketData
from quotevane.sources.tables import TableReader

_EXPORT_MARKER = "_EXPORTED"


def export_market_data(
    reader: TableReader,
    folder: str,
    *,
    books: Sequence[str] = (),
    trades: Sequence[str] = (),
    listings: Sequence[str] = (),
) -> MarketData:
    """Write the order books, trades and CSV listings for the given splits to a new folder."""
    market_data = MarketData(reader.spark, folder)
    run_concurrently(
        reader.spark,
        *(
            partial(write_stock_folders, reader.book(s), market_data.book_path(s))
            for s in books
        ),
        *(
            partial(write_stock_folders, reader.trades(s), market_data.trade_path(s))
            for s in trades
        ),
        *(
            partial(write_csv, reader.listed_buckets(s), market_data.listing_path(s))
            for s in listings
        ),
    )
    return market_data


def ensure_market_data(
    reader: TableReader, folder: str, **datasets: Sequence[str]
) -> MarketData:
    """Return market data containing ``datasets``, calling ``export_market_data`` only if needed.

    Tables already in the delivery layout are used in place, as is a completed export in ``folder``
    that contains the requested datasets. Each new export attempt writes to its own subfolder.
    """
    spark = reader.spark
    if not any(datasets.values()) or reader.is_delivery():
        return MarketData(spark, reader.folder)
    attempt_dirs = [f"{folder}/{name}" for name in files.list_names(spark, folder)]
    for attempt_dir in attempt_dirs:
        if files.exists(spark, f"{attempt_dir}/{_EXPORT_MARKER}"):
            exported = json.loads(
                files.read_text(spark, f"{attempt_dir}/{_EXPORT_MARKER}")
            )
            if all(
                set(splits) <= set(exported.get(dataset, ()))
                for dataset, splits in datasets.items()
            ):
                return MarketData(spark, attempt_dir)
    market_data = export_market_data(
        reader, f"{folder}/attempt-{len(attempt_dirs)}", **datasets
    )
    files.publish_text(
        spark, f"{market_data.folder}/{_EXPORT_MARKER}", json.dumps(datasets)
    )
    return market_data
