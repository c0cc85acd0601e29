"""Reports for inspecting newly delivered market data."""

from pyspark.sql import DataFrame

from quotevane.operators import exploration
from quotevane.operators.joins import union_tagged
from quotevane.operators.statistics import target_stats
from quotevane.runtime import map_concurrently
from quotevane.schemas import SPLITS
from quotevane.sources.stored import StoredTable
from quotevane.sources.tables import TableReader


def preview_inputs(reader: TableReader) -> DataFrame:
    """Return the first and last five rows of the labels, order books and trades."""
    previews_df = exploration.preview_tables(
        {
            "targets": reader.targets(),
            **{f"book_{split}": reader.book(split) for split in SPLITS},
            **{f"trade_{split}": reader.trades(split) for split in SPLITS},
        }
    )
    return previews_df.select("table_name", "row_position", *exploration.INPUT_COLUMNS)


def look_up_bucket(
    reader: TableReader, split: str, stock_id: int, time_id: int
) -> DataFrame:
    """Return a bucket's snapshots and trades, plus its label for the train split."""
    labels_df = reader.targets() if split == "train" else reader.targets().limit(0)
    book_df = reader.book(split)
    trades_df = reader.trades(split)
    return exploration.bucket_lookup(labels_df, book_df, trades_df, stock_id, time_id)


def write_reports(
    reader: TableReader, output_dir: str, split: str, stock_id: int, time_id: int
) -> None:
    """Write the ``target_stats``, ``preview_inputs`` and single-bucket ``bucket_lookup`` reports."""
    report_builders = {
        "target_stats": lambda: target_stats(reader.targets()),
        "preview_inputs": lambda: preview_inputs(reader),
        "bucket_lookup": lambda: look_up_bucket(reader, split, stock_id, time_id),
    }

    def write_report(name: str) -> None:
        StoredTable(reader.spark, f"{output_dir}/{name}").replace(
            report_builders[name]()
        )

    map_concurrently(reader.spark, write_report, report_builders)


def list_buckets(
    reader: TableReader, split: str | None, stock_id: int | None, time_id: int | None
) -> DataFrame:
    """List buckets filtered by split, stock and period. Pass ``None`` to skip a filter."""

    def list_split_buckets(split_name: str) -> DataFrame:
        input_dfs = (
            reader.listed_buckets(split_name),
            reader.book(split_name),
            reader.trades(split_name),
        )
        filtered_dfs = (
            exploration.filter_by_ids(df, stock_id, time_id) for df in input_dfs
        )
        return exploration.catalogue_buckets(*filtered_dfs)

    splits = SPLITS if split is None else [split]
    return union_tagged(
        "split",
        dict(zip(splits, map_concurrently(reader.spark, list_split_buckets, splits))),
    )
