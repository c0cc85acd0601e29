"""Tests for reading stock partitions, CSV files and raw label lines. Invalid inputs are synthetic."""

import math

import pytest
from pyspark.sql.types import StructType

from quotevane.jobs.export import export_market_data
from quotevane.operators.baselines import naive_forecast
from quotevane.operators.label_lines import parse_label_lines
from quotevane.schemas import (
    BOOK_SCHEMA,
    LABEL_LINE_SCHEMA,
    SCORING_KEY_SCHEMA,
    TARGET_SCHEMA,
)
from quotevane.sources.csv_files import read_csv, write_csv
from quotevane.sources.folders import (
    part_files,
    read_part_file,
    read_stock_partitions,
    write_stock_folders,
)
from quotevane.sources.market_data import MarketData
from quotevane.sources.tables import TableReader
from tests.compare import assert_same_rows
from tests.made_up import label_lines, make_snapshot, table, write_parquet_file
from tests.settings import settings

NARROW_BOOK_SCHEMA = """time_id short, seconds_in_bucket short,
    bid_price1 float, ask_price1 float, bid_price2 float, ask_price2 float,
    bid_size1 int, ask_size1 int, bid_size2 int, ask_size2 int"""


def test_stock_id_parsing_ignores_partition_like_parent_directories(
    spark, odd_dir, tmp_path
):
    root = str(tmp_path / "stock_id=77" / "day=1" / "book")
    book_df = TableReader(spark, odd_dir).book()
    write_stock_folders(book_df, root)
    assert_same_rows(read_stock_partitions(spark, root, BOOK_SCHEMA), book_df)
    assert_same_rows(
        read_stock_partitions(spark, root, BOOK_SCHEMA, 3),
        book_df.filter("stock_id = 3"),
    )
    assert "stock_id" not in spark.read.parquet(part_files(spark, root, 3)[0]).columns


def test_reads_mixed_schemas_with_narrow_types_and_missing_seq(spark, tmp_path):
    root = tmp_path / "book"
    write_stock_folders(
        table(spark, BOOK_SCHEMA, [make_snapshot(1, 0, 5, 0, 1.0)]), str(root)
    )
    narrow_rows = [
        (5, n, *[price] * 4, 1, 2, 3, 4) for n, price in enumerate([0.5, 1.0, math.nan])
    ]
    write_parquet_file(
        root / "stock_id=4" / "old.parquet",
        StructType.fromDDL(NARROW_BOOK_SCHEMA),
        narrow_rows,
    )

    book_df = read_stock_partitions(spark, str(root), BOOK_SCHEMA)
    assert book_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in BOOK_SCHEMA
    ]
    assert book_df.filter("time_id = 5").count() == 4
    assert book_df.filter("bid_price1 IS NULL").count() == 1
    assert dict(naive_forecast(book_df).collect()) == pytest.approx(
        {"4-5": math.log(2)}
    )


@pytest.mark.parametrize(
    "column", ["ask_size2", "bid_price1", "seconds_in_bucket", "time_id"]
)
@pytest.mark.parametrize("layout", [TableReader, MarketData])
def test_raises_if_any_file_is_missing_a_column(spark, tmp_path, layout, column):
    root = tmp_path / "book_train.parquet"
    book_df = table(
        spark, BOOK_SCHEMA, [make_snapshot(n, 0, 5, n, 1.0 + n) for n in range(3)]
    )
    write_stock_folders(book_df, str(root))
    book_df.drop("stock_id", column).write.parquet(str(root / "stock_id=7"))
    with pytest.raises(Exception, match=f"a Parquet file lacks the column {column}"):
        naive_forecast(layout(spark, str(tmp_path)).book()).collect()


def test_reads_single_part_file_with_special_characters_in_name(spark, tmp_path):
    schema = StructType.fromDDL(NARROW_BOOK_SCHEMA)
    partition_dir = tmp_path / "stock_id=12"
    write_parquet_file(
        partition_dir / "stock_id=9 [a].parquet", schema, [(1, 0, *[1.0] * 4, *[1] * 4)]
    )
    write_parquet_file(
        partition_dir / "other.parquet", schema, [(2, 0, *[1.0] * 4, *[1] * 4)]
    )
    part_df = read_part_file(
        spark, str(partition_dir / "stock_id=9 [a].parquet"), BOOK_SCHEMA
    )
    assert part_df.select("stock_id", "time_id").collect() == [(12, 1)]
    with pytest.raises(ValueError, match="stock_id=N"):
        read_part_file(spark, str(tmp_path / "loose.parquet"), BOOK_SCHEMA)


def test_loads_book_and_trades_for_single_stock(spark, odd_dir, tmp_path):
    tables = TableReader(spark, odd_dir)
    market_data = export_market_data(
        tables, str(tmp_path), books=["train"], trades=["train"]
    )

    book_df, trades_df = market_data.book_and_trades(1, time_id=0)
    assert_same_rows(book_df, tables.book().filter("stock_id = 1 AND time_id = 0"))
    assert_same_rows(trades_df, tables.trades().filter("stock_id = 1 AND time_id = 0"))
    assert all("/stock_id=1/" in path for path in book_df.inputFiles())
    assert [df.count() for df in market_data.book_and_trades(404)] == [0, 0]
    with pytest.raises(FileNotFoundError):
        market_data.book_and_trades(1, split="test")


def test_csv_round_trip_preserves_row_ids(spark, tmp_path):
    row_ids = [
        "0-5",
        " padded ",
        'a,"b"',
        "back\\slash",
        "two\nlines",
        "",
        "\u00e9",
        "#1",
    ]
    keys_df = table(
        spark, SCORING_KEY_SCHEMA, [(0, n, row_id) for n, row_id in enumerate(row_ids)]
    )
    write_csv(keys_df, str(tmp_path / "keys"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "keys"), SCORING_KEY_SCHEMA, True), keys_df
    )


def test_large_label_file_in_directory_is_split_into_partitions(spark, tmp_path):
    labels_df = table(
        spark, TARGET_SCHEMA, [(0, time_id, 0.25) for time_id in range(500)]
    )
    write_csv(labels_df, str(tmp_path / "train.csv"), single_file=True)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        loaded_df = MarketData(spark, str(tmp_path)).targets()
        assert loaded_df.selectExpr("spark_partition_id()").distinct().count() > 3
        assert_same_rows(loaded_df, labels_df)


def test_read_csv_parses_common_missing_value_markers_as_null(spark, tmp_path):
    lines = [
        f"0,5,{target}" for target in ("0.25", "", "NaN", "nan", "-inf", "NA", "NULL")
    ]
    (tmp_path / "train.csv").write_text("\n".join(["stock_id,time_id,target", *lines]))
    labels_df = read_csv(spark, str(tmp_path / "train.csv"), TARGET_SCHEMA)
    assert labels_df.collect() == [(0, 5, 0.25), *[(0, 5, None)] * 6]


@pytest.mark.parametrize(
    ("text", "error"),
    [
        ("time_id,stock_id,target\n0,5,0.25\n", "FAILED_READ_FILE"),
        ("stock_id,time_id,target\n0,five,0.25\n", "FAILED_READ_FILE"),
        ("stock_id,time_id,target\n0,5,pending\n", "target is not a number: pending"),
    ],
)
def test_read_csv_raises_on_invalid_header_or_value(spark, tmp_path, text, error):
    (tmp_path / "train.csv").write_text(text)
    with pytest.raises(Exception, match=error):
        read_csv(spark, str(tmp_path / "train.csv"), TARGET_SCHEMA).collect()


# Synthetic label lines: valid edge cases, followed by malformed input.
VALID_LINES = {
    "1,2,0.5": (1, 2, 0.5),
    ' "007" ,\t2, "+5E-1"\r': (7, 2, 0.5),
    "1,2,-.5": (1, 2, -0.5),
    "1,2,5.": (1, 2, 5.0),
    "1,2,": (1, 2, None),
    '1,2,""': (1, 2, None),
    "1,2,NaN": (1, 2, None),
    "1,2,1e-999": (1, 2, 0.0),
    f"{'9' * 18},0,0": (10**18 - 1, 0, 0.0),
    f"1,2,0.5{'0' * 35_000}": (1, 2, 0.5),
}
MALFORMED_LINES = [
    *(
        "1,2",
        "1,2,3,",
        "1;2;3",
        ",2,3",
        "-1,2,3",
        "1.0,2,3",
        f"{'9' * 19},0,0",
        "\u0661,2,3",
    ),
    *(
        "1,2,nan",
        "1,2,inf",
        "1,2,1e999",
        "1,2,.",
        "1,2,1e",
        "1,2,0x1p3",
        "1,2,1d",
        '1,2,"',
    ),
    *('1,2," 3"', '1,2,""3""', "1,2,3\u2028", "1\n,2,3", "\ufeff1,2,3", "\u00a0"),
    *("stock_id,time_id,target", f"1,2,{'1' * 35_000}x"),
]


def test_label_lines_are_validated_independently(spark):
    lines = [
        "stock_id,time_id,target",
        *VALID_LINES,
        *MALFORMED_LINES,
        None,
        "",
        " \t\r",
    ]
    parsed_df = parse_label_lines(
        table(spark, LABEL_LINE_SCHEMA, label_lines({"a.csv": lines}))
    )
    assert {row.line_text: row[-4:] for row in parsed_df.collect()} == {
        **{text: ("ok", *values) for text, values in VALID_LINES.items()},
        **dict.fromkeys(MALFORMED_LINES, ("malformed", None, None, None)),
    }


def test_label_file_requires_expected_header(spark):
    status_by_header = {
        '\ufeff "stock_id",time_id,target\r': "ok",
        "time_id,stock_id,target": "bad_header",
        "Stock_ID,time_id,target": "bad_header",
        "stock_id,time_id,target,": "bad_header",
        "1,2,3": "bad_header",
    }
    lines = label_lines({header: [header, "1,2,3"] for header in status_by_header})
    lines.append((99, "no first line", 2, "1,2,3"))
    parsed_df = parse_label_lines(table(spark, LABEL_LINE_SCHEMA, lines))
    assert dict(parsed_df.select("file_name", "status").collect()) == {
        **status_by_header,
        "no first line": "bad_header",
    }
