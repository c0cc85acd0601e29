"""Synthetic market data for tests, including deliberately corrupted rows and CSV lines."""

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotevane import schemas
from quotevane.runtime import create_small_dataframe

TABLE_SCHEMAS = {
    "book_train": schemas.BOOK_SCHEMA,
    "book_test": schemas.BOOK_SCHEMA,
    "book_late": schemas.BOOK_SCHEMA,
    "trade_train": schemas.TRADE_SCHEMA,
    "trade_test": schemas.TRADE_SCHEMA,
    "targets": schemas.TARGET_SCHEMA,
    "scoring_keys": schemas.SCORING_KEY_SCHEMA,
    "target_lines": schemas.LABEL_LINE_SCHEMA,
}

_EDGE_CASE_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]
_EDGE_CASE_SIZES = [None, 0, -3, 2**40]
_STOCKS = [0, 1, 2, 3, 5, 8, 13, 21, 34, 55, 2**33]
_TRAIN_PERIODS = [0, 5, 6, 9, 14, 20, 31, 77, 100, 4000, 2**35]
_TEST_PERIODS = [7, 8, 300]


def table(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame with the given schema and rows."""
    return create_small_dataframe(spark, rows, schema)


def create_labelled_df(
    spark: SparkSession, rows: Iterable[Sequence], feature_cols: Sequence[str] = "x"
) -> DataFrame:
    """Create a DataFrame with the given feature columns followed by a ``target`` column."""
    return table(
        spark, ", ".join(f"{name} double" for name in [*feature_cols, "target"]), rows
    )


def make_snapshot(
    seq: int, stock_id: int, time_id: int, second: int, mid: float | None
) -> tuple:
    """Build a balanced order book snapshot whose weighted prices both equal ``mid``."""
    prices = [
        None if mid is None else mid + offset for offset in (-0.01, 0.01, -0.02, 0.02)
    ]
    return (seq, stock_id, time_id, second, *prices, 100, 100, 100, 100)


def book(spark: SparkSession, *snapshots: tuple) -> DataFrame:
    """Create a book with one balanced snapshot per ``(seq, stock_id, time_id, second, mid)``."""
    return table(
        spark, schemas.BOOK_SCHEMA, [make_snapshot(*values) for values in snapshots]
    )


def label_lines(
    files: Mapping[str, Sequence[str | None]], first_id: int = 0
) -> list[tuple]:
    """Return one row per label file line, with sequential line IDs in arrival order."""
    line_ids = count(first_id)
    return [
        (next(line_ids), file_name, line_no, text)
        for file_name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def write_parquet_file(
    path: Path, schema: StructType, rows: Iterable[Sequence]
) -> None:
    """Write the rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write all input tables and return their directory. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet_file(output_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(output_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate unordered tables with invalid values, ties, gaps, skew and many duplicates."""
    rng = random.Random(seed)
    train_book = _generate_ticks(rng, _TRAIN_PERIODS, _generate_quote)
    tables = {
        "book_train": train_book,
        "book_test": _generate_ticks(rng, _TEST_PERIODS, _generate_quote),
        "book_late": _generate_late_snapshots(rng, train_book),
        "trade_train": _generate_ticks(rng, _TRAIN_PERIODS, _generate_trade),
        "trade_test": _generate_ticks(rng, _TEST_PERIODS, _generate_trade),
        "targets": _generate_targets(rng),
        "scoring_keys": [
            (s, t, f"{s}-{t}") for s in [*_STOCKS[:-1], 99] for t in _TEST_PERIODS
        ],
        "target_lines": label_lines(
            {
                "good.csv": [
                    '\ufeffstock_id, time_id ,"target"\r',
                    *_generate_label_lines(rng, 40),
                ],
                "also_good.csv": [
                    "stock_id,time_id,target",
                    *_generate_label_lines(rng, 10),
                ],
                "swapped.csv": [
                    "time_id,stock_id,target",
                    *_generate_label_lines(rng, 5),
                ],
                "headless.csv": [None, *_generate_label_lines(rng, 3)],
            }
        ),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _maybe_corrupt(
    chance: random.Random, value: float, edge_cases: Sequence
) -> float | None:
    return chance.choice(edge_cases) if chance.random() < 0.04 else value


def _generate_quote(chance: random.Random) -> tuple:
    mid = 1 + chance.gauss(0, 0.004)
    prices = [
        mid + offset + chance.gauss(0, 0.0006)
        for offset in (-0.001, 0.001, -0.003, 0.003)
    ]
    return (
        *(
            _maybe_corrupt(chance, round(price, 4), _EDGE_CASE_PRICES)
            for price in prices
        ),
        *(
            _maybe_corrupt(chance, chance.randint(1, 30), _EDGE_CASE_SIZES)
            for _ in range(4)
        ),
    )


def _generate_trade(chance: random.Random) -> tuple:
    return (
        _maybe_corrupt(chance, round(1 + chance.gauss(0, 0.003), 4), _EDGE_CASE_PRICES),
        _maybe_corrupt(chance, chance.randint(1, 30), _EDGE_CASE_SIZES),
        _maybe_corrupt(chance, chance.randint(1, 5), _EDGE_CASE_SIZES),
    )


def _generate_ticks(
    chance: random.Random, periods: Sequence[int], generate_values
) -> list[tuple]:
    bucket_sizes = {
        (s, t): chance.choice([0, 1, 2, 3, 4, 5, 6]) for s in _STOCKS for t in periods
    }
    bucket_sizes |= {
        (0, periods[1]): 120,
        (1, periods[0]): 12,
        (1, periods[1]): 3,
        (2, periods[0]): 4,
    }
    seq_numbers = iter(chance.sample(range(10_000), sum(bucket_sizes.values())))
    seconds = [-1, 0, 0, 1, 59, 60, 150, 151, 299, 450, 450, 599, 603]
    rows = [
        (next(seq_numbers), *bucket, chance.choice(seconds), *generate_values(chance))
        for bucket, size in bucket_sizes.items()
        for _ in range(size)
    ]
    null_bucket = (1, periods[1])
    duplicate_bucket = (2, periods[0])
    rows = [
        row[:4] + (None,) * (len(row) - 4) if row[1:3] == null_bucket else row
        for row in rows
    ]
    duplicates = [next(row for row in rows if row[1:3] == duplicate_bucket)] * 150
    return rows + chance.sample(rows, 15) + duplicates


def _generate_late_snapshots(
    chance: random.Random, book_rows: Sequence[tuple]
) -> list[tuple]:
    unique_rows = list({row[0]: row for row in book_rows}.values())
    # Reassign all rows of one stock to another stock, and all rows of one bucket to another period.
    rekeyed = [(row[0], 0, *row[2:]) for row in unique_rows if row[1] == 55]
    rekeyed += [(*row[:2], 3, *row[3:]) for row in unique_rows if row[1:3] == (1, 0)]
    sampled = chance.sample([row for row in unique_rows if row[1] in (0, 2, 3)], 12)
    updates = [(*row[:3], 17, *_generate_quote(chance)) for row in sampled[:8]]
    inserts = [
        (20_000 + n, s, t, 30, *_generate_quote(chance))
        for n, (s, t) in enumerate([(3, 9), (70, 5)])
    ]
    return rekeyed + updates + sampled[8:] + inserts + inserts[:1] * 20


def _generate_targets(chance: random.Random) -> list[tuple]:
    rows = [
        (
            stock_id,
            time_id,
            _maybe_corrupt(
                chance, round(chance.uniform(0.001, 0.02), 4), _EDGE_CASE_PRICES
            ),
        )
        for stock_id in _STOCKS
        for time_id in _TRAIN_PERIODS
        if stock_id != 8 and chance.random() < 0.9
    ]
    return [
        *rows,
        (40, 5, 0.004),
        (41, 5, None),
        *chance.sample(rows, 5),
        *[rows[20]] * 50,
    ]


def _generate_label_lines(chance: random.Random, n_lines: int) -> list[str | None]:
    templates = ["{},{},{}"] * 6 + [
        ' "{}" ,\t0{},+{}e-1\r',
        "{},{},",
        "{};{};{}",
        "{},{},x",
        " ",
        "",
    ]
    return [
        chance.choice(templates).format(
            chance.choice([0, 8]), chance.choice([0, 5, 6]), n / 1000
        )
        for n in range(n_lines)
    ]
