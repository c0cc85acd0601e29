"""Helpers for comparing Spark results with DuckDB or other Spark results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with a view for each Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, comparing floats within a tolerance."""
    actual = _sort_for_comparison(actual)
    expected = _sort_for_comparison(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, left, right in zip(actual.schema.names, actual.columns, expected.columns):
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"the nulls of {name} differ"
            np.testing.assert_allclose(
                left, right, rtol=1e-10, atol=1e-12, err_msg=name
            )
        else:
            assert left.equals(right), f"the values of {name} differ"


def r2(targets: np.ndarray, predictions: np.ndarray) -> float:
    """Return the coefficient of determination."""
    return 1 - np.mean((targets - predictions) ** 2) / np.var(targets)


def rmspe(targets: np.ndarray, predictions: np.ndarray) -> float:
    """Return the root mean squared percentage error over non-zero targets, as a fraction."""
    return np.sqrt(
        np.mean((1 - predictions[targets != 0] / targets[targets != 0]) ** 2)
    )


def _sort_for_comparison(data: DataFrame | pa.Table) -> pa.Table:
    """Expand arrays into one column per element and sort the rows, by non-float columns first."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    columns = {}
    for name, column in zip(table.schema.names, table.columns):
        if pa.types.is_list(column.type):
            max_length = pc.max(pc.list_value_length(column)).as_py() or 0
            columns |= {
                f"{name}_{i}": pc.list_element(column, i) for i in range(max_length)
            }
        else:
            columns[name] = column
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])
