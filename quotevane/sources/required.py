"""Fail on Parquet files that are missing a required column, instead of computing on nulls.

With a fixed schema, Spark reads a missing column as null, which would look like missing prices and
produce zero volatility. Each column therefore defaults to a sentinel that never occurs in a feed,
and reading that sentinel raises an error. This validates every file, batch or streaming, without an
extra scan. Only ``seq`` is optional; jobs that merge or drop rows by it must check it explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from quotevane.schemas import BUCKET_KEY

_MISSING_COLUMN_SENTINELS = {
    "int": "-2147480123",
    "bigint": "-9223372036854770123L",
    "double": "-1.0123E-300D",
    "string": "'<absent column>'",
}


def read_parquet(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: StructType,
    from_path: Sequence[str] = (),
) -> DataFrame:
    """Read Parquet with ``schema``, failing if a file is missing a required column.

    ``seq`` and the partition columns listed in ``from_path`` are not required.
    """
    required_fields = [
        field for field in schema if field.name not in ("seq", *from_path)
    ]
    sentinels = {
        field.name: _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        for field in required_fields
    }
    defaults = {name: {"EXISTS_DEFAULT": value} for name, value in sentinels.items()}
    fields = [
        StructField(f.name, f.dataType, metadata=defaults.get(f.name)) for f in schema
    ]
    df = reader.schema(StructType(fields)).parquet(path)

    def build_check_sql(name: str) -> str:
        error_sql = f"raise_error('a Parquet file lacks the column {name}')"
        return f"if({name} = {sentinels[name]}, {error_sql}, {name})"

    def build_column(name: str) -> Column:
        skip_check = name in BUCKET_KEY or name not in sentinels
        return F.expr(name if skip_check else build_check_sql(name)).alias(
            name, metadata={}
        )

    # Keep the keys as plain columns so that predicate pushdown still works on them.
    key_checks = [
        f"{build_check_sql(name)} <=> {name}"
        for name in BUCKET_KEY
        if name in sentinels
    ]
    return df.filter(" AND ".join(key_checks) or "true").select(
        *map(build_column, schema.names)
    )


def require_seq(ticks: DataFrame) -> DataFrame:
    """Return ``ticks``, or raise ``ValueError`` if any tick has no ``seq`` to identify it."""
    n_missing = ticks.filter(F.col("seq").isNull()).count()
    if n_missing:
        raise ValueError(
            f"this job tells ticks apart by seq, but {n_missing} have none"
        )
    return ticks
