"""Read and write CSV files with a header: labels, scoring keys and submissions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from quotevane.operators.missing import nullify_non_finite

# Use RFC 4180 quoting and preserve whitespace so that any string survives a round trip.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_NUMERIC_NULL_VALUES = ("", "na", "n/a", "nan", "none", "null")
_MAX_PART_ROWS = 5_000_000


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read a CSV file or directory, failing on a header mismatch or a malformed record.

    An empty field is null in a numeric column and the empty string in a string column. Large files
    are split across tasks, unless ``multi_line`` allows quoted values to span lines.
    """
    double_columns = [field.name for field in schema if field.dataType == DoubleType()]
    raw_fields = [
        StructField(f.name, StringType()) if f.name in double_columns else f
        for f in schema
    ]
    df = spark.read.options(**_CSV_OPTIONS).csv(
        path,
        StructType(raw_fields),
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=multi_line,
    )
    return nullify_non_finite(
        df.fillna("").withColumns(
            {name: _parse_number(name) for name in double_columns}
        )
    )


def _parse_number(name: str) -> Column:
    """Parse a string column as double. The CSV reader itself supports only one null marker."""
    raw_value = F.col(name)
    parse_error = F.raise_error(F.concat(F.lit(f"{name} is not a number: "), raw_value))
    is_missing = F.lower(F.trim(raw_value)).isin(*_NUMERIC_NULL_VALUES)
    return F.coalesce(raw_value.try_cast("double"), F.when(~is_missing, parse_error))


def write_csv(rows: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a new directory of CSV part files, each with a header.

    ``single_file`` writes all rows from one partition, for consumers that require a single file.
    """
    if single_file:
        writer = rows.repartition(1).write.option("maxRecordsPerFile", 0)
    else:
        writer = rows.write.option("maxRecordsPerFile", _MAX_PART_ROWS)
    writer.options(**_CSV_OPTIONS).csv(path)
