"""Parse raw label file lines, flagging invalid lines instead of failing the job."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotevane.operators.joins import join_lookup
from quotevane.operators.missing import nullify_non_finite
from quotevane.schemas import TARGET_SCHEMA

_WHITESPACE = " \t\r"
_BYTE_ORDER_MARK = "\ufeff"
_ID_PATTERN = "[0-9]{1,18}"
# Possessive quantifiers keep matching linear on very long lines.
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _fields(*patterns: str) -> str:
    """Build a regex for comma-separated fields with optional surrounding whitespace and quotes.

    The n-th field captures its opening quote in group 2n - 1 and its value in group 2n.
    """
    whitespace = f"[{_WHITESPACE}]*+"
    numbered = enumerate(patterns, start=1)
    return ",".join(
        rf'{whitespace}("?)({field})\{2 * n - 1}{whitespace}' for n, field in numbered
    )


_HEADER_PATTERN = rf"\A{_BYTE_ORDER_MARK}?{_fields(*TARGET_SCHEMA.names)}\z"
_LABEL_PATTERN = rf"\A{_fields(_ID_PATTERN, _ID_PATTERN, f'{_DECIMAL_PATTERN}|NaN|')}\z"


def parse_label_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into a ``status`` and, if it is ``ok``, a bucket key and ``target``.

    The status is ``bad_header`` for every line of a file whose header does not list the label
    columns in order, and ``malformed`` for a line that is not two ids and a finite decimal
    number. An empty or ``NaN`` label becomes null. Header lines and blank lines are dropped.
    """
    text = F.col("line_text")
    is_first = F.col("line_no") == 1
    valid_files = (
        lines.filter(is_first & text.rlike(_HEADER_PATTERN))
        .select("file_name")
        .distinct()
    )
    data = lines.filter(~is_first & (F.btrim(text, F.lit(_WHITESPACE)) != ""))
    data = join_lookup(
        data, valid_files.withColumn("has_header", F.lit(True)), ["file_name"]
    )

    # All three are empty strings if the line does not match.
    stock_id, time_id, label = (
        F.regexp_extract(text, _LABEL_PATTERN, 2 * n) for n in (1, 2, 3)
    )
    values = {
        "stock_id": stock_id.try_cast("long"),
        "time_id": time_id.try_cast("long"),
        "target": label.try_cast("double"),
    }
    status = (
        F.when(F.isnull("has_header"), "bad_header")
        .when(F.isnull("stock_id") | (F.abs("target") == math.inf), "malformed")
        .otherwise("ok")
    )
    parsed = data.withColumns(values).withColumn("status", status)
    valid_values = (
        F.when(F.col("status") == "ok", F.col(name)).alias(name) for name in values
    )
    return nullify_non_finite(parsed.select(*lines.columns, "status", *valid_values))
