"""Helpers for quoting column names, building structs and exploding them into rows."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def make_struct(**fields: Column | str | int) -> Column:
    """Build a struct from the given fields, treating non-column values as literals."""
    return F.named_struct(*(F.lit(item) for field in fields.items() for item in field))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode structs into one row per struct, with one column per field."""
    return F.inline(F.array(*structs))
