"""Helpers for joining documents with their training labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_labels(labels: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of binary labels per labelled ``doc_id``, resolving conflicts to 1."""
    flags = [
        F.max((F.col(name).cast("double") > 0).cast("int")).alias(name)
        for name in columns
    ]
    valid_df = labels.filter(F.col("doc_id").isNotNull())
    deduplicated_df = valid_df.groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    ).agg(*flags)
    return deduplicated_df.dropna(how="all", subset=list(columns))
