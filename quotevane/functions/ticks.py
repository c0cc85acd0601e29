"""Expressions over the columns shared by snapshots and trades."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotevane.schemas import BUCKET_KEY, PERIOD_SECONDS


def is_within_period() -> Column:
    """Check whether a tick's ``seconds_in_bucket`` falls within its ten-minute period."""
    return F.col("seconds_in_bucket").between(0, PERIOD_SECONDS - 1)


def is_first_occurrence() -> Column:
    """Check whether a tick's ``seq`` differs from ``previous_seq``; true if either is null."""
    return F.coalesce(F.col("seq") != F.col("previous_seq"), F.lit(True))


def row_id() -> Column:
    """Build the row id for a bucket's prediction, such as ``12-1613``."""
    return F.concat_ws("-", *BUCKET_KEY)
