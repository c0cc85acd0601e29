"""Temporary Spark session config overrides for tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from quotevane.runtime import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS

# These limits exercise the large-scale code paths with a few dozen rows: groups count as skewed
# and are split into several slices, and almost no table is small enough to broadcast.
TIGHT_LIMITS = {
    MAX_GROUP_ROWS: 8,
    MAX_BROADCAST_ROWS: 9,
    "spark.sql.shuffle.partitions": 4,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Apply the config overrides and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
