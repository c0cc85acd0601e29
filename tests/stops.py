"""Fault injection helpers that simulate job crashes and executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession

from quotevane.sources import files


@contextmanager
def stopped_at_write(number: int) -> Iterator[None]:
    """Fail the ``number``-th write just before its commit marker and expect the block to raise."""
    original_publish = files.publish_text
    write_counter = count(1)

    def publish_or_fail(*args):
        if next(write_counter) >= number:
            raise RuntimeError("stopped by the test")
        original_publish(*args)

    with (
        patch.object(files, "publish_text", publish_or_fail),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle outputs and cached blocks, as happens when an executor is lost."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Simulate the loss of all executors after each checkpoint within the block."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_with_executor_loss(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    with patch.object(dataframe_cls, "checkpoint", checkpoint_with_executor_loss):
        yield


def get_parquet_mtimes(root_dir: Path) -> dict[Path, int]:
    """Map each Parquet file under ``root_dir`` to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in root_dir.rglob("*.parquet")}
