"""Feeds: streaming file sources that read Parquet files as they arrive in a directory."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotevane.sources import files
from quotevane.sources.required import read_parquet

_MAX_FILE_ROWS = 500_000


@dataclass(frozen=True)
class Feed:
    """File source settings: input directory, maximum files per micro-batch and poll interval.

    Without a ``poll_interval``, such as ``"30 seconds"``, a job stops once it has caught up.
    """

    folder: str
    files_per_batch: int = 1_000
    poll_interval: str | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the incoming files as a streaming DataFrame with a fixed schema."""
        reader = spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)
        return read_parquet(reader, self.folder, schema)


def replay(df: DataFrame, folder: str, n_batches: int = 3) -> Feed:
    """Write a table as a feed of about ``n_batches`` micro-batches, to backfill a stream."""
    rows_per_file = min(_MAX_FILE_ROWS, max(1, math.ceil(df.count() / n_batches)))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    n_files = len(files.list_names(df.sparkSession, folder))
    return Feed(folder, files_per_batch=max(1, round(n_files / n_batches)))
