"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quotevane.operators.missing import nullify_non_finite
from quotevane.runtime import create_small_dataframe
from quotevane.streaming.feeds import Feed


class StreamJob(ABC):
    """A job that consumes a feed and stores its checkpoint and tables in one directory.

    Restarting on the same directory resumes from the checkpoint. Spark then replays an interrupted
    micro-batch with the same rows and label, so ``process`` must be idempotent.
    """

    schema: StructType

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def process(self, batch: DataFrame, label: str) -> None:
        """Apply one micro-batch to the stored result."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result."""

    def start(self, feed: Feed) -> StreamingQuery:
        """Start a streaming query that consumes the feed in the background."""
        writer = (
            nullify_non_finite(feed.read(self.spark, self.schema))
            .writeStream.option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(
                lambda batch, batch_id: self.process(batch, f"batch-{batch_id}")
            )
        )
        if feed.poll_interval is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=feed.poll_interval).start()

    def catch_up(self, feed: Feed) -> DataFrame:
        """Process all available files and return the stored result, which may be empty."""
        self.start(Feed(feed.folder, feed.files_per_batch)).awaitTermination()
        try:
            return self.read()
        except FileNotFoundError:
            self.process(
                create_small_dataframe(self.spark, [], self.schema),
                "before the first file",
            )
            return self.read()
