"""Collect input and shuffle metrics for Spark jobs from the session's event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class TaskMetrics:
    """Metrics summed across tasks, plus the maximum shuffle rows and bytes read by any one task."""

    rows_read: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    collected_bytes: int = 0
    most_rows_in_a_task: int = 0
    most_bytes_in_a_task: int = 0


def event_log_settings(log_dir: Path) -> dict[str, object]:
    """Return the Spark config for writing a single uncompressed event log to ``log_dir``."""
    return {
        "spark.eventLog.enabled": True,
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": False,
        "spark.eventLog.rolling.enabled": False,
        "spark.eventLog.includeTaskMetricsAccumulators": False,
        "spark.eventLog.excludedPatterns": ",".join(
            f"org.apache.spark.sql.execution.ui.SparkListenerSQL{event}"
            for event in ("ExecutionStart", "AdaptiveExecutionUpdate")
        ),
    }


@contextmanager
def measured(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Yield metrics for all tasks that finish within the block. Values are populated on exit."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("*.inprogress")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    metrics = TaskMetrics()
    listener_bus.waitUntilEmpty()
    start_offset = log_path.stat().st_size
    yield metrics
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        task_end_events = [
            json.loads(line)
            for line in log_file
            if b'"SparkListenerTaskEnd"' in line[:40]
        ]
    for task in (
        event["Task Metrics"] for event in task_end_events if "Task Metrics" in event
    ):
        shuffle_write = task["Shuffle Write Metrics"]
        shuffle_read = task["Shuffle Read Metrics"]
        metrics.rows_read += task["Input Metrics"]["Records Read"]
        metrics.shuffled_rows += shuffle_write["Shuffle Records Written"]
        metrics.shuffled_bytes += shuffle_write["Shuffle Bytes Written"]
        metrics.collected_bytes += task["Result Size"]
        metrics.most_rows_in_a_task = max(
            metrics.most_rows_in_a_task, shuffle_read["Total Records Read"]
        )
        bytes_read = (
            shuffle_read["Local Bytes Read"] + shuffle_read["Remote Bytes Read"]
        )
        metrics.most_bytes_in_a_task = max(metrics.most_bytes_in_a_task, bytes_read)
