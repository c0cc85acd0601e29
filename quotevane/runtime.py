"""Spark session setup, configuration and shared working directory utilities."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from weakref import WeakSet

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MAX_GROUP_ROWS = "spark.quotevane.maxGroupRows"
MAX_BROADCAST_ROWS = "spark.quotevane.maxBroadcastRows"

_MAX_CONCURRENT_JOBS = 8
_SESSION_SETTINGS = {
    "spark.ui.enabled": False,
    "spark.cleaner.referenceTracking.cleanCheckpoints": True,
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
    # Streaming and iterative jobs reuse more plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": 2_000,
    # Capturing the Python call site of every expression triples plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": False,
}
_checkpointed: WeakSet[DataFrame] = WeakSet()


def build_session(settings: Mapping[str, object] | None = None) -> SparkSession:
    """Get or create a session with ``settings``. Unset options fall back to ``spark-submit``."""
    builder = SparkSession.builder.appName("quotevane")
    return builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a table."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "200000"))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, using it for checkpoints if none is set.

    The path comes from ``spark.checkpoint.dir`` or the context's checkpoint directory. Only a
    local session may leave both unset, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="quotevane-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/quotevane/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory once, so the data survives executor loss."""
    if rows not in _checkpointed:
        get_shared_dir(rows.sparkSession)
        rows = rows.checkpoint()
        _checkpointed.add(rows)
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small collection of rows, using Arrow to avoid Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [[] for _ in schema]
    return spark.createDataFrame(
        pa.table(list(map(list, columns)), names=schema.names), schema
    )


def run_concurrently[Result](
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item concurrently and return the results in input order."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
