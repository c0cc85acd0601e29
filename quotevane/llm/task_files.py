"""Task-side file I/O through Arrow file systems, for formats that Spark does not support.

Each task attempt writes to a unique file name. A file is committed only once it is listed in the
folder's manifest, which Spark commits like any other table, so orphaned files from lost executors
or speculative attempts are never read. Nothing is overwritten or deleted.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotevane.runtime import new_work_dir
from quotevane.sources import files

_MANIFEST = "manifest"
_SHARED_BATCH_ROWS = 1_024


def resolve_output_uri(spark: SparkSession, folder: str) -> str:
    """Return the qualified URI of ``folder`` for tasks, raising if it already has a manifest."""
    if files.exists(spark, f"{folder}/{_MANIFEST}"):
        raise FileExistsError(f"{folder} already has a manifest")
    return files.to_qualified_uri(spark, folder)


def new_file_name(suffix: str) -> str:
    """Generate a file name that is unique across tasks and attempts."""
    return f"{uuid.uuid4().hex}{suffix}"


def create(uri: str) -> pa.NativeFile:
    """Open a new file for writing."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_for_reading(uri: str) -> pa.NativeFile:
    """Open a file for random access. Files on the local file system are memory-mapped."""
    filesystem, path = _resolve_filesystem(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(path)
    return filesystem.open_input_file(path)


def write_manifest(manifest: DataFrame, folder: str) -> None:
    """Commit the files listed in the ``file`` column of ``manifest``."""
    manifest.write.parquet(f"{folder}/{_MANIFEST}")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per committed file, with its URI in ``path``."""
    path = F.concat(F.lit(f"{files.to_qualified_uri(spark, folder)}/"), "file")
    return (
        spark.read.parquet(f"{folder}/{_MANIFEST}")
        .withColumn("path", path)
        .drop("file")
    )


def share(rows: DataFrame, by: str) -> str:
    """Write a DataFrame of any size to Parquet for all tasks to stream, and return its URI.

    Rows are clustered on the ``by`` column.
    """
    folder = new_work_dir(rows.sparkSession, "shared-rows")
    rows.hint("rebalance", by).sortWithinPartitions(by).write.parquet(folder)
    return files.to_qualified_uri(rows.sparkSession, folder)


def read_shared(uri: str) -> Iterator[pa.RecordBatch]:
    """Stream the rows written by ``share`` in small record batches."""
    filesystem, folder = _resolve_filesystem(uri)
    for file_info in filesystem.get_file_info(fs.FileSelector(folder)):
        if file_info.extension == "parquet":
            with filesystem.open_input_file(file_info.path) as source:
                yield from pq.ParquetFile(source).iter_batches(
                    _SHARED_BATCH_ROWS, use_threads=False
                )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    # Hadoop uses the s3a scheme for S3, while Arrow expects s3.
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
