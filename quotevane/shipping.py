"""Distribute the library's source to executors for tasks that run Python code."""

import io
import threading
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from quotevane.runtime import new_work_dir
from quotevane.sources import files

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip and distribute the library so executors can import it without installing it."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, source in _iter_source_files(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, source)
        path = f"{new_work_dir(spark, 'library')}.zip"
        files.write_bytes_atomically(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(files.to_qualified_uri(spark, path))
        _shipped_contexts.add(spark.sparkContext)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
