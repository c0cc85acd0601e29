"""A stored table with an index that maps each period or stock to its data files.

Ids are opaque, so a file's min/max range does not show which ids it contains. The index is a
separate, much smaller Parquet table of ids and paths. Joining the requested ids to it gives the
paths to read, however numerous or scattered the ids are. Only paths are collected to the driver,
and a scan would list those anyway.

Rows become visible only once indexed, so a failure between the two writes is safe.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotevane.sources.stored import Commit, StoredTable

_COMMITS_PER_MERGE = 16


class IndexedTable:
    """A table with a file index on ``key``. Writers should cluster rows by that key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        partition_by: Sequence[str] = (),
        options: Mapping[str, object] | None = None,
    ):
        self._rows = StoredTable(spark, f"{path}/rows", partition_by, options)
        self._index = StoredTable(spark, f"{path}/index")
        self._key = key

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._index.exists()

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append rows and return them as stored. Retrying with the same ``label`` is idempotent."""
        if not self._rows.just_wrote(label):
            self._rows.append(df, label)
        commit = self._rows.latest()
        if not self._index.just_wrote(label):
            self._index.append(self._entries(commit), label)
        self._index.merge_generations(_COMMITS_PER_MERGE, self._merged_entries)
        return self._rows.read([commit])

    def replace_keys(self, keys: DataFrame, df: DataFrame) -> None:
        """Replace all rows for ``keys`` with ``df``. The table must be partitioned by key."""
        retained_entries = self._index.read().join(keys, self._key, "left_anti")
        self._index.replace(
            retained_entries.unionByName(self._entries(self._rows.append(df)))
        )

    def read(self) -> DataFrame:
        """Read all indexed rows."""
        return self._read_listed(self._index.read())

    def read_for(self, keys: DataFrame) -> DataFrame:
        """Read the files that contain any of ``keys``. The result may include other keys."""
        requested_keys = keys.select(self._key).distinct()
        return self._read_listed(
            self._index.read().join(requested_keys, self._key, "left_semi")
        )

    def read_parts(self, parts: Sequence[str]) -> DataFrame:
        """Read the given files, identified by their ``part`` paths in ``entries``."""
        return self._rows.read_parts(parts)

    def entries(self, but_last: bool = False) -> DataFrame:
        """Return one index entry per key and file (``part``).

        ``n_rows`` is the key's row count in that file and ``part_rows`` is the file's total.
        ``but_last`` excludes the latest commit.
        """
        latest_prefix = f"commit={self._rows.latest().number}/"
        entries = self._index.read()
        return (
            entries.filter(~F.col("part").startswith(latest_prefix))
            if but_last
            else entries
        )

    def _entries(self, commit: Commit) -> DataFrame:
        key_paths = self._rows.read([commit]).select(self._key, "_metadata.file_path")
        part = F.regexp_extract("file_path", r".*/(commit=\d+/.*)", 1).alias("part")
        n_rows = F.col("count").alias("n_rows")
        part_rows = (
            F.sum("count").over(Window.partitionBy("file_path")).alias("part_rows")
        )
        return (
            key_paths.groupBy(*key_paths.columns)
            .count()
            .select(self._key, part, n_rows, part_rows)
        )

    def _merged_entries(self, commits: list[Commit]) -> DataFrame:
        return (
            self._index.read(commits).hint("rebalance").sortWithinPartitions(self._key)
        )

    def _read_listed(self, entries: DataFrame) -> DataFrame:
        parts = entries.select("part").distinct().collect()
        return self._rows.read_parts(sorted(row.part for row in parts))
