"""Crash-safe Parquet tables with atomic commits.

Each write goes to a new ``commit=N`` subdirectory and becomes visible only once its commit marker
is written. Readers skip directories without a marker, so an interrupted write can simply be
retried. Nothing is overwritten or deleted, so concurrent readers never lose their files. Cleaning
up old commits is left to the directory's owner.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotevane.functions.records import named
from quotevane.runtime import create_small_dataframe
from quotevane.sources import files

_COMMIT_COLUMN = "commit"
_COMMIT_MARKER = "_COMMITTED"
_REMOVED = "_removed"


@dataclass(frozen=True)
class Commit:
    """A completed write that supersedes earlier commits numbered ``replaces_from`` or higher.

    ``label`` identifies the unit of work and ``notes`` holds metadata about what it covers.
    """

    number: int
    label: str | None
    replaces_from: int
    notes: dict
    schema: dict


class StoredTable:
    """A single-writer table supporting append and replace, with Parquet writer ``options``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        options: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._partition_by = list(partition_by)
        self._options = options or {}
        self._known_numbers: list[int] = []
        self._finished: dict[int, Commit] = {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.latest() is not None

    def latest(self) -> Commit | None:
        """Return the latest commit, if any, without reading the other commit markers."""
        return next(self._newest_first(), None)

    def just_wrote(self, label: str) -> bool:
        """Return whether the latest commit has this label, as it does when a batch is retried."""
        return self.exists() and self.latest().label == label

    def find(self, label: str) -> Commit | None:
        """Return the latest active commit with this label, if any."""
        return next(
            (commit for commit in self._newest_first() if commit.label == label), None
        )

    def commits(self) -> list[Commit]:
        """Return the active (not superseded) commits, oldest first."""
        return list(self._newest_first())[::-1]

    def append(
        self, rows: DataFrame, label: str | None = None, **metadata: object
    ) -> Commit:
        """Append rows to the table."""
        return self._write(rows, label, None, metadata)

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        from_commit: int = 0,
        **metadata: object,
    ) -> Commit:
        """Replace the whole table, or the commits from ``from_commit`` onward, with ``rows``."""
        return self._write(rows, label, from_commit, metadata)

    def merge_generations(
        self, min_commits: int, merge_fn: Callable[[list[Commit]], DataFrame]
    ) -> None:
        """Compact each generation that reaches ``min_commits`` into one next-generation commit.

        Older generations are left untouched, so read and write amplification grow only
        logarithmically. A compacted commit inherits the label of its latest input commit.
        """
        generation = 0
        while len(commits := self._of_generation(generation)) >= max(2, min_commits):
            generation += 1
            label = commits[-1].label
            from_commit = commits[0].replaces_from
            self.replace(merge_fn(commits), label, from_commit, generation=generation)

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the whole table, or only the given commits."""
        commits = self.commits() if commits is None else commits
        return self._read([self._folder(commit.number) for commit in commits])

    def read_numbered(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the given commits, with each row's commit number in a ``commit`` column."""
        return self._read(
            [self._folder(commit.number) for commit in commits], numbered=True
        )

    def read_parts(self, parts: Sequence[str]) -> DataFrame:
        """Read files or directories by their paths relative to the table root."""
        return self._read([f"{self.path}/{part}" for part in parts])

    def unused_folders(self) -> list[str]:
        """Return the directories of superseded and abandoned writes, which can be deleted."""
        active_numbers = {commit.number for commit in self.commits()}
        older_numbers = (
            number
            for number in self._numbers()
            if number < max(active_numbers, default=0)
        )
        return [
            self._folder(number)
            for number in older_numbers
            if number not in active_numbers
        ]

    def _of_generation(self, generation: int) -> list[Commit]:
        return [c for c in self.commits() if c.notes.get("generation", 0) == generation]

    def _read(self, paths: Sequence[str], numbered: bool = False) -> DataFrame:
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"no finished write in {self.path}")
        schema = StructType.fromJson(latest.schema)
        if numbered:
            schema.add(_COMMIT_COLUMN, "integer")
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema)
        if numbered or self._partition_by:
            # Discover partitions only here, so a plain table can have its own ``commit`` column.
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths).select(*map(named, schema.names))

    def _write(
        self,
        rows: DataFrame,
        label: str | None,
        from_commit: int | None,
        metadata: dict,
    ) -> Commit:
        number = max(self._numbers(), default=-1) + 1
        writer = rows.write.options(**self._options).partitionBy(*self._partition_by)
        writer.parquet(self._folder(number))
        replaces_from = number if from_commit is None else from_commit
        commit = Commit(number, label, replaces_from, metadata, rows.schema.jsonValue())
        files.publish_text(self.spark, self._marker(number), json.dumps(asdict(commit)))
        self._finished[number] = commit
        return commit

    def _newest_first(self) -> Iterator[Commit]:
        """Yield the active commits, newest first, without reading superseded commit markers."""
        replaced_from = None
        for number in self._numbers()[::-1]:
            if (replaced_from is None or number < replaced_from) and self._has_finished(
                number
            ):
                yield self._finished[number]
                replaced_from = self._finished[number].replaces_from

    def _has_finished(self, number: int) -> bool:
        marker_path = self._marker(number)
        if number not in self._finished and files.exists(self.spark, marker_path):
            self._finished[number] = Commit(
                **json.loads(files.read_text(self.spark, marker_path))
            )
        return number in self._finished

    def _numbers(self) -> list[int]:
        """Return the sorted commit directory numbers, listing once and then probing for more."""
        cached_numbers = self._known_numbers
        if not cached_numbers:
            name_parts = (
                name.partition("=") for name in files.list_names(self.spark, self.path)
            )
            cached_numbers += sorted(
                int(value) for key, _, value in name_parts if key == _COMMIT_COLUMN
            )
        while cached_numbers and files.exists(
            self.spark, self._folder(cached_numbers[-1] + 1)
        ):
            cached_numbers.append(cached_numbers[-1] + 1)
        return cached_numbers

    def _folder(self, number: int) -> str:
        return f"{self.path}/{_COMMIT_COLUMN}={number}"

    def _marker(self, number: int) -> str:
        return f"{self._folder(number)}/{_COMMIT_MARKER}"


class KeyedTable:
    """A merge-on-read table with one row per key, where upserts append only the changed rows.

    Reads apply later commits on top of the first, and every ``compaction_threshold`` commits are
    compacted. Files are sorted by key, so readers that filter by key can skip row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compaction_threshold: int = 16,
    ):
        self._stored = StoredTable(spark, path)
        self._keys = list(keys)
        self._max_changes = compaction_threshold

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return self._stored.exists()

    def upsert(self, rows: DataFrame, removed_keys: DataFrame | None = None) -> None:
        """Atomically upsert ``rows`` and delete ``removed_keys``. No key may appear twice."""
        changes = rows.withColumn(_REMOVED, F.lit(False))
        if removed_keys is not None:
            tombstones = removed_keys.select(*self._keys, F.lit(True).alias(_REMOVED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._stored.append(changes.sortWithinPartitions(*self._keys))
        self._stored.merge_generations(self._max_changes, self._merged)

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return (
            self._newest_rows(self._stored.commits())
            .filter(~F.col(_REMOVED))
            .drop(_REMOVED)
        )

    def _merged(self, commits: list[Commit]) -> DataFrame:
        rows = self._newest_rows(commits)
        if commits == self._stored.commits():
            rows = rows.filter(~F.col(_REMOVED))
        return rows.hint("rebalance", self._keys[0]).sortWithinPartitions(*self._keys)

    def _newest_rows(self, commits: list[Commit]) -> DataFrame:
        base_rows = self._stored.read(commits[:1])
        if len(commits) == 1:
            return base_rows
        changes = self._stored.read_numbered(commits[1:])
        value_columns = [name for name in base_rows.columns if name not in self._keys]
        latest_changes = changes.groupBy(*self._keys).agg(
            *(F.max_by(name, _COMMIT_COLUMN).alias(name) for name in value_columns)
        )
        unchanged_rows = base_rows.join(changes, self._keys, "left_anti").select(
            *base_rows.columns
        )
        return unchanged_rows.unionByName(latest_changes)
