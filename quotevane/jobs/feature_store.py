"""Incrementally sync a stored order book and its features from a source folder.

Source files can change without notice, so a manifest records the files each stock was built from.
A sync lists the folder again and joins the listing to the manifest to detect changes. The changed
stocks form one *build*: a bucketed order book of their snapshots, plus the features computed from
it. Stocks are independent, so unchanged stocks remain in their existing builds.

The manifest maps each stock to its build and is replaced last. An interrupted build is therefore
never read, and the next sync retries it.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotevane.operators.joins import filter_by_listed_ids, join_lookup, union_all
from quotevane.runtime import checkpoint, create_small_dataframe
from quotevane.schemas import BOOK_SCHEMA, BUCKET_KEY, FEATURES, STOCK_KEY
from quotevane.sources.bucketed import BucketedBook
from quotevane.sources.folders import read_stock_partitions
from quotevane.sources.manifests import list_files
from quotevane.sources.stored import Commit, StoredTable

_FILE_KEY = [*STOCK_KEY, "file", "n_bytes", "version"]
_MANIFEST_SCHEMA = "stock_id long, file string, n_bytes long, version string, build int"
_STOCK_PARTITION_PATTERN = r".*/stock_id=(-?\d+)/(.+)"


class FeatureStore:
    """Stores the snapshots and nine features for every source stock, as of the last sync."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._manifest = StoredTable(spark, f"{folder}/manifest")
        self._features = StoredTable(
            spark, f"{folder}/features", partition_by=STOCK_KEY
        )

    def sync(self, source_dir: str, by_contents: bool = False) -> DataFrame:
        """Sync with the ``stock_id=N`` partitions in ``source_dir`` and return a per-stock report.

        The ``action`` is ``added``, ``rebuilt``, ``removed`` or ``kept``. ``n_snapshots``,
        ``n_buckets`` and ``feature_sums`` describe the stored data after the sync. Changes are
        detected by file size and modification time, or by file contents if ``by_contents`` is set.
        """
        source_files_df = checkpoint(self._list(source_dir, by_contents))
        actions_df = checkpoint(_diff_manifests(source_files_df, self.manifest()))
        action_types = {
            row.action for row in actions_df.select("action").distinct().collect()
        }
        build_col = F.col("build")
        is_initial_sync = not self._manifest.exists()
        if is_initial_sync or action_types & {"added", "rebuilt"}:
            changed_df = actions_df.filter(F.col("action").isin("added", "rebuilt"))
            build_number = self._build(source_dir, changed_df).number
            build_col = F.when(F.col("action") == "kept", build_col).otherwise(
                build_number
            )
        if is_initial_sync or action_types - {"kept"}:
            self._manifest.replace(
                source_files_df.join(actions_df, STOCK_KEY).select(
                    *_FILE_KEY, build_col.alias("build")
                )
            )
        return self._report(actions_df)

    def manifest(self) -> DataFrame:
        """Return each stock's files with their ``n_bytes``, ``version`` and current ``build``."""
        if self._manifest.exists():
            return self._manifest.read()
        return create_small_dataframe(self._spark, [], _MANIFEST_SCHEMA)

    def features(self) -> DataFrame:
        """Return the nine features for every bucket."""
        return self._feature_rows().select(*BUCKET_KEY, *FEATURES)

    def book(self) -> DataFrame:
        """Return the order-book snapshots for every stock."""

        def read_active_snapshots(build: Commit) -> DataFrame:
            stocks_df = self.manifest().filter(F.col("build") == build.number)
            return filter_by_listed_ids(
                self._book_named(build.label).read(), stocks_df, "stock_id"
            )

        empty_df = create_small_dataframe(self._spark, [], BOOK_SCHEMA)
        return union_all([empty_df, *map(read_active_snapshots, self._builds())])

    def _list(self, source_dir: str, by_contents: bool) -> DataFrame:
        stock_id, file_name = (
            F.regexp_extract("path", _STOCK_PARTITION_PATTERN, group)
            for group in (1, 2)
        )
        files_df = list_files(self._spark, source_dir, by_contents)
        parsed_df = files_df.withColumns(
            {"stock_id": stock_id.try_cast("long"), "file": file_name}
        )
        return parsed_df.select(*_FILE_KEY).dropna()

    def _build(self, source_dir: str, stocks_df: DataFrame) -> Commit:
        book_name = uuid.uuid4().hex
        source_df = read_stock_partitions(self._spark, source_dir, BOOK_SCHEMA)
        book = self._book_named(book_name)
        book.replace(filter_by_listed_ids(source_df, stocks_df, "stock_id"))
        features_df = book.features().select(*BUCKET_KEY, "n_snapshots", *FEATURES)
        return self._features.append(features_df, book_name)

    def _book_named(self, name: str) -> BucketedBook:
        return BucketedBook(self._spark, f"{self._folder}/books/{name}")

    def _builds(self) -> list[Commit]:
        """Return the builds still referenced by the manifest. Each sync creates at most one."""
        active_builds = {
            row.build for row in self.manifest().select("build").distinct().collect()
        }
        return [
            commit
            for commit in self._features.commits()
            if commit.number in active_builds
        ]

    def _feature_rows(self) -> DataFrame:
        features_df = self._features.read_numbered(self._builds()).withColumnRenamed(
            "commit", "build"
        )
        active_keys_df = self.manifest().select("build", *STOCK_KEY).distinct()
        return join_lookup(
            features_df, active_keys_df, ["build", *STOCK_KEY], "left_semi"
        )

    def _report(self, actions_df: DataFrame) -> DataFrame:
        count_exprs = {"n_snapshots": F.sum("n_snapshots"), "n_buckets": F.count("*")}
        agg_exprs = count_exprs | {name: F.sum(name) for name in FEATURES}
        totals_df = (
            self._feature_rows()
            .groupBy(*STOCK_KEY)
            .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        )
        return actions_df.join(totals_df, STOCK_KEY, "left").select(
            *STOCK_KEY,
            "action",
            *(F.zeroifnull(name).alias(name) for name in count_exprs),
            F.array(*map(F.zeroifnull, FEATURES)).alias("feature_sums"),
        )


def _diff_manifests(source_files_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Compare source files to the manifest to get each stock's ``action`` and previous ``build``."""
    joined_df = source_files_df.withColumn("is_there", F.lit(True)).join(
        manifest_df, _FILE_KEY, "full"
    )
    n_source_files = F.count("is_there")
    n_manifest_files = F.count("build")
    action = (
        F.when(n_manifest_files == 0, "added")
        .when(n_source_files == 0, "removed")
        .when(F.least(n_source_files, n_manifest_files) < F.count("*"), "rebuilt")
        .otherwise("kept")
    )
    return joined_df.groupBy(*STOCK_KEY).agg(
        action.alias("action"), F.max("build").alias("build")
    )
