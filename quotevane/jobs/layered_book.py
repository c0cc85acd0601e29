"""A bucketed order book that supports upserts of late and corrected snapshots without a rewrite.

A batch affects few buckets but many stocks, so rewriting those stocks would rewrite most of the
book. Instead, only the affected buckets are merged with the batch and written as a small, separate
bucketed book: a *layer*. Each layer is aggregated by bucket without a shuffle. The latest layer of
each bucket is resolved afterwards, with a join on one row per bucket.
"""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotevane.operators.features import link_buckets, summarise_buckets
from quotevane.operators.joins import (
    filter_by_listed_ids,
    semi_join,
    join_lookup,
    union_all,
    union_tagged,
)
from quotevane.runtime import checkpoint
from quotevane.schemas import BOOK_SCHEMA, BUCKET_KEY
from quotevane.sources.bucketed import BucketedBook
from quotevane.sources.manifests import compute_table_fingerprint
from quotevane.sources.required import require_seq
from quotevane.sources.stored import StoredTable


class LayeredBook:
    """A base layer and up to ``max_layers`` delta layers, compacted into one beyond that limit.

    A layer becomes visible only once it is committed as the owner of its buckets, so an interrupted
    write never loses or duplicates a snapshot. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, max_layers: int = 8):
        self._spark = spark
        self._path = path
        self._max_layers = max_layers
        # Maps each bucket superseded in the base layer to its ``owner``. Commits list the layers.
        self._owners = StoredTable(spark, f"{path}/owners")

    def layers(self) -> list[str]:
        """Return the names of the active layers, oldest first."""
        if not self._owners.exists():
            raise FileNotFoundError(f"no book has been loaded into {self._path}")
        return self._owners.latest().notes["layers"]

    def load(self, book: DataFrame) -> None:
        """Write ``book`` as the base layer, unless the initial load has already completed."""
        if not self._owners.exists():
            book = require_seq(book.to(BOOK_SCHEMA))
            base_layer = self._new_layer(book)
            empty_owners = book.limit(0).select(
                *BUCKET_KEY, F.lit(base_layer).alias("owner")
            )
            self._owners.replace(empty_owners, layers=[base_layer])

    def upsert(self, updates: DataFrame) -> None:
        """Upsert late snapshots, replacing all stored rows with the same ``seq``.

        An empty batch or a replay of the most recent batch is a no-op.
        """
        updates = checkpoint(require_seq(updates.to(BOOK_SCHEMA)).distinct())
        fingerprint = compute_table_fingerprint(updates)
        layers = self.layers()
        owners = self._owners.read()
        if updates.isEmpty() or self._owners.just_wrote(fingerprint):
            return
        stored = self._of_all_layers(BucketedBook.read)
        # A correction may move a snapshot to another bucket or stock, so match on seq globally.
        outdated = semi_join(
            stored.select("layer", "seq", *BUCKET_KEY), updates, ["seq"]
        )
        affected_dfs = [updates, self._current(checkpoint(outdated))]
        if len(layers) > self._max_layers:
            layers, affected_dfs = layers[:1], [*affected_dfs, owners]
        buckets = checkpoint(
            union_all(df.select(*BUCKET_KEY) for df in affected_dfs).distinct()
        )

        versions = semi_join(
            filter_by_listed_ids(stored, buckets, "stock_id"), buckets, BUCKET_KEY
        )
        current = self._current(checkpoint(versions))
        unchanged = join_lookup(
            current, updates.select("seq").distinct(), ["seq"], "left_anti"
        )
        layer = self._new_layer(checkpoint(updates.unionByName(unchanged)))
        unchanged_owners = owners.join(buckets, BUCKET_KEY, "left_anti")
        owners = unchanged_owners.unionByName(buckets.withColumn("owner", F.lit(layer)))
        self._owners.replace(owners, fingerprint, layers=[*layers, layer])

    def read(self) -> DataFrame:
        """Return the current snapshots, including unreplaced duplicates from the initial load."""
        return self._current(self._of_all_layers(BucketedBook.read)).select(
            *BOOK_SCHEMA.names
        )

    def per_bucket(self, operator: Callable[..., DataFrame]) -> DataFrame:
        """Apply an operator that aggregates ticks by ``buckets``, without shuffling the ticks."""
        results = self._of_all_layers(lambda layer: layer.per_bucket(operator))
        return self._owned(results.join(self._owners.read(), BUCKET_KEY, "left"))

    def features(self) -> DataFrame:
        """Return each bucket's summary and nine features, counting duplicate snapshots once."""
        return link_buckets(
            self.per_bucket(partial(summarise_buckets, count_copies=False))
        )

    def _new_layer(self, ticks: DataFrame) -> str:
        name = uuid.uuid4().hex
        self._layer(name).replace(ticks)
        return name

    def _layer(self, name: str) -> BucketedBook:
        return BucketedBook(self._spark, f"{self._path}/layers/{name}")

    def _of_all_layers(
        self, read_layer: Callable[[BucketedBook], DataFrame]
    ) -> DataFrame:
        return union_tagged(
            "layer", {name: read_layer(self._layer(name)) for name in self.layers()}
        )

    def _current(self, ticks: DataFrame) -> DataFrame:
        return self._owned(join_lookup(ticks, self._owners.read(), BUCKET_KEY))

    def _owned(self, df: DataFrame) -> DataFrame:
        owner = F.coalesce("owner", F.lit(self.layers()[0]))
        return df.filter(F.col("layer") == owner).drop("layer", "owner")
