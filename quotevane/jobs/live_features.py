"""A persisted feature table that is updated incrementally from late snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotevane.operators.features import (
    QUOTE_CHANGE_FEATURES,
    link_buckets,
    summarise_buckets,
)
from quotevane.operators.joins import filter_by_listed_ids, join_lookup, union_all
from quotevane.runtime import checkpoint
from quotevane.schemas import BEST_QUOTE_COLUMNS, BUCKET_KEY, FEATURES, STOCK_KEY
from quotevane.sources.required import require_seq
from quotevane.sources.stored import KeyedTable

# Enough slots per affected bucket that two of them rarely share a slot.
_SLOTS_PER_BUCKET = 4
_SLOT_KEY = [*STOCK_KEY, "slot"]


class LiveFeatures:
    """The nine features of each bucket, stored together with the bucket's summary.

    Updating a bucket can affect the quote change features of a later one. The summaries allow those
    to be recomputed without reading the later bucket's snapshots. If ``count_copies`` is false,
    duplicate snapshots count once. Every method is safe to retry after an interruption.
    """

    def __init__(self, spark: SparkSession, path: str, count_copies: bool = True):
        self._table = KeyedTable(spark, path, BUCKET_KEY)
        self._count_copies = count_copies

    def load(self, book: DataFrame) -> None:
        """Write the features of a full book, unless the initial load has already completed."""
        if not self._table.exists():
            self._table.upsert(
                link_buckets(summarise_buckets(book, self._count_copies))
            )

    def read(self) -> DataFrame:
        """Return the current features of every bucket."""
        return self._table.read().select(*BUCKET_KEY, *FEATURES)

    def update(self, snapshots: DataFrame, buckets: DataFrame | None = None) -> None:
        """Recompute buckets from their complete set of ``snapshots`` and upsert the changes.

        Pass ``buckets`` to list all affected buckets when some do not occur in ``snapshots``. A
        listed bucket with no snapshots is deleted.
        """
        if not self._table.exists():
            self.load(snapshots)
            return
        summaries = checkpoint(summarise_buckets(snapshots, self._count_copies))
        affected = summaries if buckets is None else buckets
        affected_stock_rows = filter_by_listed_ids(
            self._table.read(), affected, "stock_id"
        )
        other_buckets = affected_stock_rows.join(affected, BUCKET_KEY, "left_anti")
        changed = _relink_summaries(
            _find_neighbour_buckets(other_buckets, affected), summaries
        ).select(*other_buckets.columns)
        empty_buckets = (
            None
            if buckets is None
            else buckets.join(summaries, BUCKET_KEY, "left_anti")
        )
        self._table.upsert(changed, removed_keys=empty_buckets)

    def apply_delivery(self, book: DataFrame, updates: DataFrame) -> None:
        """Update the features for late snapshots, which supersede rows of ``book`` by ``seq``.

        Call this before merging ``updates`` into the book, while the book still records the
        original bucket of each corrected snapshot.
        """
        # Joining to a checkpoint lets adaptive execution split partitions skewed by duplicates.
        updated_seqs = checkpoint(require_seq(updates).select("seq").distinct())
        replaced = (
            require_seq(book)
            .select("seq", *BUCKET_KEY)
            .join(updated_seqs, "seq", "left_semi")
        )
        buckets = checkpoint(
            union_all([updates, replaced]).select(*BUCKET_KEY).distinct()
        )
        affected = join_lookup(
            filter_by_listed_ids(book, buckets, "stock_id"),
            buckets,
            BUCKET_KEY,
            "left_semi",
        )
        unchanged = affected.join(updated_seqs, "seq", "left_anti")
        self.update(
            checkpoint(updates.unionByName(unchanged.select(*updates.columns))), buckets
        )


def _find_neighbour_buckets(stored: DataFrame, affected: DataFrame) -> DataFrame:
    """Find stored buckets that may supply an affected bucket's previous best quote or depend on it.

    For each best quote column, these are the first and last non-null buckets of each ``stretch``.
    ``heirs`` holds the periods of the first ones. They are found by a map-side aggregation of a few
    columns, so the rest of the table is scanned but neither sorted nor written.
    """
    non_null_periods = [
        F.when(F.isnotnull(f"last_{name}"), F.col("time_id"))
        for name in BEST_QUOTE_COLUMNS
    ]
    stretches = _assign_stretches(stored, affected).groupBy(*_SLOT_KEY, "stretch")
    boundaries = stretches.agg(
        F.array(*map(F.min, non_null_periods)).alias("heirs"),
        F.array(*map(F.max, non_null_periods)).alias("donors"),
    )
    period = F.explode(F.array_compact(F.array_union("heirs", "donors"))).alias(
        "time_id"
    )
    return join_lookup(
        stored, boundaries.select(*STOCK_KEY, period, "heirs"), BUCKET_KEY, "inner"
    )


def _assign_stretches(stored: DataFrame, affected: DataFrame) -> DataFrame:
    """Assign buckets the same ``slot`` and ``stretch`` only if no affected bucket separates them.

    Each stock's range of affected periods is binned into equal-width slots. Within a slot, one
    stretch precedes the affected buckets, one follows them, and each bucket between gets its own.
    """
    period = F.col("time_id")
    spans = checkpoint(
        affected.groupBy(*STOCK_KEY).agg(
            F.min(period).alias("span_start"),
            (F.max(period) + 1.0).alias("span_end"),
            (F.count("*") * _SLOTS_PER_BUCKET).alias("n_slots"),
        )
    )

    def assign_slots(buckets: DataFrame) -> DataFrame:
        slot = F.zeroifnull(F.width_bucket(period, "span_start", "span_end", "n_slots"))
        return join_lookup(buckets, spans, STOCK_KEY, "inner").withColumn("slot", slot)

    bounds = F.min(period).alias("first_touched"), F.max(period).alias("last_touched")
    affected_slots = assign_slots(affected).groupBy(*_SLOT_KEY).agg(*bounds)
    stretch = F.when(period > F.col("first_touched"), F.least(period, "last_touched"))
    return join_lookup(assign_slots(stored), affected_slots, _SLOT_KEY).withColumn(
        "stretch", stretch
    )


def _relink_summaries(neighbours: DataFrame, summaries: DataFrame) -> DataFrame:
    """Link new summaries to their neighbours, and return them with any neighbours that changed.

    A neighbour that is not the first non-null bucket of its stretch takes its previous quote from
    within the stretch, so it keeps its stored value.
    """
    old_values = F.col("before")
    current_values = F.struct(*QUOTE_CHANGE_FEATURES)
    linked = link_buckets(
        union_all([neighbours.withColumn("before", current_values), summaries])
    )
    resolved_features = {
        name: F.when(F.col("heirs")[i] != F.col("time_id"), old_values[name]).otherwise(
            F.col(name)
        )
        for i, name in enumerate(QUOTE_CHANGE_FEATURES)
    }
    return linked.withColumns(resolved_features).filter(
        ~old_values.eqNullSafe(current_values)
    )
