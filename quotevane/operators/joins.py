"""Join and union helpers that handle key skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotevane.functions.records import named
from quotevane.operators.groups import Groups, find_groups
from quotevane.runtime import checkpoint, get_max_broadcast_rows

_BLOOM_BITS_PER_KEY = 3
_BLOOM_WORDS_PER_ROW = 16


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    groups: Groups | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a lookup table with one row per join key.

    The lookup table is counted and broadcast if it is small. Otherwise, only its rows for the hot
    keys are broadcast and the rest use a shuffle join. Pass the ``groups`` of ``df`` if they are
    already known, to avoid recomputing them.
    """
    keys, lookup = list(keys), checkpoint(lookup)
    if lookup.count() <= get_max_broadcast_rows(df.sparkSession):
        return df.join(F.broadcast(lookup), keys, how)
    groups = groups or find_groups(df, keys)
    if groups.hot_keys is None:
        # There are no hot keys, or too many to broadcast; rely on AQE to split skewed partitions.
        return df.join(lookup, keys, how)
    return groups.route(
        df,
        ordinary=lambda subset: subset.join(lookup, keys, how),
        hot=lambda subset: subset.join(F.broadcast(groups.hot_rows(lookup)), keys, how),
    )


def collect_ids_within_limit(
    df: DataFrame, column: str, limit: int = 1_000
) -> list[int] | None:
    """Collect a column's distinct ids, or return ``None`` if there are too many for a filter."""
    limit = min(limit, get_max_broadcast_rows(df.sparkSession))
    id_rows = df.select(column).dropna().distinct().take(limit + 1)
    return sorted(row[0] for row in id_rows) if len(id_rows) <= limit else None


def id_in(column: str, ids: Iterable[int]) -> Column:
    """Build an ``IN`` predicate on the ids that can be pushed down to file scans."""
    ids_sql = ", ".join(f"{value:d}" for value in ids)
    return F.expr(f"`{column}` IN ({ids_sql})") if ids_sql else F.lit(False)


def filter_by_listed_ids(df: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
    """Keep the rows whose id occurs in ``lookup``, pruning partitions and row groups if possible."""
    ids = collect_ids_within_limit(lookup, column)
    if ids is None:
        matched = join_lookup(
            df, lookup.select(column).distinct(), [column], "left_semi"
        )
        return matched.select(*df.columns)
    return df.filter(id_in(column, ids))


def semi_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose key occurs in ``lookup``, dropping most others before any shuffle."""
    lookup_keys = checkpoint(lookup.select(*keys).distinct())
    if lookup_keys.count() > get_max_broadcast_rows(df.sparkSession):
        df = prefilter_with_bloom(df, lookup_keys, keys)
    # Use an inner join: Spark would push a semi-join below the Bloom filter and shuffle every row.
    return join_lookup(df, lookup_keys, keys, "inner").select(*map(named, df.columns))


def prefilter_with_bloom(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose key is not in ``lookup``, keeping all matches, without shuffling ``df``.

    The lookup keys are added to a fixed-size Bloom filter, which is broadcast as 64-bit words.
    The keys are hashed, so they must have the same data types in both tables.
    """
    word_index, bloom_words, has_bits = _build_bloom_filter(lookup, keys)
    joined = df.select("*", word_index).join(F.broadcast(bloom_words), "_word")
    return joined.filter(has_bits).select(*map(named, df.columns))


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows passing and failing ``prefilter_with_bloom``. Each scans ``df`` without a shuffle."""
    word_index, bloom_words, has_bits = _build_bloom_filter(lookup, keys)
    joined = df.select("*", word_index).join(
        F.broadcast(checkpoint(bloom_words)), "_word", "left"
    )
    is_match = F.coalesce(has_bits, F.lit(False))
    columns = list(map(named, df.columns))
    return joined.filter(is_match).select(columns), joined.filter(~is_match).select(
        columns
    )


def _build_bloom_filter(
    lookup: DataFrame, keys: Sequence[str]
) -> tuple[Column, DataFrame, Column]:
    """Return the ``_word`` index column, the Bloom filter's words and the membership predicate."""
    n_words = _BLOOM_WORDS_PER_ROW * get_max_broadcast_rows(lookup.sparkSession)
    keys_sql = ", ".join(keys)
    word_index = F.pmod(F.xxhash64(*keys), n_words).alias("_word")
    bitmask_sql = " | ".join(
        f"shiftleft(1L, hash({keys_sql}, {seed}) & 63)"
        for seed in range(_BLOOM_BITS_PER_KEY)
    )
    bloom_words = lookup.groupBy(word_index).agg(
        F.bit_or(F.expr(bitmask_sql)).alias("_is_set")
    )
    return word_index, bloom_words, F.expr(f"({bitmask_sql}) & ~_is_set = 0")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_tagged(tag_column: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables like ``union_all``, with each table's name in a leading ``tag_column``."""
    return union_all(
        df.select(F.lit(name).alias(tag_column), "*") for name, df in tables.items()
    )
