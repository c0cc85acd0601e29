"""Tests for the extendible hash index, checked against dictionary-based grouping by full text."""

from collections import defaultdict
from hashlib import sha256
from unittest.mock import patch

import numpy as np
import pytest

from quotevane.llm import queries, queries_sql
from quotevane.llm.exact_dedup import Directory, HashIndexConfig, TextIndex
from tests.compare import assert_same_rows, run_sql
from tests.llm.made_up import (
    DOCUMENTS_WITH_IDS,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
)
from tests.measures import measured
from tests.settings import settings
from tests.stops import losing_executors, stopped_at_write


def reference_exact_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in texts:
        groups[text].append(doc_id)
    return sorted(
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


def test_directory_doubles_and_splits_only_overfull_buckets():
    loads = np.array([9, 9, 1, 1, 2, 2, 2, 2])
    directory = Directory(np.array([0])).with_room_for(loads, capacity=10)
    assert list(directory.depths) == [3, 3, 2, 1]
    assert list(directory.slots) == [0, 1, 2, 2, 3, 3, 3, 3]
    assert list(
        directory.buckets_of(np.array([0, 2**60, 2**62 - 1, 2**63 - 1]))
    ) == [0, 1, 2, 3]
    assert len(directory.with_room_for(loads, capacity=4).slots) == 8


@pytest.mark.parametrize("key_bits", [63, 2], ids=["full keys", "colliding keys"])
def test_only_byte_identical_texts_are_duplicates(
    both_paths, spark, tmp_path, key_bits
):
    near_misses = list(enumerate(["One", "one ", "one", "é", "é", "x" * 19_999], 100))
    df = documents(spark, EDGE_CASE_DOCUMENTS + near_misses)
    index = TextIndex(
        spark, str(tmp_path), HashIndexConfig(bucket_bytes=2_000, key_bits=key_bits)
    )
    index.insert(df, "odd")
    assert sorted(index.verdicts(df).collect()) == reference_exact_dedup(
        DOCUMENTS_WITH_IDS + near_misses
    )


def test_incremental_inserts_survive_interrupted_writes_and_executor_loss(
    spark, tmp_path
):
    def open_index():
        return TextIndex(spark, str(tmp_path), HashIndexConfig(bucket_bytes=4_000))

    texts = [(n, generate_text(n % 170, 10)) for n in range(400)]
    batches = {"small": texts[:5], "large": texts[5:-1], "single": texts[-1:]}
    bucket_snapshots = []
    with losing_executors(spark):
        for label, batch in batches.items():
            with stopped_at_write(1):
                open_index().insert(documents(spark, batch), label)
            for _ in range(2):
                open_index().insert(documents(spark, batch), label)
            bucket_snapshots.append(set(open_index().buckets().collect()))
        actual = open_index().verdicts(documents(spark, texts)).collect()

    assert sorted(actual) == reference_exact_dedup(texts)
    after_small, after_large, after_single = bucket_snapshots
    assert (
        len(after_small) == 1
        and len(after_large) > 15
        and len(after_single - after_large) <= 2
    )
    assert max(bucket.n_bytes for bucket in after_single) <= 4_000
    distinct_rows = open_index().distinct_texts().select("keep_id", "text").collect()
    assert sorted(distinct_rows) == texts[-170:]


def test_drop_copies_deduplicates_across_batches_and_preserves_columns(spark, tmp_path):
    first_df = documents(spark, EDGE_CASE_DOCUMENTS)
    second_df = documents(spark, [(50, "one"), (50, "one")])
    index = TextIndex(spark, str(tmp_path))
    for label, batch_df in {"odd": first_df, "later": second_df}.items():
        index.insert(batch_df, label)
    assert_same_rows(
        index.drop_copies(first_df), first_df.filter("doc_id NOT IN (1, 4, 8)")
    )
    assert_same_rows(index.drop_copies(second_df), second_df.distinct())
    assert index.drop_copies(documents(spark, [])).isEmpty()


def test_duplicates_are_aggregated_before_shuffle(spark, tmp_path):
    df = spark.range(30_000, numPartitions=3).selectExpr(
        "id AS doc_id", "'same' AS text"
    )
    index = TextIndex(spark, str(tmp_path))
    with measured(spark) as metrics:
        index.insert(df, "flood")
    assert metrics.shuffled_rows < 50
    groups_df = index.verdicts(df).groupBy("keep_id", "group_size").count()
    assert groups_df.collect() == [(29_999, 30_000, 30_000)]


def test_partition_count_scales_with_buckets_regardless_of_shuffle_partitions(
    spark, tmp_path
):
    texts = [(n, generate_text(n, 10)) for n in range(300)]
    df = documents(spark, texts)
    index = TextIndex(spark, str(tmp_path), HashIndexConfig(4_000))
    original = type(df).repartitionById
    with (
        settings(spark, {"spark.sql.shuffle.partitions": 1}),
        patch.object(
            type(df), "repartitionById", autospec=True, side_effect=original
        ) as repartition_spy,
    ):
        index.insert(df, "many")
        assert sorted(index.verdicts(df).collect()) == reference_exact_dedup(texts)
    _, n_partitions, _ = repartition_spy.call_args.args
    assert n_partitions >= index.buckets().count() / 8 > 3


def test_empty_input_produces_empty_index(spark, tmp_path):
    index = TextIndex(spark, str(tmp_path))
    df = documents(spark, [])
    index.insert(df, "nothing")
    assert index.verdicts(df).isEmpty() and index.distinct_texts().isEmpty()


def test_exact_copies_query_matches_sql_and_is_idempotent(spark, medium_dir, tmp_path):
    for _ in range(2):
        result_df = queries.exact_copies(spark, medium_dir, str(tmp_path))
        assert_same_rows(result_df, run_sql(queries_sql.EXACT_COPIES, medium_dir))
