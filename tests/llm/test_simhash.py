"""Tests for SimHash fingerprints, links and connected components, checked against brute force."""

import random

import pytest

from quotevane.llm import queries
from quotevane.llm.components import EDGE_SCHEMA, connected_components
from quotevane.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    link_fingerprints,
    cluster_near_duplicates,
)
from tests.compare import run_sql
from tests.llm.brute_force import brute_force_clusters, plain_fingerprint
from tests.llm.made_up import DOCUMENTS_WITH_IDS, EDGE_CASE_DOCUMENTS, documents
from tests.made_up import table
from tests.settings import TIGHT_LIMITS, settings


def collect_as_unsigned(clusters_df):
    return sorted(
        (doc_id, value % 2**64, cluster_id)
        for doc_id, value, cluster_id in clusters_df.collect()
    )


def test_edge_case_fingerprints_and_clusters_match_brute_force(spark):
    ids, texts = zip(*DOCUMENTS_WITH_IDS)
    expected = brute_force_clusters(ids, map(plain_fingerprint, texts))
    assert (
        collect_as_unsigned(
            cluster_near_duplicates(documents(spark, EDGE_CASE_DOCUMENTS))
        )
        == expected
    )
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "method",
    [SimHashConfig(tile_size=4), SimHashConfig(max_distance=6, n_segments=3)],
    ids=["crowded entries", "wider balls"],
)
def test_probing_links_all_fingerprints_within_max_distance(spark, method):
    rng, fingerprints = random.Random(3), []
    for walk in range(12):
        value, bits = rng.getrandbits(64), range(64) if walk % 2 else range(54, 64)
        for _ in range(25):
            value ^= sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 7)))
            fingerprints.append(value - 2**64 * (value >> 63))
    ids = rng.sample(range(10_000), len(fingerprints))
    with settings(spark, TIGHT_LIMITS):
        fingerprints_df = table(
            spark, "doc_id long, fingerprint long", zip(ids, fingerprints)
        )
        actual = collect_as_unsigned(link_fingerprints(fingerprints_df, method))
    assert actual == brute_force_clusters(ids, fingerprints, method.max_distance)


def test_connected_components_handles_long_paths_and_star_graph_across_partitions(
    spark,
):
    shuffled = random.Random(4).sample(range(1_000), 1_000)
    edges = [*zip(shuffled, shuffled[1:]), *((n, n + 1) for n in range(1_000, 1_999))]
    edges += [(2_999, n) for n in range(2_000, 2_999)] * 2
    edges_df = table(spark, EDGE_SCHEMA, [(max(edge), min(edge)) for edge in edges])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        actual = sorted(connected_components(edges_df).collect())
    assert actual == [(n, n - n % 1_000) for n in range(3_000) if n % 1_000]


def test_drop_near_duplicates_keeps_one_document_per_cluster_and_preserves_columns(
    spark,
):
    near_duplicate = (0, dict(DOCUMENTS_WITH_IDS)[6] + " and three more")
    df = documents(spark, [*EDGE_CASE_DOCUMENTS, near_duplicate]).select(
        "score", "text", "doc_id", "first"
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -7,
        0,
        1,
        4,
        5,
        7,
        8,
        2**40,
    ]


def test_simhash_classes_query_matches_brute_force(spark, medium_dir):
    ids, texts = (
        run_sql("SELECT doc_id, text FROM documents", medium_dir).to_pydict().values()
    )
    expected = brute_force_clusters(ids, map(plain_fingerprint, texts))
    actual = sorted(queries.simhash_classes(spark, medium_dir).collect())
    assert actual == [
        (doc_id, f"{value:016x}", cluster_id) for doc_id, value, cluster_id in expected
    ]
