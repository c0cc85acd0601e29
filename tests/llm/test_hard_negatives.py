"""Tests for hard negative mining with threshold joins, checked against all-pairs scoring."""

from unittest.mock import patch

import numpy as np
import pytest

from quotevane.llm import queries, task_files
from quotevane.llm.hard_negatives import MiningConfig, PrefixIndex, mine_hard_negatives
from tests.compare import run_sql
from tests.llm.made_up import with_clashing_columns
from tests.made_up import table
from tests.measures import measured
from tests.stops import losing_executors

LONG_MAX = 2**63 - 1


def reference_triplets(anchors, candidates, config=MiningConfig()):
    def clamped_dot(left, right):
        return max(-LONG_MAX, min(LONG_MAX, sum(x * y for x, y in zip(left, right))))

    triplets = []
    for anchor_id, anchor, anchor_label in anchors:
        ranked = sorted(
            (-clamped_dot(anchor, v), n, label)
            for n, v, label in candidates
            if n != anchor_id
        )
        positives = [
            (n, -negated_score)
            for negated_score, n, label in ranked
            if label == anchor_label
        ]
        for positive_id, positive_score in positives[: config.n_positives]:
            low, high = (
                config.min_percent * positive_score,
                config.max_percent * positive_score,
            )
            negatives = [
                (n, -s)
                for s, n, label in ranked
                if label != anchor_label and low <= -100 * s <= high
            ]
            for rank, (n, negative_score) in enumerate(
                negatives[: config.n_negatives], 1
            ):
                triplets.append(
                    (anchor_id, positive_id, rank, n, positive_score, negative_score)
                )
    return sorted(triplets)


def collect_mined_triplets(spark, anchors, candidates, config=MiningConfig()):
    schema = "vec_id long, embedding array<long>, label string"
    input_dfs = (
        with_clashing_columns(table(spark, schema, rows))
        for rows in (anchors, candidates)
    )
    return sorted(mine_hard_negatives(*input_dfs, config).collect())


def test_prefix_index_omits_suffixes_and_prunes_most_pairs_without_losing_matches():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2_000, 64)) * rng.permutation(0.9 ** np.arange(64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = PrefixIndex(vectors, reach=0.7, band=4)
    anchors = vectors[:30]
    assert index.n_indexed.mean() < 8

    score_bounds = (np.full(30, 0.7), np.full(30, 0.9))
    allowed = np.ones((2_000, 30), bool)
    candidate_pairs = set(zip(*index.survivors(anchors, *score_bounds, allowed)))
    scores = vectors @ anchors.T
    matches = set(zip(*np.nonzero((scores >= 0.7) & (scores <= 0.9))))
    assert (
        matches
        and matches <= candidate_pairs
        and len(candidate_pairs) < 0.2 * scores.size
    )


@pytest.mark.parametrize("share_of_zeros", [0, 0.8], ids=["dense", "sparse"])
def test_blocked_threshold_join_matches_brute_force(spark, share_of_zeros):
    rng = np.random.default_rng(2)
    values = rng.integers(-4, 5, (2_400, 11)) * (
        rng.random((2_400, 11)) >= share_of_zeros
    )
    values[1::3] = values[100]
    labels = [f"common {n % 4 if n % 50 else n // 300}" for n in range(2_000)]
    labels += [f"rare {n % 90}" for n in range(400)]
    rows = list(zip(range(2_400), values.tolist(), labels))
    config = MiningConfig(band=3, block_values=12_000)
    with losing_executors(spark):
        result = collect_mined_triplets(spark, rows[::20], rows, config)
    assert len(result) > 3_000 and result == reference_triplets(
        rows[::20], rows, config
    )


def test_score_bounds_are_inclusive(spark):
    rows = [(0, [1], "a"), (1, [100], "a"), *((n, [n], "b") for n in (29, 30, 90, 91))]
    assert collect_mined_triplets(spark, rows[:1], rows) == [
        (0, 1, 1, 90, 100, 90),
        (0, 1, 2, 30, 100, 30),
    ]


def test_tasks_read_each_anchor_once_regardless_of_positive_count(spark):
    rows = [(n, [100 - n], "a" if n < 6 else "b") for n in range(40)]
    with patch.object(task_files, "share", side_effect=task_files.share) as share_spy:
        result = collect_mined_triplets(
            spark, rows[:2], rows, MiningConfig(threshold_percents=())
        )
    assert len(result) == 2 * 5 * 10 and result == reference_triplets(rows[:2], rows)
    assert [call.args[0].count() for call in share_spy.call_args_list] == [2, 2]


def test_handles_edge_case_vectors(spark):
    valid = [
        (0, [3, 1], "a"),
        (1, [4], "a"),
        (2, [], "a"),
        (3, [-5, 0, 9], "a"),
        (4, [0, 0], "b"),
    ]
    valid += [(5, [2, 2], "b"), (6, [1, -3], "b"), (7, [2**62], "a"), (8, [2**61], "b")]
    invalid = [
        (9, None, "b"),
        (10, [None, 5], "b"),
        (11, [2, 2], None),
        (None, [2, 2], "b"),
    ]
    rows = valid + invalid + [valid[5], (5, [7, 7], "a")]
    result = collect_mined_triplets(spark, rows, rows)
    assert result == reference_triplets(valid, valid)
    assert (0, 2, 1, 4, 0, 0) in result and (0, 7, 1, 8, LONG_MAX, 3 * 2**61) in result


@pytest.mark.parametrize("sides", [([], [(0, [1], "a")]), ([(0, [1], "a")], [])])
def test_empty_anchors_or_candidates_return_no_rows(spark, sides):
    assert (
        collect_mined_triplets(spark, *sides, MiningConfig(threshold_percents=())) == []
    )


def test_hard_negatives_query_matches_brute_force(spark, large_dir):
    embeddings = run_sql("FROM embeddings", large_dir).to_pydict()
    values = np.floor(256 * np.array(embeddings["embedding"])).astype(int).tolist()
    rows = list(zip(embeddings["vec_id"], values, embeddings["label"]))
    expected = reference_triplets([row for row in rows if row[0] % 100 == 0], rows)
    assert sorted(queries.hard_negatives(spark, large_dir).collect()) == expected


@pytest.mark.parametrize(
    "copies", [slice(0), slice(1, None, 3)], ids=["distinct", "flood"]
)
def test_shuffles_far_fewer_rows_than_top_k_per_score_range_and_block(spark, copies):
    values = np.random.default_rng(3).integers(0, 60, (4_380, 4))
    values[copies] = 45
    rows = [(n, vector, f"label {n % 5}") for n, vector in enumerate(values.tolist())]
    anchors, n_blocks = rows[::30], 73
    config = MiningConfig(threshold_percents=(), block_values=values.size // n_blocks)
    with measured(spark) as metrics:
        result = collect_mined_triplets(spark, anchors, rows, config)
    assert result == reference_triplets(anchors, rows, config)
    assert metrics.shuffled_rows < len(result) * n_blocks / 2
