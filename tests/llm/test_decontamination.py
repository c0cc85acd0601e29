"""Tests for fuzzy benchmark matching against a dynamic-programming Levenshtein reference."""

from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotevane.llm import decontamination, queries
from quotevane.llm.decontamination import (
    FuzzyMatchConfig,
    PieceIndex,
    drop_contaminated,
    edit_distances,
    find_contamination,
)
from tests.compare import run_sql
from tests.llm.made_up import (
    DOCUMENTS_WITH_IDS,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
)

WORDS = st.sampled_from("abc")
FEW_WORDS = st.lists(st.sampled_from("abcdef"), max_size=4)


def levenshtein_distance(source, target):
    row = range(len(target) + 1)
    for i, word in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, candidate in enumerate(target):
            row.append(
                min(prev_row[j] + (word != candidate), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def assert_matches_reference(items, words, max_edit_ratio):
    config = FuzzyMatchConfig(max_edit_ratio)
    expected = []
    spans = [(start, end) for end in range(len(words) + 1) for start in range(end)]
    for item_id, item in enumerate(items):
        distance, end, length = min(
            (levenshtein_distance(item, words[s:e]), e, e - s) for s, e in spans
        )
        if distance <= max_edit_ratio * len(item) and (
            len(item) >= config.min_words or item == words
        ):
            expected.append((item_id, len(item), distance, end - length, end))
    index = PieceIndex(enumerate(" ".join(item).encode() for item in items), config)
    assert sorted(index.matches(" ".join(words).encode())) == expected


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None)
@given(st.lists(WORDS, min_size=1, max_size=70), st.lists(WORDS, max_size=12))
def test_bit_parallel_distances_match_levenshtein_reference(pattern, words):
    assert list(edit_distances(pattern, words)) == [
        min(levenshtein_distance(pattern, words[start:end]) for start in range(end + 1))
        for end in range(1, len(words) + 1)
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(WORDS, min_size=1, max_size=10), max_size=3),
    st.lists(WORDS, min_size=1, max_size=18),
    st.sampled_from([0, 0.2, 0.5]),
)
def test_index_finds_all_matches_within_max_edit_distance(items, words, max_edit_ratio):
    assert_matches_reference(items, words, max_edit_ratio)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(FEW_WORDS, FEW_WORDS), min_size=2, max_size=5),
    st.tuples(FEW_WORDS, FEW_WORDS),
    st.sampled_from([0.2, 0.35, 0.5]),
)
def test_finds_all_matches_when_items_share_a_phrase(
    item_affixes, text_affixes, max_edit_ratio
):
    *items, words = (
        [*prefix, *"stem", *suffix] for prefix, suffix in [*item_affixes, text_affixes]
    )
    assert_matches_reference(items, words, max_edit_ratio)


def test_prunes_candidates_with_common_prefix_before_verification():
    # Each synthetic question has 14 words, so its maximum edit distance is 2.
    prefix = "which of the following statements is true"
    items = [
        (n, f"{prefix} a{n} b{n} and c{n} or else what".encode()) for n in range(3_000)
    ]
    index = PieceIndex(items, FuzzyMatchConfig())
    text_with_edited_suffix = (
        f"so {prefix} a7 changed and changed or else what".encode()
    )
    with patch.object(
        decontamination, "edit_distances", wraps=edit_distances
    ) as distance_spy:
        assert index.misses(
            f"{generate_text(1, 50)} {prefix} {generate_text(2, 50)}".encode()
        )
        assert distance_spy.call_count == 0
        assert list(index.matches(text_with_edited_suffix)) == [(7, 14, 2, 1, 15)]
        assert distance_spy.call_count == 2


@pytest.mark.parametrize("block_bytes", [FuzzyMatchConfig.block_bytes, 200])
def test_finds_fuzzy_matches_among_edge_case_documents(spark, block_bytes):
    item = [f"émot{n}" for n in range(20)]
    near_match = [
        "new",
        *item[1:5],
        "extra",
        *item[5:9],
        *item[10:15],
        "other",
        *item[16:],
    ]
    injected_docs = [
        (20, f"{generate_text(1, 30_000)} “{'”,\u00a0'.join(item).upper()}"),
        (21, f"{generate_text(2, 5)} {' '.join(near_match)} {generate_text(3, 5)}"),
        (22, " ".join(near_match[:-1])),
    ]
    items = [(1, " ".join(item))] * 2 + [
        (2, None),
        (3, "?!"),
        (None, "one"),
        (4, generate_text(4, 25)),
    ]
    tables = documents(spark, EDGE_CASE_DOCUMENTS + injected_docs), benchmark(
        spark, items
    )
    config = FuzzyMatchConfig(block_bytes=block_bytes)
    assert sorted(find_contamination(*tables, config).collect()) == [
        (20, 1, 20, 0, 30_000, 30_020),
        (21, 1, 20, 4, 6, 25),
    ]


@pytest.mark.parametrize("block_bytes", [FuzzyMatchConfig.block_bytes, 200])
def test_drops_only_contaminated_documents(spark, block_bytes):
    docs_df = documents(
        spark,
        EDGE_CASE_DOCUMENTS + [(n, generate_text(8, 50)) for n in range(100, 120)],
    )
    items_df = benchmark(spark, [(0, generate_text(8, 50)), (1, "a negative ID")])
    clean_df = drop_contaminated(
        docs_df, items_df, FuzzyMatchConfig(block_bytes=block_bytes)
    )
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [
        doc_id for doc_id, _ in DOCUMENTS_WITH_IDS if doc_id not in (-7, 8, 9)
    ]


def test_short_items_require_full_document_match_and_cjk_matches_by_character():
    index = PieceIndex([(1, b"In"), (2, "水在零度结冰吗".encode())], FuzzyMatchConfig())
    assert index.misses(b"lost in thought") and list(index.matches(b" IN!")) == [
        (1, 1, 0, 0, 1)
    ]
    assert list(index.matches("请问水在几度结冰吗我不知道".encode())) == [
        (2, 7, 1, 2, 9)
    ]


def test_per_block_checkpoints_exclude_text_column(spark):
    docs_df = documents(
        spark,
        [*((n, generate_text(n, 30)) for n in range(6)), (1, "same id, other text")],
    )
    items_df = benchmark(spark, [(n, generate_text(n, 30)) for n in range(4)])
    config = FuzzyMatchConfig(0.2, 300)
    with patch.object(
        decontamination, "checkpoint", wraps=decontamination.checkpoint
    ) as checkpoint_spy:
        clean_rows = drop_contaminated(docs_df, items_df, config).collect()
    assert sorted(row.doc_id for row in clean_rows) == [1, 4, 5]
    _, *block_columns = (call.args[0].columns for call in checkpoint_spy.call_args_list)
    assert len(block_columns) > 1 and not any(
        "text" in columns for columns in block_columns
    )


@pytest.mark.parametrize(
    ("rows", "items"), [(EDGE_CASE_DOCUMENTS, []), ([], [(0, "one")])]
)
def test_returns_no_matches_when_either_input_is_empty(spark, rows, items):
    assert (
        find_contamination(documents(spark, rows), benchmark(spark, items)).collect()
        == []
    )


def test_finds_all_exact_matches_in_dataset(spark, medium_dir):
    exact_match_sql = "SELECT doc_id, item_id FROM documents d, benchmark b WHERE contains(d.text, b.text)"
    expected = set(zip(*run_sql(exact_match_sql, medium_dir).to_pydict().values()))
    matches = queries.benchmark_leaks(spark, medium_dir).collect()
    assert expected and {row[:2] for row in matches if row.distance == 0} == expected
