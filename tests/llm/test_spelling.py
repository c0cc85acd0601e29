"""Tests for trie-based spelling matching against all-pairs comparison, on synthetic misspellings."""

import random
import re
from collections import Counter
from itertools import permutations
from os.path import commonprefix

import pytest

from quotevane.llm import spelling
from quotevane.llm.spelling import (
    SpellingConfig,
    group_spellings,
    find_one_edit_pairs,
    extract_words,
)
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    DOCUMENTS_WITH_IDS,
    EDGE_CASE_DOCUMENTS,
    documents,
    with_clashing_columns,
)
from tests.made_up import table
from tests.settings import TIGHT_LIMITS, settings
from tests.stops import losing_executors


def are_one_edit_apart(left, right):
    shorter, longer = sorted([left, right], key=len)
    prefix_length = len(commonprefix([left, right]))
    return (
        longer[prefix_length + 1 :]
        == shorter[prefix_length + (len(left) == len(right)) :]
    )


def reference_spelling_groups(occurrences, config):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if word and len(word) >= config.min_length and n >= config.min_count
    }
    neighbours = {
        word: [w for w in counts if w != word and are_one_edit_apart(word, w)]
        for word in counts
    }
    top_neighbour = {
        word: min(neighbours[word], key=lambda w: (-counts[w], w), default=word)
        for word in counts
    }
    corrections = {
        word: w
        for word, w in top_neighbour.items()
        if counts[w] >= config.min_ratio * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    )


def create_words_df(spark, words):
    return with_clashing_columns(table(spark, "word string", zip(words)))


@pytest.mark.parametrize(
    ("max_levels", "limits"),
    [(16, {}), (2, {}), (3, TIGHT_LIMITS)],
    ids=["plain", "wide", "hot"],
)
def test_one_edit_pairs_match_brute_force_on_dense_vocabulary(
    spark, max_levels, limits
):
    rng = random.Random(1)
    words = {
        "".join(rng.choices("abé\U0001f600", [5, 5, 1, 1], k=n % 11))
        for n in range(1_200)
    }
    expected = [
        pair for pair in permutations(words - {""}, 2) if are_one_edit_apart(*pair)
    ]
    with settings(spark, limits):
        actual = find_one_edit_pairs(
            create_words_df(spark, words), max_levels
        ).collect()
    assert len(expected) > 2_000 and sorted(actual) == sorted(expected)


def test_group_spellings_handles_ties_chains_and_very_long_words(spark):
    chained_words = {"w" * (5 + step): 3 * 2**step for step in range(7)}
    tied_words = {
        "colour": 3,
        "colours": 6,
        "coloar": 6,
        "dolour": 5,
        "colo": 99,
        "color": 2,
    }
    long_words = {
        "xy" * 10_000: 9,
        "xy" * 7_000 + "y" + "xy" * 2_999: 3,
        "zy" + "xy" * 9_999: 5,
    }
    occurrences = [
        *Counter(chained_words | tied_words | long_words).elements(),
        None,
        None,
        None,
    ]
    with losing_executors(spark):
        result = sorted(group_spellings(create_words_df(spark, occurrences)).collect())
    assert result == reference_spelling_groups(occurrences, SpellingConfig())
    assert ("colour", "coloar", "coloar", 3, 3, 6) in result
    assert ("wwwww", "w" * 6, "w" * 11, 3, 1, 6) in result


def test_extract_words_lowercases_only_ascii_and_skips_null_or_empty_input(spark):
    texts = [
        (1, "ÉTÉ The2cats× Ład"),
        (2, None),
        (3, ""),
        (None, "lost"),
        (4, "x" * 10**6),
    ]
    actual = extract_words(
        documents(spark, [*texts, (5, "Twice"), (5, "Twice")])
    ).collect()
    first_doc_words = [(1, word) for word in ("ad", "cats×", "the", "ÉtÉ")]
    assert sorted(actual) == [
        *first_doc_words,
        (4, "x" * 10**6),
        (5, "twice"),
        (5, "twice"),
    ]


@pytest.mark.parametrize("slice_length", [1, 7, 5_000])
def test_slice_boundaries_do_not_split_words(spark, monkeypatch, slice_length):
    monkeypatch.setattr(spelling, "_SLICE_LENGTH", slice_length)
    actual = (
        extract_words(documents(spark, EDGE_CASE_DOCUMENTS))
        .groupBy("doc_id", "word")
        .count()
        .collect()
    )
    assert {(doc_id, word): n for doc_id, word, n in actual} == Counter(
        (doc_id, raw_word.encode().lower().decode())
        for doc_id, text in DOCUMENTS_WITH_IDS
        for raw_word in re.findall("[A-Za-zÀ-ÿ]+", text)
    )


def test_min_length_skips_short_words_without_truncating_others(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_SLICE_LENGTH", 7)
    df = documents(spark, EDGE_CASE_DOCUMENTS)
    assert_same_rows(
        extract_words(df, min_length=5), extract_words(df).filter("length(word) >= 5")
    )


def test_extracts_every_word_from_50_mb_text(spark):
    text_expr = "repeat('Café \U0001f600 au lait\n', 2800000 + int(id)) AS text"
    counts_df = (
        extract_words(spark.range(1).selectExpr("id AS doc_id", text_expr))
        .groupBy("word")
        .count()
    )
    assert dict(counts_df.collect()) == dict.fromkeys(["café", "au", "lait"], 2_800_000)


def test_empty_input_returns_no_rows(spark):
    assert group_spellings(extract_words(documents(spark, []))).collect() == []
