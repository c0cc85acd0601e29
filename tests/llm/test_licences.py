"""Tests for the suffix automaton against brute force, and for licence scans of synthetic files."""

import re

from hypothesis import given
from hypothesis import strategies as st

from quotevane.llm import queries
from quotevane.llm.licence_texts import LICENCE_NOTICES
from quotevane.llm.licences import LicenceCatalogue, LicenceScanner, scan_licences
from quotevane.llm.suffix_automaton import SuffixAutomaton
from quotevane.llm.words import split_words
from tests.compare import run_sql
from tests.llm.made_up import (
    DOCUMENTS_WITH_IDS,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
)

BASE_LICENCES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def notices(text):
    return LicenceScanner(LicenceCatalogue()).scan(text.encode())[2]


@given(st.lists(st.text("abc", max_size=9), max_size=4), st.text("abcd", max_size=25))
def test_matching_statistics_agree_with_brute_force(templates, text):
    automaton = SuffixAutomaton(templates)
    matches = {
        end: (length, state)
        for end, length, state in automaton.matching_statistics(text)
    }
    for end in range(1, len(text) + 1):
        suffixes = [
            text[i:end] for i in range(end) if any(text[i:end] in t for t in templates)
        ]
        assert bool(suffixes) == (end in matches)
        if suffixes:
            length, state = matches[end]
            assert length == len(suffixes[0])
            assert set(automaton.ends(state)) == {
                (template_id, stop)
                for template_id, template in enumerate(templates)
                for stop in range(len(template) + 1)
                if template[:stop].endswith(suffixes[0])
            }
            full_matches = [
                template_id
                for template_id, size in automaton.whole_suffixes(state)
                if size <= length
            ]
            assert sorted(full_matches) == [
                n for n, template in enumerate(templates) if template in suffixes
            ]


def test_distinguishes_similar_licence_notices():
    for label, notice in LICENCE_NOTICES.items():
        n = len(split_words(notice.encode()))
        assert notices(f"{generate_text(1, 30)} {notice} {generate_text(2, 9)}") == [
            (label, 30, 30 + n, 0, n, 1)
        ]


def test_matches_are_chained_across_edits():
    edited = (
        LICENCE_NOTICES["gpl"]
        .replace("This program", "Frobnicate")
        .replace("version 3", "version 2")
    )
    ((label, *_, coverage),) = notices(edited.replace("\n", "\n # "))
    assert label == "gpl" and 0.9 < coverage < 1


def test_ignores_scattered_or_reordered_fragments():
    words = LICENCE_NOTICES["mit"].split()
    fragments = [
        " ".join(words[start : start + 10]) for start in range(0, len(words), 10)
    ]
    assert notices(" ".join(reversed(fragments))) == []
    assert notices(f" {generate_text(3, 40)} ".join(fragments)) == []


def test_reports_consecutive_notices_separately():
    labels = ["mit", "mit", "bsd"]
    assert [
        notice[0] for notice in notices(" ".join(map(LICENCE_NOTICES.get, labels)))
    ] == labels


def test_returns_one_row_per_edge_case_document(spark):
    licensed = [
        (20, "CC-BY-NC; cc by"),
        (21, LICENCE_NOTICES["isc"]),
        (22, "MIT licensed, acc by"),
    ]
    rows = scan_licences(documents(spark, EDGE_CASE_DOCUMENTS + licensed)).collect()
    assert sorted((row.doc_id, row.labels, row.score) for row in rows) == sorted(
        [(doc_id, [], 0) for doc_id, _ in DOCUMENTS_WITH_IDS]
        + [(20, ["cc-by", "cc-by-nc"], 0.5), (21, ["isc"], 1), (22, [], 0)]
    )
    assert scan_licences(documents(spark, [])).collect() == []


def test_report_covers_every_occurrence_of_base_licence_names(spark, medium_dir):
    expected = []
    for document in run_sql("FROM documents ORDER BY doc_id", medium_dir).to_pylist():
        lowered = document["text"].encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        matches = {
            start: label
            for name, label in BASE_LICENCES.items()
            for start in range(len(words))
            if words[start : start + len(name.split())] == name.split()
        }
        offset_range = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append(
            (document["doc_id"], len(words), len(matches), *offset_range, labels)
        )
    report = sorted(queries.licence_report(spark, medium_dir).collect())
    assert [row[:6] for row in report] == expected and any(row.n_base for row in report)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in report
    )
