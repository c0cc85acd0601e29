"""Detection of licence names and notices in documents.

All names and notices are split into words and indexed in one generalised suffix automaton.
Streaming a document through it yields the longest match ending at each word, in time independent of
the number of licences. Names must match in full. Long matches against a notice are chained in both
document and template order, so notices are detected despite substituted, inserted or deleted words.
"""

import itertools
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotevane.llm import licence_texts
from quotevane.llm.documents import select_id_and_text
from quotevane.llm.suffix_automaton import SuffixAutomaton
from quotevane.llm.tasks import map_texts
from quotevane.llm.words import iter_text_slices, split_words

_FINDINGS_SCHEMA = """struct<
    n_words: long,
    mentions: array<struct<name: string, label: string, word: long>>,
    notices: array<struct<
        label: string, start: long, end: long, template_start: long, template_end: long,
        coverage: double>>>"""


@dataclass(frozen=True)
class LicenceCatalogue:
    """Licences to detect: ``names`` maps names to labels and ``notices`` maps labels to texts.

    Matches of at least ``min_match`` words are chained across gaps of up to ``max_gap`` document
    words. A notice is reported when a chain covers at least ``min_coverage`` of it. A name mention
    alone scores ``mention_score``.
    """

    names: Mapping[str, str] = field(default_factory=licence_texts.LICENCE_NAMES.copy)
    notices: Mapping[str, str] = field(
        default_factory=licence_texts.LICENCE_NOTICES.copy
    )
    min_match: int = 4
    max_gap: int = 20
    min_coverage: float = 0.5
    mention_score: float = 0.5


def scan_licences(
    documents: DataFrame, catalogue: LicenceCatalogue = LicenceCatalogue()
) -> DataFrame:
    """Scan ``doc_id, text`` for licences without a shuffle, returning one row per document.

    ``mentions`` holds the start of each licence name and ``notices`` holds the matched spans, as
    zero-based, end-exclusive word offsets. ``labels`` is the sorted union of their labels. ``score``
    is the highest notice coverage, at least ``mention_score`` if there is a mention, and 0 if
    nothing matches.

    Null or empty text has no words and no findings. Among overlapping notices, the one with the
    highest coverage is reported, with ties broken by label. Duplicate rows are preserved, rows with
    a null id are dropped, and empty input produces an empty result.
    """
    scanner = documents.sparkSession.sparkContext.broadcast(LicenceScanner(catalogue))
    findings = map_texts(
        F.col("text"), lambda texts: map(scanner.value.scan, texts), _FINDINGS_SCHEMA
    )
    findings_df = select_id_and_text(documents).select(
        "doc_id", findings.alias("found")
    )
    mention_score = F.when(F.size("mentions") > 0, catalogue.mention_score).otherwise(
        0.0
    )
    return findings_df.select("doc_id", "found.*").withColumns(
        {
            "labels": F.array_sort(F.array_union("mentions.label", "notices.label")),
            "score": F.greatest(F.array_max("notices.coverage"), mention_score),
        }
    )


class _Span(NamedTuple):
    """Aligned word ranges in a document and a notice, with ``covered`` exactly matching words."""

    start: int
    end: int
    template_start: int
    template_end: int
    covered: int


class LicenceScanner:
    """Reusable text scanner compiled from a licence catalogue."""

    def __init__(self, catalogue: LicenceCatalogue):
        self._catalogue = catalogue
        self._names = list(catalogue.names)
        self._notice_labels = list(catalogue.notices)
        # Notices come first, so a template's index identifies it as a notice or a name.
        texts = [*catalogue.notices.values(), *self._names]
        templates = [split_words(text.encode()) for text in texts]
        self._lengths = list(map(len, templates))
        self._automaton = SuffixAutomaton(templates)

    def scan(self, text: bytes) -> tuple[int, list[tuple], list[tuple]]:
        """Return the word count, licence mentions and notices for a text."""
        automaton = self._automaton
        n_notices = len(self._notice_labels)
        word_counts = []

        def split_and_count(chunk: bytes) -> list[bytes]:
            words = split_words(chunk)
            word_counts.append(len(words))
            return words

        words = itertools.chain.from_iterable(
            map(split_and_count, iter_text_slices(text))
        )
        mentions, longest_by_start = [], {}
        for end, length, state in automaton.matching_statistics(words):
            for template_id, template_length in automaton.whole_suffixes(state):
                if template_length <= length and template_id >= n_notices:
                    name = self._names[template_id - n_notices]
                    mentions.append(
                        (name, self._catalogue.names[name], end - template_length)
                    )
            if length >= self._catalogue.min_match:
                longest_by_start[end - length] = length, state

        matches = defaultdict(list)
        for start, (length, state) in longest_by_start.items():
            for template_id, end in automaton.ends(state):
                if template_id < n_notices:
                    match = _Span(
                        start, start + length, end - length, end, covered=length
                    )
                    matches[template_id].append(match)
        return sum(word_counts), mentions, self._best_notices(matches)

    def _best_notices(self, matches: Mapping[int, list[_Span]]) -> list[tuple]:
        """Return the best non-overlapping chains that meet ``min_coverage``, in document order."""
        chains = sorted(
            (
                -chain.covered / self._lengths[template_id],
                self._notice_labels[template_id],
                chain,
            )
            for template_id, spans in matches.items()
            for chain in _best_chains(spans, self._catalogue.max_gap)
            if chain.covered
            >= self._catalogue.min_coverage * self._lengths[template_id]
        )
        notices, used_positions = [], set()
        for negated_coverage, label, chain in chains:
            if used_positions.isdisjoint(range(chain.start, chain.end)):
                used_positions.update(range(chain.start, chain.end))
                notices.append((label, *chain[:4], -negated_coverage))
        return sorted(notices, key=lambda notice: notice[1])


def _best_chains(matches: list[_Span], max_gap: int) -> Iterator[_Span]:
    """Yield the best chain ending at each match. ``matches`` must be in document order."""
    active_chains: list[_Span] = []
    for match in matches:
        active_chains = [
            chain for chain in active_chains if match.start - chain.end <= max_gap
        ]
        best = match
        for chain in active_chains:
            end_deltas = match.end - chain.end, match.template_end - chain.template_end
            gain = min(match.covered, *end_deltas)
            if gain > 0 and chain.covered + gain > best.covered:
                best = chain._replace(
                    end=match.end,
                    template_end=match.template_end,
                    covered=chain.covered + gain,
                )
        active_chains.append(best)
        yield best
