"""Detect benchmark contamination in training documents using word-level fuzzy matching.

An item may differ from a passage by ``k`` word insertions, deletions or substitutions. If it is
split into ``k + 1`` pieces, at least one occurs unchanged (the pigeonhole principle). A single
Aho-Corasick pass over a document finds all exact piece hits, and Myers' bit-parallel algorithm
(1999) computes the edit distance around each. No match within the edit budget is missed, and no
text is shuffled.

Many items may share a piece, such as a question stem. At least one of an item's ``k + 1`` rarest
words must also be unedited, so a shared hit is verified only for items with such a word nearby.
"""

import math
import re
import uuid
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotevane.functions.records import named
from quotevane.llm.documents import select_id_and_text, drop_null_ids, to_utf8
from quotevane.llm.tasks import Batches, Columns, map_partitions, map_texts, text_chunks
from quotevane.operators.joins import join_lookup, union_all
from quotevane.runtime import checkpoint

_ASCII_SEPARATORS = bytes(
    b if b > 127 or bytes([b]).isalnum() else ord(" ") for b in range(256)
)
_OTHER_SEPARATORS = re.compile(r"[^\x00-\x7F\w]")
# Scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED = re.compile(
    r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\U00020000-\U000323AF]"
)
_MATCH_COLUMNS = [
    "doc_id",
    "item_id",
    "item_words",
    "distance",
    "start_word",
    "end_word",
]

# Source of a piece: (item index, piece end offset in words, item length in words).
_Origin = tuple[int, int, int]


@dataclass(frozen=True)
class FuzzyMatchConfig:
    """Limits on the fraction of edited words per item and the benchmark bytes per broadcast.

    A benchmark larger than ``block_bytes`` is matched in multiple passes. Items with fewer than
    ``min_words`` words are prone to false positives, so they only match an entire document.
    """

    max_edit_share: float = 0.2
    block_bytes: int = 8 << 20
    min_words: int = 3

    def __post_init__(self):
        if not 0 <= self.max_edit_share < 1:
            raise ValueError("max_edit_share must be at least 0 and less than 1")

    def budget(self, n_words: int) -> int:
        """Return the maximum number of edits allowed for an item of ``n_words`` words."""
        return math.floor(round(self.max_edit_share * n_words, 9))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    method: FuzzyMatchConfig = FuzzyMatchConfig(),
) -> DataFrame:
    """Return one row per document (``doc_id, text``) and item (``item_id, text``) found in it.

    Words are runs of letters and digits, compared case-insensitively; in scripts without spaces
    each character is a word. Each row has the minimum edit ``distance`` and the zero-based,
    end-exclusive word range of the best passage. Ties go to the passage that ends first, then to
    the shortest.

    Null and empty texts never match, and long texts are searched in full. Duplicate documents
    produce duplicate rows, while duplicate items count once. Rows with a null id are ignored, and
    the result is empty if either input is empty.
    """
    texts = select_id_and_text(documents)
    return union_all(
        _match_block(texts, items, method) for items in _blocks(benchmark, method)
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    method: FuzzyMatchConfig = FuzzyMatchConfig(),
) -> DataFrame:
    """Drop rows with a null id or a ``find_contamination`` match, preserving all columns.

    The first benchmark block is applied as a plain filter, however many documents it drops. Each
    additional block stores only hashes of the rows it matches, and one anti join removes them all.
    """
    first_block, *other_blocks = _blocks(benchmark, method)
    index = _broadcast_index(first_block, method)
    is_clean = map_texts(
        to_utf8("text"), lambda texts: map(index.value.misses, texts), "boolean"
    )
    filtered = drop_null_ids(documents)
    if other_blocks:
        row_hash = F.xxhash64("doc_id", "text")
        join_key = f"row_{uuid.uuid4().hex}"
        texts = select_id_and_text(filtered.select(row_hash.alias("doc_id"), "text"))
        matched = union_all(
            _match_block(texts, items, method) for items in other_blocks
        )
        contaminated = matched.select(F.col("doc_id").alias(join_key)).distinct()
        filtered = join_lookup(
            filtered.withColumn(join_key, row_hash),
            contaminated,
            [join_key],
            "left_anti",
        )
    return filtered.filter(is_clean).select(*map(named, documents.columns))


def normalise_text(text: bytes) -> str:
    """Return the lowercased words of a UTF-8 text, separated and surrounded by single spaces."""
    lowered = text.lower()
    if not text.isascii():
        spaced = _UNSPACED.sub(r" \g<0> ", text.decode().lower())
        lowered = _OTHER_SEPARATORS.sub(" ", spaced).encode()
    return b" ".join([b"", *lowered.translate(_ASCII_SEPARATORS).split(), b""]).decode()


def edit_distances(pattern: Sequence[str], words: Iterable[str]) -> Iterator[int]:
    """Yield the minimum edit distance from ``pattern`` to a passage ending at each word.

    Two bit vectors encode the positive and negative vertical deltas of a distance matrix column.
    """
    word_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        word_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    for word in words:
        match_mask = word_masks.get(word, 0)
        diag_zero = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        yield distance


class PieceIndex:
    """Aho-Corasick index of benchmark item pieces, built once and reused across texts."""

    def __init__(self, items: Iterable[tuple[int, bytes]], method: FuzzyMatchConfig):
        ids_by_text = defaultdict(list)
        for item_id, text in items:
            ids_by_text[normalise_text(text)].append(item_id)
        ids_by_text.pop(" ", None)
        self._items = list(ids_by_text.items())
        self._method = method

        item_frequency = Counter(
            word for item in ids_by_text for word in set(item.split())
        )
        origins = defaultdict(list)
        self._items_by_rare_word = defaultdict(list)
        for item_index, item in enumerate(ids_by_text):
            words = item.split()
            n_pieces = method.budget(len(words)) + 1
            for start, end in pairwise(
                len(words) * i // n_pieces for i in range(n_pieces + 1)
            ):
                origins[f" {' '.join(words[start:end])} "].append(
                    (item_index, end, len(words))
                )
            for word in set(sorted(words, key=item_frequency.get)[:n_pieces]):
                self._items_by_rare_word[word].append(item_index)

        self._origins: list[list[_Origin]] = list(origins.values())
        self._longest_item = [
            max(length for *_, length in group) for group in self._origins
        ]
        self._pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(origins):
            self._pieces.add_word(piece, piece_id)
        self._pieces.make_automaton()

    def matches(self, text: bytes) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield ``(item_id, item_words, distance, start_word, end_word)`` per matching item."""
        normalised = normalise_text(text)
        hits = self._hits(normalised) if self._items else {}
        words = normalised.split() if hits else []
        for item_index, spans in self._windows(hits, words).items():
            item, item_ids = self._items[item_index]
            pattern = item.split()
            if len(pattern) < self._method.min_words and words != pattern:
                continue
            distance, end = min(
                (distance, start + n_read)
                for start, stop in _merged(spans)
                for n_read, distance in enumerate(
                    edit_distances(pattern, words[start:stop]), 1
                )
            )
            if distance <= self._method.budget(len(pattern)):
                passage = words[max(0, end - len(pattern) - distance) : end]
                reverse_distances = list(
                    edit_distances(pattern[::-1], reversed(passage))
                )
                start = end - 1 - reverse_distances.index(distance)
                yield from (
                    (item_id, len(pattern), distance, start, end)
                    for item_id in item_ids
                )

    def misses(self, text: bytes) -> bool:
        """Return True if the text matches no benchmark item."""
        return not any(self.matches(text))

    def _hits(self, normalised: str) -> dict[int, list[int]]:
        """Map each piece found in the text to the word offsets where its occurrences end."""
        hits = defaultdict(list)
        prev_offset = 0
        n_words = 0
        for end_offset, piece_id in self._pieces.iter(normalised):
            n_words += normalised.count(" ", prev_offset, end_offset)
            prev_offset = end_offset
            hits[piece_id].append(n_words)
        return hits

    def _windows(
        self, hits: Mapping[int, list[int]], words: list[str]
    ) -> dict[int, list[tuple[int, int]]]:
        """Map each candidate item to the word ranges around its hits that could contain a match."""
        windows = defaultdict(list)
        for piece_id, hit_ends in hits.items():
            for item_index, piece_end, item_words in self._possible_origins(
                piece_id, hit_ends, words
            ):
                max_edits = self._method.budget(item_words)
                for start in (end - piece_end for end in hit_ends):
                    windows[item_index].append(
                        (max(0, start - max_edits), start + item_words + max_edits)
                    )
        return windows

    def _possible_origins(
        self, piece_id: int, hit_ends: list[int], words: list[str]
    ) -> list[_Origin]:
        """Return a piece's origins; if there are several, require an item's rare word near a hit."""
        origins = self._origins[piece_id]
        max_item_words = self._longest_item[piece_id]
        if len(origins) == 1:
            return origins
        radius = max_item_words + self._method.budget(max_item_words)
        spans = _merged([(max(0, end - radius), end + radius) for end in hit_ends])
        nearby_words = set().union(*(words[start:stop] for start, stop in spans))
        candidates = []
        for item in set().union(
            *(self._items_by_rare_word.get(word, ()) for word in nearby_words)
        ):
            candidates += origins[
                bisect_left(origins, (item,)) : bisect_left(origins, (item + 1,))
            ]
        return candidates


def _merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged


def _blocks(benchmark: DataFrame, method: FuzzyMatchConfig) -> list[DataFrame]:
    """Hash-partition the distinct items into one or more blocks of up to about ``block_bytes``."""
    items = checkpoint(select_id_and_text(benchmark, "item_id").distinct())
    n_bytes = items.agg(F.zeroifnull(F.sum(F.length("text") + 8))).first()[0]
    n_blocks = max(1, math.ceil(n_bytes / method.block_bytes))
    block_id = F.pmod(F.xxhash64("item_id", "text"), n_blocks)
    return [items.filter(block_id == i) for i in range(n_blocks)]


def _broadcast_index(
    items: DataFrame, method: FuzzyMatchConfig
) -> Broadcast[PieceIndex]:
    return items.sparkSession.sparkContext.broadcast(
        PieceIndex(items.collect(), method)
    )


def _match_block(
    texts: DataFrame, items: DataFrame, method: FuzzyMatchConfig
) -> DataFrame:
    """Match all texts against one block of items, checkpointing so the broadcast can be released."""
    index = _broadcast_index(items, method)

    def match_partition(batches: Batches) -> Iterator[Columns]:
        for chunk in text_chunks(batches):
            rows = zip(chunk["doc_id"].to_pylist(), chunk["text"].to_pylist())
            match_rows = [
                (doc_id, *match)
                for doc_id, text in rows
                for match in index.value.matches(text)
            ]
            if match_rows:
                yield dict(zip(_MATCH_COLUMNS, zip(*match_rows)))

    schema = ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
    matches = checkpoint(map_partitions(texts, match_partition, schema))
    index.unpersist()
    return matches
