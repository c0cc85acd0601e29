"""Tokenise UTF-8 text into runs of digits, letters and non-ASCII characters, lower-casing A-Z."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np

from quotevane.llm.arrays import lengths_to_offsets, concat_ranges

TERM_BITS = 40

_TERM_MASK = (1 << TERM_BITS) - 1
_NORMALISATION_TABLE = bytes(
    b if b > 127 or bytes([b]).isalnum() else ord(" ") for b in range(256)
).lower()
_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_SLICE_BYTES = 1 << 20
# A space or line feed before a letter or digit, which is a boundary under every tokenisation rule.
_WORD_BREAK = re.compile(rb"[ \n](?=[0-9A-Za-z\xC3-\xE0\xE4-\xF4])")


def iter_text_slices(
    text: bytes, boundary: re.Pattern = _WORD_BREAK
) -> Iterator[bytes]:
    """Yield slices of about a megabyte, to limit memory use when tokenising a long text."""
    start = 0
    while match := boundary.search(text, start + _SLICE_BYTES):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def iter_slice_batches(
    texts: Iterable[bytes], batch_size: int = 1
) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Yield text indices and slices in batches of about ``batch_size * _SLICE_BYTES`` bytes."""
    text_ids, batch, n_bytes = [], [], 0
    for text_id, text in enumerate(texts):
        for text_slice in iter_text_slices(text):
            if n_bytes >= batch_size * _SLICE_BYTES:
                yield np.array(text_ids), batch
                text_ids, batch, n_bytes = [], [], 0
            text_ids.append(text_id)
            batch.append(text_slice)
            n_bytes += len(text_slice)
    if batch:
        yield np.array(text_ids), batch


def split_words(text: bytes) -> list[bytes]:
    """Split a text into normalised words."""
    return text.translate(_NORMALISATION_TABLE).split()


class WordArrays:
    """Tokenised texts stored as NumPy arrays, to avoid creating a Python object per word."""

    def __init__(self, texts: Sequence[bytes]):
        joined = b" ".join([b"", *texts, b" " * 8]).translate(_NORMALISATION_TABLE)
        boundaries = (
            np.flatnonzero(np.diff(np.frombuffer(joined, np.uint8) != ord(" "))) + 1
        )
        self._starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self._eight_bytes_at = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self.per_text = np.diff(np.searchsorted(self._starts, text_starts))
        self.owners = np.repeat(np.arange(len(texts)), self.per_text)

    def terms(self, stem_bytes: int | None = None) -> np.ndarray:
        """Return a ``TERM_BITS``-bit hash of each word, or of its first ``stem_bytes`` bytes."""
        lengths = (
            self.lengths if stem_bytes is None else np.minimum(self.lengths, stem_bytes)
        )
        hashes = self._hash_blocks(self._starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        if len(long_idx):
            n_extra = (lengths[long_idx] - 1) // 8
            idx = np.repeat(long_idx, n_extra)
            offsets = 8 * concat_ranges(np.ones_like(long_idx), n_extra)
            extra_hashes = self._hash_blocks(
                self._starts[idx] + offsets, lengths[idx] - offsets
            )
            hashes[long_idx] += np.add.reduceat(
                extra_hashes, lengths_to_offsets(n_extra)[:-1]
            )
        return (hashes >> np.uint64(64 - TERM_BITS)).view(np.int64)

    def min_hashes(self, terms: np.ndarray, shingle_size: int = 1) -> np.ndarray:
        """Return each text's MinHash over shingles of up to ``shingle_size`` terms; 0 if none."""
        hashes = terms.copy()
        for offset in range(1, shingle_size):
            in_same_text = self.owners[offset:] == self.owners[:-offset]
            hashes[:-offset] += (2 * offset + 1) * terms[offset:] * in_same_text
        minima = np.zeros(len(self.per_text), np.int64)
        has_words = self.per_text > 0
        text_starts = lengths_to_offsets(self.per_text)[:-1][has_words]
        minima[has_words] = np.minimum.reduceat(hashes & _TERM_MASK, text_starts)
        return minima

    def _hash_blocks(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        """Hash up to eight bytes together with their distance from the end of the word."""
        values = (
            self._eight_bytes_at[starts] & _PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
        )
        # The multipliers come from the SplitMix64 generator.
        values += remaining_bytes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        values *= np.uint64(0xBF58476D1CE4E5B9)
        values ^= values >> np.uint64(32)
        values *= np.uint64(0x94D049BB133111EB)
        return values


def count_terms(text_ids: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct (text index, term) pairs, sorted in that order, and their counts."""
    pairs, counts = np.unique(text_ids << TERM_BITS | terms, return_counts=True)
    return pairs >> TERM_BITS, pairs & _TERM_MASK, counts


def min_hashes(texts: Sequence[bytes], shingles: Sequence[int] = (1,)) -> np.ndarray:
    """Compute ``WordArrays.min_hashes`` for each shingle size, processing the texts in slices."""
    minima = np.full((len(texts), len(shingles)), 1 << TERM_BITS)
    for text_ids, slices in iter_slice_batches(texts):
        words = WordArrays(slices)
        terms, has_words = words.terms(), words.per_text > 0
        slice_hashes = np.column_stack(
            [words.min_hashes(terms, size) for size in shingles]
        )
        np.minimum.at(minima, text_ids[has_words], slice_hashes[has_words])
    return minima.T & _TERM_MASK


def all_words(words: WordArrays) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word."""
    return words.owners, words.terms()


def count_terms_in_texts(
    texts: Sequence[bytes],
    extract_terms: Callable[[WordArrays], tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, ...]:
    """Return ``count_terms`` of the extracted terms and words per text, computed in slices."""
    batch_counts = [(np.empty(0, np.int64),) * 2]
    last_text_id = None
    n_words = np.zeros(len(texts), np.int64)
    for text_ids, slices in iter_slice_batches(texts):
        words = WordArrays(slices)
        np.add.at(n_words, text_ids, words.per_text)
        slice_ids, terms = extract_terms(words)
        pairs, counts = np.unique(
            text_ids[slice_ids] << TERM_BITS | terms, return_counts=True
        )
        if text_ids[0] == last_text_id:
            pairs, counts = map(
                np.concatenate, zip(batch_counts.pop(), (pairs, counts))
            )
            pairs, inverse = np.unique(pairs, return_inverse=True)
            counts = np.bincount(inverse, counts).astype(np.int64)
        batch_counts = [*batch_counts, (pairs, counts)]
        last_text_id = text_ids[-1]
    pairs, counts = map(np.concatenate, zip(*batch_counts))
    return pairs >> TERM_BITS, pairs & _TERM_MASK, counts, n_words
