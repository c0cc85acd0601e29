"""Encode text with a ``tokenizers`` vocabulary file, caching the token ids of distinct words."""

import os
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer, models, pre_tokenizers

from quotevane.llm.arrays import lengths_to_offsets, concat_ranges
from quotevane.llm.words import iter_slice_batches

ID_TYPE = np.dtype("<u4")

_MAX_KNOWN_BYTES = 12 << 20
_SLICES_PER_LOOKUP = 5
_WORDS_PER_CALL = 2_000
_WORDS_PER_GATHER = 100_000

# Byte classes. The last three start a character that cannot be whitespace.
_OTHER, _SPACE, _NEWLINE, _VISIBLE, _LETTER, _PUNCTUATION = range(6)


def _classify_byte(byte: int) -> int:
    character = bytes([byte])
    if character.isalpha():
        return _LETTER
    # In UTF-8, all non-ASCII whitespace has a lead byte of 0xC2 or 0xE1 to 0xE3.
    if character.isdigit() or byte >= 0xC3 and not 0xE1 <= byte <= 0xE3:
        return _VISIBLE
    if 0x21 <= byte <= 0x7E:
        return _PUNCTUATION
    return {b" ": _SPACE, b"\n": _NEWLINE}.get(character, _OTHER)


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


class Encoder:
    """Encodes texts to the same ids as the tokenizer with ``add_special_tokens=False``.

    Byte-level BPE never merges across words, so texts are split into words one slice at a time and
    looked up in a bounded cache. Only cache misses are sent to the tokenizer. An added token is
    treated as a single word. Other tokenizer types encode whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.n_ids, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._by_word = _is_standard_byte_level_bpe(self._tokenizer)
        added_tokens = (
            t.content.encode()
            for t in self._tokenizer.get_added_tokens_decoder().values()
        )
        token_patterns = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        self._added_token = re.compile(b"|".join(token_patterns) or b"(?!)")
        self._known = pa.array([], pa.string())
        self._ids = np.empty(0, ID_TYPE)
        self._bounds = lengths_to_offsets([])

    def encode(
        self, texts: Sequence[bytes], end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and the text offsets."""
        if self._by_word:
            return self._encode_slices(texts, end_id)
        ids, offsets = self._encode_whole(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        decoded = [text.decode() for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return ids, lengths_to_offsets(list(map(len, encodings)))

    def _encode_slices(
        self, texts: Sequence[bytes], end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts in slices.

        Inserts ``end_id`` before each text and after the last, then drops the leading one.
        """
        encoded = bytearray()
        n_tokens = np.ones(len(texts), np.int64)
        prev_text_index = -1
        for text_indices, slices in iter_slice_batches(texts, _SLICES_PER_LOOKUP):
            ids, offsets = self._encode_words(slices)
            is_text_start = np.diff(text_indices, prepend=prev_text_index) > 0
            prev_text_index = text_indices[-1]
            encoded += np.insert(ids, offsets[:-1][is_text_start], end_id).data
            np.add.at(n_tokens, text_indices, np.diff(offsets))
        encoded += np.array([end_id], ID_TYPE).data
        return np.frombuffer(encoded, ID_TYPE)[1:], lengths_to_offsets(n_tokens)

    def _encode_words(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words, first_word_indices = _pretokenize(texts, self._added_token)
        cache_indices = self._look_up(words)
        n_tokens = np.diff(self._bounds)[cache_indices]
        offsets = lengths_to_offsets(n_tokens)
        ids = np.empty(offsets[-1], ID_TYPE)
        for start in range(0, len(cache_indices), _WORDS_PER_GATHER):
            batch = slice(start, start + _WORDS_PER_GATHER)
            batch_ids = self._ids[
                concat_ranges(self._bounds[cache_indices[batch]], n_tokens[batch])
            ]
            ids[offsets[start] : offsets[start] + len(batch_ids)] = batch_ids
        return ids, offsets[first_word_indices]

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any missing words first."""
        if self._known.nbytes > _MAX_KNOWN_BYTES:
            self._forget_later_half()
        # Hash this small batch and probe it with the cache, so the cache needs no hash table.
        dict_array = words.dictionary_encode()
        dict_indices = pc.index_in(self._known, dict_array.dictionary)
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices.drop_null()] = pc.indices_nonzero(
            dict_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        self._learn(dict_array.dictionary.take(cache_misses))
        return cache_indices[dict_array.indices]

    def _learn(self, words: pa.Array) -> None:
        ids, offsets = [self._ids], [self._bounds]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words.slice(start, _WORDS_PER_CALL)
            [encoding] = self._tokenizer.encode_batch_fast(
                [batch.to_numpy(zero_copy_only=False).tolist()],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
            word_ends = np.cumsum(pc.binary_length(batch).to_numpy())
            token_ends = np.cumsum(self._token_bytes[ids[-1]])
            offsets.append(
                offsets[-1][-1] + np.searchsorted(token_ends, word_ends, side="right")
            )
        self._known = pa.concat_arrays([self._known, words])
        self._ids, self._bounds = np.concatenate(ids), np.concatenate(offsets)

    def _forget_later_half(self) -> None:
        """Evict the newer half of the cache, as words seen first tend to be the most frequent."""
        n_retained = len(self._known) // 2
        self._known, self._bounds = (
            self._known[:n_retained],
            self._bounds[: n_retained + 1],
        )
        self._ids = self._ids[: self._bounds[-1]]


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast the contents of a vocabulary file, which only needs to exist on the driver."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the worker's encoder for a broadcast vocabulary, reusing its cache across tasks."""
    return Encoder(definition)


def _is_standard_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE with the standard split pattern."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(map(_is_plain_token, tokenizer.get_added_tokens_decoder().values()))
    )


def _is_plain_token(token: AddedToken) -> bool:
    """Return whether an added token is visible ASCII and matches literally in any context."""
    has_match_options = token.single_word or token.lstrip or token.rstrip
    return bool(re.fullmatch("[!-~]+", token.content)) and not has_match_options


def _pretokenize(
    texts: Sequence[bytes], added_token_pattern: re.Pattern
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, and return them with the index of each text's first word.

    Splits only where the standard split pattern is guaranteed to: before a space or newline that
    directly precedes a visible character, after such a newline, and between a letter and a
    punctuation mark. An added token is isolated as if it were a separate text.
    """
    joined = b"".join(texts)
    text_offsets = lengths_to_offsets(list(map(len, texts)))
    byte_classes = np.frombuffer(joined.translate(_BYTE_CLASSES), np.uint8)
    current_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[text_offsets] = True
    matches_by_text = (
        added_token_pattern.finditer(joined, start, end)
        for start, end in pairwise(text_offsets)
    )
    added_token_spans = [match.span() for match in chain.from_iterable(matches_by_text)]
    is_boundary[list(chain.from_iterable(added_token_spans))] = True
    is_next_visible = (next_class >= _VISIBLE) & ~is_boundary[1:-1]
    starts_line = (current_class == _NEWLINE) & is_next_visible
    is_boundary[:-2] |= starts_line | (current_class == _SPACE) & is_next_visible
    is_boundary[1:-1] |= starts_line | (current_class == _LETTER) & (
        next_class == _PUNCTUATION
    )
    for start, end in added_token_spans:
        is_boundary[start + 1 : end] = False
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(joined)
    )
    return words, np.searchsorted(word_offsets, text_offsets.astype(np.int32))
