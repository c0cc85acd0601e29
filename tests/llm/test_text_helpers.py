"""Tests for word splitting, tokenization and partition sums, checked against reference results."""

import re
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotevane.llm import tokens
from quotevane.llm.documents import select_id_and_text
from quotevane.llm.queries import default_tokenizer_path
from quotevane.llm.tasks import sum_over_partitions
from quotevane.llm.words import WordArrays, split_words
from tests.llm.made_up import generate_text

FRAGMENTS = [
    *"aZ9 \n\t\r.,'!_é漢\x00\x1c\x85\u00a0\u2003\u3000 \U0001f600",
    "'s",
    "'ll",
    "the",
]
FRAGMENTS += ["<|endoftext|>", "<|endof", "text|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text()
)


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode([text.encode() for text in texts], end_id=2)
    return [part.tolist() for part in np.split(ids, offsets[1:])[:-1]]


@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    encoded = [
        text.encode() for text in [*texts, "a" * 20 + "b" * 20, "a" * 19 + "b" * 21]
    ]
    expected = [
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        for text in encoded
    ]
    word_arrays = WordArrays(encoded)
    words = sum(expected, [])
    assert list(map(split_words, encoded)) == expected
    assert list(word_arrays.per_text) == list(map(len, expected))
    assert (
        len(set(zip(words, word_arrays.terms())))
        == len(set(words))
        == len(set(word_arrays.terms()))
    )
    assert len(set(word_arrays.terms(stem_bytes=3))) == len(
        {word[:3] for word in words}
    )


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(Path(default_tokenizer_path()).read_text(encoding="utf-8"))


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_per_word_encoding_matches_tokenizer(encoder, encode, texts):
    assert encode_to_lists(encoder, texts) == [[*encode(text), 2] for text in texts]


def test_special_token_is_recognised_at_any_position(encoder, encode):
    texts = [
        template.replace("#", "<|endoftext|>")
        for template in ("a # b", "#a", "a  #", "in#side", "##")
    ]
    assert encode_to_lists(encoder, texts)[0] == [64, 220, 50256, 275, 2]
    assert encode_to_lists(encoder, texts) == [[*encode(text), 2] for text in texts]


def test_cache_eviction_does_not_change_token_ids(encoder, encode, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_KNOWN_BYTES", 500)
    for text in (generate_text(seed, 3_000) for seed in range(4)):
        assert encode_to_lists(encoder, [text]) == [[*encode(text), 2]]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = (
        Path(default_tokenizer_path()).with_name("word_bpe_49k.json").read_text("utf-8")
    )
    texts = ["Hello,  World", ""]
    tokenizer = tokens.Tokenizer.from_str(tokenizer_json)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert encode_to_lists(tokens.Encoder(tokenizer_json), texts) == expected


def test_invalid_bytes_are_replaced(spark):
    df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert select_id_and_text(df).first().text.decode() == "a\ufffdb"


def test_arrays_are_summed_over_all_partitions(spark):
    def accumulate(acc, batch):
        np.add.at(acc, (batch["id"].to_numpy() % 2, batch["id"].to_numpy() // 6), 1)

    total = sum_over_partitions(
        spark.range(120_000, numPartitions=5), accumulate, (2, 30_000)
    )
    assert (total[:, :20_000] == 3).all() and not total[:, 20_000:].any()
