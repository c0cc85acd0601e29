"""Shared fixtures for the corpus operator tests."""

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from quotevane.llm.queries import default_tokenizer_path


@pytest.fixture(scope="session")
def encode() -> Callable[[str], list[int]]:
    """Return a function that encodes a full text into token IDs using the tokenizer directly."""
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
