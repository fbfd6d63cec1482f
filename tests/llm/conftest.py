"""Fixtures for the tokenizer used by the corpus jobs."""

import os

import pytest
from tokenizers import Tokenizer

from lotline.llm.queries import TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    """Directory containing the tokenizer vocabulary files."""
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set.")


@pytest.fixture(scope="session")
def tokenizer_file(tokenizer_dir) -> str:
    return os.path.join(tokenizer_dir, TOKENIZER)


@pytest.fixture(scope="session")
def encode(tokenizer_file):
    """Reference encoder that gets a whole text's token IDs directly from ``tokenizers``."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
