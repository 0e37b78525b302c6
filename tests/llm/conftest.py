"""Shared tokenizer fixtures."""

import pytest
from tokenizers import Tokenizer

from aerolake.llm.bpe import BytePairCodec, default_vocabulary


@pytest.fixture(scope="session")
def codec() -> BytePairCodec:
    return BytePairCodec()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """Reference tokenizer from the ``tokenizers`` library, with the codec's vocabulary."""
    return Tokenizer.from_file(default_vocabulary())
