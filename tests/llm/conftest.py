"""Fixtures for the corpus operator tests. Set `TOKENIZER_DIR` to the directory containing the vocabulary files."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from factloom.llm.bpe import DEFAULT_VOCABULARY, BytePairCodec


@pytest.fixture(autouse=True)
def checked_plans(scalable_writes) -> None:
    """Require a scalable plan for every table that an operator stages."""


@pytest.fixture(scope="session")
def codec() -> BytePairCodec:
    return BytePairCodec()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
