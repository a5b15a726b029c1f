"""Fixtures for the public BPE vocabulary and the reference tiktoken tokenizer."""

import os

import pytest
import tiktoken

from wardlens.llm import bpe, queries
from wardlens.llm.word_split import SPLIT_PATTERN


@pytest.fixture(scope="session")
def vocabulary() -> bpe.Vocabulary:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of the vocabulary files")
    return bpe.Vocabulary.read(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


@pytest.fixture(scope="session")
def tokenizer(vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
