from __future__ import annotations

import pytest

from tallyhouse.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from tallyhouse.llm.tokenization import Vocabulary, resolve_tokenizer_path


@pytest.fixture(scope="session")
def byte_vocabulary() -> Vocabulary:
    return Vocabulary(resolve_tokenizer_path(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def word_vocabulary() -> Vocabulary:
    return Vocabulary(resolve_tokenizer_path(WORD_VOCABULARY))
