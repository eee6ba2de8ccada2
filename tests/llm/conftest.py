"""Reference tokenizer fixture for computing expected results."""

import os

import pytest
from tokenizers import Tokenizer

from cabstand.llm.tokenizing import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
