"""The tokenizer file that the corpus tests read."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_json() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()
