"""Fixtures and helpers for synthetic corpora."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from starloom.llm.tokenizer import DEFAULT_VOCABULARY

DOCS_SCHEMA = "doc_id long, text string"
# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ri", "so", "an"],
    "bb": ["sch", "ber", "ung", "ein", "tz", "ö", "an", "ge"],
    "cc": ["eau", "qué", "oi", "les", "ça", "mi", "tion", "ou"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "Two  WORDS",
    "1234 !?",
    "é😀 漢字\u00a0and\u2003more \n\n it's <|endoftext|> x\x0by\x1cz\r\n ÄÖ  end ",
    "a" * 700,
]


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate seeded random text in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def get_vocabulary_path(name: str = DEFAULT_VOCABULARY) -> str:
    """Return the path to a public tokenizer's vocabulary file."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """Load the default vocabulary with the reference `tokenizers` library."""
    return Tokenizer.from_file(get_vocabulary_path())


@pytest.fixture
def scattered(settings) -> None:
    """Process small tables like large ones: multiple tasks and Arrow batches, and no automatic broadcast joins."""
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )
