"""Tests for each pipeline stage in isolation, using edge-case rows that upstream stages would filter out."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm.corpus import DOCUMENT_COLUMNS
from tests.llm.conftest import EDGE_CASE_TEXTS, SYLLABLES, generate_text
from tests.llm.test_pipeline import DOCUMENTS_SCHEMA

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "accepted",
    "score",
    "verdict",
    "n_lines_removed",
    "fingerprint",
    "weight",
    "start",
    "a.b",
)
CLEAN_ROWS = [
    (n, generate_text(n, 80, lang), lang, f"site{n % 2}", 1)
    for n, lang in enumerate(list(SYLLABLES) * 10)
]
VERY_LONG_ROW = (
    40,
    "\n".join(generate_text(1000 + line, 10) for line in range(20_000)),
    "aa",
    "site0",
    1,
)
EDGE_CASE_ROWS = [
    *((100 + n, text, "aa", "site0", 1) for n, text in enumerate(EDGE_CASE_TEXTS)),
    (None, None, None, None, None),
    (None, generate_text(50, 80), "aa", "site1", 1),
    (51, generate_text(51, 80), None, None, None),
    (0, generate_text(52, 80), "aa", "site1", 1),
    CLEAN_ROWS[1],
]
ROWS = [*CLEAN_ROWS, VERY_LONG_ROW, *EDGE_CASE_ROWS]
READABLE_ROWS = [*CLEAN_ROWS, VERY_LONG_ROW, *EDGE_CASE_ROWS[-4:]]


@pytest.fixture
def apply(spark, frame, scattered):
    """Return a function that runs a stage on ROWS with the conflicting columns added."""

    def apply_stage(stage):
        docs_df = frame(DOCUMENTS_SCHEMA, ROWS).select(
            "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
        )
        return stage(spark, docs_df, "unused")

    return apply_stage


def documents(result_df) -> Counter:
    assert tuple(result_df.columns) == DOCUMENT_COLUMNS
    return Counter(map(tuple, result_df.collect()))


def test_language_stage_keeps_readable_text_despite_null_metadata(apply):
    retained_rows = documents(apply(corpus_pipeline.keep_known_languages))
    assert Counter(READABLE_ROWS) <= retained_rows <= Counter(ROWS)
    assert all(any(map(str.isalpha, text)) for _, text, *_ in retained_rows)


def test_line_dedup_stage_preserves_texts_without_repeated_lines(apply):
    assert documents(apply(corpus_pipeline.remove_repeated_lines)) == Counter(ROWS)


def test_near_duplicate_stage_deduplicates_identical_and_blank_rows(apply):
    blank_rows = [row for row in ROWS if not (row[1] or "").strip()]
    assert documents(apply(corpus_pipeline.remove_near_copies)) == Counter(
        set(ROWS) - set(blank_rows[1:])
    )


def test_mixing_stage_samples_unchanged_rows_from_every_source(apply):
    sampled_rows = documents(apply(corpus_pipeline.balance_sources))
    assert {source for *_, source, _ in sampled_rows} == {"site0", "site1", None}
    assert sampled_rows <= Counter(ROWS * 4)


def test_packing_stage_packs_every_row(apply, tokenizer):
    expected_counts = Counter()
    packed_counts = Counter()
    for doc_id, text, *_ in ROWS:
        expected_counts[doc_id] += (
            len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        )
    for piece in apply(corpus_pipeline.pack_sequences).collect():
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == expected_counts
