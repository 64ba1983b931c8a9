"""End-to-end tests for the corpus pipeline, where each stage reads the previous stage's output."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm.corpus import DOCUMENT_COLUMNS
from tests.llm.conftest import SYLLABLES, generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def run(spark, frame, tmp_path, settings):
    """Return a function that runs the pipeline on the given rows and collects each stage's output."""

    def run_pipeline(rows):
        frame(DOCUMENTS_SCHEMA, rows).withColumn(
            "accepted", F.lit(False)
        ).write.parquet(str(tmp_path / "documents.parquet"))
        settings({"spark.sql.shuffle.partitions": "2"})
        output_dir = (
            corpus_pipeline.run(spark, str(tmp_path)).inputFiles()[0].rsplit("/", 2)[0]
        )
        stage_dfs = [
            spark.read.parquet(f"{output_dir}/{name}")
            for name, _ in corpus_pipeline.STAGES
        ]
        assert all(tuple(df.columns) == DOCUMENT_COLUMNS for df in stage_dfs[:-1])
        return [df.collect() for df in stage_dfs]

    return run_pipeline


def test_each_stage_produces_expected_output(run, tokenizer):
    languages = list(SYLLABLES) * 30
    texts = [
        "\n".join(generate_text(100 * n + line, 9, languages[n]) for line in range(20))
        for n in range(90)
    ]
    clean_rows = [
        (n, texts[n], languages[n], "small" if n < 10 else "large", len(texts[n]))
        for n in range(90)
    ]
    single_line_text = generate_text(7, 3000)
    dirty_rows = [
        (100, None, None, None, None),
        (101, "12345", "aa", "large", 5),
        (102, texts[0], "aa", "large", None),
        (103, f"{generate_text(1, 99)}\n{texts[3]}", None, "large", None),
        (104, single_line_text, "aa", "large", None),
        (105, f"{single_line_text} kalo", "aa", "large", None),
        clean_rows[20],
    ]
    language_filtered, line_deduplicated, near_deduplicated, mixed, packed_pieces = run(
        clean_rows + dirty_rows
    )
    assert sorted(row.doc_id for row in language_filtered) == sorted(
        [*range(90), 20, 102, 103, 104, 105]
    )
    shortened_doc = next(row for row in line_deduplicated if row.doc_id == 103)
    assert shortened_doc.n_chars == len(shortened_doc.text) < len(dirty_rows[3][1])
    assert {row.doc_id for row in line_deduplicated} == {*range(90), 103, 104, 105}
    assert sorted(map(tuple, near_deduplicated)) == [
        *clean_rows,
        tuple(shortened_doc),
        dirty_rows[4],
    ]

    source_counts = Counter(row.source for row in mixed)
    assert (
        set(mixed) <= set(near_deduplicated)
        and source_counts["small"] > 30
        and source_counts["large"] < 70
    )
    remaining_tokens = Counter()
    for row in mixed:
        remaining_tokens[row.doc_id] += (
            len(tokenizer.encode(row.text, add_special_tokens=False)) + 1
        )
    for piece in packed_pieces:
        remaining_tokens[piece.doc_id] -= piece.length
    assert set(remaining_tokens.values()) == {0}


def test_handles_empty_input(run):
    assert run([]) == [[]] * 5
