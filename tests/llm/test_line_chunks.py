"""Tests for content-defined line chunking, and for chunk deduplication against a single-pass reference."""

from __future__ import annotations

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from starloom.llm import line_chunks as module
from starloom.llm.line_chunks import line_chunks, line_pairs, remove_repeated_chunks
from tests.comparison import assert_same_rows, rows_of
from tests.llm.conftest import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text


def lines(seed: int, count: int) -> list[str]:
    return [generate_text(1000 * seed + n, 5) for n in range(count)]


def get_chunks_by_document(docs) -> dict:
    """Map each distinct (doc_id, text) pair to its chunks, as tuples of lines."""
    return {
        (doc_id, text): [
            tuple(text.split("\n")[start : start + count])
            for start, count, _ in chunks or ()
        ]
        for doc_id, text, chunks in docs.select(
            "doc_id", "text", line_chunks(F.col("text"))
        ).collect()
    }


def test_chunks_cover_text_and_are_shift_resistant(frame):
    body = lines(1, 300)
    original_chunks, shifted_chunks = get_chunks_by_document(
        frame(
            DOCS_SCHEMA, [(1, "\n".join(body)), (2, "\n".join([*lines(2, 7), *body]))]
        )
    ).values()
    assert [line for chunk in original_chunks for line in chunk] == body
    assert min(map(len, original_chunks)) == 2 and 80 < len(original_chunks) < 120
    assert set(original_chunks[1:]) <= set(shifted_chunks)


@pytest.mark.usefixtures("scattered")
@pytest.mark.parametrize("hashes_collide", [False, True])
def test_keeps_only_first_occurrences(frame, monkeypatch, hashes_collide):
    footer = lines(99, 14)
    texts = [
        "\n".join([*lines(n, n % 5), *footer, *lines(n + 50, n % 3)]) for n in range(30)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        texts[0],
        "\n".join(lines(77, 40) * 50),
        "\n" * 30,
        "\n" * 30,
        "x\n\n",
        "x\n\n",
        "one",
    ]
    texts += [
        "\n".join(random.Random(n).choices("abcdefgh", k=n % 12))
        for n in range(40)
        for _ in range(2)
    ]
    texts += [
        "\n".join(random.Random(n).choices([*"stuvwxyz", "", "", " \r"], k=n % 15))
        for n in range(60)
    ]
    rows = [*enumerate(texts), (0, texts[0]), (5, "an id used twice"), (None, texts[1])]
    docs = frame(DOCS_SCHEMA, rows)
    seen_pairs = set()
    expected = {}
    for doc_id, text in get_chunks_by_document(docs):
        doc_lines = (text or "").split("\n")
        non_blank_lines = list(filter(str.strip, doc_lines))
        pairs, removed_indices = list(pairwise(non_blank_lines)), set()
        for n, pair in enumerate(pairs):
            if pair in seen_pairs or pair in pairs[: max(n - 1, 0)]:
                removed_indices |= {n, n + 1}
        seen_pairs.update(pairs)
        non_blank_counts = accumulate(bool(line.strip()) for line in doc_lines)
        retained_lines = [
            line
            for line, count in zip(doc_lines, non_blank_counts)
            if max(count - 1, 0) not in removed_indices
        ]
        expected[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            "mine",
            len(doc_lines) - len(retained_lines),
        )

    def force_hash_collisions(chunk_fn):
        return lambda *args: F.transform(
            chunk_fn(*args), lambda chunk: chunk.withField("hash", F.lit(0))
        )

    if hashes_collide:
        monkeypatch.setattr(module, "line_chunks", force_hash_collisions(line_chunks))
        monkeypatch.setattr(module, "line_pairs", force_hash_collisions(line_pairs))
    actual = rows_of(remove_repeated_chunks(docs.withColumn("key", F.lit("mine"))))
    assert_same_rows(actual, [expected[row] for row in rows])
    assert all(
        num_removed for doc_id, _, _, num_removed in actual if doc_id in range(6, 30)
    )


def get_cleaned_texts(frame, texts: list[str]) -> list[str]:
    return [
        text
        for _, text, _ in sorted(
            rows_of(remove_repeated_chunks(frame(DOCS_SCHEMA, enumerate(texts))))
        )
    ]


def test_fully_removes_short_repeated_blocks_regardless_of_context(frame):
    texts, expected = [], []
    for length in range(2, 7):
        for occurrence in range(20):
            prefix = lines(100 + len(texts), occurrence % 5)
            suffix = lines(300 + len(texts), occurrence % 4)
            texts.append("\n".join([*prefix, *lines(length, length), *suffix]))
            expected.append("\n".join(prefix + suffix) if occurrence else texts[-1])
    assert get_cleaned_texts(frame, texts) == expected


def test_keeps_first_occurrence_of_self_overlapping_repeat(frame):
    assert get_cleaned_texts(frame, ["a\na\na\na\na", "a\na\na\nb", "a\nc"]) == [
        "a\na",
        "b",
        "a\nc",
    ]


def test_blank_lines_are_ignored_in_matching_and_removed_with_preceding_line(frame):
    body = lines(1, 30)
    double_spaced_text = "\n" + "\n\n".join(body) + "\n"
    text_with_excerpt = f"\nstart\n\n{body[4]}\n \n\n{body[5]}\n\nend\n"
    assert get_cleaned_texts(
        frame, [double_spaced_text, double_spaced_text, text_with_excerpt]
    ) == [double_spaced_text, "", "\nstart\n\nend\n"]


def test_handles_empty_input(frame):
    assert remove_repeated_chunks(frame(DOCS_SCHEMA, [])).collect() == []
