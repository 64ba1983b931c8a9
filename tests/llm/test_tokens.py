"""Tests for encoding, per-section token counts and sequence packing, checked against the `tokenizers` library."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm import queries
from starloom.llm.corpus import read_table
from starloom.llm.packing import (
    assemble_sequences,
    balance_windows,
    fit_windows,
    pack_documents,
)
from starloom.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_section_tokens,
    join_fields,
    default_sections,
)
from starloom.llm.tokenizer import (
    DEFAULT_VOCABULARY,
    ByteLevelEncoder,
    _extract_bpe_ranks,
)
from tests.comparison import assert_same_rows, rows_of
from tests.llm.conftest import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    get_vocabulary_path,
)

SECTIONS_TYPE = "array<struct<name: string, start: int, end: int>>"
FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\t",
        "\x85",
        "\xa0",
        "\u3000",
        "'s",
        "é",
        "the",
        "<|endoftext|>",
        "9",
    ]
)
TEXTS = st.none() | st.lists(FRAGMENTS | st.text(max_size=3), max_size=12).map("".join)


@pytest.fixture(scope="module")
def fast_encoder():
    return ByteLevelEncoder(
        **_extract_bpe_ranks(Path(get_vocabulary_path()).read_text())
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(fast_encoder, tokenizer, texts):
    expected_encodings = [
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    ]
    ids, offsets = fast_encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected_encodings
    ]
    starts, ends, _ = fast_encoder.character_spans(pa.array(texts, pa.string()))
    assert list(zip(starts, ends)) == [
        span for encoding in expected_encodings for span in encoding.offsets
    ]


def attribute(spans, sections, rule):
    """Attribute tokens to sections by brute force, comparing every token span with every section."""
    token_counts = Counter()
    crossing_counts = Counter()
    unattributed_count = 0
    for token_start, token_end in spans:
        section_bounds = {
            i: (start, end)
            for i, (_, start, end) in enumerate(sections)
            if None not in (start, end)
        }
        overlaps = {
            i: min(token_end, end) - max(token_start, start)
            for i, (start, end) in section_bounds.items()
        }
        overlaps = {i: size for i, size in overlaps.items() if size > 0}
        crossing_counts.update(
            i for i, size in overlaps.items() if size < token_end - token_start
        )
        if not overlaps:
            unattributed_count += 1
        elif rule == "proportional":
            token_counts.update(
                {i: size / sum(overlaps.values()) for i, size in overlaps.items()}
            )
        else:
            token_counts[
                min(
                    overlaps,
                    key=lambda i: (
                        -overlaps[i] if rule == "largest_overlap" else 0,
                        section_bounds[i][0],
                    ),
                )
            ] += 1
    rows = [
        (*section, float(token_counts[i]), crossing_counts[i], len(spans))
        for i, section in enumerate(sections)
    ]
    return rows + [(None, None, None, float(unattributed_count), 0, len(spans))] * bool(
        unattributed_count or not sections
    )


@pytest.mark.parametrize(
    ("rule", "file"),
    [
        *((rule, DEFAULT_VOCABULARY) for rule in ATTRIBUTION_RULES),
        ("first", "word_bpe_49k.json"),
    ],
)
def test_section_token_counts_handle_overlaps_and_gaps(frame, rule, file):
    rng = random.Random(1)
    reference_tokenizer = Tokenizer.from_file(get_vocabulary_path(file))
    bounds = [None, *range(70), 10**6]
    rows = [
        (
            doc_id,
            text,
            [(name, rng.choice(bounds), rng.choice(bounds)) for name in "abcd"],
        )
        for doc_id, text in enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 5000),
                *(generate_text(n, 12, "cc") for n in range(30)),
            ]
        )
    ]
    rows += [rows[-1], (None, "no sections", None), (99, "", [])]
    docs_df = frame(f"{DOCS_SCHEMA}, tokens {SECTIONS_TYPE}", rows)
    expected = [
        (doc_id, *row)
        for doc_id, text, sections in rows
        for row in attribute(
            reference_tokenizer.encode(text or "", add_special_tokens=False).offsets,
            sections or [],
            rule,
        )
    ]
    assert_same_rows(
        count_section_tokens(docs_df, F.col("tokens"), rule, get_vocabulary_path(file)),
        expected,
    )


def test_builds_sections_from_joined_fields_and_plain_text(frame):
    docs_df = join_fields(
        frame("doc_id int, title string, body string", [(1, "Hel", "lo world")]),
        ["title", "body"],
        "",
    )
    counts_df = count_section_tokens(docs_df, F.col("sections")).select(
        "section", "tokens", "crossing_tokens"
    )
    assert_same_rows(counts_df, [("title", 1.0, 1), ("body", 1.0, 1)])
    assert count_section_tokens(docs_df.limit(0), F.col("sections")).count() == 0
    section_rows = (
        frame(DOCS_SCHEMA, [(1, "One. Two.\nThree.\nBye"), (2, None)])
        .select(default_sections(F.col("text")))
        .collect()
    )
    assert [[section[1:] for section in row[0]] for row in section_rows] == [
        [(0, 5), (5, 17), (17, 20)],
        [(0, 0)] * 3,
    ]


def test_differencing_balances_window_loads():
    assert sorted(load for load, _ in balance_windows([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert sorted(load for load, _ in balance_windows([5, 5, 5, 4, 4, 3, 3, 1], 3)) == [
        9,
        10,
        11,
    ]
    assert sorted(fit_windows([6, 6, 6], capacity=10)) == [
        [(0, 0, 6)],
        [(1, 0, 6)],
        [(2, 0, 6)],
    ]
    low_padding_windows = fit_windows([6, 6, 6], capacity=10, max_padding=0.1)
    assert sorted(
        [size for _, _, size in window] for window in low_padding_windows
    ) == [[6, 2], [6, 4]]
    assert fit_windows([], capacity=10) == []


def assert_gapless(pieces, capacity):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@pytest.mark.usefixtures("scattered")
@pytest.mark.parametrize("max_padding", [0, 1])
def test_packing_emits_each_token_once_per_input_row(frame, tokenizer, max_padding):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 3000),
                *(generate_text(n, n % 25) for n in range(200)),
            ]
        )
    )
    rows += [rows[20], rows[20], (None, "without an id")]
    docs_df = (
        frame(DOCS_SCHEMA, rows)
        .withColumns({"pool": F.lit("x"), "ids": F.lit(0)})
        .repartition(2)
    )
    packed_df = pack_documents(
        docs_df, capacity=64, pieces_per_pool=200, max_padding=max_padding
    ).checkpoint()
    pieces, expected = packed_df.collect(), []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, position, token, len(ids)) for position, token in enumerate(ids)
        ]
    actual = [
        (piece.doc_id, position, token, piece.doc_tokens)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    ]
    assert Counter(actual) == Counter(expected)
    assert all(piece.start % 64 == 0 for piece in pieces) == (max_padding == 1)
    sequence_lengths = assert_gapless(pieces, 64)

    sequence_bytes = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequence_bytes[piece.sequence_id] += piece.ids
    padded_sequences = {
        sequence_id: (
            ids
            if sequence_lengths[sequence_id].bit_count() == 1
            else ids.ljust(256, b"\0")
        )
        for sequence_id, ids in sequence_bytes.items()
    }
    assert (
        dict(rows_of(assemble_sequences(packed_df, 64).select("sequence_id", "ids")))
        == padded_sequences
    )
    assert pack_documents(docs_df.limit(0)).count() == 0


def test_sample_has_minimal_padding_and_complete_token_counts(
    spark, sample_dir, tokenizer
):
    texts = dict(
        rows_of(read_table(spark, sample_dir, "documents").select("doc_id", "text"))
    )
    ids_by_doc = {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        expected_ids = np.array(
            [*ids_by_doc[piece.doc_id], 1][piece.start : piece.start + piece.length],
            "<u4",
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids)
    sequence_lengths = assert_gapless(pieces, 2048)
    assert (
        sequence_lengths.total()
        == sum(map(len, ids_by_doc.values())) + len(ids_by_doc)
        > 0.97 * 2048 * len(sequence_lengths)
    )

    counts_df = (
        queries.section_token_counts(spark, sample_dir).groupBy("doc_id").sum("tokens")
    )
    assert dict(rows_of(counts_df)) == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
