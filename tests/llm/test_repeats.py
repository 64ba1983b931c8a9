"""Tests for the run-length index and repeated substring removal, checked against a brute-force reference."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm import parcels, run_index
from starloom.llm.corpus import read_table
from starloom.llm.queries import repeated_substring_report
from starloom.llm.repeat_routing import route_candidate_spans
from starloom.llm.repeats import remove_repeated_substrings
from starloom.llm.run_index import (
    FOREIGN,
    SEPARATOR,
    RunIndex,
    build_suffix_array,
    to_symbols,
)
from tests.comparison import assert_same_rows, rows_of
from tests.llm.conftest import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text


def encode_symbols(text: str, separator: int) -> np.ndarray:
    return to_symbols(
        np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]), separator
    )


def reference_remove_repeats(rows, length: int) -> list[tuple]:
    """Return (id, size, removed spans, remaining bytes) for each document, ordered by id."""
    seen_windows, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [data[i : i + length] for i in range(len(data) - length + 1)]
        removed_mask = np.zeros(len(data), bool)
        for i, window in enumerate(windows):
            if window in seen_windows:
                removed_mask[i : i + length] = True
        seen_windows.update(windows)
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results.append(
            (
                doc_id,
                len(data),
                spans,
                np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return results


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(text=st.text("abc", max_size=60), pattern=st.text("abcd", max_size=40))
def test_matching_statistics_return_longest_matches(text, pattern):
    pattern *= 6
    lengths, positions = RunIndex(
        encode_symbols(text, SEPARATOR), cap=5
    ).matching_statistics(encode_symbols(pattern, FOREIGN))
    for i in range(len(pattern)):
        longest_match = max(
            (
                pattern[i : i + size]
                for size in range(6)
                if pattern[i : i + size] in text
            ),
            key=len,
        )
        assert text[positions[i] :][: lengths[i]] == longest_match


@pytest.mark.parametrize("key_bits", [63, 20])
def test_suffix_array_is_sorted_regardless_of_key_width(monkeypatch, key_bits):
    monkeypatch.setattr(run_index, "_KEY_BITS", key_bits)
    for sample in ["", "a" * 510, "a" * 511, "ab" * 300, generate_text(1, 40) * 3]:
        symbols = np.append(encode_symbols(sample, SEPARATOR), np.uint16(run_index.END))
        assert build_suffix_array(symbols).tolist() == sorted(
            range(len(symbols)), key=lambda i: symbols[i:].tolist()
        )


def test_index_size_does_not_scale_with_duplicate_content():
    single_copy_runs, multi_copy_runs = (
        RunIndex(encode_symbols(generate_text(1, 200) * copies, SEPARATOR), cap=50).runs
        for copies in (1, 30)
    )
    assert multi_copy_runs <= single_copy_runs + 10


def generate_texts_with_repeats() -> list[str | None]:
    rng = random.Random(8)
    passage = generate_text(1, 30, "cc")
    base_text = generate_text(2, 200)
    texts = [
        f"{generate_text(n, n % 9, 'cc')} {passage} {generate_text(n + 100, n % 7, 'cc')}"
        for n in range(80)
    ]
    for _ in range(40):
        start, edit_pos = sorted(rng.sample(range(len(base_text)), 2))
        texts.append(f"{base_text[start:edit_pos]}#{base_text[edit_pos + 1 :]}")
    texts += ["".join(rng.choices(["ab" * 9, "a" * 20, "b"], k=15)) for _ in range(30)]
    long_text = generate_text(3, 14_000, "bb")
    snippet = generate_text(4, 20)
    texts += [
        *EDGE_CASE_TEXTS * 2,
        long_text,
        f"x{long_text}",
        snippet * 3,
        snippet * 2,
        snippet[:49],
        snippet[:50],
        snippet[:25],
        snippet[25:50],
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.usefixtures("scattered")
@pytest.mark.parametrize(
    ("length", "crowd", "direct_buckets"),
    [(50, 10_000, 100), (50, 3, 1), (17, 20, 100)],
)
def test_result_is_independent_of_sharding_and_hot_key_threshold(
    frame, monkeypatch, length, crowd, direct_buckets
):
    monkeypatch.setattr(parcels, "MOST_DIRECT_BUCKETS", direct_buckets)
    rows = [
        ((i - 50) << 40, text) for i, text in enumerate(generate_texts_with_repeats())
    ]
    docs_df = frame(
        DOCS_SCHEMA, [*rows, rows[7], (rows[9][0], None), (None, "a" * 700)]
    ).withColumn("matches", F.lit(1))
    result_rows = remove_repeated_substrings(
        docs_df, length, shard_bytes=40_000, crowd=crowd
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(list, row.spans)), bytes(row.kept))
        for row in result_rows
    ]
    assert_same_rows(
        actual, [*reference_remove_repeats(rows, length), (None, 700, [], b"a" * 700)]
    )


@pytest.mark.usefixtures("scattered")
@pytest.mark.parametrize(("batch_rows", "direct_buckets"), [(300, 100), (3, 1)])
def test_phrase_in_every_document_does_not_skew_shuffle(
    frame, monkeypatch, settings, batch_rows, direct_buckets
):
    """Large batches expose the hot key on the map side; with tiny batches only the forwarding stage can detect it."""
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    monkeypatch.setattr(parcels, "MOST_DIRECT_BUCKETS", direct_buckets)
    original_deliver = parcels.ShuffleRouter.deliver
    max_key_counts = {}

    def instrumented_deliver(router, input_df, process_fn, schema, combiner=None):
        def compute_max_key_count(bucket):
            records = parcels.unpack_records(bucket, combiner.kind, combiner.layout)
            keys = records["anchor" if combiner.kind == "segments" else "group"]
            return pa.table(
                {"records": [np.unique(keys, return_counts=True)[1].max(initial=0)]}
            )

        if combiner:
            max_key_counts[combiner.kind] = max(
                original_deliver(
                    router, input_df, compute_max_key_count, "records long", combiner
                ).collect()
            )[0]
        return original_deliver(router, input_df, process_fn, schema, combiner)

    monkeypatch.setattr(parcels.ShuffleRouter, "deliver", instrumented_deliver)
    phrase = generate_text(1, 30, "cc")[:70]
    rows = [
        (n, generate_text(n, 8) + phrase + generate_text(n + 5000, 8))
        for n in range(3000)
    ]
    result_rows = remove_repeated_substrings(
        frame(DOCS_SCHEMA, rows), shard_bytes=20_000, crowd=100
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(list, row.spans)), bytes(row.kept))
        for row in result_rows
    ]
    assert_same_rows(actual, reference_remove_repeats(rows, 50))
    assert (
        len(max_key_counts) == 2 and max(max_key_counts.values()) < len(rows) / 10
    ), max_key_counts


def test_intra_document_repeats_produce_no_candidate_spans(frame):
    docs_df = frame(
        DOCS_SCHEMA, [(1, generate_text(1, 20) * 2000), (2, generate_text(2, 20))]
    )
    assert (
        route_candidate_spans(
            docs_df, 50, parcels.ShuffleRouter.with_buckets(2), crowd=100
        ).count()
        == 0
    )


def test_handles_empty_input_and_null_text(frame):
    assert remove_repeated_substrings(frame(DOCS_SCHEMA, [])).collect() == []
    assert rows_of(remove_repeated_substrings(frame(DOCS_SCHEMA, [(1, None)]))) == [
        (1, 0, [], b"")
    ]


def test_sample_report_matches_reference_and_shuffles_texts_once(
    spark, sample_dir, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = rows_of(read_table(spark, sample_dir, "documents").select("doc_id", "text"))
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in reference_remove_repeats(rows, 50)
    ]
    report_df = repeated_substring_report(spark, sample_dir)
    assert_same_rows(report_df.collect(), expected)
    report_df.explain()
    assert capsys.readouterr().out.count("ReusedExchange") == 2
