"""Tests for closed syncmer fingerprints, checked against a direct implementation of the definition."""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starloom.llm.syncmers import (
    DEFAULT_KMER_SIZE,
    S,
    WORD_PATTERN,
    fingerprint,
    fingerprint_documents,
    jaccard_similarity,
    find_shared_passages,
)
from tests.comparison import rows_of
from tests.llm.conftest import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text


def chained_hash(parts: list[bytes]) -> int:
    """Reproduce Spark's multi-column xxhash64, where each value's hash seeds the next."""
    unsigned_hash = reduce(
        lambda seed, part: xxhash.xxh64_intdigest(part, seed), parts, 42
    )
    return unsigned_hash - (unsigned_hash >> 63 << 64)


@pytest.mark.parametrize(("k", "s"), [(DEFAULT_KMER_SIZE, S), (9, 3), (2, 1)])
def test_anchors_are_kmers_with_minimum_smer_at_either_end(frame, k, s):
    texts = [
        *EDGE_CASE_TEXTS,
        "天地玄黃宇宙洪荒" * 4,
        "same " * 30,
        generate_text(1, 9000, "bb"),
        *(generate_text(n, n) for n in range(30)),
    ]
    docs_df = frame(DOCS_SCHEMA, [(None, text) for text in texts]).withColumn(
        "anchors", F.lit(0)
    )
    for text, row in zip(
        texts, fingerprint_documents(docs_df, k, s).collect(), strict=True
    ):
        words = [
            word.encode() for word in re.findall(WORD_PATTERN, text or "", re.ASCII)
        ]
        smer_hashes = [
            chained_hash(words[i : i + s]) for i in range(len(words) - s + 1)
        ]
        kmers = [smer_hashes[i : i + k - s + 1] for i in range(len(words) - k + 1)]
        syncmer_positions = [
            i for i, kmer in enumerate(kmers) if min(kmer) in (kmer[0], kmer[-1])
        ]
        expected = [
            (i, chained_hash([np.int64(value).tobytes() for value in kmers[i]]))
            for i in syncmer_positions
        ]
        assert row.anchors == (expected or [(0, chained_hash([(text or "").encode()]))])
        assert np.all(np.diff(syncmer_positions) <= k - s)


def test_jaccard_similarity_reflects_text_overlap(frame):
    shared = generate_text(1, 1000)
    unique_a = generate_text(2, 500)
    unique_b = generate_text(3, 500)
    pairs_df = frame(
        "a string, b string",
        [
            (shared, shared),
            (shared + unique_a, unique_b + shared),
            (unique_a, unique_b),
            (None, ""),
        ],
    )
    similarity_df = pairs_df.select(
        jaccard_similarity(fingerprint(F.col("a")), fingerprint(F.col("b")))
    )
    assert rows_of(similarity_df) == [
        (1.0,),
        (pytest.approx(0.5, abs=0.05),),
        (0.0,),
        (1.0,),
    ]


def test_shared_passage_is_aligned_with_first_occurrence(frame):
    passage = generate_text(0, 80)
    texts = [
        f"{generate_text(n, 10 * n)} {passage} {generate_text(n + 10, 20)}"
        for n in (1, 2, 3)
    ]
    docs_df = fingerprint_documents(
        frame(
            DOCS_SCHEMA,
            [
                *enumerate(texts),
                (2, texts[2]),
                (3, generate_text(9, 99)),
                (None, passage),
            ],
        )
    )
    matches = sorted(find_shared_passages(docs_df).collect())
    assert [(row.doc_id, row.origin_id) for row in matches] == [(1, 0), (2, 0)]
    for row in matches:
        assert row.end - row.start > 80 - 2 * (DEFAULT_KMER_SIZE - S)
        matched_words = texts[row.doc_id].split()[row.start : row.end]
        assert (
            texts[0].split()[row.origin_start :][: len(matched_words)] == matched_words
        )
    assert find_shared_passages(docs_df.limit(0)).count() == 0
