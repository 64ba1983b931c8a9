"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import lengths_to_offsets, segment_sums, chunk_texts
from starloom.llm.components import connected_components
from starloom.llm.corpus import document_key, to_keyed_rows, unpack_rows
from starloom.llm.hamming import BITS, find_hamming_edges
from starloom.operators.joins import join_lookup
from starloom.runtime import checkpoint

HASH_SEED = 42

_CHUNK_BYTES = 1 << 18


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Repeated shingles count each time. A text with fewer
    than `shingle_words` words is a single shingle. Null text or text with no words has a fingerprint of zero.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        parts = [
            _compute_fingerprints(texts[chunk].to_pylist(), shingle_words)
            for chunk in chunk_texts(texts, _CHUNK_BYTES)
        ]
        return pa.array(np.concatenate(parts))

    return fingerprints(text.cast("binary"))


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. They are deduplicated before the
    search, so exact duplicates add no search cost. Texts with no words count as duplicates of each other.
    Duplicate rows are preserved. Rows with a null id are grouped too; `component_id` is null if no member has an id.
    Other columns are ignored, and empty input gives an empty result.
    """
    fingerprints = checkpoint(
        docs.select(
            "doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        find_hamming_edges(distinct.select("fingerprint"), max_distance)
    )
    with_roots = distinct.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    components = join_lookup(
        with_roots,
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id")),
        "root",
    )
    return fingerprints.join(components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per `simhash_groups` group, with all columns: the one with the smallest id, nulls last."""
    rows = to_keyed_rows(docs, document_key("text"))
    groups = simhash_groups(
        rows.select(F.col("key").alias("doc_id"), "row.text"),
        shingle_words,
        max_distance,
    )
    duplicate_keys = (
        groups.filter(F.col("doc_id") != F.col("component_id"))
        .select(F.col("doc_id").alias("key"))
        .distinct()
    )
    return unpack_rows(
        rows.dropDuplicates(["key"]).join(duplicate_keys, "key", "left_anti")
    )


def _shingles(words: list[bytes], size: int) -> Iterator[bytes]:
    return map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(min(size, len(words))))),
    )


def _compute_fingerprints(texts: list[bytes | None], shingle_words: int) -> np.ndarray:
    word_lists = [(text or b"").lower().split() for text in texts]
    counts = np.array(
        [max(len(words) - shingle_words + 1, 1) if words else 0 for words in word_lists]
    )
    shingles = chain.from_iterable(
        _shingles(words, shingle_words) for words in word_lists
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        np.uint64,
        counts.sum(),
    )
    offsets = lengths_to_offsets(counts)
    bit_counts = np.empty((len(texts), BITS), np.int64)
    # Count two bit positions per pass, one in each 32-bit half of the sum.
    for bit in range(BITS // 2):
        packed_counts = segment_sums(hashes >> bit & (1 << 32 | 1), offsets)
        bit_counts[:, bit], bit_counts[:, bit + 32] = (
            packed_counts & 0xFFFFFFFF,
            packed_counts >> 32,
        )
    return (
        np.packbits(2 * bit_counts > counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
