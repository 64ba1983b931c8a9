"""Document fingerprinting with closed syncmers (Edgar, 2021), using only built-in Spark functions.

A k-mer is a sequence of k words. It is a closed syncmer if its lowest-hashing s-mer (substring of s words) is its
first or last. Selection depends only on the k-mer itself, so it is an anchor wherever it occurs. About
2 / (k - s + 1) of all k-mers are selected, and texts that share 2k - s - 1 consecutive words always share an anchor.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import let
from starloom.operators.joins import join_lookup

DEFAULT_KMER_SIZE = 5
S = 2
# Thai, Lao, Chinese and Japanese are written without spaces, so each of their characters counts as a word.
WORD_PATTERN = r"[^\s\u0E00-\u0EFF\u2E80-\u9FFF]+|\S"


def anchors(text: Column, k: int = DEFAULT_KMER_SIZE, s: int = S) -> Column:
    """Return a text's closed syncmers in order, as an array of `position` (zero-based word offset) and `hash`.

    A text too short to contain one, including empty or null text, gets a single whole-text anchor at position 0.
    """
    return _map_anchors(
        text,
        k,
        s,
        lambda position, value: F.struct(
            position.alias("position"), value.alias("hash")
        ),
    )


def fingerprint(text: Column, k: int = DEFAULT_KMER_SIZE, s: int = S) -> Column:
    """Return a text's distinct anchor hashes in order of first occurrence. The array is never empty."""
    return F.array_distinct(_map_anchors(text, k, s, lambda _, value: value))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints, from 0 to 1."""
    union_size = F.size(F.array_union(left, right))
    return (F.size(left) + F.size(right)) / union_size - 1


def fingerprint_to_hex(hashes: Column) -> Column:
    """Format a fingerprint as a string with 16 hexadecimal digits per anchor."""
    return F.array_join(
        F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def fingerprint_documents(
    docs: DataFrame, k: int = DEFAULT_KMER_SIZE, s: int = S
) -> DataFrame:
    """Add or replace the `anchors` column. Rows are processed independently, so all are kept and there is no shuffle."""
    return docs.withColumn("anchors", anchors(F.col("text"), k, s))


def find_shared_passages(
    fingerprinted: DataFrame, k: int = DEFAULT_KMER_SIZE, min_anchors: int = 3
) -> DataFrame:
    """Align each document with earlier ones it shares passages with, given the output of `fingerprint_documents`.

    Each anchor is joined to its first occurrence in the corpus, so a common passage yields one row per copy rather
    than per pair of copies. Matches with the same offset between the two texts are aggregated into one row: `doc_id`,
    `origin_id`, `start` and `end` in words, `origin_start` and `n_anchors`. Rows with a null id are dropped, and
    duplicate rows count once.
    """
    occurrences = fingerprinted.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.inline("anchors")
    )
    origins = occurrences.groupBy("hash").agg(
        F.min(F.struct("doc_id", "position")).alias("origin")
    )
    matches = join_lookup(occurrences, origins, "hash", "inner").filter(
        F.col("origin.doc_id") < F.col("doc_id")
    )
    shift = F.col("position") - F.col("origin.position")
    aligned = matches.groupBy(
        "doc_id", F.col("origin.doc_id").alias("origin_id"), shift.alias("shift")
    ).agg(
        F.min("position").alias("start"),
        (F.max("position") + k).alias("end"),
        F.min("origin.position").alias("origin_start"),
        F.count_distinct("position").alias("n_anchors"),
    )
    return aligned.filter(F.col("n_anchors") >= min_anchors).drop("shift")


def _map_anchors(
    text: Column, k: int, s: int, map_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return an array with `map_fn(position, hash)` for each anchor in the text."""
    if not 0 < s < k:
        raise ValueError("The inner substrings must be shorter than the k-mers.")
    max_offset = k - s
    text_or_empty = F.coalesce(text, F.lit(""))

    def hash_smers(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - s)
        hashes = F.transform(
            starts,
            lambda start: F.xxhash64(
                *(F.get(words, start + offset) for offset in range(s))
            ),
        )
        return F.when(F.size(words) >= k, hashes)

    def select_closed_syncmers(smer_hashes: Column) -> Column:
        def is_closed(position: Column) -> Column:
            boundary_min = F.least(
                F.get(smer_hashes, position), F.get(smer_hashes, position + max_offset)
            )
            return boundary_min == F.array_min(
                F.slice(smer_hashes, position + 1, max_offset + 1)
            )

        def build_anchor(position: Column) -> Column:
            return map_fn(
                position, F.xxhash64(F.slice(smer_hashes, position + 1, max_offset + 1))
            )

        return F.transform(
            F.filter(
                F.sequence(F.lit(0), F.array_size(smer_hashes) - (max_offset + 1)),
                is_closed,
            ),
            build_anchor,
        )

    def fall_back_to_text_hash(syncmers: Column) -> Column:
        return F.when(F.size(syncmers) > 0, syncmers).otherwise(
            F.array(map_fn(F.lit(0), F.xxhash64(text_or_empty)))
        )

    words = F.regexp_extract_all(text_or_empty, F.lit(WORD_PATTERN), 0)
    return let(
        let(let(words, hash_smers), select_closed_syncmers), fall_back_to_text_hash
    )
