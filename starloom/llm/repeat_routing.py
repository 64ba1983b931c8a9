"""Group candidate document spans so that every long repeated substring can be found within a single index.

A window is a substring of the minimum repeat length, and its anchor (minimizer) is the lowest hash among its shorter
substrings. Equal windows have equal anchors, so text whose anchor occurs in only one document needs no indexing.
Consecutive windows with the same anchor form a segment. Among the segments that share an anchor:

- a duplicate of a segment in an earlier document is a COPY, and is routed to the same group as that ORIGINAL;
- first occurrences of distinct segments may still share windows, so they are routed to one group as ORIGINALs;
- if there are too many for one group, they are marked CROWDED and later repartitioned window by window.

A common phrase causes skew: its anchor has a different segment in every document that contains it. The first task to
see many of them flags the anchor as hot and forwards a single marker segment, so no task has to collect all segments
of a hot anchor to detect it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    run_start_mask,
    splitmix64,
    chunk_texts,
)
from starloom.llm.parcels import PARCEL, Combiner, ShuffleRouter, unpack_records

# A WINDOW is a single-window original split from a CROWDED span, and is grouped with identical windows.
ORIGINAL, COPY, CROWDED, WINDOW = range(4)
# A span is a range of consecutive windows in a document, plus the key of the group it is matched against.
SPAN_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("start", "i4"),
        ("windows", "i4"),
        ("group", "i8"),
        ("role", "u1"),
    ]
)

_SEGMENT_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("start", "i4"),
        ("windows", "i4"),
        ("crowded", "?"),
        ("content", "u8"),
        ("anchor", "u4"),
    ]
)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_REGION_BITS = 16
_CHUNK_BYTES = 6 << 20
_HASH_BATCH_SIZE = 1 << 15


def route_candidate_spans(
    docs: DataFrame, length: int, router: ShuffleRouter, crowd: int
) -> DataFrame:
    """Return `doc_id` and packed spans (`stretches`) for each document that may share `length` bytes with another.

    Map tasks and intermediate combiners resolve duplicates and hot anchors locally, so each forwards a passage only
    once, and an anchor's segments from at most sqrt(`crowd`) documents.
    """

    def emit_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"], _CHUNK_BYTES):
                segments, anchors = _extract_segments(batch[chunk], length)
                forward_rows, segments, spans = _combine_segments(
                    segments, anchors, crowd
                )
                yield router.pack("segments", segments, anchors[forward_rows])
                yield router.pack("stretches", spans, spans["doc_id"])

    def combine_partial(
        segments: np.ndarray, _: pa.Array, bucket: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        return _combine_segments(segments, bucket << 32 | segments["anchor"], crowd)

    def compare_segments(payloads: pa.Table) -> pa.Table:
        segments = unpack_records(payloads, "segments", _SEGMENT_DTYPE)
        first_rows, duplicate_spans = _resolve_duplicate_segments(segments, crowd)
        resolved_spans = unpack_records(payloads, "stretches", SPAN_DTYPE)
        variants = _find_variant_spans(
            segments.take(first_rows), segments["anchor"][segments["crowded"]], crowd
        )
        spans = np.concatenate([resolved_spans, duplicate_spans, variants])
        spans = spans.take(np.argsort(spans["doc_id"]))
        return pa.table(router.pack("stretches", spans, spans["doc_id"]))

    def group_by_document(payloads: pa.Table) -> pa.Table:
        spans = _merge_adjacent_spans(unpack_records(payloads, "stretches", SPAN_DTYPE))
        doc_offsets = np.append(
            np.flatnonzero(run_start_mask(spans["doc_id"])), len(spans)
        )
        packed = to_binary_array(
            spans.view(np.uint8), doc_offsets * SPAN_DTYPE.itemsize
        )
        return pa.table(
            {"doc_id": spans["doc_id"][doc_offsets[:-1]], "stretches": packed}
        )

    combiner = Combiner("segments", _SEGMENT_DTYPE, "stretches", combine_partial)
    candidates = router.deliver(
        docs.mapInArrow(emit_segments, PARCEL), compare_segments, PARCEL, combiner
    )
    return router.deliver(
        candidates, group_by_document, "doc_id long, stretches binary"
    )


def make_spans(
    records: np.ndarray, group: np.ndarray, role: np.ndarray | int
) -> np.ndarray:
    """Build spans at the locations of `records`, with the given group and role."""
    spans = np.empty(len(records), SPAN_DTYPE)
    for field in ("doc_id", "start", "windows"):
        spans[field] = records[field]
    spans["group"], spans["role"] = group, role
    return spans


def substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of the `width` bytes at each position. `width` must be at least 8."""
    words = splitmix64(np.ndarray(len(data) - 7, "<u8", data, strides=(1,)))
    hashes = np.zeros(len(data) - width + 1, np.uint64)
    for offset in (*range(0, width - 8, 8), width - 8):
        hashes += words[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _extract_segments(
    docs: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return segments covering every window of the documents, along with their full 64-bit anchors."""
    data, offsets = to_byte_buffer(docs["text"])
    width = length // 16 * 8
    max_offset = length - width
    forced_splits = np.sort(np.concatenate([offsets, offsets - (length - 1)]))
    powers = np.cumprod(
        np.full(_HASH_BATCH_SIZE + max_offset, _HASH_MULTIPLIER, np.uint64)
    )
    inverse_powers = np.cumprod(
        np.full(_HASH_BATCH_SIZE, pow(_HASH_MULTIPLIER, -1, 1 << 64), np.uint64)
    )
    parts = [np.empty((4, 0), np.int64)]
    for base in range(0, len(data) - length + 1, _HASH_BATCH_SIZE):
        hashes = substring_hashes(
            data[base : base + _HASH_BATCH_SIZE + length - 1], width
        )
        anchors = _sliding_minimum(hashes, max_offset + 1)
        is_start = run_start_mask(anchors)
        is_start[
            forced_splits[
                slice(*np.searchsorted(forced_splits, [base, base + len(is_start)]))
            ]
            - base
        ] = True
        starts = np.flatnonzero(is_start)
        ends = np.append(starts[1:], len(is_start))
        prefix_sums = np.append(
            np.uint64(0), np.cumsum((hashes ^ hashes >> 29) * powers[: len(hashes)])
        )
        content = (
            prefix_sums[ends + max_offset] - prefix_sums[starts]
        ) * inverse_powers[starts] + splitmix64(ends - starts)
        parts.append(
            np.stack(
                [
                    base + starts,
                    ends - starts,
                    content.view(np.int64),
                    anchors[starts].view(np.int64),
                ]
            )
        )
    position, windows, content, anchor = np.concatenate(parts, axis=1)
    doc_idx = np.repeat(
        np.arange(len(docs)), np.diff(np.searchsorted(position, offsets))
    )
    segments = np.zeros(len(doc_idx), _SEGMENT_DTYPE)
    segments["doc_id"], segments["start"] = (
        docs["doc_id"].to_numpy()[doc_idx],
        position - offsets[doc_idx],
    )
    segments["windows"], segments["content"], segments["anchor"] = (
        windows,
        content,
        anchor,
    )
    valid_rows = np.flatnonzero(position + length <= offsets[doc_idx + 1])
    return segments.take(valid_rows), anchor[valid_rows]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of rows with a duplicate key, sorted by key, plus each key's start offset and row count."""
    order = np.argsort(keys)
    is_start = run_start_mask(keys[order])
    is_duplicate = ~(is_start & np.append(is_start[1:], True))
    starts = np.flatnonzero(is_start[is_duplicate])
    return order[is_duplicate], starts, np.diff(starts, append=is_duplicate.sum())


def _resolve_duplicate_segments(
    segments: np.ndarray, crowd: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows in the earliest document per content hash, and spans grouping later copies with their original.

    Copies are grouped by the region of the original document they repeat, so adjacent copies can be merged later.
    The copies of a heavily duplicated segment are salted into several groups, each of which gets the original.
    """
    rows, starts, counts = _find_duplicate_keys(
        np.ascontiguousarray(segments["content"])
    )
    doc_id = segments["doc_id"][rows]
    is_copy = doc_id > np.repeat(np.minimum.reduceat(doc_id, starts), counts)
    is_first = np.ones(len(segments), bool)
    is_first[rows[is_copy]] = False

    original_rows = np.repeat(
        np.minimum.reduceat(np.where(is_copy, len(segments), rows), starts), counts
    )[is_copy]
    num_salts = np.exp2(
        np.ceil(np.log2(np.maximum(counts / math.sqrt(crowd), 1)))
    ).astype(np.int64)
    salt = (
        splitmix64(doc_id[is_copy]).view(np.int64)
        % np.repeat(num_salts, counts)[is_copy]
    )
    region = segments["start"][original_rows].astype(np.int64) >> _REGION_BITS
    group = segments["doc_id"][original_rows] ^ (region << 48) ^ (salt << 32)
    unique_idx = np.unique(original_rows << 32 | salt, return_index=True)[1]
    copies = make_spans(segments.take(rows[is_copy]), group, COPY)
    originals = make_spans(
        segments.take(original_rows[unique_idx]), group[unique_idx], ORIGINAL
    )
    return np.flatnonzero(is_first), np.concatenate([copies, originals])


def _combine_segments(
    segments: np.ndarray, anchors: np.ndarray, crowd: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rows to forward to their anchor's bucket, their segments, and the spans of all other rows."""
    first_rows, duplicate_spans = _resolve_duplicate_segments(segments, crowd)
    hot_anchors = _find_hot_anchors(
        anchors[first_rows], segments["doc_id"][first_rows], math.isqrt(crowd)
    )
    is_hot = np.isin(
        anchors[first_rows], np.union1d(hot_anchors, anchors[segments["crowded"]])
    )
    normal_rows = first_rows[~is_hot]
    hot_rows = first_rows[is_hot]
    marker_idx = np.unique(anchors[hot_rows], return_index=True)[1]
    forward_rows = np.concatenate([normal_rows, hot_rows[marker_idx]])
    forwarded = segments.take(forward_rows)
    resolved = segments.take(np.delete(hot_rows, marker_idx))
    forwarded["crowded"][len(normal_rows) :] = True
    return (
        forward_rows,
        forwarded,
        np.concatenate(
            [duplicate_spans, make_spans(resolved, resolved["anchor"], CROWDED)]
        ),
    )


def _find_hot_anchors(
    anchors: np.ndarray, doc_id: np.ndarray, threshold: int
) -> np.ndarray:
    """Return the anchors found in more than `threshold` documents. Repeats within a document count once."""

    def find_frequent(values: np.ndarray) -> np.ndarray:
        distinct, counts = np.unique(values, return_counts=True)
        return distinct[counts > threshold]

    is_candidate = np.isin(anchors, find_frequent(anchors))
    return find_frequent(
        np.unique([anchors[is_candidate], doc_id[is_candidate]], axis=1)[0]
    )


def _find_variant_spans(
    first_segments: np.ndarray, hot_anchors: np.ndarray, crowd: int
) -> np.ndarray:
    """Return spans for distinct segments whose anchor is shared across documents or already known to be hot."""
    rows, starts, counts = _find_duplicate_keys(
        np.ascontiguousarray(first_segments["anchor"])
    )
    doc_id = first_segments["doc_id"][rows]
    is_cross_doc = np.repeat(
        np.minimum.reduceat(doc_id, starts) < np.maximum.reduceat(doc_id, starts),
        counts,
    )
    is_hot = np.isin(first_segments["anchor"], hot_anchors)
    is_hot[rows[is_cross_doc & (np.repeat(counts, counts) > crowd)]] = True
    variant_rows = np.union1d(rows[is_cross_doc], np.flatnonzero(is_hot))
    variants = first_segments.take(variant_rows)
    return make_spans(
        variants, variants["anchor"], np.where(is_hot[variant_rows], CROWDED, ORIGINAL)
    )


def _merge_adjacent_spans(spans: np.ndarray) -> np.ndarray:
    """Sort spans by document and merge adjacent or overlapping spans with the same group and role."""
    keys = ("doc_id", "group", "role")
    spans = spans.take(np.lexsort([spans[name] for name in ("start", *reversed(keys))]))
    start = spans["start"] + (
        np.cumsum(run_start_mask(*(spans[name] for name in keys))) << 32
    )
    end = np.maximum.accumulate(start + spans["windows"])
    first_rows = np.flatnonzero(start > np.append(0, end[:-1]))
    merged = spans.take(first_rows)
    merged["windows"] = np.maximum.reduceat(end, first_rows) - start[first_rows]
    return merged
