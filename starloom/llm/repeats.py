"""Substring deduplication: remove long substrings that also occur in an earlier document, using run-length indexes.

The corpus is never indexed as a whole. `repeat_routing` groups the spans that could match, Spark partitions the
groups into shards, and each shard indexes its original spans and streams the copies against that index.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    run_start_mask,
    chunk_by_size,
    concat_ranges,
    segment_sums,
    chunk_texts,
)
from starloom.llm.parcels import (
    PARCEL,
    Combiner,
    ShuffleRouter,
    unpack_records,
    unpack_text,
)
from starloom.llm.repeat_routing import (
    COPY,
    CROWDED,
    SPAN_DTYPE,
    WINDOW,
    route_candidate_spans,
    make_spans,
    substring_hashes,
)
from starloom.llm.run_index import FOREIGN, SEPARATOR, RunIndex, to_symbols

_MATCH_SCHEMA = "doc_id long, start long, end long"
_REMOVAL_SCHEMA = "spans array<struct<start: long, end: long>>, kept binary"
_INDEX_BYTES = 1 << 19
_CHUNK_BYTES = 8 << 20


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = 50,
    shard_bytes: int = 8 << 20,
    crowd: int = 16_384,
) -> DataFrame:
    """Remove from `text` every substring of at least `min_length` UTF-8 bytes found in a document with a smaller id.

    Matches are computed on the input text, may overlap and never cross documents; repeats within a document are kept.
    `shard_bytes` is the corpus size per shard, and `crowd` is the skew threshold: a group with more spans than that
    is redistributed across all shards. Neither affects the result.

    Returns `doc_id`, `n_bytes`, the maximal removed `spans` (`start`, `end`) and the `kept` bytes, which may end
    mid-character. Null text is treated as empty. Rows with the same id are deduplicated, keeping the greatest text.
    Rows with a null id are excluded from matching and returned intact. Other columns are ignored.
    """
    if min_length < 16:
        raise ValueError("Repeats must be at least 16 bytes long.")
    rows = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    corpus_bytes = rows.agg(F.sum(F.length("text"))).first()[0] or 1
    router = ShuffleRouter.with_buckets(math.ceil(corpus_bytes / shard_bytes))
    # This is the only shuffle of the full texts; all three downstream consumers reuse it.
    texts = (
        rows.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )

    routed = texts.join(
        route_candidate_spans(texts, min_length, router, crowd), "doc_id"
    )
    passages = routed.mapInArrow(
        lambda batches: _route_passages(batches, min_length, router), PARCEL
    )
    combiner = Combiner(
        "passages",
        SPAN_DTYPE,
        "matches",
        lambda spans, span_texts, _: _combine_windows(spans, span_texts, min_length),
    )
    matches = router.deliver(
        passages, lambda shard: _match_shard(shard, min_length), _MATCH_SCHEMA, combiner
    )
    matches_by_doc = matches.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("matches")
    )
    null_id_rows = rows.filter(F.col("doc_id").isNull())
    with_matches = texts.join(matches_by_doc, "doc_id", "left").unionByName(
        null_id_rows, allowMissingColumns=True
    )
    deduped = with_matches.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        _remove_matches_column().alias("cut"),
    )
    return deduped.select("doc_id", "n_bytes", "cut.*")


def matched_window_mask(
    spans: np.ndarray, passages: pa.Array, length: int
) -> np.ndarray:
    """Return a mask over all windows, in span order, of those found in an original span with a smaller `doc_id`."""
    is_copy = spans["role"] == COPY

    def encode_passages(
        mask: np.ndarray, separator: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = to_byte_buffer(passages.filter(mask))
        windows = spans["windows"][mask]
        starts = concat_ranges(offsets[:-1] + np.arange(len(windows)), windows)
        return (
            to_symbols(data, offsets, separator),
            starts,
            np.repeat(spans["doc_id"][mask], windows),
        )

    text, starts, doc_ids = encode_passages(~is_copy, SEPARATOR)
    index = RunIndex(text, length)
    representatives = index.leaders(starts)
    min_doc_id = np.full(len(text) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_id, representatives, doc_ids)
    min_doc_id[starts] = min_doc_id[representatives]

    is_copy_window = np.repeat(is_copy, spans["windows"])
    matched = np.empty(len(is_copy_window), bool)
    matched[~is_copy_window] = min_doc_id[starts] < doc_ids
    if is_copy.any():
        pattern, starts, doc_ids = encode_passages(is_copy, FOREIGN)
        lengths, positions = index.matching_statistics(pattern)
        matched[is_copy_window] = (lengths[starts] == length) & (
            min_doc_id[positions[starts]] < doc_ids
        )
    return matched


def _route_passages(
    batches: Iterable[pa.RecordBatch], length: int, router: ShuffleRouter
) -> Iterator[pa.RecordBatch]:
    """Extract each span's bytes from its document and route them to the shard for the span's group."""
    for batch in batches:
        data, offsets = to_byte_buffer(batch["text"])
        packed, packed_offsets = to_byte_buffer(batch["stretches"])
        all_spans = packed.view(SPAN_DTYPE)
        starts = all_spans["start"] + np.repeat(
            offsets[:-1], np.diff(packed_offsets) // SPAN_DTYPE.itemsize
        )
        sizes = all_spans["windows"] + (length - 1)
        for chunk in chunk_by_size(sizes, _CHUNK_BYTES):
            spans = all_spans[chunk]
            passages = _extract_byte_ranges(data, starts[chunk], sizes[chunk])
            is_normal = spans["role"] != CROWDED
            groups = spans["group"][is_normal]
            yield router.pack(
                "passages", spans[is_normal], groups, passages.filter(is_normal)
            )
            hot_spans = spans[~is_normal]
            hot_passages = passages.filter(~is_normal)
            for hot_chunk in chunk_by_size(sizes[chunk][~is_normal], _INDEX_BYTES):
                yield from _redistribute_hot_spans(
                    hot_spans[hot_chunk], hot_passages[hot_chunk], length, router
                )


def _redistribute_hot_spans(
    spans: np.ndarray, passages: pa.Array, length: int, router: ShuffleRouter
) -> Iterator[pa.RecordBatch]:
    """Match hot spans against each other locally, then repartition the unmatched windows by content hash."""
    matched = matched_window_mask(spans, passages, length)
    matches = _windows_to_spans(spans, matched)
    yield router.pack("matches", matches, matches["doc_id"])

    data, offsets = to_byte_buffer(passages)
    starts = concat_ranges(offsets[:-1], spans["windows"])[~matched]
    groups = substring_hashes(data, length)[starts].view(np.int64)
    windows = make_spans(np.repeat(spans, spans["windows"])[~matched], groups, WINDOW)
    windows["start"], windows["windows"] = (
        concat_ranges(spans["start"], spans["windows"])[~matched],
        1,
    )
    yield router.pack(
        "passages",
        windows,
        groups,
        _extract_byte_ranges(data, starts, np.full(len(starts), length)),
    )


def _combine_windows(
    spans: np.ndarray, passages: pa.Array, length: int
) -> tuple[np.ndarray, ...]:
    """Match WINDOW spans in the shuffle combiner. Returns the remaining row indices, their spans and the matches."""
    window_rows = np.flatnonzero(spans["role"] == WINDOW)
    window_rows = window_rows[np.argsort(spans["group"][window_rows])]
    matched = np.zeros(len(spans), bool)
    for chunk in chunk_by_size(np.full(len(window_rows), length), _INDEX_BYTES):
        matched[window_rows[chunk]] = matched_window_mask(
            spans.take(window_rows[chunk]), passages.take(window_rows[chunk]), length
        )
    return np.flatnonzero(~matched), spans[~matched], spans[matched]


def _match_shard(payloads: pa.Table, length: int) -> pa.Table:
    """Return a shard's matching byte ranges. Whole groups are indexed in small batches so each index fits in cache."""
    spans = unpack_records(payloads, "passages", SPAN_DTYPE)
    sizes = spans["windows"] + (length - 1)
    order = np.argsort(spans["group"])
    passages = to_binary_array(
        unpack_text(payloads, "passages"), lengths_to_offsets(sizes)
    ).take(order)
    spans = spans.take(order)
    group_offsets = np.append(
        np.flatnonzero(run_start_mask(spans["group"])), len(order)
    )
    match_parts = [unpack_records(payloads, "matches", SPAN_DTYPE)]
    for groups in chunk_by_size(
        segment_sums(sizes[order], group_offsets, np.int64), _INDEX_BYTES
    ):
        chunk = slice(group_offsets[groups.start], group_offsets[groups.stop])
        match_parts.append(
            _windows_to_spans(
                spans[chunk], matched_window_mask(spans[chunk], passages[chunk], length)
            )
        )
    matches = np.concatenate(match_parts)
    start = matches["start"].astype(np.int64)
    return pa.table(
        {
            "doc_id": matches["doc_id"].copy(),
            "start": start,
            "end": start + matches["windows"] + (length - 1),
        }
    )


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    view = memoryview(data)
    joined = b"".join(
        [
            view[start:end]
            for start, end in zip(starts.tolist(), (starts + sizes).tolist())
        ]
    )
    return to_binary_array(np.frombuffer(joined, np.uint8), lengths_to_offsets(sizes))


def _windows_to_spans(spans: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Merge consecutive windows selected by `mask` into spans."""
    span_idx = np.repeat(np.arange(len(spans)), spans["windows"])[mask]
    start = concat_ranges(spans["start"], spans["windows"])[mask]
    run_starts = np.flatnonzero(run_start_mask(span_idx, start - np.arange(len(start))))
    merged = spans.take(span_idx[run_starts])
    merged["start"], merged["windows"] = start[run_starts], np.diff(
        run_starts, append=len(start)
    )
    return merged


def _remove_matches_column() -> Column:
    @F.arrow_udf(_REMOVAL_SCHEMA)
    def remove_matches_udf(texts: pa.Array, matches: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_matches(texts[chunk], matches[chunk])
                for chunk in chunk_texts(texts, _CHUNK_BYTES)
            ]
        )

    return remove_matches_udf("text", F.sort_array("matches"))


def _remove_matches(texts: pa.Array, matches: pa.Array) -> pa.Array:
    """Merge each text's sorted matches into maximal spans and remove those spans from the text."""
    data, offsets = to_byte_buffer(texts)
    doc_idx = np.repeat(np.arange(len(texts)), matches.value_lengths().fill_null(0))
    start, end = (
        field.to_numpy() + offsets[doc_idx] for field in matches.flatten().flatten()
    )
    first_rows = np.flatnonzero(
        run_start_mask(doc_idx) | (start > np.roll(np.maximum.accumulate(end), 1))
    )
    doc_idx, start, end = (
        doc_idx[first_rows],
        start[first_rows],
        np.maximum.reduceat(end, first_rows),
    )
    span_offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=len(texts)))
    spans = pa.StructArray.from_arrays(
        [start - offsets[doc_idx], end - offsets[doc_idx]], ["start", "end"]
    )

    run_lengths = np.diff(
        np.column_stack([start, end]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    kept_bytes = to_binary_array(
        data[keep_mask], offsets - lengths_to_offsets(end - start)[span_offsets]
    )
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(span_offsets, spans), kept_bytes], ["spans", "kept"]
    )
