"""Sequence packing for training data using Karmarkar-Karp multiway differencing."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    chunk_texts,
)
from starloom.llm.corpus import apply_per_group
from starloom.llm.tokenizer import CHUNK_BYTES, Encoder, broadcast_encoder

_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"

Window = tuple[int, list[int]]
# A slice of an item: (item index, start offset within the item, size).
Part = tuple[int, int, int]


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    separator_id: int = 1,
    tokenizer_path: str | None = None,
    pieces_per_pool: int = 4096,
    max_padding: float = 0.01,
) -> DataFrame:
    """Pack all document tokens into sequences of at most `capacity` tokens with little padding.

    Each `text` is tokenized, terminated with the separator and split into pieces of at most `capacity` tokens. Pieces
    are hash-partitioned into pools of about `pieces_per_pool`, and each pool is packed independently, so a task holds
    only one pool at a time. A piece is split further only if the padding fraction would otherwise exceed `max_padding`.

    Returns one row per piece: `doc_id`, `start` (token offset within the document), `length`, `ids` (little-endian
    uint32), `doc_tokens`, `sequence_id` (unique but not consecutive) and `offset` within the sequence.

    Null or empty text produces only the separator. Duplicate rows and rows with a null id are all packed, so a
    document sampled twice during mixing is packed twice. Other columns are ignored. Empty input returns no pieces.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.xxhash64("doc_id", "text").alias("identity"),
    )
    # A token has at least one byte, so this is an upper bound.
    max_pieces = texts.agg(
        F.count("*") + F.coalesce(F.sum(F.octet_length("text")), F.lit(0)) / capacity
    ).first()[0]
    num_pools = max(1, math.ceil(max_pieces / pieces_per_pool))
    pieces = texts.mapInArrow(
        lambda batches: _tokenize_and_split(batches, encoder(), capacity, separator_id),
        f"{_PIECE_SCHEMA}, identity long",
    )
    pooled_pieces = pieces.withColumn(
        "pool", F.pmod(F.xxhash64("identity", "start"), F.lit(num_pools)).cast("int")
    )
    return apply_per_group(
        pooled_pieces,
        "pool",
        lambda pool: _pack_pool(pool, capacity, max_padding),
        f"{_PIECE_SCHEMA}, sequence_id long, offset long",
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, padding_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence.

    Returns `sequence_id`, `n_tokens` (before padding), the pieces' `offsets` and the concatenated `ids`. A sequence
    is padded to `capacity` unless its length is a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    padded_ids = F.rpad(ids, 4 * padded_length, F.lit(padding_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def balance_windows(sizes: Sequence[int], num_windows: int) -> list[Window]:
    """Partition items into `num_windows` windows (bins) of near-equal load.

    Each item starts as its own partial partition. The two partitions with the largest difference between maximum and
    minimum load are merged, pairing the heaviest windows of one with the lightest of the other, until one remains.
    Empty windows are not stored.

    Returns the load and item indices of each non-empty window.
    """
    partitions = [
        (-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)
    ]
    heapify(partitions)
    while len(partitions) > 1:
        (_, item, max_load, windows), (_, _, other_max_load, other_windows) = heappop(
            partitions
        ), heappop(partitions)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        overlap = range(len(windows) + len(other_windows) - num_windows)
        ascending, descending = [heappop(windows) for _ in overlap], [
            heappop(other_windows) for _ in overlap
        ][::-1]
        merged = [
            (left[0] + right[0], left[1] + right[1])
            for left, right in zip(ascending, descending)
        ]
        for window in other_windows + merged:
            heappush(windows, window)
        max_load = max(max_load, other_max_load, *(load for load, _ in merged))
        min_load = windows[0][0] if len(windows) == num_windows else 0
        heappush(partitions, (min_load - max_load, item, max_load, windows))
    return partitions[0][3] if partitions else []


def fit_windows(
    sizes: Sequence[int], capacity: int, max_padding: float = 1.0
) -> list[list[Part]]:
    """Bin-pack items, starting with the minimum number of windows and adding more until none exceeds `capacity`.

    If adding windows would exceed `max_padding`, the overflow is split off and rebalanced as separate items instead.
    """
    part_groups = [[(item, 0, size)] for item, size in enumerate(sizes)]
    num_windows = math.ceil(sum(sizes) / capacity)
    while True:
        balanced = balance_windows(
            [sum(size for _, _, size in group) for group in part_groups], num_windows
        )
        windows = [
            [part for index in group_indices for part in part_groups[index]]
            for _, group_indices in balanced
        ]
        overflow = sum(max(0, load - capacity) for load, _ in balanced)
        if not overflow:
            return windows
        next_num_windows = num_windows + max(1, overflow // capacity // 2)
        if 1 - sum(sizes) / (next_num_windows * capacity) <= max_padding:
            num_windows = next_num_windows
        else:
            part_groups = [
                group
                for window in windows
                for group in _split_window(window, capacity)
                if group
            ]


def _split_window(
    window: list[Part], remaining_capacity: int
) -> tuple[list[Part], list[Part]]:
    """Split a window into the parts that fit within `remaining_capacity` and the overflow."""
    fitted, overflow = [], []
    for item, start, size in window:
        fitted_size = min(size, remaining_capacity)
        remaining_capacity -= fitted_size
        if fitted_size:
            fitted.append((item, start, fitted_size))
        if fitted_size < size:
            overflow.append((item, start + fitted_size, size - fitted_size))
    return fitted, overflow


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    capacity: int,
    separator_id: int,
) -> Iterator[pa.RecordBatch]:
    occurrences: Counter[int] = Counter()

    def salt_identity(identity: int) -> int:
        """Salt the row hash with its occurrence count so that duplicate rows spread across pools."""
        occurrences[identity] += 1
        return identity ^ occurrences[identity]

    for batch in batches:
        for chunk in chunk_texts(batch["text"], CHUNK_BYTES):
            ids, doc_offsets = encoder.encode(batch["text"][chunk])
            doc_tokens = np.diff(doc_offsets) + 1
            piece_counts = -(-doc_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(doc_tokens)), piece_counts)
            starts = concat_ranges(0, piece_counts) * capacity
            lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
            identities = np.fromiter(
                map(salt_identity, batch["identity"][chunk].to_pylist()), np.int64
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "ids": to_binary_array(
                        np.insert(ids, doc_offsets[1:], separator_id),
                        lengths_to_offsets(lengths),
                    ),
                    "doc_tokens": doc_tokens[doc_indices],
                    "identity": identities[doc_indices],
                }
            )


def _pack_pool(pool: pa.Table, capacity: int, max_padding: float) -> pa.Table:
    pool = pool.sort_by([("identity", "ascending"), ("start", "ascending")])
    windows = fit_windows(pool["length"].to_numpy().tolist(), capacity, max_padding)
    part_counts = list(map(len, windows))
    row_indices, part_starts, lengths = np.array(
        [part for window in windows for part in window]
    ).T
    pool_offsets = lengths_to_offsets(lengths)
    sequence_offsets = pool_offsets[:-1] - np.repeat(
        pool_offsets[lengths_to_offsets(part_counts)[:-1]], part_counts
    )
    sequence_ids = (pool["pool"][0].as_py() << 32) + np.repeat(
        np.arange(len(windows)), part_counts
    )
    # Restore the pool's row order so the token id buffer can be reused with new offsets.
    order = np.lexsort((part_starts, row_indices))
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(row_indices[order]),
            "start": (pool["start"].to_numpy()[row_indices] + part_starts)[order],
            "length": lengths[order],
            "ids": to_binary_array(
                to_byte_buffer(pool["ids"])[0], 4 * lengths_to_offsets(lengths[order])
            ),
            "doc_tokens": pool["doc_tokens"].take(row_indices[order]),
            "sequence_id": sequence_ids[order],
            "offset": sequence_offsets[order],
        }
    )
