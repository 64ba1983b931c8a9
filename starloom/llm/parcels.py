"""Batched shuffle for large numbers of small records.

A task serialises its records for each bucket into a single row, called a block (schema `PARCEL`).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from starloom.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    run_start_mask,
    splitmix64,
)
from starloom.llm.corpus import apply_per_group

PARCEL = "bucket int, kind string, width int, records binary, text binary"
# Above this many buckets, a map task would have only a few records per bucket.
MOST_DIRECT_BUCKETS = 1 << 14

# Per-record header: the destination bucket's index within its bucket group, and the text length in bytes.
_ENVELOPE = np.dtype([("place", "u2"), ("text_bytes", "u4")])


@dataclass(frozen=True)
class Combiner:
    """Pre-aggregates records of one `kind` in the intermediate shuffle stage to reduce skew from hot keys.

    `settle` takes the records, their texts and their destination buckets. It returns the indices of the rows to
    forward, the records to send for those rows, and resolved records of the kind named by `settled`, which may be
    delivered to any bucket.
    """

    kind: str
    layout: np.dtype
    settled: str
    settle: Callable[
        [np.ndarray, pa.Array, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
    ]


@dataclass(frozen=True)
class ShuffleRouter:
    """Hash-partitions records by key into `buckets` buckets.

    With very many buckets, a two-stage shuffle keeps the blocks large. Buckets form groups of size `district`, and a
    map task sends each group's records to one intermediate bucket, which repartitions and forwards them. With a
    `Combiner`, the number of records a task receives for any key then grows only with the square root of the number
    of map tasks.
    """

    buckets: int
    district: int

    @classmethod
    def with_buckets(cls, num_buckets: int) -> ShuffleRouter:
        """Create a router that groups buckets only if there are enough to justify a second shuffle."""
        return cls(
            num_buckets,
            1 if num_buckets <= MOST_DIRECT_BUCKETS else math.isqrt(num_buckets),
        )

    def pack(
        self,
        kind: str,
        records: np.ndarray,
        keys: np.ndarray,
        texts: pa.Array | None = None,
    ) -> pa.RecordBatch:
        """Partition structured records and their optional texts by key, and serialise them into blocks."""
        bucket = splitmix64(keys) % self.buckets
        index_in_group = bucket % self.district
        return _serialize_blocks(
            kind,
            records,
            texts,
            bucket - index_in_group + bucket.sum() % self.district,
            index_in_group,
        )

    def deliver(
        self,
        blocks: DataFrame,
        func: Callable[[pa.Table], pa.Table],
        schema: str,
        combiner: Combiner | None = None,
    ) -> DataFrame:
        """Shuffle blocks to their destination buckets and apply `func` to each bucket."""
        if self.district > 1:
            blocks = apply_per_group(
                blocks,
                "bucket",
                lambda bucket_blocks: self._forward(bucket_blocks, combiner),
                PARCEL,
            )
        return apply_per_group(blocks, "bucket", func, schema)

    def _forward(self, blocks: pa.Table, combiner: Combiner | None) -> pa.Table:
        current_bucket = np.int64(blocks["bucket"][0].as_py())

        def repartition(kind: str) -> Iterator[pa.RecordBatch]:
            headers, records = np.hsplit(
                _deserialize_rows(blocks, kind), [_ENVELOPE.itemsize]
            )
            headers = headers.ravel().view(_ENVELOPE)
            records = records.ravel().view(f"V{records.shape[1]}")
            texts = to_binary_array(
                unpack_text(blocks, kind), lengths_to_offsets(headers["text_bytes"])
            )
            bucket = current_bucket - current_bucket % self.district + headers["place"]
            if combiner and kind == combiner.kind:
                forward_indices, records, resolved = combiner.settle(
                    records.view(combiner.layout), texts, bucket
                )
                texts = texts.take(forward_indices)
                bucket = bucket[forward_indices]
                yield _serialize_blocks(
                    combiner.settled,
                    resolved,
                    None,
                    np.full(len(resolved), current_bucket),
                )
            yield _serialize_blocks(kind, records, texts, bucket)

        return pa.Table.from_batches(
            batch
            for kind in {*blocks["kind"].to_pylist()}
            for batch in repartition(kind)
        )


def unpack_records(blocks: pa.Table, kind: str, dtype: np.dtype) -> np.ndarray:
    """Deserialise the records from all blocks of the given `kind`."""
    return _deserialize_rows(blocks, kind)[:, _ENVELOPE.itemsize :].ravel().view(dtype)


def unpack_text(blocks: pa.Table, kind: str) -> np.ndarray:
    """Return the concatenated text bytes for the given `kind`, in the same order as `unpack_records`."""
    return np.frombuffer(b"".join(_decompress_column(blocks, kind, "text")), np.uint8)


def _to_byte_matrix(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint8).reshape(-1, records.itemsize)


def _serialize_blocks(
    kind: str,
    records: np.ndarray,
    texts: pa.Array | None,
    bucket: np.ndarray,
    place: np.ndarray | int = 0,
) -> pa.RecordBatch:
    """Serialise records into one compressed block per bucket.

    Records are transposed into byte planes (byte shuffling) so that unused high-order bytes compress to almost nothing.
    """
    texts = pa.nulls(len(records), pa.binary()) if texts is None else texts
    headers = np.empty(len(records), _ENVELOPE)
    headers["place"], headers["text_bytes"] = place, np.diff(to_byte_buffer(texts)[1])
    rows = np.hstack([_to_byte_matrix(headers), _to_byte_matrix(records)])
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    boundaries = np.append(np.flatnonzero(run_start_mask(bucket[order])), len(order))
    rows, (text_buffer, offsets) = rows.take(order, axis=0), to_byte_buffer(
        texts.take(order)
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    spans = list(zip(boundaries, boundaries[1:]))
    return pa.record_batch(
        {
            "bucket": bucket[order[boundaries[:-1]]].astype(np.int32),
            "kind": pa.repeat(kind, len(spans)),
            "width": np.full(len(spans), rows.shape[1], np.int32),
            "records": pa.array(
                [compress(rows[start:end].T.tobytes()) for start, end in spans],
                pa.binary(),
            ),
            "text": pa.array(
                [
                    compress(text_buffer[offsets[start] : offsets[end]])
                    for start, end in spans
                ],
                pa.binary(),
            ),
        }
    )


def _decompress_column(blocks: pa.Table, kind: str, column: str) -> list[bytes]:
    compressed = blocks[column].filter(blocks["kind"].to_numpy() == kind)
    return list(map(zstandard.ZstdDecompressor().decompress, compressed.to_pylist()))


def _deserialize_rows(blocks: pa.Table, kind: str) -> np.ndarray:
    width = blocks["width"].to_numpy()[blocks["kind"].to_numpy() == kind].max(initial=1)
    buffers = [
        np.frombuffer(payload, np.uint8)
        for payload in (b"", *_decompress_column(blocks, kind, "records"))
    ]
    return np.concatenate([buffer.reshape(width, -1).T.copy() for buffer in buffers])
