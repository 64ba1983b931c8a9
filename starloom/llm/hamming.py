"""Hamming distance search over 64-bit fingerprints using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions and give partition i a threshold t_i >= -1. If the thresholds sum to
distance - m + 1, any two fingerprints within the distance differ in at most t_i bits of some partition i. Thresholds
can therefore be allocated per fingerprint, skipping the partitions in which it has many candidates.
The cost estimates only guide this allocation: they affect performance, but never cause a missed edge.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.arrays import chunk_by_size, concat_ranges, splitmix64
from starloom.llm.components import EDGE_SCHEMA, local_star_edges
from starloom.llm.tiles import compare_in_tiles

BITS = 64
BLOCK_BITS = 16
# Shuffling one probe costs about as much as comparing this many candidates.
PROBE_COST = 200

_PAIRS_AT_ONCE = 1 << 20


def find_hamming_edges(
    fingerprints: DataFrame, distance: int, tile_rows: int = 4096
) -> DataFrame:
    """Return edges with the same connected components as the graph of all `fingerprint` pairs within `distance`.

    The fingerprints must be distinct and cheap to scan several times. A bucket with more than `tile_rows` members and
    probes is split into tiles across tasks. Tasks emit spanning trees instead of all pairs, keeping the output linear.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"The distance must lie between 0 and {BITS - 1}.")
    count, correlation = _bit_correlation(fingerprints)
    partitions = partition_bits(correlation, _partition_count(count, distance))
    histograms_bc = fingerprints.sparkSession.sparkContext.broadcast(
        _neighbourhood_histograms(fingerprints, partitions, distance)
        / np.float32(max(count, 1))
    )

    def generate_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in _iter_fingerprint_arrays(batches):
            thresholds = allocate_thresholds(
                _estimate_threshold_costs(
                    values, partitions, histograms_bc.value, count
                )
            )
            yield from _generate_bucket_entries(values, partitions, thresholds)

    entries = fingerprints.mapInArrow(
        generate_entries, "bucket long, fingerprint long, is_probe boolean"
    )
    return compare_in_tiles(
        entries,
        "fingerprint",
        tile_rows,
        lambda tiles: _verify_candidates(tiles, distance),
        EDGE_SCHEMA,
    )


def partition_bits(correlation: np.ndarray, count: int) -> list[list[int]]:
    """Greedily group correlated bits into `count` partitions of near-equal width.

    Each partition starts from the most correlated unassigned pair and repeatedly adds the bit most correlated with its
    members. Correlated bits skew bucket sizes for some fingerprints; grouping them confines the skew to one partition.
    """
    affinity = np.abs(correlation) * (1 - np.eye(len(correlation)))
    unassigned = list(range(len(correlation)))
    partitions = []
    for width in map(len, np.array_split(unassigned, count)):
        members = [
            unassigned.pop(
                int(affinity[np.ix_(unassigned, unassigned)].max(axis=1).argmax())
            )
        ]
        while len(members) < width:
            members.append(
                unassigned.pop(
                    int(affinity[np.ix_(unassigned, members)].sum(axis=1).argmax())
                )
            )
        partitions.append(members)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds for each fingerprint by dynamic programming over the partitions.

    `costs[f, p, t + 1]` is the cost of threshold t in partition p for fingerprint f, for t from -1 to the distance.
    """
    num_rows, num_partitions, num_options = costs.shape
    min_costs, choices = costs[:, 0], []
    for partition in range(1, num_partitions):
        totals = np.full((num_rows, num_options, num_options), np.inf)
        for option in range(num_options):
            totals[:, option:, option] = (
                min_costs[:, : num_options - option] + costs[:, partition, option, None]
            )
        choices.append(totals.argmin(axis=2))
        min_costs = totals.min(axis=2)
    remaining = np.full(num_rows, num_options - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[np.arange(num_rows), remaining])
        remaining = remaining - allocations[-1]
    return np.column_stack([remaining, *reversed(allocations)]) - 1


def _iter_fingerprint_arrays(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (batch["fingerprint"].to_numpy().view(np.uint64) for batch in batches)


def _aggregate_counts(
    fingerprints: DataFrame,
    count_batch: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum per-batch count arrays over all fingerprints. The fixed `shape` bounds the data collected to the driver."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            map(count_batch, _iter_fingerprint_arrays(batches)),
            np.zeros(shape, np.int64),
        ).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts != 0]}
        )

    cells = (
        fingerprints.mapInArrow(count_partition, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    totals = np.zeros(shape)
    totals.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    return totals


def _bit_correlation(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the number of fingerprints and the correlation matrix of their bits."""

    def count_cooccurrences(values: np.ndarray) -> np.ndarray:
        bits = np.ones((len(values), BITS + 1))
        bits[:, :BITS] = values[:, None] >> np.arange(BITS, dtype=np.uint64) & 1
        return (bits.T @ bits).astype(np.int64)

    cooccurrences = _aggregate_counts(
        fingerprints, count_cooccurrences, (BITS + 1, BITS + 1)
    )
    joint_probs = cooccurrences[:BITS, :BITS] / max(cooccurrences[BITS, BITS], 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return int(cooccurrences[BITS, BITS]), covariance / np.outer(stddev, stddev)


def _partition_count(num_fingerprints: int, distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost, assuming uniformly distributed bits.

    Fewer partitions need more probes, while more partitions produce larger buckets.
    """

    def estimate_cost(count: int) -> float:
        width = BITS // count
        radii = (
            radius
            for split in np.array_split(range(distance + 1), count)
            for radius in range(len(split))
        )
        return sum(math.comb(width, radius) for radius in radii) * (
            PROBE_COST + num_fingerprints / 2**width
        )

    return min(range(1, distance + 2), key=estimate_cost)


def _block_values(values: np.ndarray, bits: Sequence[int]) -> Iterator[np.ndarray]:
    """Yield a partition's bits in blocks, packed into integers small enough to index a histogram."""
    for start in range(0, len(bits), BLOCK_BITS):
        block = bits[start : start + BLOCK_BITS]
        yield sum(
            (values >> bit & 1) << position for position, bit in enumerate(block)
        ).astype(np.intp)


def _neighbourhood_histograms(
    fingerprints: DataFrame, partitions: list[list[int]], distance: int
) -> np.ndarray:
    """Return an array where `[b, d, v]` counts the fingerprints at Hamming distance d from value v in block b."""
    num_blocks = sum(math.ceil(len(bits) / BLOCK_BITS) for bits in partitions)
    size = 1 << BLOCK_BITS

    def count_block_values(values: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.bincount(v, minlength=size)
                for bits in partitions
                for v in _block_values(values, bits)
            ]
        )

    histograms = np.zeros((num_blocks, distance + 1, size), np.float32)
    histograms[:, 0] = _aggregate_counts(
        fingerprints, count_block_values, (num_blocks, size)
    )
    for bit in range(BLOCK_BITS):
        histograms[:, 1:] += histograms[:, :-1, np.arange(size) ^ (1 << bit)]
    return histograms


def _estimate_threshold_costs(
    values: np.ndarray, partitions: list[list[int]], histograms: np.ndarray, count: int
) -> np.ndarray:
    """Estimate the probe and candidate cost of each threshold, treating a wide partition's blocks as independent."""
    num_radii = histograms.shape[1]
    costs = np.zeros((len(values), len(partitions), num_radii + 1))
    histogram_iter = iter(histograms)
    for partition, bits in enumerate(partitions):
        probs, *other_blocks = (
            next(histogram_iter)[:, block] for block in _block_values(values, bits)
        )
        for block in other_blocks:
            probs = np.stack(
                [
                    sum(probs[d] * block[total - d] for d in range(total + 1))
                    for total in range(num_radii)
                ]
            )
        probe_counts = np.array(
            [math.comb(len(bits), radius) for radius in range(num_radii)], float
        )
        costs[:, partition, 1:] = np.cumsum(
            count * probs.T + PROBE_COST * probe_counts, axis=1
        )
    return costs


def _generate_bucket_entries(
    values: np.ndarray, partitions: list[list[int]], thresholds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Emit each fingerprint as a member of one bucket per partition and a probe of all buckets within its threshold."""

    def build_batch(
        mask: int, selected: np.ndarray, flip_masks: Sequence[int], is_probe: bool
    ) -> pa.RecordBatch:
        keys = (selected[:, None] ^ np.array(flip_masks, np.uint64)).ravel() & mask
        buckets = splitmix64(splitmix64(keys) ^ mask)
        fingerprints = np.repeat(selected, len(flip_masks))
        columns = [
            buckets.view(np.int64),
            fingerprints.view(np.int64),
            np.full(len(keys), is_probe),
        ]
        return pa.record_batch(columns, ["bucket", "fingerprint", "is_probe"])

    for bits, threshold in zip(partitions, thresholds.T):
        masks = [1 << bit for bit in bits]
        yield build_batch(sum(masks), values, [0], False)
        for radius in range(threshold.max(initial=-1) + 1):
            yield build_batch(
                sum(masks),
                values[threshold >= radius],
                list(map(sum, combinations(masks, radius))),
                True,
            )


def _verify_candidates(tiles: pa.Table, distance: int) -> Iterator[pa.RecordBatch]:
    tile_ids, fingerprints, is_probe = (
        tiles[name].to_numpy() for name in ("tile", "fingerprint", "is_probe")
    )
    members = fingerprints[~is_probe]
    probes = fingerprints[is_probe]
    starts = np.searchsorted(tile_ids[~is_probe], tile_ids[is_probe])
    counts = np.searchsorted(tile_ids[~is_probe], tile_ids[is_probe], "right") - starts
    for chunk in chunk_by_size(counts, _PAIRS_AT_ONCE):
        probe = np.repeat(probes[chunk], counts[chunk])
        member = members[concat_ranges(starts[chunk], counts[chunk])]
        is_match = (probe > member) & (
            np.bitwise_count((probe ^ member).view(np.uint64)) <= distance
        )
        yield local_star_edges(probe[is_match], member[is_match])
