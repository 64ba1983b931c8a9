"""Run-length index (r-index) over one shard of text (Gagie, Navarro and Prezza, 2018).

The Burrows-Wheeler transform (BWT) is run-length encoded, and the suffix array is sampled only at the first and last
row of each run. Both shrink as the text gets more repetitive. A row is an index into the sorted suffixes; a position
is an offset into the text.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starloom.llm.arrays import lengths_to_offsets, run_start_mask

# Reserved symbols. Byte values are offset by 3 to make room for them.
END, SEPARATOR, FOREIGN = range(3)
_KEY_BITS = 63
_LANE = 192
_COMPARED_AT_ONCE = 1 << 14


def to_symbols(data: np.ndarray, offsets: np.ndarray, separator: int) -> np.ndarray:
    """Encode byte strings as a single symbol array, with `separator` after each string."""
    return np.insert(data.astype(np.uint16) + 3, offsets[1:], separator)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling on tied suffixes. `text` must end with its only END symbol."""
    position_bits = (len(text) - 1).bit_length()
    key, depth = _prefix_keys(text, _KEY_BITS - position_bits)
    suffix_array = np.empty_like(key)
    rank = np.empty(len(text), np.int32)
    rows = np.arange(len(text), dtype=np.int32)
    suffixes = np.arange(len(text))
    while len(rows):
        key, suffixes = _sort_pairs(key, suffixes, position_bits)
        suffix_array[rows] = suffixes
        is_start = run_start_mask(key)
        rank[suffixes] = first_row = np.maximum.accumulate(rows * is_start)
        tied = np.flatnonzero(~(is_start & np.append(is_start[1:], True)))
        rows = rows.take(tied)
        suffixes = suffixes.take(tied)
        key = first_row.take(tied).astype(np.int64) << position_bits | rank[
            depth:
        ].take(suffixes)
        depth *= 2
    return suffix_array


def _prefix_keys(text: np.ndarray, bits: int) -> tuple[np.ndarray, int]:
    """Return sort keys of at most `bits` bits that encode each suffix's prefix, and the prefix length in symbols."""
    digits = np.cumsum(np.bincount(text) > 0, dtype=np.uint16) - 1
    base = max(int(digits[-1]) + 1, 2)
    depth = max(depth for depth in range(1, bits + 1) if base**depth <= 1 << bits)
    padded = np.pad(digits.take(text), (0, depth))
    key = np.zeros(len(text), np.int64)
    for offset in range(depth):
        key *= base
        key += padded[offset : offset + len(text)]
    return key, depth


def _sort_pairs(
    key: np.ndarray, value: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. Pairs that fit in one 64-bit word are packed before sorting, which is faster."""
    if int(key.max()).bit_length() + value_bits > _KEY_BITS:
        order = np.argsort(key)
        return key.take(order), value.take(order)
    packed = key << value_bits | value
    packed.sort()
    return packed >> value_bits, packed & (1 << value_bits) - 1


class RunIndex:
    """Run-length BWT index for finding matches of up to `cap` symbols in a text."""

    def __init__(self, symbols: np.ndarray, cap: int) -> None:
        text = np.append(symbols, np.uint16(END))
        self._cap, self._size = cap, len(text)
        self._prefixes = sliding_window_view(np.pad(text, (0, cap)), cap + 1)

        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        is_start = run_start_mask(bwt)
        self._starts = np.append(np.flatnonzero(is_start), len(text))
        self._start_bits = np.packbits(
            np.pad(is_start, (0, -len(text) % 64)), bitorder="little"
        ).view("<u8")
        self._runs_before = lengths_to_offsets(np.bitwise_count(self._start_bits))
        self._symbols = bwt[self._starts[:-1]]
        self._first, self._last = (
            suffix_array[self._starts[:-1]],
            suffix_array[self._starts[1:] - 1],
        )

        self._by_symbol = np.argsort(self._symbols, kind="stable")
        self._search_keys = (
            self._symbols[self._by_symbol].astype(np.int64) << 32 | self._by_symbol
        )
        run_lengths = np.diff(self._starts)[self._by_symbol]
        # LF mapping: stepping back one text position shifts every row of a run by the same offset.
        self._step_back = np.empty(self.runs, np.int64)
        self._step_back[self._by_symbol] = (
            np.cumsum(run_lengths) - run_lengths - self._starts[self._by_symbol]
        )

    @property
    def runs(self) -> int:
        """The number of runs in the BWT."""
        return len(self._symbols)

    def leaders(self, positions: np.ndarray) -> np.ndarray:
        """Map each position to its representative: the lowest-row position with the same `cap`-symbol prefix.

        `positions` must be ascending and include every position that shares such a prefix with one of them.
        """
        parent = np.arange(self._size)
        predecessors = self._position_above(positions)
        candidates = np.flatnonzero(
            self._prefixes[positions, self._cap - 1]
            == self._prefixes[predecessors, self._cap - 1]
        )
        for start in range(0, len(candidates), _COMPARED_AT_ONCE):
            batch = candidates[start : start + _COMPARED_AT_ONCE]
            matches = batch[
                self._common_length(positions[batch], predecessors[batch]) == self._cap
            ]
            parent[positions[matches]] = predecessors[matches]
        unresolved = positions[parent[positions] != positions]
        while len(unresolved):
            parent[unresolved] = parent[parent[unresolved]]
            unresolved = unresolved[parent[parent[unresolved]] != parent[unresolved]]
        return parent[positions]

    def matching_statistics(self, pattern: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length (up to `cap`) and text position of the longest match at each offset in the pattern.

        The pattern is scanned backwards in overlapping, vectorized lanes. Each lane follows the LF mapping while
        the BWT matches its next symbol, and otherwise jumps to a sampled run boundary (Boucher et al., 2021).
        """
        num_lanes = len(pattern) // _LANE + 1
        num_steps = _LANE + self._cap - 1
        padded = np.pad(pattern, (0, num_steps), constant_values=FOREIGN)
        lengths, positions = np.empty((2, num_steps, num_lanes), np.int64)
        row = np.zeros(num_lanes, np.int64)
        length = np.zeros(num_lanes, np.int64)
        position = np.full(num_lanes, self._first[0])
        for step in reversed(range(num_steps)):
            symbol = padded[step::_LANE][:num_lanes]
            run = self._run_of(row)
            misses = np.flatnonzero(self._symbols[run] != symbol)
            run[misses], row[misses], position[misses], lcp = self._jump(
                run[misses], position[misses], symbol[misses]
            )
            length[misses] = np.minimum(length[misses], lcp)
            row += self._step_back[run]
            positions[step] = position = (position - 1) % self._size
            lengths[step] = length = np.minimum(length + 1, self._cap)
        return (
            lengths[:_LANE].T.ravel()[: len(pattern)],
            positions[:_LANE].T.ravel()[: len(pattern)],
        )

    def _run_of(self, row: np.ndarray) -> np.ndarray:
        """Return the run containing each row, using a rank query on the run-start bit vector."""
        word_idx = row >> 6
        shift = (~row & 63).view(np.uint64)
        return (
            self._runs_before.take(word_idx)
            + np.bitwise_count(self._start_bits.take(word_idx) << shift)
            - 1
        )

    def _jump(
        self, run: np.ndarray, position: np.ndarray, symbol: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the nearest rows above and below with BWT symbol `symbol`, and pick the better match for `position`.

        Returns its run, row, position and longest common prefix (LCP) length, which is -1 if the text lacks the symbol.
        """
        slot = np.searchsorted(self._search_keys, symbol.astype(np.int64) << 32 | run)
        runs = self._by_symbol.take([slot - 1, slot], mode="clip")
        rows = np.stack([self._starts[runs[0] + 1] - 1, self._starts[runs[1]]])
        samples = np.stack([self._last[runs[0]], self._first[runs[1]]])
        lcp = np.where(
            self._symbols[runs] == symbol, self._common_length(samples, position), -1
        )
        best = lcp.argmax(axis=0), np.arange(len(run))
        return runs[best], rows[best], samples[best], lcp[best]

    def _position_above(self, positions: np.ndarray) -> np.ndarray:
        """Return the position in the previous row (the phi function). Its offset only changes at run-start samples."""
        delta, sampled = np.zeros((2, self._size), np.int64)
        delta[self._first] = np.roll(self._last, 1) - self._first
        sampled[self._first] = self._first
        return positions + delta[np.maximum.accumulate(sampled)[positions]]

    def _common_length(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        differs = self._prefixes[one] != self._prefixes[other]
        differs[..., self._cap] = True
        return differs.argmax(axis=-1)
