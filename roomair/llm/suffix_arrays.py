"""Per-shard suffix arrays: construction, longest common prefix (LCP) lengths, and cross-shard search."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from roomair.llm.arrays import expand_ranges, run_start_mask, run_starts

_WORD_BYTES = 8
# The 256 byte values plus an end-of-data sentinel.
_ALPHABET_SIZE = 257
# Odd, because a power-of-two stride between lanes would cause cache conflict misses.
_LANE_LENGTH = 15
_MIN_LANES = 128
_PAIRS_PER_BATCH = 2048


class Suffixes:
    """Two views for comparing the first ``width`` bytes of every suffix, padded with zeros.

    ``words`` holds the first eight bytes as a little-endian integer, and ``windows`` holds all of them as a row.
    Both views share one buffer, so the data stays in the CPU cache.
    """

    def __init__(self, data: np.ndarray, width: int = _WORD_BYTES):
        padded = np.concatenate([data, np.zeros(width + _WORD_BYTES, np.uint8)])
        self.width = width
        self.words = np.ndarray(len(data) + width + 1, "<u8", padded, strides=(1,))
        self.windows = np.ndarray(
            (len(data) + 1, width), np.uint8, padded, strides=(1, 1)
        )

    def shared_bytes(
        self, starts: np.ndarray, other: "Suffixes", other_starts: np.ndarray
    ) -> np.ndarray:
        """Return the LCP length in bytes of each pair of suffixes, capped at ``width``."""
        lcp = np.empty(len(starts), np.int64)
        for batch_start in range(0, len(starts), _PAIRS_PER_BATCH):
            batch = slice(batch_start, batch_start + _PAIRS_PER_BATCH)
            mismatches = (
                self.windows[starts[batch]] != other.windows[other_starts[batch]]
            )
            first_mismatch = mismatches.argmax(axis=1)
            lcp[batch] = np.where(
                (first_mismatch > 0) | mismatches[:, 0], first_mismatch, self.width
            )
        return lcp


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return suffix start offsets in lexicographic order, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes that share their first ``depth`` bytes form a group, ranked by its first slot. Sorting a group
    by the ranks of the suffixes ``depth`` bytes later doubles the depth. Singleton groups are already
    sorted and are skipped, so after the first few passes only repeated text is processed.
    """
    size = len(data)
    index_bits = size.bit_length()
    ranks = np.zeros(size + 1, np.int32)
    slots = np.arange(1, size + 1, dtype=np.int32)
    positions = suffixes = np.arange(size)
    keys, depth = _prefix_sort_keys(data, 63 - index_bits)
    while len(slots):
        keys, suffixes = _sort_by_key(keys, suffixes, index_bits)
        is_group_start = run_start_mask(keys)
        ranks[suffixes] = sorted_ranks = np.maximum.accumulate(slots * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots = slots.take(tied)
        suffixes = suffixes.take(tied)
        keys = np.left_shift(sorted_ranks.take(tied), index_bits, dtype=np.int64)
        keys |= ranks[depth:].take(suffixes)
        depth *= 2
    order = np.empty(size + 1, np.int64)
    order[ranks[:size]] = positions
    return order[1:]


def _prefix_sort_keys(data: np.ndarray, key_bits: int) -> tuple[np.ndarray, int]:
    """Pack as many leading bytes of each suffix as fit into a sort key, and return the keys and that byte count.

    End of data sorts first. Key digits are byte-pair ranks: text uses few distinct pairs, so more bytes fit.
    """
    symbols = np.zeros(len(data) + 2 * key_bits + 1, np.int32)
    np.add(data, 1, out=symbols[: len(data)], dtype=np.int32)
    pairs = (symbols[:-1] * _ALPHABET_SIZE + symbols[1:]).astype(np.intp)
    is_used = np.zeros(_ALPHABET_SIZE**2, bool)
    is_used[pairs] = True
    base = int(np.count_nonzero(is_used))
    pair_ranks = np.empty(len(is_used), np.int32)
    pair_ranks[is_used] = np.arange(base)
    digits = pair_ranks.take(pairs)
    n_digits = max(n for n in range(1, key_bits) if base**n <= 1 << key_bits)
    keys = digits[: len(data)].astype(np.int64)
    for offset in range(2, 2 * n_digits, 2):
        keys *= base
        keys += digits[offset : offset + len(data)]
    return keys, 2 * n_digits


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key, possibly overwriting ``keys``. Pairs that fit in one int64 are packed for speed."""
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    keys <<= value_bits
    keys |= values
    keys.sort()
    values = keys & ((1 << value_bits) - 1)
    keys >>= value_bits
    return keys, values


def common_prefix_lengths(
    suffixes: Suffixes, order: np.ndarray, slots: np.ndarray | None = None
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``order``, optionally only for the given ``slots``.

    Lengths are capped at the suffix width. As in Kasai et al. (2001), suffixes are visited in text order, where
    the LCP drops by at most one byte per step, so comparison resumes there. Work is vectorised across lanes of text.
    """
    size = len(order)
    slots = np.arange(size) if slots is None else slots
    lcp = np.empty(len(slots), np.int32)
    if not len(slots):
        return lcp
    positions, visit_order = _sort_by_key(
        order[slots], np.arange(len(slots)), size.bit_length()
    )
    predecessors = np.append(size, order)[slots[visit_order]]
    gaps = np.diff(positions, prepend=0)
    lane_length = min(_LANE_LENGTH, len(slots) // _MIN_LANES + 2)
    lengths = np.zeros(len(slots[::lane_length]), np.int64)
    for step in (slice(offset, None, lane_length) for offset in range(lane_length)):
        starts = positions[step]
        other_starts = predecessors[step]
        min_lengths = np.maximum(lengths[: len(starts)] - gaps[step], 0)
        diff_bits = (
            suffixes.words[starts + min_lengths]
            ^ suffixes.words[other_starts + min_lengths]
        )
        lengths = min_lengths + (np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3)
        # A match grows by more than one 64-bit word only at the start of a new repeated substring.
        to_extend = np.flatnonzero((diff_bits == 0) & (lengths < suffixes.width))
        lengths[to_extend] = suffixes.shared_bytes(
            starts[to_extend], suffixes, other_starts[to_extend]
        )
        lengths = np.minimum(
            lengths, np.minimum(size - np.maximum(starts, other_starts), suffixes.width)
        )
        lcp[visit_order[step]] = lengths
    return lcp


@dataclass(frozen=True)
class WindowIndex:
    """An index of the fixed-width substrings within a shard's texts, in suffix array order."""

    suffixes: Suffixes
    starts: np.ndarray
    # Per distinct substring: the index of its run in ``starts``, the run's first offset, and its occurrence count.
    firsts: np.ndarray
    examples: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(
        cls, data: np.ndarray, valid_mask: np.ndarray, width: int
    ) -> "WindowIndex":
        """Index the windows of ``data`` that start at positions where ``valid_mask`` is true."""
        order = suffix_array(data)
        suffixes = Suffixes(data, width)
        # Skip the LCP computation for adjacent windows whose last 64-bit words differ.
        is_run_start = run_start_mask(suffixes.words[width - _WORD_BYTES :][order])
        candidates = np.flatnonzero(~is_run_start)
        is_run_start[candidates] = (
            common_prefix_lengths(suffixes, order, candidates) < width
        )
        is_valid = valid_mask[order]
        starts = order[is_valid]
        run_offsets = run_starts(np.cumsum(is_run_start, dtype=np.int32)[is_valid])
        return cls(
            suffixes,
            starts,
            run_offsets,
            starts[run_offsets],
            np.diff(run_offsets, append=len(starts)),
        )

    def positions_of(self, selected: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the positions where any of the selected distinct substrings starts."""
        mask = np.zeros(len(self.suffixes.words), bool)
        mask[
            self.starts[expand_ranges(self.firsts[selected], self.counts[selected])]
        ] = True
        return mask

    @cached_property
    def _heads(self) -> np.ndarray:
        return self.suffixes.words[self.examples].byteswap(inplace=True)

    def find(self, other: "WindowIndex") -> np.ndarray:
        """Return the rank in this index of each distinct substring of ``other``, or -1 if it is absent."""
        return self.search(other.suffixes, other.examples)

    def search(self, queries: Suffixes, starts: np.ndarray) -> np.ndarray:
        """Return the rank in this index of the query window at each start, or -1, using vectorised binary search."""
        indexed = self.suffixes
        index_keys = self._heads
        query_keys = queries.words[starts].byteswap()
        low = np.searchsorted(index_keys, query_keys, "left")
        high = np.searchsorted(index_keys, query_keys, "right")
        matches = np.full(len(query_keys), -1)
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            index_pos = self.examples[middle]
            query_pos = starts[active]
            lcp = indexed.shared_bytes(index_pos, queries, query_pos)
            is_equal = lcp == indexed.width
            is_less = (
                indexed.words[index_pos + lcp] & 0xFF
                < queries.words[query_pos + lcp] & 0xFF
            )
            matches[active[is_equal]] = middle[is_equal]
            low[active[is_less]], high[active[~is_less]] = (
                middle[is_less] + 1,
                middle[~is_less],
            )
            active = active[~is_equal & (low[active] < high[active])]
        return matches
