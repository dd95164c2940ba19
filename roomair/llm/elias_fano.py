"""Elias-Fano encoding of sorted integers: about 2 + log2(mean gap) bits per value, with random access."""

import struct
from dataclasses import dataclass

import numpy as np

# Value count, low-part bit width, and the lengths of the low and high arrays in 64-bit words.
_HEADER = struct.Struct("<4I")


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of unsigned 64-bit integers.

    ``low`` packs the lowest ``low_bits`` bits of each value. ``high`` has one set bit per value, at the value's
    index plus its high part. ``ones_before`` is the rank directory: the number of set bits before each word of ``high``.
    """

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode the values, which must be sorted in ascending order."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("The values must not decrease")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)
        low = _pack(
            (values[:, None] >> np.arange(low_bits, dtype=np.uint64) & 1)
            .ravel()
            .astype(bool)
        )
        high_bitmap = np.zeros(count + (max_value >> low_bits), bool)
        high_bitmap[(values >> low_bits) + np.arange(count, dtype=np.uint64)] = True
        high = _pack(high_bitmap)
        popcounts = np.bitwise_count(high)
        return cls(
            count, low_bits, low, high, (np.cumsum(popcounts) - popcounts).astype("<u4")
        )

    def select(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at the given indexes without decoding the rest of the sequence."""
        indexes = np.asarray(indexes, np.int64)
        if ((indexes < 0) | (indexes >= self.count)).any():
            raise IndexError(f"The sequence has {self.count} values")
        indexes = indexes.astype(np.uint64)
        return (
            self._select_ones(indexes) - indexes
        ) << self.low_bits | self._low_parts(indexes)

    def _select_ones(self, ranks: np.ndarray) -> np.ndarray:
        """Locate set bits by rank: look up the word in the rank directory, then binary search within it."""
        word_indexes = (
            np.searchsorted(self.ones_before, ranks.astype(np.uint32), "right") - 1
        )
        words = self.high[word_indexes]
        to_skip = ranks - self.ones_before[word_indexes]
        bit_offsets = np.zeros_like(words)
        for half_width in map(np.uint64, (32, 16, 8, 4, 2, 1)):
            popcounts = np.bitwise_count(words >> bit_offsets & (1 << half_width) - 1)
            in_upper_half = popcounts <= to_skip
            bit_offsets = bit_offsets + half_width * in_upper_half
            to_skip = to_skip - popcounts * in_upper_half
        return 64 * word_indexes.astype(np.uint64) + bit_offsets

    def _low_parts(self, indexes: np.ndarray) -> np.ndarray:
        word_indexes, shifts = np.divmod(indexes * self.low_bits, 64)
        combined = self.low[word_indexes] >> shifts | self.low[
            word_indexes + 1
        ] << 1 << (63 - shifts)
        return combined & (1 << self.low_bits) - 1

    def to_bytes(self) -> bytes:
        """Serialise the sequence and its rank directory in little-endian byte order."""
        header = _HEADER.pack(self.count, self.low_bits, len(self.low), len(self.high))
        return (
            header
            + self.low.tobytes()
            + self.high.tobytes()
            + self.ones_before.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        """Deserialise the output of ``to_bytes`` without copying or decoding the values."""
        count, low_bits, n_low, n_high = _HEADER.unpack_from(data)
        words = np.frombuffer(data, "<u8", n_low + n_high, _HEADER.size)
        ones_before = np.frombuffer(data, "<u4", n_high, _HEADER.size + words.nbytes)
        return cls(count, low_bits, words[:n_low], words[n_low:], ones_before)


def _pack(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, adding a padding word so that two-word reads stay in bounds."""
    padded = np.pad(bits, (0, 128 - len(bits) % 64))
    return np.packbits(padded, bitorder="little").view("<u8")
