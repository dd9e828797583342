"""Elias-Fano encoding: random access to a sorted sequence in about ``2 + log2(mean gap)`` bits per value.

Each value is split in two. Its low bits are stored verbatim. Its high part ``h`` sets bit ``h + i`` of a
bit vector, so the ``i``-th value's high part is the position of the ``i``-th set bit minus ``i``.
"""

from __future__ import annotations

import numpy as np

# Sampling interval for set-bit positions in the select index, which costs 0.25 bits per value.
SELECT_STRIDE = 256

_WORD_DTYPE = np.dtype("<u8")
_ONE = np.uint64(1)


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of unsigned 64-bit integers.

    The output consists of little-endian 64-bit words: a header (value count, number of low bits, number
    of high words), followed by the high words, the select samples and the low bits.
    """
    values = np.asarray(values, np.uint64)
    if np.any(values[1:] < values[:-1]):
        raise ValueError("the values must not fall")
    count = len(values)
    num_low_bits = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
    positions = (values >> np.uint64(num_low_bits)) + np.arange(count, dtype=np.uint64)
    high = np.zeros(int(positions.max(initial=0)) + 1, np.uint8)
    high[positions] = 1
    low = np.unpackbits(
        values.astype(_WORD_DTYPE).view(np.uint8), bitorder="little"
    ).reshape(count, 64)

    high_words = _pack_bits(high)
    header = np.array([count, num_low_bits, len(high_words)], np.uint64)
    words = [
        header,
        high_words,
        positions[::SELECT_STRIDE],
        _pack_bits(low[:, :num_low_bits].ravel()),
    ]
    return np.concatenate(words).astype(_WORD_DTYPE).tobytes()


class EliasFano:
    """A view of an encoded sequence at the start of a buffer. Values are decoded on demand."""

    def __init__(self, buffer: bytes | memoryview):
        self._count, self._low_bits, num_high_words = map(
            int, np.frombuffer(buffer, _WORD_DTYPE, 3)
        )
        sizes = [
            3,
            num_high_words,
            -(-self._count // SELECT_STRIDE),
            -(-self._count * self._low_bits // 64),
        ]
        words = np.frombuffer(buffer, _WORD_DTYPE, sum(sizes))
        _, self._high, self._samples, self._low = np.split(words, np.cumsum(sizes)[:-1])
        self.nbytes = words.nbytes

    def __len__(self) -> int:
        return self._count

    def take(self, indices: np.ndarray | list[int]) -> np.ndarray:
        """Decode the values at the given indices."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self._count)):
            raise IndexError(f"there are {self._count} values")
        indices = indices.astype(np.uint64)
        values = (self._select(indices) - indices) << np.uint64(self._low_bits)
        for bit in np.arange(self._low_bits, dtype=np.uint64):
            word_index, shift = np.divmod(
                indices * np.uint64(self._low_bits) + bit, np.uint64(64)
            )
            values |= (self._low[word_index] >> shift & _ONE) << bit
        return values

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Locate the set bit of each rank: scan words from a sample, then binary search within the word."""
        sample_index, to_skip = np.divmod(ranks, np.uint64(SELECT_STRIDE))
        word_index, shift = np.divmod(self._samples[sample_index], np.uint64(64))
        bits = self._high[word_index] >> shift << shift
        active = np.arange(len(ranks))
        while len(active := active[np.bitwise_count(bits[active]) <= to_skip[active]]):
            to_skip[active] -= np.bitwise_count(bits[active])
            word_index[active] += _ONE
            bits[active] = self._high[word_index[active]]

        positions = word_index * np.uint64(64)
        for half_width in np.array([32, 16, 8, 4, 2, 1], np.uint64):
            lower_popcount = np.bitwise_count(bits & (_ONE << half_width) - _ONE)
            in_upper_half = lower_popcount <= to_skip
            to_skip -= lower_popcount * in_upper_half
            bits >>= half_width * in_upper_half
            positions += half_width * in_upper_half
        return positions


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(np.pad(bits, (0, -len(bits) % 64)), bitorder="little").view(
        _WORD_DTYPE
    )
