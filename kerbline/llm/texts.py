"""Vectorized word splitting and hashing on the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from kerbline.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_IS_IN_WORD = bytes(byte not in WHITE_SPACE for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class ByteSpans:
    """Byte ranges in a batch of texts. The spans of text ``i`` start at index ``offsets[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        return lengths_to_parent_indices(self.counts)


@dataclass(frozen=True)
class TextBatch:
    """Texts stored in one contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Create a batch from a string or binary column, treating nulls as empty texts."""
        filled = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data = filled.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def translated(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def lowered(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased."""
        return TextBatch(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets
        )

    def runs(self, class_table: bytes) -> ByteSpans:
        """Find maximal runs of same-class bytes using a 256-entry lookup table. Class 0 marks delimiters."""
        classes = self.translated(class_table)
        is_boundary = np.ones(len(classes) + 1, bool)
        np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.offsets] = True
        in_run = classes != 0
        starts = np.flatnonzero(is_boundary[:-1] & in_run)
        return ByteSpans(
            starts,
            np.flatnonzero(is_boundary[1:] & in_run) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def words(self) -> ByteSpans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs(_IS_IN_WORD)

    def hashes(self, spans: ByteSpans) -> np.ndarray:
        """Compute a 64-bit hash of each span's bytes."""
        blocks = eight_byte_view(self.data)
        lengths = spans.ends - spans.starts
        heads = blocks[spans.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(heads + lengths.view(np.uint64) * GOLDEN_RATIO_64)

        long_idx = np.flatnonzero(lengths > 8)
        counts = (lengths[long_idx] - 1) // 8
        span_idx = np.repeat(long_idx, counts)
        offsets = 8 * concat_ranges(1, counts)
        tails = (
            blocks[spans.starts[span_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(mix64(tails) + offsets.view(np.uint64)),
            lengths_to_offsets(counts)[:-1],
        )
        return hashes


def eight_byte_view(data: np.ndarray) -> np.ndarray:
    """Return a sliding view of the eight bytes at each position as a uint64, zero-padded at the end."""
    return np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)


def window_keys(
    blocks: np.ndarray, starts: np.ndarray | slice, width: int
) -> np.ndarray:
    """Compute a cheap hash key for the ``width``-byte window at each start. Equal windows have equal keys.

    Reads at most sixteen bytes from each end of the window. Use the high bits, which are the best mixed.
    """
    last_offset = max(width - 8, 0)
    keys = (blocks[starts] & _LOW_BYTE_MASKS[min(width, 8)]) * GOLDEN_RATIO_64
    for offset in sorted(
        {min(8, last_offset), max(last_offset - 8, 0), last_offset} - {0}
    ):
        keys ^= keys >> np.uint64(32)
        keys += blocks[offset:][starts]
        keys *= GOLDEN_RATIO_64
    return keys


def ngram_hashes(
    word_hashes: np.ndarray, word_counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and first word index of each word n-gram. N-grams never cross text boundaries."""
    starts = concat_ranges(
        lengths_to_offsets(word_counts)[:-1], np.maximum(word_counts - n + 1, 0)
    )
    rolling_hashes = word_hashes[: max(len(word_hashes) - n + 1, 0)].copy()
    for step in range(1, n):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += word_hashes[step : step + len(rolling_hashes)]
    return mix64(rolling_hashes[starts]), starts


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80
