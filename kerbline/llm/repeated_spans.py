"""Deduplicate long substrings across documents using longest previous factors (LPF).

No global suffix array is built. Each suffix is routed to a shard by a partition key that depends only
on its first ``min_bytes`` bytes, so all of its long matches land in the same shard. The key is a
minimiser, which adjacent suffixes usually share, so about twenty are shuffled as one text segment.

Each shard sorts its suffixes and computes their LPFs in two passes. The first covers only the first
suffix of each segment, where a long factor also resolves the suffixes inside it. The second covers
the rest. Positions are ordered by ``doc_id``, so the first occurrence is always kept.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import (
    to_binary_array,
    to_list_array,
    compute_blockwise,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_offsets,
    sliding_window_reduce,
)
from kerbline.llm.parcels import LoadEstimate, ShuffleBlocks
from kerbline.llm.suffix_arrays import longest_previous_factors, suffix_matrix
from kerbline.llm.tasks import Columns, apply_struct_udf
from kerbline.llm.texts import (
    ByteSpans,
    TextBatch,
    eight_byte_view,
    is_continuation,
    window_keys,
)
from kerbline.storage import stored

MIN_BYTES = 50

# Maximum number of suffixes that start in one segment. The average is about half of this.
_SEGMENT_SUFFIXES = 44

# Widths of the substrings whose minimum hash is a suffix's partition key. Narrow widths give longer
# segments, which overlap less. A hot key falls back to the next width, and finally to ``min_bytes``.
_MINIMISER_WIDTHS = (8, 16, 32)

_REMOVAL_SCHEMA = "removed array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` substring that also occurs in a smaller ``doc_id``.

    Returns ``doc_id``, ``removed`` (the maximal spans of removed bytes, as ``start`` and ``end``) and
    ``kept`` (the remaining bytes) for each input row. Substrings are matched on the input's UTF-8 bytes,
    never cross document boundaries and may overlap. Repeats within a single document are kept.

    Null text is treated as empty. A row with a null id is left intact and doesn't affect other rows.
    Duplicate rows get identical results, since neither precedes the other. Texts of any length are
    searched in full, other columns are ignored, and empty input returns no rows.
    """
    return _with_span_removal(docs, min_bytes, whole_characters=False).select(
        "row.doc_id", "cut.*"
    )


def deduplicate_substrings(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Apply :func:`remove_repeated_spans` to the documents' text, preserving all columns.

    A whole character is removed if any of its bytes is, so the text stays valid UTF-8. ``n_chars`` is
    recomputed if the column exists. A document is dropped if all of its text was removed. Documents
    with nothing removed are returned unchanged, even if their text is null or empty.
    """
    is_unchanged = F.size("cut.removed") == 0
    text = F.col("cut.kept").cast("string")
    updated_row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    # Drop rows with a generator: Catalyst would push a filter below the projection and run the UDF again.
    output_rows = F.when(is_unchanged, F.array("row")).when(
        F.length("cut.kept") > 0, F.array(updated_row)
    )
    return _with_span_removal(docs, min_bytes, whole_characters=True).select(
        F.inline(output_rows)
    )


def _with_span_removal(
    docs: DataFrame, min_bytes: int, whole_characters: bool
) -> DataFrame:
    """Return each input row as a ``row`` struct, with its span removal result in ``cut``."""
    repeats = stored(_find_repeats(docs, min_bytes))
    rows = docs.select(F.struct("*").alias("row"))
    removal = apply_struct_udf(
        docs.sparkSession,
        partial(_remove_spans, whole_characters=whole_characters),
        _REMOVAL_SCHEMA,
        text=F.col("row.text").cast("string"),
        repeats=F.col("repeats"),
    )
    return rows.join(repeats, F.col("row.doc_id") == F.col("doc_id"), "left").select(
        "row", removal.alias("cut")
    )


def _find_repeats(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``doc_id`` and its possibly overlapping ``repeats`` for each document that has any."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    ).dropna()
    load = LoadEstimate(texts, multiple=1, record_bytes=_SEGMENT_SUFFIXES // 2)
    router = _SegmentRouter(min_bytes, load.shards)
    while router.can_widen() and len(hot_keys := load.busy_keys(router.sampled)):
        router = replace(router, busy=(*router.busy, hot_keys))

    segments = ShuffleBlocks.of(texts, router.split, router.record(), router.shards)
    spans = segments.map_shards(
        partial(_search_shard, min_bytes=min_bytes), "doc_id bigint, start int, end int"
    )
    return spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("repeats")
    )


@dataclass(frozen=True, eq=False)
class _SegmentRouter:
    """Splits texts into segments and assigns them to shards. ``busy`` holds the hot keys for each width."""

    min_bytes: int
    shards: int
    busy: tuple[np.ndarray, ...] = ()

    @property
    def widths(self) -> list[int]:
        return [
            *(width for width in _MINIMISER_WIDTHS if width < self.min_bytes),
            self.min_bytes,
        ]

    def can_widen(self) -> bool:
        return len(self.busy) + 1 < len(self.widths)

    def record(self) -> pa.Schema:
        int_fields = [
            ("shard", "int32"),
            ("doc_id", "int64"),
            ("start", "int32"),
            ("length", "uint16"),
        ]
        text_type = pa.binary(self.min_bytes + _SEGMENT_SUFFIXES - 1)
        return pa.schema([*int_fields, ("is_settled", "bool"), ("text", text_type)])

    def sampled(self, batch: pa.RecordBatch) -> Columns:
        texts = TextBatch.of(batch["text"])
        segments, keys = self._segments(texts)
        return keys, texts.hashes(segments).view(np.int64)

    def split(self, batch: pa.RecordBatch) -> Columns:
        """Split a batch into segments. In-batch duplicates are resolved map-side and sent with zeroed text."""
        texts = TextBatch.of(batch["text"])
        text_type = self.record().field("text").type
        segments, keys = self._segments(texts)
        starts = segments.starts
        lengths = segments.ends - segments.starts
        doc_indices = segments.owners
        doc_ids = batch["doc_id"].to_numpy()[doc_indices]
        is_duplicate = (
            _long_factors(texts.data, starts, lengths, doc_ids, self.min_bytes)
            == lengths
        )
        rows = suffix_matrix(
            texts.data, starts, np.where(is_duplicate, 0, lengths), text_type.byte_width
        )
        text = pa.Array.from_buffers(
            text_type, len(rows), [None, pa.py_buffer(rows.ravel())]
        )

        # Partition known duplicates by document so that a heavily repeated passage can't skew a shard.
        partition_keys = np.where(is_duplicate, doc_ids, keys).view(np.uint64)
        shards = mix64(partition_keys) % np.uint64(self.shards)
        return (
            shards,
            doc_ids,
            starts - texts.offsets[doc_indices],
            lengths,
            is_duplicate,
            text,
        )

    def _segments(self, texts: TextBatch) -> tuple[ByteSpans, np.ndarray]:
        """Return runs of suffixes that share a key, each extended by the bytes its last suffix needs."""
        suffix_count = max(len(texts.data) - self.min_bytes + 1, 0)
        keys = compute_blockwise(
            partial(self._keys, eight_byte_view(texts.data)), suffix_count, np.uint32
        )
        doc_starts = texts.offsets[:-1]
        doc_stops = texts.offsets[1:] - self.min_bytes + 1
        is_boundary = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
        is_boundary[doc_starts[doc_starts < doc_stops]] = is_boundary[
            doc_stops[doc_starts < doc_stops]
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        is_within_doc = boundaries[:-1] < np.repeat(
            doc_stops, np.diff(np.searchsorted(boundaries[:-1], texts.offsets))
        )

        segment_counts = np.where(
            is_within_doc, -(-np.diff(boundaries) // _SEGMENT_SUFFIXES), 0
        )
        starts = np.repeat(
            boundaries[:-1], segment_counts
        ) + _SEGMENT_SUFFIXES * concat_ranges(0, segment_counts)
        ends = (
            np.minimum(
                np.repeat(boundaries[1:], segment_counts), starts + _SEGMENT_SUFFIXES
            )
            + self.min_bytes
            - 1
        )
        return ByteSpans(starts, ends, np.searchsorted(starts, texts.offsets)), keys[
            starts
        ].astype(np.int64)

    def _keys(self, byte_windows: np.ndarray, suffixes: slice) -> np.ndarray:
        """Compute the partition key of each suffix in a contiguous range."""

        def compute_minimisers(width: int) -> np.ndarray:
            starts = slice(suffixes.start, suffixes.stop + self.min_bytes - width)
            hashes = window_keys(byte_windows, starts, width) >> np.uint64(32)
            return sliding_window_reduce(
                np.minimum, hashes.astype(np.uint32), self.min_bytes - width + 1
            )

        keys = compute_minimisers(self.widths[0])
        for hot_keys, width in zip(self.busy, self.widths[1:]):
            runs = run_offsets(keys)
            is_hot = np.repeat(np.isin(keys[runs[:-1]], hot_keys), np.diff(runs))
            keys = np.where(is_hot, compute_minimisers(width), keys)
        return keys


def _search_shard(segments: pa.RecordBatch, min_bytes: int) -> Columns:
    """Find the repeated byte spans among one shard's segments."""
    doc_ids = segments["doc_id"].to_numpy()
    starts = segments["start"].to_numpy()
    lengths = segments["length"].to_numpy().astype(np.int64)
    width = segments["text"].type.byte_width
    data = np.frombuffer(segments["text"].buffers()[1], np.uint8, width * len(segments))

    factors = lengths.copy()
    unresolved = np.flatnonzero(~segments["is_settled"].to_numpy(zero_copy_only=False))
    factors[unresolved] = _long_factors(
        data, width * unresolved, lengths[unresolved], doc_ids[unresolved], min_bytes
    )
    prefix_matches = np.flatnonzero(factors)

    # The first occurrence of a substring is never inside a factor, so later occurrences still match it.
    resolved_counts = np.maximum(factors - min_bytes + 1, 0)
    remaining_counts = lengths - min_bytes + 1 - resolved_counts
    suffix_starts = concat_ranges(
        width * np.arange(len(segments)) + resolved_counts, remaining_counts
    )
    depths = np.broadcast_to(min_bytes, len(suffix_starts))
    matches = suffix_starts[
        _long_factors(
            data, suffix_starts, depths, np.repeat(doc_ids, remaining_counts), min_bytes
        )
        > 0
    ]
    runs = run_offsets(matches - np.arange(len(matches)), matches // width)
    inner_matches, inner_offsets = np.divmod(matches[runs[:-1]], width)

    span_starts = np.concatenate(
        [starts[prefix_matches], starts[inner_matches] + inner_offsets]
    )
    span_lengths = np.concatenate(
        [factors[prefix_matches], np.diff(runs) + min_bytes - 1]
    )
    return (
        doc_ids[np.concatenate([prefix_matches, inner_matches])],
        span_starts,
        span_starts + span_lengths,
    )


def _long_factors(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    doc_ids: np.ndarray,
    min_bytes: int,
) -> np.ndarray:
    """Return the length of each suffix's longest previous factor, or 0 if it is below ``min_bytes``."""
    candidates = _find_candidate_suffixes(
        eight_byte_view(data), starts, doc_ids, min_bytes
    )
    lpf = longest_previous_factors(
        data, starts[candidates], lengths[candidates], doc_ids[candidates]
    )
    factors = np.zeros(len(starts), np.int32)
    factors[candidates] = np.where(lpf >= min_bytes, lpf, 0)
    return factors


def _find_candidate_suffixes(
    byte_windows: np.ndarray, starts: np.ndarray, doc_ids: np.ndarray, width: int
) -> np.ndarray:
    """Find suffixes whose prefix hash also occurs in another document. No others can be in a long match."""
    index_mask = np.uint64((1 << len(starts).bit_length()) - 1)

    def pack_keys_with_indices(block: slice) -> np.ndarray:
        indices = np.arange(block.start, block.stop, dtype=np.uint64)
        return window_keys(byte_windows, starts[block], width) & ~index_mask | indices

    packed = compute_blockwise(pack_keys_with_indices, len(starts), np.uint64)
    packed.sort()
    ties = np.flatnonzero(packed[1:] ^ packed[:-1] <= index_mask)
    left = (packed[ties] & index_mask).view(np.int64)
    right = (packed[ties + 1] & index_mask).view(np.int64)
    group_ids = lengths_to_parent_indices(
        np.diff(run_offsets(ties - np.arange(len(ties))))
    )
    is_cross_doc = (np.bincount(group_ids, doc_ids[left] != doc_ids[right]) > 0)[
        group_ids
    ]
    is_candidate = np.zeros(len(starts), bool)
    is_candidate[left[is_cross_doc]] = is_candidate[right[is_cross_doc]] = True
    return np.flatnonzero(is_candidate)


def _remove_spans(batch: pa.RecordBatch, whole_characters: bool) -> Columns:
    """Merge each text's overlapping or adjacent repeats, and concatenate the remaining bytes."""
    texts = TextBatch.of(batch["text"])
    repeats = batch["repeats"]
    doc_indices = lengths_to_parent_indices(
        repeats.value_lengths().fill_null(0).to_numpy()
    )
    bounds = (
        field.to_numpy() + texts.offsets[doc_indices]
        for field in repeats.flatten().flatten()
    )
    starts, ends = map(np.sort, bounds)
    if whole_characters:
        continuation_mask = np.append(is_continuation(texts.data), False)
        continuation_mask[texts.offsets] = False
        for _ in range(3):
            starts -= continuation_mask[starts]
            ends += continuation_mask[ends]

    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    starts, ends, doc_indices = (
        starts[is_new_span],
        ends[np.roll(is_new_span, -1)],
        doc_indices[is_new_span],
    )
    span_offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    doc_starts = texts.offsets[doc_indices]
    removed = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
    )
    kept_bytes = texts.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    return to_list_array(removed, span_offsets), to_binary_array(
        kept_bytes, texts.offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
