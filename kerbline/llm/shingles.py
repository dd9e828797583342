"""Compute word shingles and find those shared between documents.

Shingles are identified by a 56-bit hash. For two texts of a million words each, the probability of
a hash collision between their shingles is about 1 in 70,000.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbline.llm.arrays import (
    to_binary_array,
    count_by_segment,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_offsets,
    run_start_mask,
)
from kerbline.llm.parcels import LoadEstimate, ShuffleBlocks
from kerbline.llm.tasks import Columns, map_batches
from kerbline.llm.texts import TextBatch, ngram_hashes

HASH_BITS = 56

_POSTING_SCHEMA = pa.schema(
    [("shard", "int32"), ("doc_id", "int64"), ("shingle", "int64")]
)
_SHARD_SIZE_MULTIPLE = 2
_BYTES_PER_WORD = 6
_HOT_KEY_CLASS = 127


def summarize_shingle_sets(texts: DataFrame, words: int) -> DataFrame:
    """Return each ``doc_id`` with the size (``n_shingles``) and 128-bit ``digest`` of its shingle set."""

    def summarize_batch(batch: pa.RecordBatch) -> Columns:
        shingles, counts = _shingle_sets(batch["text"], words)
        offsets = lengths_to_offsets(counts)
        mixed_hashes = mix64(shingles.view(np.uint64))
        sums = [
            np.diff(np.cumsum(np.pad(hashes, (1, 0)))[offsets])
            for hashes in (mixed_hashes, mix64(mixed_hashes))
        ]
        digests = to_binary_array(
            np.column_stack(sums).ravel(), 2 * np.arange(len(counts) + 1)
        )
        return batch["doc_id"], counts, digests

    return map_batches(
        texts, summarize_batch, "doc_id bigint, n_shingles bigint, digest binary"
    )


def find_shared_tokens(texts: DataFrame, words: int) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and, as ``tokens``, the shingles it shares with other rows.

    Tokens are little-endian 64-bit integers. The low bits hold the shingle hash and the high bits hold
    a class that increases with global document frequency, so sorting puts rare shingles first.
    Shingles too frequent for one shard are spread across all shards and assigned the highest class.
    """
    load = LoadEstimate(texts, _SHARD_SIZE_MULTIPLE, _BYTES_PER_WORD)
    num_shards = load.shards
    hot_keys = load.busy_keys(partial(_build_postings, words=words))

    def shard_by_doc_id(doc_ids: np.ndarray) -> np.ndarray:
        return mix64(doc_ids.view(np.uint64)) % np.uint64(num_shards)

    def partition_postings(batch: pa.RecordBatch) -> Columns:
        batch_doc_ids = batch["doc_id"].to_numpy()
        shingles, counts = _shingle_sets(batch["text"], words)
        # Encode each set's size as an extra posting with a negative value.
        shingles = np.append(shingles, ~counts)
        doc_ids = np.append(np.repeat(batch_doc_ids, counts), batch_doc_ids)
        shard_ids = shingles % num_shards
        use_doc_shard = (shingles < 0) | _isin_sorted(shingles, hot_keys)
        shard_ids[use_doc_shard] = shard_by_doc_id(doc_ids[use_doc_shard])
        return shard_ids, doc_ids, shingles

    def assign_frequency_classes(postings: pa.RecordBatch) -> Columns:
        doc_ids = postings["doc_id"].to_numpy()
        shingles = postings["shingle"].to_numpy()
        distinct, inverse, doc_freqs = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        classes = np.where(
            _isin_sorted(distinct, hot_keys), _HOT_KEY_CLASS, 3 * np.log2(doc_freqs)
        ).astype(np.int64)
        selected = np.flatnonzero((classes[inverse] > 0) | (shingles < 0))
        return (
            shard_by_doc_id(doc_ids[selected]),
            doc_ids[selected],
            classes[inverse[selected]] << HASH_BITS | shingles[selected],
        )

    postings_by_doc = ShuffleBlocks.of(
        texts, partition_postings, _POSTING_SCHEMA, num_shards
    ).regrouped(assign_frequency_classes)
    return postings_by_doc.map_shards(
        _group_tokens_by_document, "doc_id bigint, n_shingles bigint, tokens binary"
    )


def _group_tokens_by_document(postings: pa.RecordBatch) -> Columns:
    sorted_postings = postings.sort_by("doc_id")
    doc_ids = sorted_postings["doc_id"].to_numpy()
    tokens = sorted_postings["shingle"].to_numpy()
    offsets = run_offsets(doc_ids)
    is_token = tokens >= 0
    packed_tokens = to_binary_array(
        tokens[is_token], lengths_to_offsets(count_by_segment(is_token, offsets))
    )
    return (
        doc_ids[offsets[:-1]],
        ~np.minimum.reduceat(tokens, offsets[:-1]),
        packed_tokens,
    )


def _build_postings(batch: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray]:
    shingles, counts = _shingle_sets(batch["text"], words)
    return shingles, np.repeat(batch["doc_id"].to_numpy(), counts)


def _shingle_sets(column: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles and their count. Short texts are padded to a single shingle."""
    texts = TextBatch.of(column).lowered()
    words = texts.words()
    pad_counts = np.where(
        words.counts > 0, np.maximum(shingle_size - words.counts, 0), 0
    )
    padded = np.insert(texts.hashes(words), np.repeat(words.offsets[1:], pad_counts), 0)
    hashes, _ = ngram_hashes(padded, words.counts + pad_counts, shingle_size)

    shingles = (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)
    counts = np.maximum(words.counts + pad_counts - shingle_size + 1, 0)
    for doc_shingles in np.split(shingles, lengths_to_offsets(counts)[1:-1]):
        doc_shingles.sort()
    doc_indices = lengths_to_parent_indices(counts)
    is_first = run_start_mask(shingles, doc_indices)
    return shingles[is_first], np.bincount(doc_indices[is_first], minlength=len(texts))


def _isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(values), bool)
    return sorted_keys.take(np.searchsorted(sorted_keys, values), mode="clip") == values
