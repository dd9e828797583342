"""Pack tokenized documents into fixed-length training sequences, splitting only oversized documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_offsets,
)
from kerbline.llm.bin_search import best_fit_decreasing, improve_by_local_search
from kerbline.llm.tasks import (
    Columns,
    map_batches,
    map_partitions,
    estimate_shard_count,
    estimate_task_count,
)
from kerbline.llm.texts import TextBatch
from kerbline.llm.vocabulary import load_vocabulary

# A pool this large fills thousands of sequences, so its final partial sequence adds little overhead.
_SHARDS_PER_POOL = 8
_PIECES_PER_BATCH = 1024

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Bin-pack documents into sequences of at most ``capacity`` tokens, heuristically minimizing their count.

    Each document is encoded with the ``tokenizer`` file and terminated with ``end_id``. Only documents
    that exceed the capacity are split; every piece is full except possibly the first. Pieces are spread
    evenly across pools of bounded size, and each pool is packed by :mod:`kerbline.llm.bin_search`.

    Returns one row per piece with ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length``, ``ids`` (little-endian uint32 token ids), ``sequence_id`` and ``offset`` (token
    offset in the sequence, contiguous from 0).

    Null or empty text encodes to just ``end_id``. Every row is packed, so duplicate rows produce
    duplicate pieces and null ids stay null. Ties in length are broken by id. Other columns are ignored,
    and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    tokenize = partial(
        _tokenize_and_split, tokenizer=tokenizer, end_id=end_id, capacity=capacity
    )
    pools = _assign_pools(
        map_batches(texts, tokenize, _PIECE_SCHEMA),
        estimate_shard_count(texts, "text", _SHARDS_PER_POOL),
    )
    pack = partial(_pack_pools, capacity=capacity)
    return map_partitions(
        pools, pack, f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _tokenize_and_split(
    batch: pa.RecordBatch, tokenizer: str, end_id: int, capacity: int
) -> Columns:
    ids, offsets = load_vocabulary(tokenizer).encode(
        TextBatch.of(batch["text"]), end_id
    )
    doc_lengths = np.diff(offsets)
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = lengths_to_parent_indices(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    ends = doc_lengths[doc_indices] - capacity * (
        piece_counts[doc_indices] - 1 - piece_indices
    )
    starts = np.maximum(ends - capacity, 0)
    lengths = ends - starts
    return (
        batch["doc_id"].take(doc_indices),
        piece_indices,
        starts,
        lengths,
        to_binary_array(ids, lengths_to_offsets(lengths)),
    )


def _assign_pools(pieces: DataFrame, num_pools: int) -> DataFrame:
    """Repartition round-robin to spread even duplicate rows, then hash into pools within each partition."""
    pools_per_task = num_pools // estimate_task_count(
        pieces.sparkSession, num_pools, _SHARDS_PER_POOL
    )
    pool_id = F.spark_partition_id() * pools_per_task + F.pmod(
        F.xxhash64(*pieces.columns), F.lit(pools_per_task)
    )
    return (
        pieces.repartition(-(-num_pools // pools_per_task))
        .withColumn("pool", pool_id)
        .sortWithinPartitions("pool")
    )


def _pack_pools(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[Columns]:
    chunks = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(run_offsets(batch["pool"].to_numpy()))
    )
    for pool_id, pool_chunks in groupby(chunks, lambda chunk: chunk["pool"][0].as_py()):
        yield from _pack_pool(
            pa.concat_batches(pool_chunks).drop_columns("pool"), pool_id << 32, capacity
        )


def _pack_pool(
    pool: pa.RecordBatch, first_sequence_id: int, capacity: int
) -> Iterator[Columns]:
    # Sort so that recomputing a pool is deterministic regardless of input order.
    sort_keys = [(name, "ascending") for name in ("doc_id", "piece", "start", "ids")]
    order = pc.sort_indices(pool, sort_keys).to_numpy()
    lengths = pool["length"].to_numpy()[order]
    sizes = lengths.tolist()
    bins = improve_by_local_search(
        best_fit_decreasing(sizes, capacity), sizes, capacity
    )

    packed_order = np.array([item for bin_ in bins for item in sorted(bin_.items)])
    bin_indices = lengths_to_parent_indices([len(bin_.items) for bin_ in bins])
    offsets = (
        lengths_to_offsets(lengths[packed_order])[:-1]
        - lengths_to_offsets([bin_.fill for bin_ in bins])[bin_indices]
    )
    for start in range(0, len(packed_order), _PIECES_PER_BATCH):
        rows = slice(start, start + _PIECES_PER_BATCH)
        yield *pool.take(
            order[packed_order[rows]]
        ).columns, first_sequence_id + bin_indices[rows], offsets[rows]
