"""Write and read a tokenised corpus as binary shards that a trainer can memory-map.

A corpus is a directory. ``manifest`` is a Parquet table with one row per file in ``shards``: its
``file`` name, ``rank`` (sort key within the corpus), ``n_docs``, ``n_tokens``, ``first_doc_id`` and
``start``, the token count of all preceding files. Shard sections are little-endian and 8-byte aligned:

=========== ==========================================================================================
header      the magic bytes ``KERBTOK1``, then as 64-bit integers: rank, bytes per token id, document
            count, token count, count of documents with a null id (stored first), first document id
token ids   concatenated token ids of all documents, 16-bit if they all fit and 32-bit otherwise
boundaries  Elias-Fano encoded: each document's start offset in the token ids, plus the final end offset
doc ids     Elias-Fano encoded: each document id as a delta from the first
=========== ==========================================================================================

Shards are written one per file with Spark's text writer, which commits them exactly once on any Hadoop
file system. The writer names them ``*.txt`` and appends a newline byte, which readers ignore.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.frames import broadcast_if_small
from kerbline.llm import elias_fano
from kerbline.llm.arrays import to_binary_array, lengths_to_offsets, run_offsets
from kerbline.llm.elias_fano import EliasFano
from kerbline.llm.tasks import (
    BATCH_BYTES,
    Columns,
    map_batches,
    map_partitions,
    estimate_shard_count,
    estimate_task_count,
)
from kerbline.llm.texts import TextBatch
from kerbline.llm.vocabulary import TOKEN_ID_DTYPE, load_vocabulary
from kerbline.operators.ordered import SlicedKeyOrder, total
from kerbline.storage import stored

# Minimum text shards per doc_id range partition, roughly enough to fill one output file.
_SHARDS_PER_RANGE = 8

_MAGIC = b"KERBTOK1"
_HEADER = struct.Struct("<8s6q")
_SHARD_LISTING_SCHEMA = (
    "file string, rank bigint, n_docs bigint, n_tokens bigint, first_doc_id bigint"
)


class _Header(NamedTuple):
    rank: int
    id_bytes: int
    n_docs: int
    n_tokens: int
    n_unnamed: int
    first_doc_id: int

    @classmethod
    def of(cls, buffer: bytes | memoryview) -> _Header:
        if len(buffer) < _HEADER.size or bytes(buffer[: len(_MAGIC)]) != _MAGIC:
            raise ValueError("this is not a token shard")
        return cls(*_HEADER.unpack_from(buffer)[1:])


class TokenShard:
    """Zero-copy shard reader over bytes or a memory map. ``shard[i]`` returns a document's token ids."""

    def __init__(self, buffer: bytes | memoryview):
        self._header = _Header.of(buffer)
        view = memoryview(buffer)
        self.ids = np.frombuffer(
            view, f"<u{self._header.id_bytes}", self._header.n_tokens, _HEADER.size
        )
        index = view[_HEADER.size + self.ids.nbytes + -self.ids.nbytes % 8 :]
        self.boundaries = EliasFano(index)
        self._distances = EliasFano(index[self.boundaries.nbytes :])

    def __len__(self) -> int:
        return self._header.n_docs

    def __getitem__(self, doc_index: int) -> np.ndarray:
        start, end = self.boundaries.take([doc_index, doc_index + 1])
        return self.ids[start:end]

    def doc_ids(self) -> pa.Array:
        deltas = self._distances.take(np.arange(len(self._distances)))
        non_null_ids = pa.array(deltas.view(np.int64) + self._header.first_doc_id)
        return pa.concat_arrays(
            [pa.nulls(self._header.n_unnamed, pa.int64()), non_null_ids]
        )


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, shard_tokens: int = 1 << 22
) -> None:
    """Tokenise the documents and write them in ascending ``doc_id`` order to a new corpus at ``path``.

    Each document is encoded with the ``tokenizer`` file and terminated by ``end_id``. A shard is flushed
    once it reaches ``shard_tokens`` tokens, and documents are never split. The manifest is written last.

    A null or empty text produces only ``end_id``. Every row is written: rows with a null id come first,
    and rows with duplicate ids are adjacent. Other columns are ignored, and empty input produces an
    empty corpus.
    """
    spark = docs.sparkSession
    texts_df = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    sort_keys = ["doc_id", F.xxhash64("text")]
    num_tasks = estimate_task_count(
        spark,
        estimate_shard_count(texts_df, "text", _SHARDS_PER_RANGE),
        _SHARDS_PER_RANGE,
    )
    sorted_df = texts_df.repartitionByRange(num_tasks, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    build_shards = partial(
        _build_shards, tokenizer=tokenizer, end_id=end_id, shard_tokens=shard_tokens
    )
    shards_df = map_partitions(
        sorted_df.withColumn("part", F.spark_partition_id()),
        build_shards,
        "content binary",
    )
    writer = shards_df.select(F.col("content").cast("string")).write
    writer.options(maxRecordsPerFile=1, compression="none").text(f"{path}/shards")

    headers_df = _load_shard_files(spark, path).withColumn(
        "content", F.substring("content", 1, _HEADER.size)
    )
    listing_df = stored(map_batches(headers_df, _list_shards, _SHARD_LISTING_SCHEMA))
    manifest_df = SlicedKeyOrder.fit(listing_df, [], ["rank"]).before(
        listing_df, start=total("n_tokens")
    )
    manifest_df.fillna({"start": 0}).write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus as one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset within the corpus. ``ids`` holds the token ids, including
    the end id, as little-endian unsigned 32-bit integers.
    """
    manifest_df = spark.read.parquet(f"{path}/manifest").select("file", "start")
    shards_df = _load_shard_files(spark, path).join(
        broadcast_if_small(manifest_df, manifest_df.count()), "file"
    )
    return map_partitions(
        shards_df,
        _read_shards,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _load_shard_files(spark: SparkSession, path: str) -> DataFrame:
    files_df = (
        spark.read.format("binaryFile").load(f"{path}/shards").filter("length > 0")
    )
    return files_df.select(F.col("_metadata.file_name").alias("file"), "content")


def _build_shards(
    batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, shard_tokens: int
) -> Iterator[Columns]:
    rank, pending = None, []
    for batch in batches:
        rank = batch["part"][0].as_py() << 32 if rank is None else rank
        ids, offsets = load_vocabulary(tokenizer).encode(
            TextBatch.of(batch["text"]), end_id
        )
        downcast_ids = ids.astype("<u2") if ids.max() < 1 << 16 else ids
        pending.append(
            (pa.concat_arrays([batch["doc_id"]]), np.diff(offsets), downcast_ids)
        )
        if sum(len(ids) for _, _, ids in pending) >= shard_tokens:
            yield [[_serialize_shard(rank, *zip(*pending))]]
            rank, pending = rank + 1, []
    if pending:
        yield [[_serialize_shard(rank, *zip(*pending))]]


def _serialize_shard(
    rank: int, doc_ids: list[pa.Array], lengths: list[np.ndarray], ids: list[np.ndarray]
) -> bytes:
    tokens = np.concatenate(ids)
    boundaries = lengths_to_offsets(np.concatenate(lengths))
    all_doc_ids = pa.concat_arrays(doc_ids)
    non_null_ids = all_doc_ids.drop_null().to_numpy()
    first_doc_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    header = _Header(
        rank,
        tokens.itemsize,
        len(all_doc_ids),
        len(tokens),
        all_doc_ids.null_count,
        first_doc_id,
    )
    sections = [
        _HEADER.pack(_MAGIC, *header),
        tokens.data,
        bytes(-tokens.nbytes % 8),
        elias_fano.encode(boundaries),
        elias_fano.encode((non_null_ids - first_doc_id).view(np.uint64)),
    ]
    return b"".join(sections)


def _list_shards(batch: pa.RecordBatch) -> Columns:
    ranks, _, n_docs, n_tokens, _, first_doc_ids = zip(
        *map(_Header.of, batch["content"].to_pylist())
    )
    return batch["file"], ranks, n_docs, n_tokens, first_doc_ids


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for content, shard_start in zip(batch["content"], batch["start"].to_pylist()):
            shard = TokenShard(memoryview(content.as_buffer()))
            doc_ids = shard.doc_ids()
            boundaries = shard.boundaries.take(np.arange(len(shard) + 1)).view(np.int64)
            split_points = run_offsets(
                boundaries[:-1] * TOKEN_ID_DTYPE.itemsize // BATCH_BYTES
            )
            for start, stop in zip(split_points, split_points[1:]):
                offsets = boundaries[start : stop + 1]
                ids = to_binary_array(
                    shard.ids[offsets[0] : offsets[-1]].astype(TOKEN_ID_DTYPE),
                    offsets - offsets[0],
                )
                yield doc_ids[start:stop], shard_start + offsets[:-1], np.diff(
                    offsets
                ), ids
