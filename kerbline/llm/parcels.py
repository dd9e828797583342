"""Partition large numbers of tiny records, such as all shingles of a corpus, into task-sized shards.

Stored as Spark rows, records of a few bytes would take several times their size. Instead, all records
from one batch to the same shard are shuffled as a single compressed row, called a shuffle block.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.arrays import run_offsets
from kerbline.llm.tasks import (
    BATCH_BYTES,
    SHARD_BYTES,
    Columns,
    BatchFunction,
    map_batches,
    map_groups,
    map_numbered_groups,
    record_batch,
    estimate_row_bytes,
)
from kerbline.settings import Setting
from kerbline.storage import stored

# Maximum number of blocks per batch, so that blocks stay large enough to compress well. Higher shard
# counts use a multi-stage shuffle that routes on one digit of the shard id (in this radix) per stage.
FAN_OUT = Setting("spark.kerbline.llm.fanOut", 1024)

# Caps the hot keys at 8 MB. Any key beyond the cap accounts for less than a millionth of the records.
MAX_HOT_KEYS = 1 << 20

_SAMPLES_PER_HOT_KEY = 32
_SHUFFLE_BLOCK_SCHEMA = "route int, sender int, size bigint, content binary"


@dataclass(frozen=True)
class ShuffleBlocks:
    """Records packed for shuffling. The ``record`` schema has a ``shard`` field with values below ``shards``."""

    packed: DataFrame
    record: pa.Schema
    shards: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        batch_fn: BatchFunction,
        record_schema: pa.Schema,
        num_shards: int,
    ) -> ShuffleBlocks:
        """Apply ``batch_fn`` to each batch of rows and pack the resulting records into shuffle blocks."""
        shards_per_route = _shards_per_route(df.sparkSession, num_shards)[0]

        def map_and_serialize(batch: pa.RecordBatch) -> Columns:
            return _serialize_blocks(
                record_batch(batch_fn(batch), record_schema),
                batch["sender"][0].as_py(),
                shards_per_route,
            )

        with_sender = df.withColumn("sender", F.spark_partition_id())
        return cls(
            map_batches(
                with_sender, map_and_serialize, _SHUFFLE_BLOCK_SCHEMA, 2 * BATCH_BYTES
            ),
            record_schema,
            num_shards,
        )

    def regrouped(self, shard_fn: BatchFunction) -> ShuffleBlocks:
        """Apply ``shard_fn`` to each complete shard and repack its output, which must keep the same schema."""
        record_schema = self.record
        shards_per_route = _shards_per_route(self.packed.sparkSession, self.shards)[0]

        def map_and_serialize(shard: pa.RecordBatch) -> Columns:
            return _serialize_blocks(
                record_batch(shard_fn(shard), record_schema),
                shard["shard"][0].as_py(),
                shards_per_route,
            )

        return replace(
            self, packed=self.map_shards(map_and_serialize, _SHUFFLE_BLOCK_SCHEMA)
        )

    def map_shards(self, shard_fn: BatchFunction, schema: str) -> DataFrame:
        """Shuffle the records to their shards and apply ``shard_fn`` to each complete shard."""
        packed, record_schema = self.packed, self.record

        def reroute(shards_per_route: int, blocks: pa.RecordBatch) -> Columns:
            return _serialize_blocks(
                _deserialize_blocks(blocks, record_schema),
                blocks["sender"][0].as_py(),
                shards_per_route,
            )

        def deserialize_and_map(blocks: pa.RecordBatch) -> Columns:
            return shard_fn(_deserialize_blocks(blocks, record_schema))

        for shards_per_route in _shards_per_route(packed.sparkSession, self.shards)[1:]:
            packed = map_groups(
                packed,
                ["route", "sender"],
                partial(reroute, shards_per_route),
                _SHUFFLE_BLOCK_SCHEMA,
            )
        return map_numbered_groups(
            packed, "route", self.shards, deserialize_and_map, schema
        )


class LoadEstimate:
    """The estimated number of ``shards`` for a set of texts, and a sample for detecting hot keys.

    Both are computed in a single scan. Each shard holds ``multiple`` times the configured shard size. A
    key is hot if its records would fill half a shard, assuming ``record_bytes`` of text per record.
    """

    def __init__(self, texts: DataFrame, multiple: int, record_bytes: int):
        shard_bytes = multiple * SHARD_BYTES.of(texts.sparkSession)
        hot_key_threshold = 1 + shard_bytes // (2 * record_bytes)
        sample_modulus = max(1, hot_key_threshold // _SAMPLES_PER_HOT_KEY)
        sampled_doc = F.when(
            F.pmod(F.xxhash64("doc_id"), F.lit(sample_modulus)) == 0,
            F.struct("doc_id", "text"),
        )
        summary = stored(
            texts.groupBy(sampled_doc.alias("drawn")).agg(
                F.sum(estimate_row_bytes("text")).alias("bytes")
            )
        )
        self.shards = 1 + (summary.agg(F.sum("bytes")).first()[0] or 0) // shard_bytes
        self._sample = summary.filter("drawn IS NOT NULL").select("drawn.*")
        self._busy_in_sample = hot_key_threshold / sample_modulus

    def busy_keys(self, extract_records: BatchFunction) -> np.ndarray:
        """Return the sorted hot keys, estimated from their distinct record counts in the sample.

        ``extract_records`` returns a 64-bit key and a 64-bit id for each record in a batch. The result is
        approximate and only suitable for mitigating skew: callers must be correct for any set of keys.
        """
        hot_keys = (
            map_batches(self._sample, extract_records, "key bigint, identity bigint")
            .groupBy("key")
            .agg(F.count_distinct("identity").alias("records"))
            .filter(F.col("records") > self._busy_in_sample)
            .orderBy(F.desc("records"), "key")
            .limit(MAX_HOT_KEYS)
        )
        return np.sort(np.array([row.key for row in hot_keys.collect()], np.int64))


def _shards_per_route(spark: SparkSession, num_shards: int) -> list[int]:
    """Return the number of shards per route at each shuffle stage. The last stage always has one."""
    fan_out = max(2, FAN_OUT.of(spark))
    route_sizes = [1]
    while route_sizes[0] * fan_out < num_shards:
        route_sizes.insert(0, route_sizes[0] * fan_out)
    return route_sizes


def _serialize_blocks(
    records: pa.RecordBatch, sender_id: int, shards_per_route: int
) -> Columns:
    """Serialize records into one compressed block per route.

    The sender id acts as a salt that splits each route into ``shards_per_route`` groups.
    """
    routes = records["shard"].to_numpy() // shards_per_route
    order = np.argsort(
        routes.astype(np.min_scalar_type(routes.max(initial=0))), kind="stable"
    )
    records = records.take(order)
    routes = routes[order]
    offsets = run_offsets(routes)
    codec = pa.Codec("zstd", 3)
    sizes, payloads = [], []
    for start, end in zip(offsets, offsets[1:]):
        message = records.slice(start, end - start).serialize()
        sizes.append(message.size)
        payloads.append(codec.compress(message, asbytes=True))
    return (
        routes[offsets[:-1]],
        [sender_id % shards_per_route] * len(sizes),
        sizes,
        payloads,
    )


def _deserialize_blocks(
    blocks: pa.RecordBatch, record_schema: pa.Schema
) -> pa.RecordBatch:
    codec = pa.Codec("zstd")
    messages = map(
        codec.decompress, blocks["content"].to_pylist(), blocks["size"].to_pylist()
    )
    return pa.concat_batches(
        [pa.ipc.read_record_batch(message, record_schema) for message in messages]
    )
