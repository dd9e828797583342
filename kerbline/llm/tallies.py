"""Count by 64-bit key within each shard, and aggregate the counts across shards."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbline.llm.arrays import lengths_to_parent_indices, run_offsets, stable_argsort
from kerbline.llm.parcels import ShuffleBlocks
from kerbline.llm.tasks import Columns


@dataclass(frozen=True, eq=False)
class KeyCounts:
    """Sorted, distinct unsigned ``keys`` and a ``counts`` matrix with one row per counter."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, *counts: np.ndarray) -> KeyCounts:
        """Group by key and sum each array of counts."""
        order = stable_argsort(keys)
        group_starts = run_offsets(keys[order])[:-1]
        sums = [
            np.add.reduceat(row[order], group_starts, dtype=np.int64) for row in counts
        ]
        return cls(keys[order[group_starts]], np.array(sums))

    @classmethod
    def from_bytes(cls, packed: bytes | None, width: int) -> KeyCounts:
        """Deserialize ``width`` counts per key from one or more blobs concatenated in key order. Null is empty."""
        table = np.frombuffer(packed or b"", np.int64).reshape(-1, 1 + width).T.copy()
        return cls(table[0].view(np.uint64), table[1:])

    def to_bytes(self) -> bytes:
        return np.vstack([self.keys.view(np.int64), self.counts]).T.tobytes()

    def at(self, keys: np.ndarray) -> np.ndarray:
        """Look up the counts for ``keys``, returning zeros for missing keys."""
        order = stable_argsort(keys)
        indices = np.empty(len(keys), np.int64)
        indices[order] = np.searchsorted(self.keys, keys[order])
        is_present = np.pad(self.keys, (0, 1))[indices] == keys
        return np.pad(self.counts, ((0, 0), (0, 1)))[:, indices] * is_present


def sum_counts_across_shards(
    df: DataFrame,
    num_shards: int,
    count_fn: Callable[[dict], KeyCounts],
    width: int,
    least: int = 0,
) -> DataFrame:
    """Return each ``shard`` with the serialized global ``totals`` of the keys it contains.

    ``df`` has at most one row per ``shard`` below ``num_shards``, and ``count_fn`` computes ``width`` counts
    per key from that row. Keys whose first count totals less than ``least`` are dropped, and shards with
    no remaining keys are omitted. Counts are pre-aggregated, so even a hot key is sent only once per shard.
    """
    count_columns = [f"count_{i}" for i in range(width)]
    key_fields = [("shard", pa.int32()), ("origin", pa.int32()), ("key", pa.uint64())]
    schema = pa.schema(key_fields + [(name, pa.int64()) for name in count_columns])

    def emit_partial_counts(batch: pa.RecordBatch) -> Columns:
        partials = [count_fn(row) for row in batch.to_pylist()]
        keys = np.concatenate([partial.keys for partial in partials])
        source_shards = np.repeat(
            batch["shard"].to_numpy(), [len(partial.keys) for partial in partials]
        )
        counts = np.hstack([partial.counts for partial in partials])
        return (
            (keys % np.uint64(num_shards)).astype(np.int32),
            source_shards,
            keys,
            *counts,
        )

    def sum_by_key(batch: pa.RecordBatch) -> Columns:
        _, source_shards, keys, *counts = (
            column.to_numpy() for column in batch.columns
        )
        order = stable_argsort(keys)
        group_offsets = run_offsets(keys[order])
        totals = np.array(
            [np.add.reduceat(row[order], group_offsets[:-1]) for row in counts]
        )
        group_ids = lengths_to_parent_indices(np.diff(group_offsets))
        meets_threshold = totals[0, group_ids] >= least
        selected = order[meets_threshold]
        return (
            source_shards[selected],
            source_shards[selected],
            keys[selected],
            *totals[:, group_ids[meets_threshold]],
        )

    def serialize_totals(batch: pa.RecordBatch) -> Columns:
        shard, _, keys, *counts = (column.to_numpy() for column in batch.columns)
        return shard[:1], [KeyCounts.of(keys, *counts).to_bytes()]

    totals_by_shard = ShuffleBlocks.of(
        df, emit_partial_counts, schema, num_shards
    ).regrouped(sum_by_key)
    return totals_by_shard.map_shards(serialize_totals, "shard int, totals binary")
