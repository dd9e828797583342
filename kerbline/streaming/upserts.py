"""Upserts into plain Parquet.

A merge writes the affected partitions to a new ``version=<n>`` directory, along with a manifest of
every partition's current version, and publishes that directory with a single rename. Readers never
see a partial merge, and unaffected partitions are not rewritten. A table supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.frames import (
    broadcast_if_small,
    cached,
    rebalance_for_write,
    create_empty_df,
)
from kerbline.settings import BUCKET_ROWS
from kerbline.storage import StagingDir, HadoopPath
from kerbline.streaming.runs import Sink

_MANIFEST_FILE = "_contents.json"


class UpsertTable:
    """A Parquet table that supports upserts by key. Null is a valid key.

    ``partition_expr`` is an integer expression derived from the ``keys``, such as an hour, that groups
    keys which are updated together. Each of its values is a partition. If omitted, keys are hashed
    into buckets, and the bucket count doubles whenever the table outgrows it.
    """

    def __init__(
        self, path: str, keys: Sequence[str], partition_expr: Column | None = None
    ):
        self.path = path
        self._key = F.struct(F.lit(0), *keys)
        self._home = partition_expr
        self._own_versions: dict[int, StagingDir] = {}

    def merge(
        self, changes: DataFrame, resolve: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Replace the existing rows of the changed keys with ``resolve(matched_df, changes)``.

        ``changes`` must have the table's columns. The other rows in the affected partitions are copied
        without a shuffle, as long as the changed keys are few enough to broadcast. Returns the new
        contents of the affected partitions.
        """
        spark = changes.sparkSession
        table_dir = HadoopPath(spark, self.path)
        version, manifest = _read_latest_manifest(table_dir)
        old_versions = manifest.get("versions", {})
        with cached(changes):
            num_buckets = self._buckets_for(changes, table_dir, manifest)
            partition = (
                self._home
                if num_buckets is None
                else F.pmod(F.xxhash64(self._key), F.lit(num_buckets))
            )
            counts = {
                str(part): count
                for part, count in changes.groupBy(partition).count().collect()
            }
            if not counts and version:
                return create_empty_df(spark, changes.schema)
            affected_parts = (
                set(counts)
                if num_buckets == manifest.get("buckets")
                else {*counts, *old_versions}
            )

            existing_df = _read_partitions(
                table_dir, old_versions, affected_parts, changes.schema
            )
            keys = broadcast_if_small(
                changes.select(self._key.alias("_key")), sum(counts.values())
            )
            matched_df, unchanged_df = (
                existing_df.join(keys, self._key == F.col("_key"), how)
                for how in ("semi", "anti")
            )
            resolved_df = resolve(matched_df, changes).select(
                *changes.columns, partition.alias("part")
            )
            merged_df = rebalance_for_write(resolved_df, ["part"]).union(
                unchanged_df.withColumn("part", partition)
            )
            staging_dir = StagingDir(table_dir)
            merged_df.write.mode("append").partitionBy("part").parquet(staging_dir.path)

        written_versions = {
            str(part): version + 1 for part in staging_dir.numbered("part")
        }
        new_versions = {
            part: v for part, v in old_versions.items() if part not in affected_parts
        } | written_versions
        manifest = {
            "schema": changes.schema.toDDL(),
            "buckets": num_buckets,
            "versions": new_versions,
        }
        (staging_dir / _MANIFEST_FILE).write_text(json.dumps(manifest))
        staging_dir.publish(table_dir / f"version={version + 1}")

        # Keep the previous snapshot intact for readers that have just opened it.
        for stale_version in self._own_versions.keys() - {
            *old_versions.values(),
            *new_versions.values(),
        }:
            self._own_versions.pop(stale_version).discard()
        self._own_versions[version + 1] = staging_dir
        return _read_partitions(
            table_dir, written_versions, written_versions, changes.schema
        )

    def replace(self, changes: DataFrame) -> DataFrame:
        """Upsert ``changes``, overwriting existing rows with the same keys."""
        return self.merge(changes, lambda _existing_df, new_df: new_df)

    def absorb(
        self, df: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Merge using a per-key reduction, such as keeping the latest record.

        If ``reduce_fn`` is insensitive to row order and duplicates, so is the merge.
        """
        return self.merge(
            reduce_fn(df),
            lambda existing_df, new_df: reduce_fn(existing_df.unionByName(new_df)),
        )

    def _buckets_for(
        self, changes: DataFrame, table_dir: HadoopPath, manifest: dict
    ) -> int | None:
        if self._home is not None:
            return None
        versions = manifest.get("versions", {})
        row_count = max(
            changes.count(),
            _read_partitions(table_dir, versions, versions, changes.schema).count(),
        )
        return max(
            manifest.get("buckets", 1),
            1 << (row_count // BUCKET_ROWS.of(table_dir.spark)).bit_length(),
        )


def read_upsert_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table's current rows. ``schema`` selects columns and is required if the table doesn't exist yet."""
    table_dir = HadoopPath(spark, path)
    _, manifest = _read_latest_manifest(table_dir)
    if schema is None and not manifest:
        raise FileNotFoundError(f"nothing has been merged into {path}")
    versions = manifest.get("versions", {})
    return _read_partitions(table_dir, versions, versions, schema or manifest["schema"])


def list_superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """List the version directories that hold no current rows, for a retention job to remove.

    Age alone is not enough: an old version stays current for partitions that haven't changed since.
    """
    table_dir = HadoopPath(spark, path)
    latest, manifest = _read_latest_manifest(table_dir)
    in_use = set(manifest.get("versions", {}).values())
    superseded = (
        version
        for version in table_dir.numbered("version")
        if version < latest and version not in in_use
    )
    return [f"{table_dir.path}/version={version}" for version in superseded]


def upsert_sink(path: str, keys: Sequence[str]) -> Sink:
    """Create an update-mode sink that keeps the latest row for each key."""
    return merge_sink(UpsertTable(path, keys).replace)


def merge_sink(merge: Callable[[DataFrame], object]) -> Sink:
    """Create a sink that calls ``merge`` on each micro-batch. ``merge`` must be idempotent."""

    def handle_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge(batch_df)

    return lambda writer: writer.foreachBatch(handle_batch)


def _read_latest_manifest(table_dir: HadoopPath) -> tuple[int, dict]:
    versions = table_dir.numbered("version")
    if not versions:
        return 0, {}
    return (
        versions[-1],
        (table_dir / f"version={versions[-1]}/{_MANIFEST_FILE}").read_json(),
    )


def _read_partitions(
    table_dir: HadoopPath,
    versions: dict[str, int],
    partitions: Collection[str],
    schema: StructType | str,
) -> DataFrame:
    paths = [
        f"{table_dir.path}/version={version}/part={part}"
        for part, version in versions.items()
        if part in partitions
    ]
    if not paths:
        return create_empty_df(table_dir.spark, schema)
    return table_dir.spark.read.schema(schema).parquet(*paths)
