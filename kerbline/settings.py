"""Tuning settings, read from the Spark session config. None of them affects results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer session setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# Minimum rows per slice when ordered operators split a hot key.
SLICE_ROWS = Setting("spark.kerbline.sliceRows", 30_000)

# A side of a join is broadcast only if it is known to have at most this many rows.
BROADCAST_ROWS = Setting("spark.kerbline.broadcastRows", 500_000)

# Approximate maximum rows per bucket in an upsert table that is hash-partitioned by key.
BUCKET_ROWS = Setting("spark.kerbline.bucketRows", 250_000)

# Minimum number of batches in which a stored table is replayed. More are used if a batch would
# exceed the row limit below.
REPLAY_DELIVERIES = Setting("spark.kerbline.replay.deliveries", 2)
REPLAY_DELIVERY_ROWS = Setting("spark.kerbline.replay.deliveryRows", 2_000_000_000)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE can't size, such as streaming state."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    if configured is not None:
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local_mode(spark) else max(cores, 200)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all executors share this machine's disk."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to the config keys that the caller has not set."""
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
