"""Run vectorized functions inside Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import kerbline
from kerbline.llm.arrays import run_offsets
from kerbline.settings import Setting, get_shuffle_partitions
from kerbline.storage import HadoopPath, make_scratch_path

# Target shard size. Operators hold a small multiple of this much text in memory per group.
SHARD_BYTES = Setting("spark.kerbline.llm.shardBytes", 2 << 20)

# Target batch size for vectorized functions. Larger texts are processed individually.
BATCH_BYTES = 2 << 20

# Fixed per-row overhead, so that empty texts also count towards batch and shard sizes.
_ROW_OVERHEAD_BYTES = 32

_SHARDS_PER_TASK = 128
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# One Arrow array, NumPy array or list per schema field, in schema order.
Columns = Sequence[object]
BatchFunction = Callable[[pa.RecordBatch], Columns]

_ship_lock = threading.Lock()
_shipped_to = weakref.WeakSet()


def estimate_shard_count(
    df: DataFrame, text_col: str, shards_per_group: int = 1
) -> int:
    """Estimate how many equal-sized groups are needed for each to hold ``shards_per_group`` shards of text."""
    total_bytes = df.agg(F.sum(estimate_row_bytes(text_col))).first()[0] or 0
    return 1 + total_bytes // (shards_per_group * SHARD_BYTES.of(df.sparkSession))


def estimate_task_count(
    spark: SparkSession, num_groups: int, shards_per_group: int = 1
) -> int:
    """Estimate the number of tasks for ``num_groups`` groups of ``shards_per_group`` shards each.

    Uses enough tasks to saturate the cluster and bound the work per task. One task per group would
    fragment the shuffle of a large corpus into single-row blocks.
    """
    return max(
        min(num_groups, get_shuffle_partitions(spark)),
        num_groups * shards_per_group // _SHARDS_PER_TASK,
    )


def estimate_row_bytes(text_col: str) -> Column:
    return (
        F.coalesce(F.octet_length(text_col).cast("bigint"), F.lit(0))
        + _ROW_OVERHEAD_BYTES
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of size-bounded batches."""
    _configure_session(df.sparkSession)
    output_schema = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            sub_batch
            for batch in batches
            for sub_batch in _split_batch(batch, batch_bytes)
        )
        return (record_batch(columns, output_schema) for columns in func(sub_batches))

    return df.mapInArrow(run, schema)


def map_batches(
    df: DataFrame, func: BatchFunction, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Apply ``func`` to each batch. Batches are never empty."""
    return map_partitions(df, lambda batches: map(func, batches), schema, batch_bytes)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: BatchFunction, schema: str
) -> DataFrame:
    """Apply ``func`` to each group as a single batch. The caller must bound the group size."""
    _configure_session(df.sparkSession)
    output_schema = arrow_schema(schema)

    def run(group: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        return pa.table(
            record_batch(func(pa.concat_batches(group.to_batches())), output_schema)
        )

    return df.groupBy(*keys).applyInArrow(run, schema)


def map_numbered_groups(
    df: DataFrame, group_col: str, num_groups: int, func: BatchFunction, schema: str
) -> DataFrame:
    """Like :func:`map_groups`, for ``num_groups`` similarly sized groups numbered from 0 in ``group_col``.

    Groups are assigned to tasks round-robin, since hash partitioning would leave some tasks heavily skewed.
    """
    num_tasks = estimate_task_count(df.sparkSession, num_groups)
    partitioned_df = df.withColumn(
        group_col, F.col(group_col).cast("int")
    ).repartitionById(num_tasks, group_col)
    return map_groups(partitioned_df, [group_col], func, schema)


def apply_struct_udf(
    spark: SparkSession, func: BatchFunction, schema: str, **inputs: Column
) -> Column:
    """Apply ``func`` to batches of the named input columns, returning one struct per input row."""
    _configure_session(spark)
    output_schema = arrow_schema(schema)
    input_names = list(inputs)

    def run(*columns: pa.Array) -> pa.Array:
        batches = _split_batch(pa.record_batch(list(columns), input_names), BATCH_BYTES)
        return pa.concat_arrays(
            [
                record_batch(func(batch), output_schema).to_struct_array()
                for batch in batches
            ]
        )

    return F.arrow_udf(run, StructType.fromDDL(schema))(*inputs.values())


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def _split_batch(batch: pa.RecordBatch, batch_bytes: int) -> Iterator[pa.RecordBatch]:
    row_sizes = np.full(len(batch), _ROW_OVERHEAD_BYTES)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    num_splits = max(1, round(row_sizes.sum() / batch_bytes))
    split_points = run_offsets(
        (np.cumsum(row_sizes) - 1) * num_splits // max(row_sizes.sum(), 1)
    )
    for start, end in zip(split_points, split_points[1:]):
        yield batch.slice(start, end - start)
        # Workers are reused across tasks, and Arrow's pool would retain memory that NumPy needs next.
        pa.default_memory_pool().release_unused()


def _configure_session(spark: SparkSession) -> None:
    """Ship the package and, unless already configured, cap Spark's Arrow batch size to limit buffering."""
    _ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 2 * BATCH_BYTES)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, so it need not be installed on them."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_to:
            return
        package_dir = Path(kerbline.__file__).parent
        # A package imported from an archive was already distributed with --py-files.
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
                for module in package_dir.rglob("*.py"):
                    zip_file.writestr(
                        module.relative_to(package_dir.parent).as_posix(),
                        module.read_bytes(),
                    )
            path = f"{make_scratch_path(spark, 'modules')}.zip"
            HadoopPath(spark, path).write_bytes(buffer.getvalue())
            sc.addPyFile(path)
        _shipped_to.add(sc)
