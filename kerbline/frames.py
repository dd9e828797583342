"""Helpers for creating, caching and writing DataFrames."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from kerbline.settings import BROADCAST_ROWS, get_shuffle_partitions

Result = TypeVar("Result")


def union_all_columns(one: DataFrame, other: DataFrame) -> DataFrame:
    """Union two DataFrames by column name, filling missing columns with nulls."""
    return one.unionByName(other, allowMissingColumns=True)


def distinct_rows(rows: DataFrame) -> DataFrame:
    return rows.distinct()


def with_column_evaluated_once(
    rows: DataFrame, column_name: str, expr: Column
) -> DataFrame:
    """Add a column whose expression is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it, but can't push a
    filter through a generator.
    """
    return rows.withColumn(column_name, F.explode(F.array(expr)))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can recognize as empty."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in struct_type
    )
    return spark.range(1).select(*null_columns).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame of numbers and strings from a literal, so the optimizer knows it's small."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )


def broadcast_if_small(rows: DataFrame, max_rows: int | None) -> DataFrame:
    """Add a broadcast hint if ``max_rows`` is known and within the threshold; else let Spark choose."""
    is_small = max_rows is not None and max_rows <= BROADCAST_ROWS.of(rows.sparkSession)
    return F.broadcast(rows) if is_small else rows


def rebalance_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by output partition to avoid writing one file per task in every partition.

    Adaptive query execution (AQE) splits skewed partitions across as many tasks as needed. Without
    AQE, as in stateful streaming micro-batches, each partition is salted across a quarter of the tasks.
    """
    spark = rows.sparkSession
    if spark.conf.get("spark.sql.adaptive.enabled") == "true":
        return rows.hint("rebalance", *partition_by)
    salt = F.pmod(
        F.xxhash64(*rows.columns), F.lit(max(2, get_shuffle_partitions(spark) // 4))
    )
    return rows.repartition(*partition_by, salt)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, and raise if any of them fails."""
    if len(actions) < 2:
        return [action() for action in actions]
    actions_with_job_group = [
        inheritable_thread_target(spark)(action) for action in actions
    ]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(action) for action in actions_with_job_group]
        return [future.result() for future in futures]
