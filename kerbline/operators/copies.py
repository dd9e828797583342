"""Collapse duplicate rows into one row with a count, so that heavy duplication cannot skew a task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.operators.ordered import SlicedKeyOrder, total
from kerbline.settings import get_shuffle_partitions

COPIES_COLUMN = "copies"

# Maximum number of copies of a row that a task expands in a single chunk.
COPIES_PER_CHUNK = 10_000


def count_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and add a ``copies`` count. Counts are partially aggregated before the shuffle."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias(COPIES_COLUMN))


def expand_copies(rows: DataFrame, index_col: str = "copy_no") -> DataFrame:
    """Repeat each row ``copies`` times, numbered from 0 in ``index_col`` and distributed across tasks."""
    last_index = F.col(COPIES_COLUMN) - 1
    chunks_df = rows.withColumn(
        "_first", F.explode(F.sequence(F.lit(0), last_index, F.lit(COPIES_PER_CHUNK)))
    )
    partitioned_df = chunks_df.repartition(
        get_shuffle_partitions(rows.sparkSession), *chunks_df.columns
    )
    copy_indices = F.sequence(
        "_first", F.least(F.col("_first") + (COPIES_PER_CHUNK - 1), last_index)
    )
    return partitioned_df.withColumn(index_col, F.explode(copy_indices)).drop(
        "_first", COPIES_COLUMN
    )


def copy_count(rows: DataFrame) -> Column:
    """Return each row's multiplicity: ``copies`` if the column exists, otherwise 1."""
    return (
        F.col(COPIES_COLUMN)
        if COPIES_COLUMN in rows.columns
        else F.lit(1).cast("bigint")
    )


def number_rows(
    rows: DataFrame,
    order: SlicedKeyOrder,
    output_col: str,
    offsets_df: DataFrame | None = None,
) -> DataFrame:
    """Assign row numbers by ``order``. Rows with a ``copies`` count are expanded and numbered consecutively.

    ``offsets_df`` holds the keys and, in ``copies``, how many row numbers each key has already used.
    """
    weighted_df = rows.withColumns(
        {COPIES_COLUMN: copy_count(rows), "_is_row": F.lit(True)}
    )
    if offsets_df is not None:
        # Offset rows have null ordering columns, so they sort first.
        weighted_df = weighted_df.unionByName(offsets_df, allowMissingColumns=True)
    cumulative_df = (
        order.running(weighted_df, **{output_col: total(COPIES_COLUMN)})
        .filter("_is_row")
        .drop("_is_row")
    )
    if COPIES_COLUMN not in rows.columns:
        return cumulative_df.drop(COPIES_COLUMN)
    expanded_df = expand_copies(cumulative_df, "_from_end")
    return expanded_df.withColumn(
        output_col, F.col(output_col) - F.col("_from_end")
    ).drop("_from_end")
