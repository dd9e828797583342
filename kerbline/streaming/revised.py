"""Append-only outputs with retractions, for results that late data may correct.

Results are appended to ``<output>/answers``. A result that is later invalidated is retracted by
appending the same row to ``<output>/withdrawn``. A correction therefore writes only the changed rows,
and consumers can read both directories as streams. In-order input produces no retractions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.streaming.carryover import BatchStateStore
from kerbline.streaming.sinks import read_output


def read_current_results(
    spark: SparkSession, output_path: str, schema: str
) -> DataFrame:
    """Read the results that have been emitted and not retracted."""
    emitted_df, retracted_df = (
        read_output(spark, f"{output_path}/{subfolder}", schema)
        for subfolder in ("answers", "withdrawn")
    )
    return emitted_df if retracted_df.isEmpty() else emitted_df.exceptAll(retracted_df)


def read_results_before_batch(
    state: BatchStateStore, output_path: str, schema: str
) -> DataFrame:
    """Read the results that were current before this batch. Filters push down to both directories."""
    return state.emitted(f"{output_path}/answers", schema).exceptAll(
        state.emitted(f"{output_path}/withdrawn", schema)
    )


def write_revisions(
    state: BatchStateStore,
    output_path: str,
    old_df: DataFrame | None,
    new_df: DataFrame,
) -> None:
    """Emit the additions and retractions that replace ``old_df``, if given, with ``new_df``."""
    if old_df is None:
        state.emit(f"{output_path}/answers", new_df)
        return
    # One signed count gives the diff in both directions; two exceptAll calls would shuffle both sides twice.
    columns = new_df.columns
    signed_df = new_df.withColumn("_gain", F.lit(1)).union(
        old_df.select(*columns, F.lit(-1))
    )
    diff_df = state.reuse(
        signed_df.groupBy(*columns)
        .agg(F.sum("_gain").alias("_gain"))
        .filter("_gain != 0")
    )
    for subfolder, num_copies in (
        ("answers", F.col("_gain")),
        ("withdrawn", -F.col("_gain")),
    ):
        exploded_df = diff_df.filter(num_copies > 0).withColumn(
            "_copy", F.explode(F.sequence(F.lit(1), num_copies))
        )
        state.emit(f"{output_path}/{subfolder}", exploded_df.select(*columns))
