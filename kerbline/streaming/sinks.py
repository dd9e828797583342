"""Streaming sinks that provide exactly-once output when a micro-batch is retried."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbline.frames import cached, create_empty_df
from kerbline.storage import StagingDir, HadoopPath
from kerbline.streaming.runs import Sink


def parquet_sink(path: str, partition_by: Sequence[str] = ()) -> Sink:
    """Append to a Parquet directory using Spark's file sink."""
    return (
        lambda writer: writer.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )


def console_sink(rows: int = 20) -> Sink:
    """Print the first rows of each micro-batch."""
    return lambda writer: writer.format("console").options(numRows=rows, truncate=False)


def foreach_batch_sink(handler: Callable[[DataFrame, int], None]) -> Sink:
    """Call ``handler`` with each micro-batch and its id, caching the batch for repeated reads."""

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            handler(batch_df, batch_id)

    return lambda writer: writer.foreachBatch(process_cached_batch)


def resolve_sink(output: Sink | str) -> Sink:
    """Resolve ``output`` to a sink. It may be a sink, ``"console"`` or a Parquet directory path."""
    if callable(output):
        return output
    return console_sink() if output == "console" else parquet_sink(output)


def append_batch(rows: DataFrame, path: str, batch_id: int) -> bool:
    """Idempotently append ``rows`` to a Parquet directory as partition ``batch=<batch_id>``.

    Returns False if this query has already written the batch.
    """
    spark = rows.sparkSession
    output_dir = HadoopPath(spark, path)
    partition_dir = output_dir / f"batch={batch_id}"
    # The query id is stable across restarts from the same checkpoint.
    marker_file = (
        f"_query-{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
    )
    if (partition_dir / marker_file).exists():
        return False
    if partition_dir.exists():
        raise FileExistsError(f"{path} holds the output of another checkpoint")
    staging_dir = StagingDir(output_dir)
    rows.write.mode("append").parquet(staging_dir.path)
    (staging_dir / marker_file).write_text("")
    staging_dir.publish(partition_dir)
    return True


def read_output(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read all rows a stream has appended to ``path``, or an empty DataFrame if there are none."""
    empty_df = create_empty_df(spark, schema)
    if not HadoopPath(spark, path).exists():
        return empty_df
    return spark.read.schema(schema).parquet(path).select(*empty_df.columns)
