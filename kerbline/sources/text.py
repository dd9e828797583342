"""Read text files as ``file_name`` and ``line`` rows, and restore archived lines to text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.operators.ordered import SlicedKeyOrder
from kerbline.sources.tables import FEED_LINES
from kerbline.storage import checkpoint_to_parquet, make_scratch_path
from kerbline.streaming.runs import Run, create_file_stream_reader

# Split on line feeds only. Carriage returns are left for the parsers to handle.
_LINE_SEPARATOR = "\n"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file, or recursively from a directory. Files may be compressed."""
    return _select_line_columns(
        spark.read.text(path, lineSep=_LINE_SEPARATOR, recursiveFileLookup=True)
    )


def stream_lines(spark: SparkSession, path: str, run: Run) -> DataFrame:
    return _select_line_columns(
        create_file_stream_reader(spark, run).text(path, lineSep=_LINE_SEPARATOR)
    )


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with a ``line_id`` that orders them by file name, then by position in the file.

    The ids depend on how the scan is partitioned, so the result is checkpointed to keep them stable.
    """
    line_id = F.struct(
        F.col("file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    return checkpoint_to_parquet(read_lines(spark, path).withColumn("line_id", line_id))


def add_line_numbers(lines: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based line number across all files, in ``line_id`` order."""
    return SlicedKeyOrder.fit(lines, [], ["line_id"]).numbered(lines, output_col)


def write_lines(
    lines: DataFrame,
    path: str,
    compression: str = "none",
    partition_by: Sequence[str] = (),
) -> None:
    """Write the ``line`` column to new text files. Nulls become empty lines."""
    text_df = lines.select(F.coalesce("line", F.lit("")).alias("line"), *partition_by)
    text_df.write.partitionBy(*partition_by).text(path, compression, _LINE_SEPARATOR)


def read_archived_feed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """Read the archived lines of the given feed."""
    return FEED_LINES.load(spark, tables_dir).filter(F.col("feed") == feed).drop("feed")


def unpack(lines: DataFrame) -> str:
    """Restore archived lines as text files in the shared scratch directory and return the path."""
    path = make_scratch_path(lines.sparkSession, "lines")
    write_lines(lines, path)
    return path


def _select_line_columns(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )
