"""Streaming query lifecycle: startup, stop conditions and end-of-input signaling."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from kerbline.settings import session_defaults, get_shuffle_partitions
from kerbline.storage import StagingDir, HadoopPath

# Configures the destination of a stream writer.
Sink = Callable[[DataStreamWriter], DataStreamWriter]

# Sentinel in microseconds since the epoch, tens of thousands of years after any real event.
END_OF_INPUT_TIME = 2**61

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# RocksDB keeps state off-heap, and changelog checkpointing uploads only each batch's changes.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Hadoop's local file system already writes checksums, and on it Spark's default checkpoint file
# manager spawns several shell commands for each file it renames.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_query_start_lock = threading.Lock()


class Until(str, Enum):
    """Determines when a streaming job returns."""

    # Process input continuously until the query is stopped.
    STOPPED = "stopped"
    # Process the available input. Open windows stay in the checkpoint for the next run.
    CAUGHT_UP = "caught-up"
    # Process the available input, then permanently close all windows and flush pending state.
    DRAINED = "drained"


@dataclass(frozen=True)
class Run:
    """Settings for one run of a streaming job. A run resumes from any earlier run's checkpoint.

    Order-dependent jobs wait an extra ``overlap_seconds`` for files that arrive out of order. Some
    cannot produce exact results for rows that arrive even later, and fail. With ``accept_disorder``
    they instead process such rows on arrival, against their current state.
    """

    checkpoint: str
    until: Until = Until.CAUGHT_UP
    files_per_batch: int | None = None
    trigger_seconds: float = 5.0
    overlap_seconds: float = 0.0
    accept_disorder: bool = False

    @property
    def overlap(self) -> timedelta:
        return timedelta(seconds=self.overlap_seconds)


class OutOfOrderError(ValueError):
    """Raised when rows arrive after the results they affect have already been appended."""

    def __init__(self, time: str):
        super().__init__(
            f"rows were delivered too far out of {time} order for an exact result; start anew with more "
            "overlap_seconds, or go on with accept_disorder to use them as they come"
        )


class AlreadyDrainedError(ValueError):
    """Raised when a job is given more input after it has been drained and its windows closed."""

    def __init__(self, run: Run):
        super().__init__(
            f"{run.checkpoint} has been drained; new input needs a new checkpoint and output"
        )


def create_file_stream_reader(spark: SparkSession, run: Run) -> DataStreamReader:
    """Create a stream reader that discovers files recursively and processes the oldest first."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if run.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", run.files_per_batch)
    return reader


def create_end_of_input_stream(spark: SparkSession, run: Run) -> DataFrame:
    """Create a stream that is empty until the job is drained, then emits one sentinel row.

    The row's ``tick`` is ``END_OF_INPUT_TIME``. Spark advances a watermark only on rows it reads,
    and the checkpoint records which batch read the sentinel.
    """
    signals_df = spark.readStream.option("recursiveFileLookup", True).text(
        _ensure_signals_dir(spark, run).path
    )
    return signals_df.select(
        F.timestamp_micros(F.col("value").cast("bigint")).alias("tick")
    )


def run_stream(
    result_df: DataFrame,
    sink: Sink,
    run: Run,
    output_mode: str = "append",
    conf: Mapping[str, str] | None = None,
) -> None:
    """Run the query until ``run.until`` is met. ``conf`` adds defaults for this query only."""
    spark = result_df.sparkSession
    defaults = {
        **_STREAM_DEFAULTS,
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
    }
    if HadoopPath(spark, run.checkpoint).is_local():
        defaults.update(_LOCAL_DISK_DEFAULTS)
    defaults.update(conf or {})

    writer = result_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", run.checkpoint
    )
    if run.until == Until.STOPPED:
        writer = sink(writer.trigger(processingTime=f"{run.trigger_seconds} seconds"))
    else:
        writer = sink(writer.trigger(availableNow=True))

    def run_query() -> None:
        # A query copies the session config on start, so the defaults are only needed until then.
        with _query_start_lock, session_defaults(spark, defaults):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    if run.until == Until.DRAINED:
        if run.files_per_batch:
            # Process the backlog first so the end-of-input signal is not read before pending files.
            run_query()
        _signal_end_of_input(spark, run)
    elif (_ensure_signals_dir(spark, run) / "end").exists():
        raise AlreadyDrainedError(run)
    run_query()


def _ensure_signals_dir(spark: SparkSession, run: Run) -> HadoopPath:
    return (HadoopPath(spark, run.checkpoint) / "signals").make_folder()


def _signal_end_of_input(spark: SparkSession, run: Run) -> None:
    signals_dir = _ensure_signals_dir(spark, run)
    if not (signals_dir / "end").exists():
        staging_dir = StagingDir(signals_dir)
        (staging_dir / "tick.txt").write_text(f"{END_OF_INPUT_TIME}\n")
        staging_dir.publish(signals_dir / "end")
