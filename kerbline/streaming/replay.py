"""Backfills: replay stored tables through a streaming job as if their rows were arriving live.

Rows are delivered unchanged, in consecutive chunks. The job processes each chunk, stops, and restarts
from its checkpoint for the next one, which keeps its state as small as on a live feed. The final run
drains the job. Tables of all sizes use the same code path; larger ones just have more chunks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from kerbline.frames import run_concurrently
from kerbline.operators.search import RangeBoundaries
from kerbline.settings import REPLAY_DELIVERIES, REPLAY_DELIVERY_ROWS
from kerbline.sources.tables import Table
from kerbline.sources.text import write_lines
from kerbline.storage import StagingDir, HadoopPath, make_scratch_path
from kerbline.streaming.revised import read_current_results
from kerbline.streaming.runs import Run, Until
from kerbline.streaming.sinks import read_output
from kerbline.streaming.upserts import read_upsert_table

# Called with the session, one path per input, the output path and the Run.
StreamJob = Callable[..., object]


def _save_as_parquet(rows: DataFrame, folder: str) -> None:
    # These files are read only once, so dictionary encoding would cost more time than it saves.
    rows.write.option("parquet.enable.dictionary", False).partitionBy(
        "delivery"
    ).parquet(folder)


def _save_as_gzipped_text(lines: DataFrame, folder: str) -> None:
    write_lines(lines, folder, compression="gzip", partition_by=["delivery"])


@dataclass(frozen=True, eq=False)
class ReplaySource:
    """Stored rows to replay, with the numeric sort key that defines their delivery order.

    ``path`` is the location from which a stateless job can read the rows in place.
    """

    rows: DataFrame
    order: Column
    path: str | None = None
    save: Callable[[DataFrame, str], None] = _save_as_parquet


def make_table_replay_source(
    spark: SparkSession,
    tables_dir: str,
    table: Table,
    time_col: Column | str = "arrival_time",
) -> ReplaySource:
    """Create a source that replays a table in ``time_col`` order."""
    return ReplaySource(
        table.load(spark, tables_dir),
        F.unix_micros(time_col),
        table.path_in(tables_dir),
    )


def make_text_replay_source(lines: DataFrame) -> ReplaySource:
    """Create a source that replays archived lines in ``line_id`` order as gzipped text files."""
    return ReplaySource(lines, F.col("line_id"), save=_save_as_gzipped_text)


@dataclass(frozen=True)
class ReplayResult:
    """The output and checkpoint locations of a replayed job."""

    spark: SparkSession
    folder: str

    @property
    def output(self) -> str:
        return f"{self.folder}/output"

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    def appended(self, schema: str, subfolder: str = "") -> DataFrame:
        return read_output(self.spark, f"{self.output}/{subfolder}", schema)

    def revised(self, schema: str) -> DataFrame:
        return read_current_results(self.spark, self.output, schema)

    def upserted(self, schema: str, subfolder: str = "") -> DataFrame:
        return read_upsert_table(self.spark, f"{self.output}/{subfolder}", schema)


def replay(job: StreamJob, *sources: ReplaySource, at_least: int = 1) -> ReplayResult:
    """Replay sources through ``job(spark, *input_dirs, output, run)`` in the shared scratch directory.

    All sources are split at the same boundaries, and rows with equal sort keys stay in the same
    delivery. ``at_least`` raises the number of deliveries above the session's setting.
    """
    spark = sources[0].rows.sparkSession
    boundaries = _compute_delivery_boundaries(
        sources[0], max(at_least, REPLAY_DELIVERIES.of(spark))
    )
    result = ReplayResult(spark, make_scratch_path(spark, "replay"))
    staging_dir = StagingDir(HadoopPath(spark, result.folder))
    input_dirs = [
        (staging_dir / f"inbox-{index}").make_folder() for index in range(len(sources))
    ]
    delivery_ranges = RangeBoundaries(
        [str(boundary) for boundary in boundaries], LongType()
    )

    def stage_source(index: int, source: ReplaySource) -> None:
        bucketed_df = delivery_ranges.locate(source.rows, source.order, "delivery")
        source.save(bucketed_df, f"{staging_dir.path}/held-{index}")

    run_concurrently(
        spark,
        [
            partial(stage_source, *indexed_source)
            for indexed_source in enumerate(sources)
        ],
    )
    for delivery in range(len(boundaries) + 1):
        for index, input_dir in enumerate(input_dirs):
            partition_dir = staging_dir / f"held-{index}/delivery={delivery}"
            if partition_dir.exists():
                partition_dir.move_to(input_dir / str(delivery))
        stop_condition = (
            Until.DRAINED if delivery == len(boundaries) else Until.CAUGHT_UP
        )
        job(
            spark,
            *(input_dir.path for input_dir in input_dirs),
            result.output,
            Run(result.checkpoint, stop_condition),
        )
    staging_dir.discard()
    return result


def replay_in_place(job: StreamJob, *sources: ReplaySource) -> ReplayResult:
    """Drain the job directly over the source tables, without copying them. Suits stateless jobs."""
    spark = sources[0].rows.sparkSession
    result = ReplayResult(spark, make_scratch_path(spark, "replay"))
    job(
        spark,
        *(source.path for source in sources),
        result.output,
        Run(result.checkpoint, Until.DRAINED),
    )
    return result


def _compute_delivery_boundaries(source: ReplaySource, at_least: int) -> list[int]:
    """Return inclusive upper bounds on the sort key that split rows into roughly equal deliveries."""
    deliveries_by_size = -(
        -source.rows.count() // REPLAY_DELIVERY_ROWS.of(source.rows.sparkSession)
    )
    num_deliveries = max(at_least, deliveries_by_size)
    if num_deliveries == 1:
        return []
    quantiles = [i / num_deliveries for i in range(1, num_deliveries)]
    boundaries, max_sort_key = source.rows.agg(
        F.percentile_approx(source.order, quantiles, 100 * num_deliveries),
        F.max(source.order),
    ).first()
    return sorted({min(boundary, max_sort_key - 1) for boundary in boundaries or ()})
