"""State tables passed from one micro-batch to the next, committed after the batch's outputs."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.frames import cached, create_empty_df, run_concurrently
from kerbline.storage import StagingDir, HadoopPath
from kerbline.streaming.sinks import append_batch

_SUMMARY_FILE = "summary.json"


class BatchStateStore(ExitStack):
    """Manages a micro-batch's outputs and its state in ``<checkpoint>/steps/step=<batch_id>``.

    Writes are deferred until :meth:`commit`. If the commit fails partway, the batch is retried from
    the same previous state, and outputs already written are skipped. Besides tables, the state
    includes ``marks``: monotonically increasing high-water marks, such as the latest timestamp seen.
    """

    def __init__(self, checkpoint: HadoopPath, batch_id: int, is_last: bool):
        super().__init__()
        self.spark = checkpoint.spark
        self.checkpoint = checkpoint
        self.is_last = is_last
        self._number = batch_id
        self._steps = checkpoint / "steps"
        self._writes: list[Callable[[], object]] = []
        self._kept: dict[str, DataFrame] = {}

        previous_ids = [
            committed_id
            for committed_id in self._steps.numbered("step")
            if committed_id < batch_id
        ]
        self._previous = (
            self._steps / f"step={previous_ids[-1]}" if previous_ids else None
        )
        summary = (self._previous / _SUMMARY_FILE).read_json() if previous_ids else {}
        self._inherited: list[str] = summary.get("tables", [])
        self.follows_last: bool = summary.get("is_last", False)
        self.marks_before: Mapping[str, int] = summary.get("marks", {})
        self.marks = dict(self.marks_before)

    def raise_marks(self, values: Mapping[str, int | None]) -> None:
        for name, value in values.items():
            if value is not None:
                self.marks[name] = max(value, self.marks.get(name, value))

    def recall(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the previous batch's state table ``name``, or an empty DataFrame if there is none."""
        if name not in self._inherited:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(f"{self._previous.path}/{name}")

    def with_recalled(self, name: str, df: DataFrame) -> DataFrame:
        """Union ``df`` with the previous batch's state table ``name``, read with the same schema."""
        if name not in self._inherited:
            return df
        return df.unionByName(self.recall(name, df.schema))

    def keep(self, name: str, df: DataFrame, even_if_last: bool = False) -> None:
        """Save ``df`` as state for the next batch. State that is not saved again is dropped.

        Does nothing in the final batch unless ``even_if_last`` is set.
        """
        if even_if_last or not self.is_last:
            self._kept[name] = df

    def log(self, name: str, df: DataFrame) -> None:
        """Add ``df`` to an append-only log for later batches to read."""
        if not self.is_last:
            self.emit(f"{self.checkpoint.path}/history/{name}", df)

    def logged(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the rows that earlier batches appended to a log."""
        return self.emitted(f"{self.checkpoint.path}/history/{name}", schema)

    def history(self, name: str, new_df: DataFrame) -> DataFrame:
        """Append ``new_df`` to a log and return the rows appended by earlier batches."""
        self.log(name, new_df)
        return self.logged(name, new_df.schema)

    def emitted(self, path: str, schema: StructType | str) -> DataFrame:
        """Read the rows that earlier batches appended to an output directory."""
        empty_df = create_empty_df(self.spark, schema)
        if not HadoopPath(self.spark, path).exists():
            return empty_df
        reader = self.spark.read.schema(
            StructType(list(empty_df.schema)).add("batch", "long")
        )
        return reader.parquet(path).filter(F.col("batch") < self._number).drop("batch")

    def emit(self, path: str, df: DataFrame) -> None:
        """Queue an exactly-once append of ``df`` to ``path``. Call at most once per path and batch."""
        self.perform(partial(append_batch, df, path, self._number))

    def perform(self, write_fn: Callable[[], object]) -> None:
        """Queue a write to run with the outputs. It must be idempotent, as the batch may be retried."""
        self._writes.append(write_fn)

    def reuse(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until this batch's ``with`` block exits."""
        return self.enter_context(cached(df))

    def is_committed(self) -> bool:
        return (self._steps / f"step={self._number}").exists()

    def commit(self) -> StagingDir:
        """Write the outputs, then publish the state tables and return their directory."""
        staging_dir = StagingDir(self._steps)
        for name, df in self._kept.items():
            self.perform(partial(df.write.parquet, f"{staging_dir.path}/{name}"))
        run_concurrently(self.spark, self._writes)
        summary = {
            "tables": list(self._kept),
            "marks": self.marks,
            "is_last": self.is_last,
        }
        (staging_dir / _SUMMARY_FILE).write_text(json.dumps(summary))
        staging_dir.publish(self._steps / f"step={self._number}")
        return staging_dir


def read_latest_state(checkpoint: HadoopPath, name: str) -> DataFrame:
    """Read the state table ``name`` from the latest committed batch of a stopped job."""
    batch_ids = (checkpoint / "steps").numbered("step")
    table_path = checkpoint / f"steps/step={max(batch_ids, default=0)}/{name}"
    if not table_path.exists():
        raise ValueError(
            f"{checkpoint.path} is not the checkpoint of a job that keeps {name} rows"
        )
    return checkpoint.spark.read.parquet(table_path.path)
