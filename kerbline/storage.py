"""Hadoop file system helpers and scratch storage shared by all executors."""

from __future__ import annotations

import atexit
import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from kerbline.frames import broadcast_if_small, cached
from kerbline.settings import is_local_mode, session_defaults

# Delete a job's shuffle files when it finishes instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_NARROW_ROWS_PER_FILE = 100_000


class HadoopPath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def parent(self) -> HadoopPath:
        return HadoopPath(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def is_local(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make_folder(self) -> HadoopPath:
        self._files.mkdirs(self._path)
        return self

    def numbered(self, prefix: str) -> list[int]:
        """Return the numbers of the children named ``<prefix>=<number>``, in ascending order."""
        if not self.exists():
            return []
        child_names = (
            child.getPath().getName() for child in self._files.listStatus(self._path)
        )
        name_parts = (name.partition("=") for name in child_names)
        return sorted(int(value) for key, _, value in name_parts if key == prefix)

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file at this path. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_json(self) -> Any:
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def move_to(self, target: HadoopPath) -> None:
        """Rename to ``target``, which must not exist, so a whole directory appears atomically."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")


class StagingDir(HadoopPath):
    """A new, uniquely named directory that is hidden from Spark's readers until it is published.

    The library deletes only staging directories, so it never removes data it did not create.
    """

    def __init__(self, parent: HadoopPath):
        super().__init__(parent.spark, f"{parent.path}/_draft-{uuid.uuid4().hex}")
        self.make_folder()

    def publish(self, target: HadoopPath) -> None:
        self.move_to(target)
        self.path, self._path = target.path, target._path

    def discard(self) -> None:
        self._files.delete(self._path, True)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a local session falls back to a temporary folder; a cluster must name a shared one.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or _get_temp_dir())
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _get_temp_dir() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="kerbline-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_dir(spark)}/kerbline/{label}-{uuid.uuid4().hex}"


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss.

    This uses ``DataFrame.checkpoint`` and Spark's own checkpoint format. For a Parquet table, use
    :func:`stored`.
    """
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared directory and read it back.

    Compared with :func:`checkpoint_to_parquet`, the result is compact, has a known size and
    supports column pruning.
    """
    return _write_and_reload(rows, make_scratch_path(rows.sparkSession, "table"))


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`stored`, but delete the table on exit. It must not be read after the block ends."""
    staging_dir = StagingDir(
        HadoopPath(rows.sparkSession, get_shared_dir(rows.sparkSession)) / "kerbline"
    )
    try:
        yield _write_and_reload(rows, f"{staging_dir.path}/table")
    finally:
        staging_dir.discard()


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    with session_defaults(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_compacted(rows: DataFrame) -> DataFrame:
    """Materialize narrow rows in as few files as the row count needs, regardless of task count."""
    with cached(rows):
        return stored(rows.coalesce(1 + rows.count() // _NARROW_ROWS_PER_FILE))


def materialize_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize narrow rows for a join. The table is broadcast if small and shuffled otherwise."""
    lookup_df = materialize_compacted(rows)
    return broadcast_if_small(lookup_df, lookup_df.count())
