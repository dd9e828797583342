"""Find obsolete state and table versions left by earlier runs of a stream.

A run deletes only its own files, so each restart orphans the last state and table versions of the
previous run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from kerbline.storage import HadoopPath
from kerbline.streaming.upserts import list_superseded_versions


def run_retention_list(
    spark: SparkSession, stream_checkpoint: str, tables: Sequence[str] = ()
) -> list[str]:
    """Print and return the obsolete directories of a stopped stream and its upsert tables.

    Nothing is deleted. The last two micro-batches are excluded, since the latest may be rerun.
    """
    steps_dir = HadoopPath(spark, stream_checkpoint) / "steps"
    obsolete_paths = [
        f"{steps_dir.path}/step={batch_id}"
        for batch_id in steps_dir.numbered("step")[:-2]
    ]
    obsolete_paths += [
        version
        for table in tables
        for version in list_superseded_versions(spark, table)
    ]
    print(*obsolete_paths, sep="\n")
    return obsolete_paths
