"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.parcels import FAN_OUT
from kerbline.llm.tables import DOCUMENTS
from kerbline.llm.tasks import SHARD_BYTES, arrow_schema
from kerbline.settings import BROADCAST_ROWS, SLICE_ROWS
from tests.support import get_sample_tables_dir

# Forces small tables through the large-scale code paths: many shards, hot keys and shuffle joins.
LARGE_SCALE_CONF = {
    SHARD_BYTES.key: 600,
    FAN_OUT.key: 4,
    BROADCAST_ROWS.key: 1,
    SLICE_ROWS.key: 5,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    cdf component count cut digest draw first group host identity ids kept key least match number path
    piece place pool rank repeats route row rule score sender shard size start tokens verdict a.b
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "\0\0 \0",
    "naïve café 日本語 😀\u00a0nbsp",
    "\n\nA\r\nA\r\n\n",
]


def create_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    pa_schema = arrow_schema(schema)
    table = pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
    )
    return spark.createDataFrame(table, schema)


def documents(spark: SparkSession, rows: Iterable[Sequence[object]]) -> DataFrame:
    """Create a documents DataFrame from rows of ID, text, and optionally language and source."""
    rows_with_defaults = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    return create_df(spark, rows_with_defaults, DOCUMENTS.schema)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.001"
) -> list[tuple]:
    table = pq.read_table(
        Path(get_sample_tables_dir(scale), f"{table_name}.parquet"),
        columns=list(columns),
    )
    return list(zip(*table.to_pydict().values()))


def generate_text(rng: Random, words: int) -> str:
    syllables = (
        "an be co di el fo gu ha in jo ka lu mé no or pi qu ré st th ul ve wo".split()
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
