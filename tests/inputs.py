"""Test row builders and helpers to write and stream the rows. All data is synthetic."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kerbline.sources.tables import Table
from kerbline.streaming.revised import read_current_results
from kerbline.streaming.runs import Run, Until
from kerbline.streaming.sinks import read_output
from kerbline.streaming.upserts import read_upsert_table
from tests.support import at

EPOCH = datetime.fromtimestamp(0, timezone.utc)

STATION = (-73.9947, 40.750626)
MUSEUM = (-73.9776, 40.7614)
MIDTOWN = (-73.9779, 40.7456)
NORTH_POLE = (0.0, 90.0)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "boolean": pa.bool_(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def to_arrow_table(table: Table, rows: Sequence[dict]) -> pa.Table:
    """Convert dict rows to an Arrow table, filling missing columns with null."""
    columns = re.findall(r"(\w+) (decimal\(12,2\)|\w+)", table.schema)
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark: SparkSession, table: Table, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows), table.schema)


def write_tables(base_dir: Path, tables: Mapping[Table, Sequence[dict]]) -> str:
    for table, rows in tables.items():
        pq.write_table(to_arrow_table(table, rows), table.path_in(base_dir))
    return str(base_dir)


def start(
    ride_id, minute, origin=STATION, goal=MUSEUM, taxi=1, driver=1, arrives=None
) -> dict:
    return {
        "ride_id": ride_id,
        "is_start": True,
        "start_time": at(minute),
        "end_time": EPOCH,
        **dict(zip(("start_lon", "start_lat", "end_lon", "end_lat"), (*origin, *goal))),
        "passenger_cnt": 1,
        "taxi_id": taxi,
        "driver_id": driver,
        "arrival_time": at(minute if arrives is None else arrives),
    }


def end(ride_id, start_minute, end_minute, arrives=None, **ride_kwargs) -> dict:
    event = start(
        ride_id,
        start_minute,
        arrives=end_minute if arrives is None else arrives,
        **ride_kwargs,
    )
    return {**event, "is_start": False, "end_time": at(end_minute)}


def fare(ride_id, minute, tip=0, driver=1, arrives=None) -> dict:
    return {
        "ride_id": ride_id,
        "taxi_id": 1,
        "driver_id": driver,
        "start_time": at(minute),
        "payment_type": "CARD",
        "tip": Decimal(tip),
        "total_fare": Decimal(10 + tip),
        "arrival_time": at(minute if arrives is None else arrives),
    }


def request(request_id, kind, minute, body) -> dict:
    return {
        "request_id": request_id,
        "kind": kind,
        "issued_at": at(minute),
        "body": body,
    }


def make_query(query_id, minute, body) -> dict:
    return {"query_id": query_id, "issued_at": at(minute), "body": body}


def _times(second: float, arrives: float) -> dict:
    return {"ts": at(seconds=second), "arrival_time": at(seconds=arrives)}


def make_sensor_reading(second, speed=30.0, throttle=10.0) -> dict:
    sensor_values = {"speed": speed, "throttle": throttle}
    return {
        "event_id": str(second),
        "car_id": "car",
        **sensor_values,
        **_times(second, second),
    }


def make_user_event(event_id, second, arrives) -> dict:
    return {
        "event_id": event_id,
        "user_id": "U1",
        "source_partition": 0,
        **_times(second, arrives),
    }


def make_trade(second, arrives) -> dict:
    """Build a trade for customer 1, using ``second`` as the trade ID."""
    return {"trade_id": second, "customer_id": 1, **_times(second, arrives)}


def update(second, arrives) -> dict:
    """Build an update for customer 1, using ``second`` as the update ID."""
    return {"update_id": second, "customer_id": 1, **_times(second, arrives)}


class StreamJobHarness:
    """Run a streaming job with one source directory per input. Each delivery restarts it from the checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: Path,
        job: Callable,
        tables: Sequence[Table],
        options: dict,
    ):
        self._spark = spark
        self._job = job
        self._tables = tables
        self._options = options
        self._numbers = count()
        self.inboxes = [base_dir / table.name for table in tables]
        self.output = base_dir / "output"
        self.checkpoint = base_dir / "checkpoint"
        for source_dir in self.inboxes:
            source_dir.mkdir()

    def land(self, *inputs: Sequence[dict]) -> None:
        """Write one Parquet file to the source directory of each non-empty input."""
        for table, source_dir, rows in zip(self._tables, self.inboxes, inputs):
            if rows:
                pq.write_table(to_arrow_table(table, rows), source_dir / "_landing")
                (source_dir / "_landing").rename(
                    source_dir / f"{next(self._numbers)}.parquet"
                )

    def run(self, until: Until = Until.CAUGHT_UP, **run_options) -> None:
        run = Run(str(self.checkpoint), until, **run_options)
        self._job(
            self._spark, *map(str, self.inboxes), str(self.output), run, **self._options
        )

    def deliver(self, *inputs: Sequence[dict]) -> None:
        self.land(*inputs)
        self.run()

    def drain(self, *inputs: Sequence[dict]) -> None:
        self.land(*inputs)
        self.run(Until.DRAINED)

    def appended(self, schema: str, subdir: str = "") -> DataFrame:
        return read_output(self._spark, str(self.output / subdir), schema)

    def revised(self, schema: str) -> DataFrame:
        return read_current_results(self._spark, str(self.output), schema)

    def upserted(self, schema: str, subdir: str = "") -> DataFrame:
        return read_upsert_table(self._spark, str(self.output / subdir), schema)

    def kept(self, name: str) -> pa.Table:
        """Read a state table saved by the latest micro-batch."""
        batch_dirs = self.checkpoint.glob("steps/step=*")
        return pq.read_table(
            max(batch_dirs, key=lambda batch_dir: int(batch_dir.name[5:])) / name
        )

    def forget_last_commit(self) -> None:
        """Delete the last commit to simulate a crash between writing a batch's output and committing it."""
        commits_dir = self.checkpoint / "commits"
        last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
