"""Four ways to enrich trades with customer records, trading off latency against correctness.

* The backfill and the as-of stream use the version valid at the trade's event time; the stream
  buffers each trade until that version is final.
* The last-arrived stream emits immediately, using the most recently arrived version.
* The corrected stream emits the best known version, then a correction whenever a better one arrives.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.times import arrived_within, timestamp_from_micros
from kerbline.operators.asof import asof_join
from kerbline.operators.revisions import version_revisions
from kerbline.sources.tables import CUSTOMER_UPDATES, TRADES
from kerbline.streaming.replay import (
    ReplayResult,
    StreamJob,
    make_table_replay_source,
    replay,
)
from kerbline.streaming.runs import Run
from kerbline.streaming.steps import (
    ARRIVAL_ORDER,
    ReorderBuffer,
    MicroBatch,
    run_micro_batches,
)

TRADE_ALLOWED_LATENESS = timedelta(seconds=60)

ENRICHED_TRADE_SCHEMA = (
    "trade_id bigint, customer_id bigint, trade_ts timestamp, trade_info string, "
    "update_id bigint, customer_ts timestamp, customer_info string"
)
REVISION_SCHEMA = "trade_id bigint, revision int, known_at timestamp, update_id bigint, customer_info string"

_TRADE_COLUMNS = ["trade_id", "customer_id", "ts", "trade_info"]
_UPDATE_COLUMNS = ["update_id", "customer_id", "ts", "customer_info"]


def enrich_trades(
    trades: DataFrame, updates: DataFrame, time_col: str = "ts"
) -> DataFrame:
    """Join each trade to its customer's latest update as of the trade's ``time_col``."""
    return _enrich(
        _with_join_time(trades, _TRADE_COLUMNS, time_col),
        _with_join_time(updates, _UPDATE_COLUMNS, time_col),
    )


def compute_trade_revisions(trades: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each trade's initial match and all corrections, with the time each became known."""

    def to_revision_input(df: DataFrame, id_column: str) -> DataFrame:
        selected = df.select(id_column, "customer_id", "ts", "arrival_time")
        return selected.toDF("id", "key", "time", "arrival")

    revisions = version_revisions(
        to_revision_input(trades, "trade_id"), to_revision_input(updates, "update_id")
    )
    return (
        revisions.withColumnsRenamed({"row_id": "trade_id", "version_id": "update_id"})
        .join(updates.select("update_id", "customer_info"), "update_id", "left")
        .select("trade_id", "revision", "known_at", "update_id", "customer_info")
    )


def _with_join_time(df: DataFrame, columns: list[str], time_col: str) -> DataFrame:
    """Select ``columns`` where the first is non-null, adding ``time_col`` as the join time ``at``."""
    return df.filter(F.isnotnull(columns[0])).select(
        *columns, F.col(time_col).alias("at")
    )


def _enrich(trades: DataFrame, updates: DataFrame) -> DataFrame:
    return asof_join(
        trades, updates, "customer_id", "at", "trade_id", "update_id"
    ).select(
        "trade_id",
        "customer_id",
        F.col("ts").alias("trade_ts"),
        "trade_info",
        "version.update_id",
        F.col("version.ts").alias("customer_ts"),
        "version.customer_info",
    )


def _make_enrichment_handler(
    time_col: str, output: str
) -> Callable[[MicroBatch], None]:
    """Build a micro-batch handler that enriches trades, keeping one version per customer in state."""

    def process_batch(batch: MicroBatch) -> None:
        updates = batch.with_recalled(
            "current", _with_join_time(batch.rows, _UPDATE_COLUMNS, time_col)
        )
        batch.emit(
            output,
            _enrich(_with_join_time(batch.rows, _TRADE_COLUMNS, time_col), updates),
        )
        latest_version = F.max_by(F.struct("*"), F.struct("at", "update_id")).alias(
            "last"
        )
        batch.keep(
            "current",
            updates.groupBy("customer_id").agg(latest_version).select("last.*"),
        )

    return process_batch


def _read_streams(
    spark: SparkSession, trades: str, updates: str, run: Run
) -> list[DataFrame]:
    return [
        TRADES.stream(spark, trades, run),
        CUSTOMER_UPDATES.stream(spark, updates, run),
    ]


def stream_trades_asof(
    spark: SparkSession,
    trades: str,
    updates: str,
    output: str,
    run: Run,
    allowance: timedelta = TRADE_ALLOWED_LATENESS,
) -> None:
    """Append each trade with the customer version valid at its event time. Late rows are dropped."""
    reorder_buffer = ReorderBuffer(
        "ts", allowance, "arrival_time", only=arrived_within("ts", allowance)
    )
    run_micro_batches(
        _read_streams(spark, trades, updates, run),
        _make_enrichment_handler("ts", output),
        run,
        reorder_buffer,
    )


def stream_trades_last_arrived(
    spark: SparkSession, trades: str, updates: str, output: str, run: Run
) -> None:
    """Append each trade in the micro-batch it arrives in, with the last-arrived customer record.

    A trade delivered out of arrival order gets the last record to have arrived by its delivery.
    """
    enrich_batch = _make_enrichment_handler("arrival_time", output)

    def process_batch(batch: MicroBatch) -> None:
        arrival_lower_bound = F.when(
            F.isnotnull("trade_id"), batch.newest_before("arrival_time")
        )
        batch.rows = batch.rows.withColumn(
            "arrival_time", F.greatest("arrival_time", arrival_lower_bound)
        )
        enrich_batch(batch)

    run_micro_batches(
        _read_streams(spark, trades, updates, run),
        process_batch,
        run,
        clocks=["arrival_time"],
    )


def stream_trade_corrections(
    spark: SparkSession, trades: str, updates: str, output: str, run: Run
) -> None:
    """Append an initial match for each trade, and a correction whenever a better version arrives.

    Lateness is unbounded, so the trade and update histories stay in the checkpoint as append-only
    logs. A micro-batch reprocesses only the past trades at or after one of its updates for the same
    customer. An update delivered out of arrival order gets a ``known_at`` just after the arrivals
    already processed.
    """

    def process_batch(batch: MicroBatch) -> None:
        new_trades = batch.rows.filter(F.isnotnull("trade_id")).select(
            "trade_id", "customer_id", "ts", "arrival_time"
        )
        high_water_mark = batch.marks_before.get("arrival_time")
        batch_start_micros = (
            None
            if high_water_mark is None or not batch.row_count
            else high_water_mark + 1
        )
        batch.raise_marks({"arrival_time": batch_start_micros})
        known_at = F.greatest(
            "arrival_time", timestamp_from_micros(batch_start_micros)
        ).alias("arrival_time")
        new_updates = batch.rows.filter(F.isnotnull("update_id")).select(
            *_UPDATE_COLUMNS, known_at
        )
        changed_customers = new_updates.groupBy("customer_id").agg(
            F.min("ts").alias("changed_from")
        )
        # A global lower bound lets the scan skip the log's older files.
        is_recent = F.col("ts") >= new_updates.agg(F.min("ts")).scalar()
        past_trades = (
            batch.history("trades", new_trades)
            .filter(is_recent)
            .join(changed_customers, "customer_id")
        )
        affected_trades = batch.reuse(
            new_trades.unionByName(
                past_trades.filter("ts >= changed_from").drop("changed_from")
            )
        )
        candidate_updates = _get_candidate_updates(affected_trades, new_updates, batch)
        new_trade_flags = new_trades.select("trade_id", F.lit(True).alias("is_new"))
        revisions = compute_trade_revisions(affected_trades, candidate_updates).join(
            new_trade_flags, "trade_id", "left"
        )
        is_new_revision = F.col("is_new") | (
            F.col("known_at") >= timestamp_from_micros(batch_start_micros)
        )
        batch.emit(output, revisions.filter(is_new_revision).drop("is_new"))

    run_micro_batches(
        _read_streams(spark, trades, updates, run),
        process_batch,
        run,
        ARRIVAL_ORDER,
        clocks=["arrival_time"],
    )


def _get_candidate_updates(
    trades: DataFrame, new_updates: DataFrame, batch: MicroBatch
) -> DataFrame:
    """Return all updates that could have been the best match for one of the trades at any point.

    Each customer's latest version is kept in state. Superseded versions are logged with the time at
    which a later one was both valid and known, so recent trades only need the tail of that log.
    """
    updates = batch.with_recalled("latest", new_updates)
    latest_version = F.max_by(F.struct("*"), F.struct("ts", "update_id")).alias("last")
    latest_updates = batch.reuse(updates.groupBy("customer_id").agg(latest_version))
    batch.keep("latest", latest_updates.select("last.*"))
    superseded = updates.join(latest_updates, "customer_id").filter(
        "update_id != last.update_id"
    )
    superseded = superseded.withColumn(
        "outdated_at", F.greatest("last.ts", "last.arrival_time")
    ).drop("last")

    (min_trade_micros,) = trades.agg(
        F.min(F.unix_micros(F.least("ts", "arrival_time")))
    ).first()
    past_updates = batch.history("updates", superseded).filter(
        F.col("outdated_at") > timestamp_from_micros(min_trade_micros)
    )
    customer_ids = trades.select("customer_id").distinct()
    return updates.unionByName(past_updates.drop("outdated_at")).join(
        customer_ids, "customer_id", "left_semi"
    )


def _replay_trades_and_updates(
    job: StreamJob, spark: SparkSession, tables: str
) -> ReplayResult:
    return replay(
        job,
        make_table_replay_source(spark, tables, TRADES),
        make_table_replay_source(spark, tables, CUSTOMER_UPDATES),
    )


def trades_asof_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Return all stored trades, including late ones, with the customer version valid at trade time."""
    return enrich_trades(
        TRADES.load(spark, tables), CUSTOMER_UPDATES.load(spark, tables)
    )


def trades_asof_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return each on-time trade with the customer version valid at trade time, once that is final."""
    return _replay_trades_and_updates(stream_trades_asof, spark, tables).appended(
        ENRICHED_TRADE_SCHEMA
    )


def trades_last_arrived_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return each trade with the last-arrived customer record, regardless of its event time."""
    return _replay_trades_and_updates(
        stream_trades_last_arrived, spark, tables
    ).appended(ENRICHED_TRADE_SCHEMA)


def trades_corrected_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return each trade's initial customer version and every subsequent correction."""
    return _replay_trades_and_updates(stream_trade_corrections, spark, tables).appended(
        REVISION_SCHEMA
    )
