"""A table of customer versions with validity periods (a type 2 slowly changing dimension)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.operators.ordered import SlicedKeyOrder, nearest_non_null
from kerbline.sources.tables import CUSTOMER_UPDATES
from kerbline.streaming.replay import make_table_replay_source, replay
from kerbline.streaming.runs import Run, run_stream
from kerbline.streaming.upserts import UpsertTable, merge_sink

CUSTOMER_PERIOD_SCHEMA = (
    "customer_id bigint, valid_from timestamp, valid_to timestamp, is_current boolean, "
    "update_id bigint, customer_info string"
)


def to_open_periods(updates: DataFrame) -> DataFrame:
    """Convert each update to an open-ended validity period."""
    return updates.select(
        "customer_id",
        F.col("ts").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
        "update_id",
        "customer_info",
    )


def close_periods(periods: DataFrame) -> DataFrame:
    """Set ``valid_to`` to the customer's next ``valid_from``. Ties keep the highest ``update_id``."""
    order = SlicedKeyOrder.fit(periods, ["customer_id"], ["valid_from"])
    deduplicated = periods.groupBy("customer_id", "valid_from").agg(
        F.max("update_id").alias("update_id"),
        F.max_by("customer_info", "update_id").alias("customer_info"),
    )
    with_valid_to = order.after(deduplicated, valid_to=nearest_non_null("valid_from"))
    return with_valid_to.withColumn("is_current", F.isnull("valid_to")).select(
        *periods.columns
    )


class CustomerHistoryTable:
    """The persisted validity periods. Loads are idempotent and accept updates in any order."""

    def __init__(self, path: str):
        self._table = UpsertTable(path, ["customer_id"])

    def load(self, updates: DataFrame) -> None:
        self._table.merge(
            to_open_periods(updates),
            lambda existing, incoming: close_periods(existing.unionByName(incoming)),
        )


def stream_customer_history(
    spark: SparkSession, updates: str, output: str, run: Run
) -> None:
    """Merge customer updates into a table of validity periods, no matter how late they arrive."""
    stream = CUSTOMER_UPDATES.stream(spark, updates, run)
    run_stream(stream, merge_sink(CustomerHistoryTable(output).load), run)


def customer_history_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Return the validity period of each customer version, merged from out-of-order updates."""
    updates = make_table_replay_source(spark, tables, CUSTOMER_UPDATES)
    return replay(stream_customer_history, updates, at_least=3).upserted(
        CUSTOMER_PERIOD_SCHEMA
    )
