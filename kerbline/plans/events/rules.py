"""Match two-event sequence rules per user, such as "a view, then a purchase".

An event of a rule's first type stays pending, with no timeout, until the user's next event of the second
type, which matches all pending events. If both types are the same, consecutive events are paired.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.frames import broadcast_if_small, create_literal_df
from kerbline.operators.ordered import SlicedKeyOrder, nearest_non_null
from kerbline.sources.tables import EVENTS, PAIR_RULES
from kerbline.streaming.replay import make_table_replay_source, replay
from kerbline.streaming.revised import write_revisions
from kerbline.streaming.runs import Run
from kerbline.streaming.steps import MicroBatch, run_micro_batches

DEFAULT_RULES = ((1, "view", "purchase"), (2, "click", "click"))

MATCH_SCHEMA = (
    "rule_id int, user_id bigint, first_event_id bigint, second_event_id bigint"
)


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return the events with a non-null id, timestamp, user and type."""
    return events.select("event_id", "ts", "user_id", "event_type").dropna()


def with_rule_roles(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each event to the rules that reference its type, adding ``is_first`` and ``is_second``."""
    rule_event_type = F.explode(F.array_distinct(F.array("first_type", "second_type")))
    roles_df = rules.withColumn("event_type", rule_event_type).select(
        "rule_id",
        "event_type",
        (F.col("event_type") == F.col("first_type")).alias("is_first"),
        (F.col("event_type") == F.col("second_type")).alias("is_second"),
    )
    return events.join(roles_df, "event_type")


def with_next_match(rule_events: DataFrame) -> DataFrame:
    """Return first-type events with ``partner``, the id of the next second-type event or null."""
    order = SlicedKeyOrder.fit(
        rule_events, ["rule_id", "user_id"], ["ts", "event_id", "event_type"]
    )
    second_event_id = F.when(F.col("is_second"), F.col("event_id"))
    return order.after(rule_events, partner=nearest_non_null(second_event_id)).filter(
        "is_first"
    )


def _select_matches(first_events: DataFrame) -> DataFrame:
    return first_events.filter(F.isnotnull("partner")).select(
        "rule_id",
        "user_id",
        F.col("event_id").alias("first_event_id"),
        F.col("partner").alias("second_event_id"),
    )


def match_rules(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Find all matching event pairs in batch mode, after deduplicating the events."""
    return _select_matches(
        with_next_match(with_rule_roles(filter_valid_events(events).distinct(), rules))
    )


def stream_rule_matches(
    spark: SparkSession, events: str, output: str, run: Run, rules: DataFrame | str
) -> None:
    """Append the event pairs that match a table of rules, as a changelog with retractions.

    ``rules`` is a DataFrame, or the path of a Parquet table, with ``rule_id``, ``first_type`` and
    ``second_type``. A path is reloaded in every micro-batch, so a new rule applies from then on.

    Events may arrive in any order. A micro-batch usually needs only the pending events from state. If a
    user has an event at or before the latest event time already seen, that user's logged events are
    reprocessed and any pairs that no longer match are retracted.
    """

    def process_batch(batch: MicroBatch) -> None:
        current_rules = (
            PAIR_RULES.read(batch.spark, rules) if isinstance(rules, str) else rules
        )
        new_events = with_rule_roles(batch.rows, current_rules)
        history_df = batch.history("roles", new_events)
        rule_events = batch.with_recalled("waiting", new_events)
        previous_matches = None
        late_users = (
            new_events.filter(F.col("ts") <= batch.newest_before("ts"))
            .select("user_id")
            .distinct()
        )
        if late_user_count := late_users.count():
            past_events = history_df.join(
                broadcast_if_small(late_users, late_user_count), "user_id", "left_semi"
            )
            past_events = batch.reuse(past_events.distinct())
            rule_events = rule_events.unionByName(past_events)
            previous_matches = _select_matches(with_next_match(past_events))
        first_events = batch.reuse(with_next_match(batch.reuse(rule_events.distinct())))
        batch.keep("waiting", first_events.filter(F.isnull("partner")).drop("partner"))
        write_revisions(batch, output, previous_matches, _select_matches(first_events))

    run_micro_batches(
        [filter_valid_events(EVENTS.stream(spark, events, run))],
        process_batch,
        run,
        clocks=["ts"],
    )


def rule_pair_matches_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match each view to the user's next purchase, and each click to the user's next click."""
    job = partial(
        stream_rule_matches,
        rules=create_literal_df(spark, DEFAULT_RULES, PAIR_RULES.schema),
    )
    return replay(
        job, make_table_replay_source(spark, tables_dir, EVENTS, "ts")
    ).revised(MATCH_SCHEMA)
