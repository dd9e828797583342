"""Revision history of each row's as-of join match when versions arrive out of order.

A version is relevant to a row if its time is at or before the row's and it arrived before every
better match. Walking back from the row's final version, these form a chain of decreasing arrival
times that ends at the first version already available when the row arrived. Traversing the chains
is linear in the output size, whereas joining rows to versions would be quadratic for a hot key.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.operators.ordered import SLICE_COLUMN, SlicedKeyOrder
from kerbline.settings import SLICE_ROWS, get_shuffle_partitions

# Pickle the pandas UDF by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LINK_SCHEMA = "row_id bigint, version_time bigint, version_id bigint, known_at bigint"


def version_revisions(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Return every revision of each row as ``row_id``, ``revision``, ``known_at`` and ``version_id``.

    Both inputs have integer columns ``id`` (unique) and ``key``, and timestamp columns ``time`` and
    ``arrival``. The best match is the latest version at or before the row's time, with ties broken
    by highest id. Revision 0 is the best match at the row's arrival, or null if there is none. Each
    later arrival time that brings a better match adds a revision.
    """

    def to_timeline(df: DataFrame, is_row: bool) -> DataFrame:
        micros_cols = (F.unix_micros(name).alias(name) for name in ("time", "arrival"))
        return df.select("key", "id", *micros_cols, F.lit(is_row).alias("is_row"))

    timeline = (
        to_timeline(rows, True)
        .union(to_timeline(versions, False))
        .where(F.isnotnull("key"))
    )
    entry_count = timeline.count()
    spark = rows.sparkSession
    ordering = SlicedKeyOrder.fit(
        timeline, ["key"], ["time", "is_row", "id"], entry_count
    )
    sliced_df = ordering.sliced(timeline)
    if ordering.is_busy is not None:
        sliced_df = sliced_df.unionByName(
            _replicate_to_earlier_slices(sliced_df.where(ordering.is_busy))
        )
    num_groups = max(get_shuffle_partitions(spark), entry_count // SLICE_ROWS.of(spark))
    candidates_df = (
        sliced_df.withColumn(
            "group", F.pmod(F.xxhash64("key", SLICE_COLUMN), F.lit(num_groups))
        )
        .groupBy("group")
        .applyInPandas(_build_version_chains, _LINK_SCHEMA)
    )

    # Give every row a null-version fallback, which ranks last and is known from the row's arrival.
    fallback_df = rows.select(
        F.col("id").alias("row_id"), F.unix_micros("arrival").alias("known_at")
    )
    best_first_window = Window.partitionBy("row_id").orderBy(
        F.desc("version_time"), F.desc("version_id")
    )
    better_known_at = F.min("known_at").over(
        best_first_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    revision = F.row_number().over(Window.partitionBy("row_id").orderBy("known_at")) - 1
    return (
        candidates_df.unionByName(fallback_df, allowMissingColumns=True)
        .withColumn("better_known", better_known_at)
        .where(F.isnull("better_known") | (F.col("known_at") < F.col("better_known")))
        .select(
            "row_id",
            revision.alias("revision"),
            F.timestamp_micros("known_at").alias("known_at"),
            "version_id",
        )
    )


def _replicate_to_earlier_slices(hot_key_df: DataFrame) -> DataFrame:
    """Replicate hot-key rows to the earlier slices that their version chains may reach.

    A chain reaches no further back than the nearest slice that had a version when the row arrived,
    which is nearly always the adjacent one. The arrays hold at most one entry per slice.
    """

    def filter_reachable_slices(slices: Column, arrival: Column) -> Column:
        last_known = F.array_max(
            F.filter(slices, lambda s: s["first_version"] <= arrival)
        )
        return F.filter(
            slices,
            lambda s: s[SLICE_COLUMN] >= F.coalesce(last_known[SLICE_COLUMN], F.lit(0)),
        )

    def drop_superseded_slices(slices: Column) -> Column:
        """Drop slices whose versions all arrived at or after some version in a later slice."""

        def prepend_unless_superseded(acc: Column, earlier_slice: Column) -> Column:
            is_superseded = (
                F.get(acc, 0)["first_version"] <= earlier_slice["first_version"]
            )
            return F.when(is_superseded, acc).otherwise(
                F.array_prepend(acc, earlier_slice)
            )

        return F.aggregate(
            F.reverse(slices), F.slice(slices, 1, 0), prepend_unless_superseded
        )

    is_row = F.col("is_row")
    arrival = F.col("arrival")
    per_slice_df = hot_key_df.groupBy("key", SLICE_COLUMN).agg(
        F.min(F.when(~is_row, arrival)).alias("first_version"),
        F.min(F.when(is_row, arrival)).alias("first_row"),
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_with_versions = F.when(
        F.isnotnull("first_version"), F.struct(SLICE_COLUMN, "first_version")
    )
    reachable_df = per_slice_df.withColumn(
        "earlier", F.collect_list(slice_with_versions).over(preceding_window)
    ).select(
        "key",
        SLICE_COLUMN,
        drop_superseded_slices(
            filter_reachable_slices(F.col("earlier"), F.col("first_row"))
        ).alias("earlier"),
    )
    return (
        hot_key_df.where(is_row)
        .join(reachable_df, ["key", SLICE_COLUMN])
        .withColumn(
            SLICE_COLUMN,
            F.explode(filter_reachable_slices(F.col("earlier"), arrival)[SLICE_COLUMN]),
        )
        .drop("earlier")
    )


def _build_version_chains(entries: pd.DataFrame) -> pd.DataFrame:
    """Build each row's version chain within its slice. ``entries`` must contain complete slices."""
    entries = entries.sort_values(["key", SLICE_COLUMN, "time", "is_row", "id"])
    slice_ids = entries.groupby(["key", SLICE_COLUMN], sort=False).ngroup().tolist()
    arrivals = entries["arrival"].tolist()

    row_indices = []
    version_indices = []
    version_stack = []
    current_slice = None
    for idx, (slice_id, is_row) in enumerate(
        zip(slice_ids, entries["is_row"].tolist())
    ):
        if slice_id != current_slice:
            version_stack, current_slice = [], slice_id
        if is_row:
            for version_idx in reversed(version_stack):
                row_indices.append(idx)
                version_indices.append(version_idx)
                if arrivals[version_idx] <= arrivals[idx]:
                    break
        else:
            while version_stack and arrivals[version_stack[-1]] >= arrivals[idx]:
                version_stack.pop()
            version_stack.append(idx)

    ids, times, arrival_times = (
        entries[name].to_numpy("int64") for name in ("id", "time", "arrival")
    )
    return pd.DataFrame(
        {
            "row_id": ids[row_indices],
            "version_time": times[version_indices],
            "version_id": ids[version_indices],
            "known_at": np.maximum(
                arrival_times[row_indices], arrival_times[version_indices]
            ),
        }
    )
