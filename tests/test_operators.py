"""Tests that compare the generic operators with brute-force results on skewed data."""

from __future__ import annotations

import statistics
from collections import Counter
from datetime import timedelta
from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from kerbline.frames import create_literal_df
from kerbline.operators import copies
from kerbline.operators.graphs import ConnectedComponents, shortest_path_costs, pagerank
from kerbline.operators.medians import median_of_flagged, with_middle_flag
from kerbline.operators.ordered import (
    FOLLOWING_ROWS,
    BEFORE,
    RUNNING,
    SLICE_COLUMN,
    SlicedKeyOrder,
    nearest_non_null,
    max_aggregate,
    min_aggregate,
    total,
)
from kerbline.operators.ranges import fit_bins, range_join
from kerbline.operators.revisions import version_revisions
from kerbline.operators.search import RangeBoundaries
from kerbline.operators.trailing import trailing_sum
from kerbline.settings import BROADCAST_ROWS, SLICE_ROWS
from tests.support import assert_rows_equal, at, collect_sorted_rows, settings


@pytest.fixture(autouse=True)
def small_slices(spark):
    with settings(spark, {SLICE_ROWS.key: 10}):
        yield


@pytest.mark.parametrize("length", [0, 1, 2, 7, 8, 100])
def test_locate_counts_boundaries_below_value(spark, length):
    boundaries = list(range(0, 3 * length, 3))
    actual_df = RangeBoundaries(list(map(str, boundaries)), LongType()).locate(
        spark.range(-2, 310), F.col("id"), "below"
    )
    assert_rows_equal(
        actual_df,
        [
            (value, sum(boundary < value for boundary in boundaries))
            for value in range(-2, 310)
        ],
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_scans_match_unsliced_scans(spark, keys):
    rng = Random(0)
    rows = [
        (
            rng.choice([None, None, "busy", "busy", str(row_id % 40)]),
            rng.randrange(9),
            row_id,
            value,
        )
        for row_id in range(500)
        for value in [rng.choice([*[None] * 30, -3, 1, 8])]
    ]
    df = create_literal_df(spark, rows, "key string, time int, id int, value bigint")
    order = SlicedKeyOrder.fit(df, keys, ["time", "id"])
    assert order.is_busy is not None
    actual_df = order.scan(
        df,
        so_far=(total("value"), RUNNING),
        highest=(max_aggregate("value"), BEFORE),
        lowest=(min_aggregate("value"), FOLLOWING_ROWS),
        previous=(nearest_non_null("value"), BEFORE),
        following=(nearest_non_null("value"), FOLLOWING_ROWS),
    )

    def get_partition_key(row):
        return str(row[0]) if keys else ""

    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (get_partition_key(row), row[1:3])),
        get_partition_key,
    ):
        group_rows = list(group)
        for i, row in enumerate(group_rows):
            running, preceding, following = (
                [other[3] for other in frame if other[3] is not None]
                for frame in (group_rows[: i + 1], group_rows[:i], group_rows[i + 1 :])
            )
            extremes = (max(preceding, default=None), min(following, default=None))
            neighbours = ((preceding or [None])[-1], (following or [None])[0])
            expected.append(
                (*row, sum(running) if running else None, *extremes, *neighbours)
            )
    assert_rows_equal(actual_df, expected)


def test_hot_key_with_identical_times_is_split_into_slices(spark):
    is_hot_key = F.col("id") % 3 == 0
    df = spark.range(90_000).withColumns(
        {"key": F.when(is_hot_key, -1).otherwise(F.col("id") % 1000), "time": F.lit(5)}
    )
    slice_counts_df = (
        SlicedKeyOrder.fit(df, ["key"], ["time", "id"])
        .sliced(df)
        .groupBy("key", SLICE_COLUMN)
        .count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < 15_000
    assert slice_counts_df.filter(
        (F.col("key") >= 0) & (F.col(SLICE_COLUMN) != 0)
    ).isEmpty()


def test_uniformly_distributed_keys_are_not_sliced(spark):
    df = spark.range(5000).withColumn("key", F.col("id") % 500)
    assert SlicedKeyOrder.fit(df, ["key"], ["id"]).cuts is None


def test_heavily_duplicated_row_is_numbered_across_partitions(spark):
    num_copies = 12 * copies.COPIES_PER_CHUNK + 1
    counts_df = create_literal_df(
        spark, [(1, 2), (2, num_copies), (3, 1)], "time int, copies bigint"
    )
    numbered_df = copies.number_rows(
        counts_df, SlicedKeyOrder.fit(counts_df, [], ["time"]), "number"
    )
    grouped_by_time = numbered_df.withColumn("task", F.spark_partition_id()).groupBy(
        "time"
    )
    assert_rows_equal(
        grouped_by_time.agg(
            F.min("number"),
            F.max("number"),
            F.count_distinct("number"),
            F.count_distinct("task") > 1,
        ),
        [
            (1, 1, 2, 2, False),
            (2, 3, num_copies + 2, num_copies, True),
            (3, num_copies + 3, num_copies + 3, 1, False),
        ],
    )


def test_trailing_sum_includes_both_bounds(spark):
    df = spark.createDataFrame(
        [(at(minute),) for minute in (0, 10, 10, 21)], "time timestamp"
    )
    sums_df = trailing_sum(df, [], "time", F.lit(1), timedelta(minutes=10), "seen")
    assert_rows_equal(sums_df, [(at(0), 1), (at(10), 3), (at(21), 1)])


def test_medians_are_exact(spark):
    rng = Random(1)
    groups = {
        size: [rng.randrange(-40, 40) for _ in range(size)]
        for size in (1, 2, 3, 4, 300, 301)
    }
    value_counts_df = create_literal_df(
        spark,
        [
            (key, *value_count)
            for key, values in groups.items()
            for value_count in Counter(values).items()
        ],
        "key int, value int, times bigint",
    )
    flagged_df = with_middle_flag(
        value_counts_df,
        SlicedKeyOrder.fit(value_counts_df, ["key"], ["value"]),
        "times",
    )
    assert_rows_equal(
        flagged_df.groupBy("key").agg(median_of_flagged("value")),
        [(key, float(statistics.median(values))) for key, values in groups.items()],
    )


@pytest.mark.parametrize(
    "points", [[*range(60), *[30] * 60, -(10**15), 10**15], [7] * 5, []]
)
def test_range_join_returns_each_match_exactly_once(spark, points):
    ranges = [
        (None, None),
        (None, 7),
        (30, None),
        (30, 30),
        (9, 3),
        (-(10**16), 12),
        (59, 10**14),
    ]
    points_df = create_literal_df(spark, [(point,) for point in points], "point bigint")
    (bins,) = fit_bins(points_df, F.col("point"))
    ranges_df = create_literal_df(spark, ranges, "low bigint, high bigint")
    assert_rows_equal(
        range_join(
            points_df, F.col("point"), ranges_df, F.col("low"), F.col("high"), bins
        ),
        [
            (point, low, high)
            for point in points
            for low, high in ranges
            if (low is None or low <= point) and (high is None or point <= high)
        ],
    )


def test_revisions_track_latest_known_asof_version(spark):
    rng = Random(2)
    rows, versions = (
        [
            (n, rng.choice([1, 1, 1, 2]), rng.randrange(40), rng.randrange(40))
            for n in range(120)
        ]
        for _ in range(2)
    )

    def create_timestamped_df(records):
        df = create_literal_df(
            spark, records, "id bigint, key bigint, time bigint, arrival bigint"
        )
        return df.withColumns(
            {name: F.timestamp_seconds(name) for name in ("time", "arrival")}
        )

    expected = []
    for row_id, key, time, arrival in rows:
        row_revisions = []
        for now in range(arrival, 40):
            known_versions = [
                (t, n)
                for n, k, t, arrived in versions
                if k == key and t <= time and arrived <= now
            ]
            latest_version_id = max(known_versions)[1] if known_versions else None
            if not row_revisions or row_revisions[-1][3] != latest_version_id:
                row_revisions.append(
                    (row_id, len(row_revisions), now, latest_version_id)
                )
        expected += row_revisions
    revisions_df = version_revisions(
        create_timestamped_df(rows), create_timestamped_df(versions)
    )
    assert_rows_equal(
        revisions_df.withColumn("known_at", F.unix_seconds("known_at")), expected
    )


@pytest.mark.parametrize("broadcast_rows", [10_000, 1])
def test_shortest_path_costs_match_bellman_ford(spark, broadcast_rows):
    rng = Random(3)
    edges = [
        (rng.randrange(40), rng.randrange(45), rng.choice([0.0, 1.5, 7.0]))
        for _ in range(100)
    ]
    min_costs = {0: 0.0, 99: 2.0}
    for _ in range(45):
        for source, target, cost in edges:
            if source in min_costs:
                min_costs[target] = min(
                    min_costs.get(target, np.inf), min_costs[source] + cost
                )
    with settings(spark, {BROADCAST_ROWS.key: broadcast_rows}):
        actual_df = shortest_path_costs(
            create_literal_df(spark, edges, "source int, target int, cost double"),
            create_literal_df(spark, [(0, 0.0), (99, 2.0)], "node int, cost double"),
        )
    assert len(min_costs) > 20
    assert_rows_equal(actual_df, min_costs.items())


def test_shortest_path_prefers_lower_cost_over_fewer_hops(spark):
    edges = [(node, node + 1, 1.0) for node in range(40)] + [(0, 40, 41.0)]
    actual_df = shortest_path_costs(
        create_literal_df(spark, edges, "source int, target int, cost double"),
        create_literal_df(spark, [(0, 0.0)], "node int, cost double"),
    )
    assert_rows_equal(actual_df, [(node, float(node)) for node in range(41)])


def test_each_long_chain_forms_one_connected_component(spark):
    edges_df = (
        spark.range(5000)
        .filter("id != 2999")
        .selectExpr("id AS source", "id + 1 AS target")
    )
    labelled_df = ConnectedComponents(edges_df).label(spark.range(5002), "id")
    assert_rows_equal(
        labelled_df.groupBy("component").count(), [(0, 3000), (3000, 2001), (5001, 1)]
    )


@pytest.mark.parametrize("broadcast_rows", [10_000, 1])
def test_connected_components_of_permuted_chain_and_star_graph(spark, broadcast_rows):
    chain = Random(5).sample(range(-30, 30), 60)
    hub = 2**63 - 1
    edges = [
        *zip(chain, chain[1:]),
        *((hub, leaf) for leaf in range(100, 140)),
        (77, 77),
        (78, None),
    ]
    nodes_df = create_literal_df(
        spark, [(node,) for node in (*chain, 77, 78, 139, hub)], "node bigint"
    )
    with settings(spark, {BROADCAST_ROWS.key: broadcast_rows}):
        actual_df = ConnectedComponents(
            create_literal_df(spark, edges, "source bigint, target bigint")
        ).label(nodes_df, "node")
    assert_rows_equal(
        actual_df,
        [*((node, -30) for node in chain), (77, 77), (78, 78), (139, 100), (hub, 100)],
    )


@pytest.mark.parametrize(("damping", "tolerance"), [(0.85, 1e-12), (0.4, 1e-4)])
def test_pagerank_matches_stationary_distribution(spark, damping, tolerance):
    edges = [(0, 1, 0.25), (0, 2, 0.75), (1, 1, 1.0), (2, 0, 0.5), (2, 3, 0.5)]
    transition_matrix = np.zeros((5, 5))
    for source, target, weight in edges:
        transition_matrix[source, target] = damping * weight
    transition_matrix += (1 - transition_matrix.sum(axis=1, keepdims=True)) / 5
    edges_df = create_literal_df(spark, edges, "source int, target int, share double")
    scores = collect_sorted_rows(
        pagerank(spark.range(5).toDF("node"), edges_df, damping, tolerance)
    )
    expected = np.linalg.matrix_power(transition_matrix, 500)[0]
    assert [score for _, score in scores] == pytest.approx(expected, abs=tolerance)
