from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbline.llm.permutation_index import QUERIES_PER_TASK, PermutationIndex
from kerbline.llm.queries import nearest_embeddings
from kerbline.llm.tables import EMBEDDINGS
from tests.llm.corpus import create_df, read_sample_rows, add_conflicting_columns
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    get_sample_tables_dir,
    settings,
)


def compute_recall(
    results: list[tuple], rows: list[tuple], query_ids: list[int]
) -> float:
    """Return recall@10 against a brute-force search, asserting that ranks and scores are exact."""
    vectors = {vec_id: np.array(vector, float) for vec_id, vector in rows}
    hits = 0
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    for query_id in query_ids:
        distances = dict(
            zip(ids.tolist(), np.linalg.norm(matrix - vectors[query_id], axis=1))
        )
        del distances[query_id]
        ranks, neighbours, scores = zip(
            *(row[1:] for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(scores)
        assert scores == pytest.approx(
            [distances[vec_id] for vec_id in neighbours], rel=1e-14
        )
        hits += len(
            set(neighbours)
            & set(
                sorted(distances, key=lambda vec_id: (distances[vec_id], vec_id))[:10]
            )
        )
    assert len(results) == 10 * len(query_ids)
    return hits / len(results)


@pytest.mark.parametrize("clusters", [1, 30])
def test_recall_against_brute_force(spark, clusters):
    rng = np.random.default_rng(clusters)
    centroids = 3 * rng.normal(size=(clusters, 48))
    points = centroids[np.arange(6000) % clusters] + rng.normal(size=(6000, 48))
    rows = list(enumerate(points.astype(np.float32).tolist()))
    vectors = create_df(spark, rows, EMBEDDINGS.schema)
    index = PermutationIndex.build(vectors, segment_rows=2500)
    queries = vectors.filter("vec_id % 97 = 0")
    recall = compute_recall(
        collect_sorted_rows(index.search(queries)), rows, [*range(0, 6000, 97)]
    )
    assert recall > 0.95 and index.recall(queries) == recall


def test_query_recall_on_sample_data(spark):
    rows = read_sample_rows("embeddings", "vec_id", "embedding", scale="sf0.1")
    results = collect_sorted_rows(
        nearest_embeddings(spark, get_sample_tables_dir("sf0.1"))
    )
    assert (
        compute_recall(
            results, rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0]
        )
        > 0.95
    )


def test_each_task_processes_one_query_batch(spark):
    rows = read_sample_rows("embeddings", "vec_id", "embedding")
    vectors = create_df(spark, rows, EMBEDDINGS.schema)
    index = PermutationIndex.build(vectors, segment_rows=100)
    queries = vectors.filter("vec_id < 60")
    with settings(spark, {QUERIES_PER_TASK.key: 16}):
        assert (
            compute_recall(
                collect_sorted_rows(index.search(queries, exhaustive=True)),
                rows,
                [*range(60)],
            )
            == 1
        )

    block_segment_pairs = index._meetings(spark.range(12).toDF("block"), parties=4)
    assert_rows_equal(
        block_segment_pairs.select("block", "segment"),
        np.ndindex(12, index.segment_count),
    )
    by_partition = block_segment_pairs.withColumn(
        "place", F.spark_partition_id()
    ).groupBy("place")
    assert {
        num_blocks
        for _, num_blocks in by_partition.agg(F.count_distinct("block")).collect()
    } == {3}


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    vectors = spark.range(3000).selectExpr(
        "id AS vec_id", "IF(id % 3 = 0, array(1, 1), array(id, -id)) AS embedding"
    )
    results_df = PermutationIndex.build(vectors, segment_rows=1000).search(
        vectors.filter("vec_id IN (3, 300)"), 2
    )
    assert_rows_equal(
        results_df, [(3, 1, 0, 0.0), (3, 2, 6, 0.0), (300, 1, 0, 0.0), (300, 2, 3, 0.0)]
    )


def test_duplicate_vectors_do_not_degrade_recall(spark):
    points = np.random.default_rng(7).normal(size=(1500, 48)).astype(np.float32)
    rows = list(enumerate([*points.tolist(), *[points[0].tolist()] * 1000]))
    distance_rows = (np.linalg.norm(points - point, axis=1) for point in points)
    nearby_ids = [
        vec_id
        for vec_id, distances in enumerate(distance_rows)
        if 10 < (distances < distances[0]).sum() < 60
    ]
    vectors = create_df(spark, rows, EMBEDDINGS.schema)
    results_df = PermutationIndex.build(vectors).search(
        vectors.filter(F.col("vec_id").isin(nearby_ids))
    )
    assert compute_recall(collect_sorted_rows(results_df), rows, nearby_ids) > 0.99


def test_handles_invalid_vectors_duplicate_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0] * 100_000,
    ]
    rows = [
        (100, [3.0, 4.0]),
        (50, [3.0, 0.0]),
        (50, [3.0, 0.0]),
        (40, [3.0, 8.0]),
        (None, [3.0, 4.0]),
    ]
    vectors = add_conflicting_columns(
        create_df(spark, [*rows, *enumerate(invalid_vectors)], EMBEDDINGS.schema)
    )
    assert_rows_equal(
        PermutationIndex.build(vectors).search(
            vectors.filter("vec_id IS DISTINCT FROM 40")
        ),
        [(100, 1, 40, 4.0), (100, 2, 50, 4.0), (50, 1, 100, 4.0), (50, 2, 40, 8.0)],
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, None)]])
def test_returns_no_neighbours_when_index_has_no_other_vectors(spark, rows):
    index = PermutationIndex.build(create_df(spark, rows, EMBEDDINGS.schema))
    assert index.search(create_df(spark, [(0, [1.0])], EMBEDDINGS.schema)).count() == 0
