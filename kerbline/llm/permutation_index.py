"""Approximate nearest neighbour search with a permutation index (Amato and Savino, 2008).

Each vector is represented by its nearest pivots, ordered by distance, and is added to the posting list
of each of those pivots along with the pivot's position. A query scans the posting lists of its own
nearest pivots to get its footrule distance to every vector, then computes exact distances in that order.

The index is hash-partitioned by id into segments, each with its own inverted index. Popular pivots and
heavily duplicated vectors therefore cause no task skew, and posting lists need no size cap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.arrays import lengths_to_offsets, run_offsets
from kerbline.llm.tasks import Columns, map_batches, map_groups, estimate_task_count
from kerbline.settings import Setting
from kerbline.storage import stored

# Approximate limit on the queries a task buffers while it streams through its segments one at a time.
QUERIES_PER_TASK = Setting("spark.kerbline.llm.taskQueries", 8192)

_QUERIES_PER_BLOCK = 256
_SHARDS_PER_SEGMENT = 8
_ROWS_PER_PRODUCT = 1024
_INITIAL_CANDIDATES_PER_NEIGHBOUR = 8

_PACKED_VECTORS_SCHEMA = "ids binary, vectors binary"


@dataclass(frozen=True, eq=False)
class PermutationIndex:
    """A vector index made up of the pivots and a materialized table with one row per segment."""

    pivots: np.ndarray
    prefix: int
    segments: DataFrame
    segment_count: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        pivots: int = 1024,
        prefix: int = 128,
        segment_rows: int = 8192,
        seed: int = 0,
    ) -> PermutationIndex:
        """Index every valid (``vec_id``, ``embedding``) row by its ``prefix`` nearest pivots.

        The pivots are a hash-based sample of ``pivots`` rows, the only vectors collected to the driver.
        A row is skipped if its id or vector is null, if the vector is empty, all zeros or contains a null
        or non-finite value, or if its dimension isn't the most common one. Other columns are ignored, and
        empty input produces an empty index.
        """
        dimension_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding").alias("size"))
            .count()
        )
        dimension, row_count = dimension_counts.orderBy(
            F.desc("count"), "size"
        ).first() or (1, 0)
        valid_df = _filter_valid_vectors(vectors, dimension)
        sample = (
            valid_df.orderBy(F.xxhash64(F.lit(seed), "vec_id")).limit(pivots).toArrow()
        )
        pivot_vectors = np.unique(
            _to_matrix(sample["embedding"].combine_chunks(), dimension), axis=0
        )
        prefix = min(prefix, len(pivot_vectors))

        segment_count = 1 + row_count // segment_rows
        segments = map_groups(
            valid_df.withColumn(
                "group", F.pmod(F.xxhash64("vec_id"), F.lit(segment_count))
            ),
            ["group"],
            partial(_build_segment, pivots=pivot_vectors, prefix=prefix),
            f"segment bigint, {_PACKED_VECTORS_SCHEMA}, file_offsets binary, posted_rows binary, posted_positions binary",
        )
        return cls(pivot_vectors, prefix, stored(segments), segment_count)

    def search(
        self, queries: DataFrame, neighbours: int = 10, exhaustive: bool = False
    ) -> DataFrame:
        """Return each query's nearest neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        Queries have the same columns and validity rules as indexed rows, and never match their own id.
        The score is the Euclidean distance in double precision, and the smaller id wins ties. Duplicate
        rows count once. If there are fewer than ``neighbours`` rows, a query gets all of them.

        The number of candidates isn't capped. Each segment is reranked in footrule order, in batches that
        double in size, until a whole batch leaves the query's top k unchanged or no candidates remain.
        Rows with the same footrule distance count once towards the batch size, so duplicate vectors can't
        trigger early termination. An ``exhaustive`` search never terminates early and is therefore exact.
        """
        valid_queries = _filter_valid_vectors(queries, self.pivots.shape[1])
        query_count = valid_queries.count()
        queries_per_task = QUERIES_PER_TASK.of(queries.sparkSession)
        block_count = 1 + query_count // min(_QUERIES_PER_BLOCK, queries_per_task)
        query_blocks = map_groups(
            valid_queries.withColumn(
                "group", F.pmod(F.xxhash64("vec_id"), F.lit(block_count))
            ),
            ["group"],
            partial(_build_block, pivots=self.pivots, prefix=self.prefix),
            "block bigint, query_ids binary, query_vectors binary, permutations binary",
        )
        candidates = map_batches(
            self._meetings(query_blocks, parties=1 + query_count // queries_per_task),
            partial(_search_segments, neighbours=neighbours, exhaustive=exhaustive),
            "query_id bigint, vec_id bigint, score double",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(F.col("rank") <= neighbours)

    def recall(self, queries: DataFrame, neighbours: int = 10) -> float:
        """Return the recall of :meth:`search`, using brute-force search as the ground truth."""
        ground_truth = self.search(queries, neighbours, exhaustive=True).select(
            "query_id", "vec_id"
        )
        joined = ground_truth.join(
            self.search(queries, neighbours), ground_truth.columns, "left"
        )
        return joined.agg(
            F.coalesce(F.try_divide(F.count("rank"), F.count("*")), F.lit(1.0))
        ).first()[0]

    def _meetings(self, query_blocks: DataFrame, parties: int) -> DataFrame:
        """Cross join the query blocks with the index segments.

        Both sides are bucketed, the query blocks into ``parties`` buckets, and each task joins one query
        bucket with one segment bucket. The join buffers only that query bucket, regardless of the total
        number of queries.
        """
        segment_buckets = estimate_task_count(
            query_blocks.sparkSession, self.segment_count, _SHARDS_PER_SEGMENT
        )

        def replicate_to_tasks(
            rows: DataFrame, first_task: Column, copies: int, step: int
        ) -> DataFrame:
            task_ids = F.sequence(
                first_task, first_task + (copies - 1) * step, F.lit(step)
            ).cast("array<int>")
            return rows.withColumn("task", F.explode(task_ids)).repartitionById(
                parties * segment_buckets, "task"
            )

        segments_df = replicate_to_tasks(
            self.segments,
            F.col("segment") % segment_buckets,
            parties,
            step=segment_buckets,
        )
        blocks_df = replicate_to_tasks(
            query_blocks,
            F.col("block") % parties * segment_buckets,
            segment_buckets,
            step=1,
        )
        return segments_df.join(blocks_df.hint("merge"), "task")


def _filter_valid_vectors(
    vectors: DataFrame, dimension: int | None = None
) -> DataFrame:
    valid_df = (
        vectors.select(
            F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
        )
        .dropna()
        .filter(
            "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
        )
    )
    return (
        valid_df
        if dimension is None
        else valid_df.filter(F.size("embedding") == dimension)
    )


def _to_matrix(embeddings: pa.Array, dimension: int) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(-1, dimension)


def _compute_permutations(
    rows: pa.RecordBatch, pivots: np.ndarray, prefix: int
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct ids, their vectors, and the indices of their nearest pivots."""
    ids, first_indices = np.unique(rows["vec_id"].to_numpy(), return_index=True)
    vectors = _to_matrix(rows["embedding"], pivots.shape[1])[first_indices]
    squared_norms = (pivots**2).sum(axis=1)
    chunks = np.split(
        vectors, range(_ROWS_PER_PRODUCT, len(vectors), _ROWS_PER_PRODUCT)
    )
    nearest = [
        np.argsort(squared_norms - 2 * chunk @ pivots.T)[:, :prefix].astype(np.int32)
        for chunk in chunks
    ]
    return ids, vectors, np.concatenate(nearest)


def _build_inverted_index(
    permutations: np.ndarray, pivot_count: int
) -> tuple[np.ndarray, ...]:
    """Return the offsets of each pivot's posting list, and the row and position of each posting."""
    pivots = permutations.ravel()
    rows, positions = np.divmod(
        np.argsort(pivots, kind="stable"), permutations.shape[1]
    )
    offsets = lengths_to_offsets(np.bincount(pivots, minlength=pivot_count))
    return offsets, rows.astype(np.int32), positions.astype(np.int16)


def _build_segment(rows: pa.RecordBatch, pivots: np.ndarray, prefix: int) -> Columns:
    ids, vectors, permutations = _compute_permutations(rows, pivots, prefix)
    arrays = ids, vectors, *_build_inverted_index(permutations, len(pivots))
    return rows["group"][:1], *([array.tobytes()] for array in arrays)


def _build_block(rows: pa.RecordBatch, pivots: np.ndarray, prefix: int) -> Columns:
    return rows["group"][:1], *(
        [array.tobytes()] for array in _compute_permutations(rows, pivots, prefix)
    )


def _search_segments(
    meetings: pa.RecordBatch, neighbours: int, exhaustive: bool
) -> Columns:
    results = (
        _search_segment(pair, neighbours, exhaustive) for pair in meetings.to_pylist()
    )
    return list(map(np.concatenate, zip(*chain.from_iterable(results))))


def _search_segment(
    pair: dict[str, bytes], neighbours: int, exhaustive: bool
) -> list[Columns]:
    """Find each query's nearest neighbours for one (segment, query block) pair."""
    ids, query_ids, posting_offsets = (
        np.frombuffer(pair[name], np.int64)
        for name in ("ids", "query_ids", "file_offsets")
    )
    vectors = np.frombuffer(pair["vectors"]).reshape(len(ids), -1)
    queries = np.frombuffer(pair["query_vectors"]).reshape(len(query_ids), -1)
    permutations = np.frombuffer(pair["permutations"], np.int32).reshape(
        len(query_ids), -1
    )
    rows = np.split(np.frombuffer(pair["posted_rows"], np.int32), posting_offsets[1:-1])
    positions = np.split(
        np.frombuffer(pair["posted_positions"], np.int16), posting_offsets[1:-1]
    )
    prefix = permutations.shape[1]
    posting_counts = np.diff(posting_offsets)

    results = []
    for query_id, query, pivots in zip(query_ids, queries, permutations.tolist()):
        # A pivot missing from one permutation is treated as being at position ``prefix``. The footrule
        # distance is then a constant minus twice the overlap, which is summed over shared pivots only.
        query_positions = np.repeat(
            np.arange(prefix, dtype=np.int16), posting_counts[pivots]
        )
        max_positions = np.maximum(
            query_positions, np.concatenate([positions[pivot] for pivot in pivots])
        )
        overlap = np.bincount(
            np.concatenate([rows[pivot] for pivot in pivots]),
            prefix - max_positions,
            len(ids),
        )
        footrule = prefix * (prefix + 1) - 2 * overlap.astype(np.int64)
        order = np.sort(footrule * len(ids) + np.arange(len(ids))) % len(ids)
        candidates = order[ids[order] != query_id]
        batches = _iter_candidate_batches(
            candidates,
            footrule[candidates],
            _INITIAL_CANDIDATES_PER_NEIGHBOUR * neighbours,
        )
        nearest, scores = _rerank(query, vectors, batches, neighbours, exhaustive)
        results.append((np.full(len(nearest), query_id), ids[nearest], scores))
    return results


def _iter_candidate_batches(
    candidates: np.ndarray, footrule: np.ndarray, initial_size: int
) -> Iterator[np.ndarray]:
    """Yield candidates in batches, starting with ``initial_size`` distinct distances and doubling the total."""
    offsets = run_offsets(footrule)
    start, stop = 0, initial_size
    while len(bounds := offsets[start : stop + 1]) > 1:
        yield candidates[bounds[0] : bounds[-1]]
        start, stop = stop, 2 * stop


def _rerank(
    query: np.ndarray,
    vectors: np.ndarray,
    batches: Iterator[np.ndarray],
    neighbours: int,
    exhaustive: bool,
) -> tuple[np.ndarray, np.ndarray]:
    nearest = np.zeros(0, np.int64)
    scores = np.zeros(0)
    for batch in batches:
        previous_count = len(nearest)
        nearest = np.concatenate([nearest, batch])
        scores = np.concatenate(
            [scores, np.sqrt(((vectors[batch] - query) ** 2).sum(axis=1))]
        )
        top_k = np.lexsort([nearest, scores])[:neighbours]
        nearest, scores = nearest[top_k], scores[top_k]
        if top_k.max() < previous_count and not exhaustive:
            break
    return nearest, scores
