"""Iterative graph algorithms: shortest paths, connected components and PageRank.

Each runs joins and aggregations until convergence. Every iteration is checkpointed to shared
storage, so losing an executor only reruns that iteration's tasks.

Node ids are integers; edges have ``source`` and ``target`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.frames import broadcast_if_small, cached, create_empty_df
from kerbline.settings import get_shuffle_partitions
from kerbline.storage import checkpoint_to_parquet, stored, materialize_compacted

# PageRank steps planned as one job between checkpoints. More would only enlarge the query plan.
_STEPS_PER_PASS = 6


def shortest_path_costs(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with the ``cost`` of its shortest path from any start node.

    Edges must have a non-negative ``cost``, and ``start_nodes`` holds nodes and their initial cost.
    Each iteration relaxes only the outgoing edges of nodes whose cost improved in the previous one.
    """
    is_open = F.lit(True).alias("is_open")
    costs = start_nodes.select(
        F.col("node").cast("bigint"), F.col("cost").cast("double"), is_open
    )
    with cached(
        _partition_by_source(edges.withColumnRenamed("cost", "price"))
    ) as out_edges:
        while frontier_size := costs.filter("is_open").count():
            frontier = costs.filter("is_open").select(
                F.col("node").alias("source"), "cost"
            )
            reached = out_edges.join(
                broadcast_if_small(frontier, frontier_size), "source"
            ).select(
                F.col("target").alias("node"),
                (F.col("cost") + F.col("price")).alias("cost"),
            )
            candidates = costs.select(
                "node", "cost", F.col("cost").alias("known")
            ).unionByName(reached, allowMissingColumns=True)
            is_improved = F.coalesce(F.min("cost") < F.min("known"), F.lit(True))
            costs = checkpoint_to_parquet(
                candidates.groupBy("node").agg(
                    F.min("cost").alias("cost"), is_improved.alias("is_open")
                )
            )
    return costs.drop("is_open")


class ConnectedComponents:
    """The connected components of a graph, each labelled with its smallest node id.

    Each iteration hooks every node to its smallest neighbour, flattens the resulting trees by pointer
    jumping, and contracts each tree to its root. Two iterations at least halve the number of nodes with
    edges, regardless of graph diameter. Only minima are aggregated, so high-degree nodes cause no skew.
    """

    def __init__(self, edges: DataFrame):
        self._names = _NodeMapping(
            create_empty_df(edges.sparkSession, "old bigint, new bigint"), 0
        )
        active_edges = materialize_compacted(_canonicalize_edges(edges))
        while not active_edges.isEmpty():
            roots = _find_roots(active_edges)
            self._names = self._names.followed_by(roots)
            active_edges = materialize_compacted(
                _canonicalize_edges(
                    roots.apply(roots.apply(active_edges, "source"), "target")
                )
            )

    def label(
        self, df: DataFrame, node_col: str, output_col: str = "component"
    ) -> DataFrame:
        """Set ``output_col`` to the component id of ``node_col``. An isolated node is its own component."""
        return self._names.apply(df.withColumn(output_col, F.col(node_col)), output_col)


class _NodeMapping:
    """A materialized mapping from ``old`` to ``new`` node ids, with ``count`` rows."""

    def __init__(self, table: DataFrame, count: int):
        self.table = table
        self.count = count

    def matched(self, df: DataFrame, node_col: str) -> DataFrame:
        mapping_df = broadcast_if_small(self.table.toDF("_old", "_new"), self.count)
        return df.join(mapping_df, F.col(node_col) == F.col("_old"), "left").drop(
            "_old"
        )

    def apply(self, df: DataFrame, node_col: str) -> DataFrame:
        return (
            self.matched(df, node_col)
            .withColumn(node_col, F.coalesce("_new", node_col))
            .drop("_new")
        )

    def followed_by(self, other: _NodeMapping) -> _NodeMapping:
        if not self.count:
            return other
        composed_df = other.apply(self.table, "new").unionByName(other.table)
        return _NodeMapping(stored(composed_df), self.count + other.count)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger to the smaller node id, dropping self-loops and duplicates."""
    endpoints = [F.col(name).cast("bigint") for name in ("source", "target")]
    oriented_edges = edges.select(
        F.greatest(*endpoints).alias("source"), F.least(*endpoints).alias("target")
    )
    return oriented_edges.filter("source != target").distinct()


def _find_roots(edges: DataFrame) -> _NodeMapping:
    """Map each node to its root by pointer jumping. A node's parent is its smallest lower-id neighbour."""
    parents = materialize_compacted(
        edges.groupBy("source").agg(F.min("target")).toDF("old", "new")
    )
    pointers = _NodeMapping(parents, parents.count())
    while (
        not pointers.matched(pointers.table, "new").filter("_new IS NOT NULL").isEmpty()
    ):
        pointers = _NodeMapping(
            stored(pointers.apply(pointers.table, "new")), pointers.count
        )
    return pointers


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score``.

    With probability ``damping`` the random walk follows an edge, weighted by ``share``, which must
    sum to 1 per source. Otherwise, and at dangling nodes, it teleports to a uniformly random node.
    The L1 error of the scores is below ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    scores = checkpoint_to_parquet(
        nodes.select(F.col("node").cast("bigint"), F.lit(1.0).alias("score"))
    )
    node_count = scores.count()
    all_nodes = scores.select("node")
    total = float(node_count)
    teleport_mass = 1 - damping
    # With the teleport mass held fixed, each pass reduces the distance to the solution by this factor.
    contraction = damping**_STEPS_PER_PASS

    with cached(_partition_by_source(edges)) as out_edges:
        while node_count:
            previous = current = scores.select(
                "node", (F.col("score") / total).alias("score")
            )
            teleport_scores = all_nodes.withColumn(
                "score", F.lit(teleport_mass / node_count)
            )
            for _ in range(_STEPS_PER_PASS):
                scored_edges = out_edges.join(
                    current.toDF("source", "score").hint("shuffle_hash"), "source"
                )
                contributions = scored_edges.select(
                    "target", damping * F.col("share") * F.col("score")
                )
                current = _sum_by_node(teleport_scores.union(contributions))
            combined = current.withColumn("change", F.col("score")).union(
                previous.select("node", F.lit(0.0), -F.col("score"))
            )
            scores = checkpoint_to_parquet(_sum_by_node(combined))
            total, l1_delta = scores.agg(F.sum("score"), F.sum(F.abs("change"))).first()
            if 2 * l1_delta * contraction <= tolerance * total * (1 - contraction):
                break
            dangling_nodes = scores.join(
                out_edges.select(F.col("source").alias("node")), "node", "left_anti"
            )
            teleport_mass = (
                1
                - damping
                + damping * (dangling_nodes.agg(F.sum("score")).first()[0] or 0) / total
            )
    return scores.select("node", (F.col("score") / (total or 1.0)).alias("score"))


def _sum_by_node(df: DataFrame) -> DataFrame:
    return df.groupBy("node").agg(*(F.sum(name).alias(name) for name in df.columns[1:]))


def _partition_by_source(edges: DataFrame) -> DataFrame:
    """Checkpoint the edges and partition them once by ``source``, the join key of every iteration."""
    typed_edges = edges.withColumns(
        {name: F.col(name).cast("bigint") for name in ("source", "target")}
    )
    return checkpoint_to_parquet(typed_edges).repartition(
        get_shuffle_partitions(edges.sparkSession), "source"
    )
