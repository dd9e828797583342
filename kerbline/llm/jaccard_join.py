"""Cluster documents by the Jaccard similarity of their word shingles, using multiple prefix filters.

Under any global ordering of the shingles, two similar sets share a token in their prefixes. The
inverted index uses ascending frequency order. Two independent hash orderings each give another
prefix, and a candidate pair is verified only if it shares a token in all three (Rong et al., 2013).

Document pairs are never shuffled. Identical sets are deduplicated to one representative. The rest are
partitioned into tiles of bounded size, which are compared within tasks to produce a spanning forest:

1. Documents are blocked by the smallest id containing their most frequent prefix token, and each
   block's tiles are compared along a binary tree. This connects most of a near-duplicate cluster,
   however large, at a cost linear in its size.
2. For each prefix token that still spans several components, the tiles outside the largest component
   are compared with all tiles containing that token, so no edge between components is missed.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import flatten_list_array, mix64
from kerbline.llm.shingles import summarize_shingle_sets, find_shared_tokens
from kerbline.llm.tables import exclude_documents
from kerbline.llm.tasks import SHARD_BYTES, Columns, map_batches, map_groups
from kerbline.operators.graphs import ConnectedComponents
from kerbline.storage import (
    materialize_lookup_table,
    stored,
    stored_briefly,
    materialize_compacted,
)

# The first column is the frequency-ordered prefix.
_PREFIX_COLUMNS = ("prefix_0", "prefix_1", "prefix_2")
_PROFILE_SCHEMA = (
    "doc_id bigint, n_shingles bigint, largest_partner bigint, "
    + ", ".join(f"{name} array<bigint>" for name in ("tokens", *_PREFIX_COLUMNS))
)
_EDGE_SCHEMA = "source bigint, target bigint"

# Per-document overhead added to the token bytes when sizing tiles. Limits a tile to a few hundred documents.
_DOCUMENT_BYTES = 4096

# Small enough that the counts in each matrix product are exact in float32.
_CELLS_PER_PRODUCT = 1 << 22


def cluster_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's shingles are its distinct
    n-grams of ``words`` words; a shorter document forms a single shingle. The threshold is applied
    in integer arithmetic, so a similarity exactly equal to it is a match.

    Returns for each input row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    connected component) and ``class_id`` (the smallest id with an identical shingle set).

    A null, empty or blank text has no shingles and matches nothing. A row with a null id also matches
    nothing and has a null component and class. Duplicate rows get identical results. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "words must be at least 1, and threshold above 0 and at most 1"
        )
    jaccard = _JaccardThreshold(
        *Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))

    doc_classes = _with_class_id(stored(summarize_shingle_sets(texts, words)))
    with (
        stored_briefly(
            _build_profiles(
                find_shared_tokens(texts.dropna(), words), doc_classes, jaccard
            )
        ) as profiles,
        stored_briefly(_build_prefix_index(profiles)) as postings,
    ):

        def find_components(candidate_groups: DataFrame) -> ConnectedComponents:
            return ConnectedComponents(
                map_groups(
                    candidate_groups.join(profiles, "doc_id"),
                    ["meeting"],
                    jaccard.links,
                    _EDGE_SCHEMA,
                )
            )

        initial_components = find_components(_pair_tiles_with_parents(postings))
        final_components = find_components(
            _pair_tiles_across_components(initial_components.label(postings, "doc_id"))
        )
    clustered = final_components.label(
        initial_components.label(doc_classes, "class_id"), "component", "component_id"
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each cluster from :func:`cluster_near_duplicates`, with all its columns.

    Documents with no words or a null id are always kept. Rows sharing an id are kept or dropped together.
    """
    return exclude_documents(
        docs,
        cluster_near_duplicates(docs, words, threshold).filter(
            "doc_id != component_id"
        ),
    )


def _with_class_id(shingle_sets: DataFrame) -> DataFrame:
    """Add ``class_id``, the smallest id among the documents with an identical shingle set."""
    duplicate_digests = materialize_lookup_table(
        shingle_sets.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter("first < last")
    )
    class_id = F.when(F.isnotnull("doc_id"), F.coalesce("first", "doc_id"))
    return shingle_sets.join(duplicate_digests, "digest", "left").select(
        "doc_id", "n_shingles", class_id.alias("class_id")
    )


def _build_profiles(
    shared_tokens: DataFrame, doc_classes: DataFrame, jaccard: _JaccardThreshold
) -> DataFrame:
    """Return the shared tokens and prefixes of class representatives with enough shared tokens to match."""
    duplicate_ids = materialize_lookup_table(
        doc_classes.filter("doc_id != class_id").select("doc_id")
    )
    shared_bytes = F.length("tokens").cast("bigint")
    candidates = shared_tokens.filter(
        shared_bytes * jaccard.denominator
        >= 8 * F.col("n_shingles") * jaccard.numerator
    )
    return map_batches(
        candidates.join(duplicate_ids, "doc_id", "left_anti"),
        jaccard.profiles,
        _PROFILE_SCHEMA,
    )


def _build_prefix_index(profiles: DataFrame) -> DataFrame:
    """Build an inverted index of the tokens that occur in more than one frequency-ordered prefix.

    Each posting carries its ``token``'s document count (``holders``) and smallest id (``first``).
    A document is pruned from a posting list if even the smallest set in it is too large to match.
    """
    postings = profiles.select(
        "doc_id",
        "n_shingles",
        "largest_partner",
        F.explode(_PREFIX_COLUMNS[0]).alias("token"),
    )
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("holders"),
        F.min("doc_id").alias("first"),
        F.min("n_shingles").alias("least"),
    )
    shared_tokens = materialize_lookup_table(token_stats.filter("holders > 1"))
    return (
        postings.join(shared_tokens, "token")
        .filter("least <= largest_partner")
        .drop("least", "largest_partner")
    )


def _assign_tiles(docs: DataFrame) -> DataFrame:
    """Hash-partition each block (keyed by ``home``) into tiles of about one shard, adding a ``tile`` column."""
    block_bytes = F.sum(8 * F.col("n_shingles") + _DOCUMENT_BYTES)
    tile_count = F.ceil(block_bytes / SHARD_BYTES.of(docs.sparkSession)).alias("tiles")
    oversized_blocks = materialize_lookup_table(
        docs.groupBy("home").agg(tile_count).filter("tiles > 1")
    )
    tile = F.pmod(F.xxhash64("doc_id"), F.coalesce("tiles", F.lit(1)))
    return docs.join(oversized_blocks, "home", "left").withColumn("tile", tile)


def _pair_tiles_with_parents(postings: DataFrame) -> DataFrame:
    """Build comparison groups that pair each tile with its parent in a binary tree over its block's tiles."""
    blocking_keys = postings.groupBy("doc_id", "n_shingles").agg(
        F.max_by("first", "holders").alias("home")
    )
    tiled = _assign_tiles(materialize_compacted(blocking_keys))
    tile = F.col("tile")
    children = F.filter(
        F.array(2 * tile + 1, 2 * tile + 2), lambda child: child < F.col("tiles")
    )
    return tiled.withColumn("table", F.explode(F.array_prepend(children, tile))).select(
        F.xxhash64("home", "table").alias("meeting"),
        "doc_id",
        F.col("doc_id").alias("component"),
    )


def _pair_tiles_across_components(postings: DataFrame) -> DataFrame:
    """Build a comparison group for each pair of tiles in which different components share a prefix token."""
    cross_component_tokens = materialize_lookup_table(
        postings.groupBy("token", "component")
        .count()
        .groupBy("token")
        .agg(
            F.max_by("component", "count").alias("largest"),
            F.max("count").alias("members"),
            F.count("*").alias("components"),
        )
        .filter("components > 1")
        .drop("components")
    )
    candidate_docs = (
        postings.join(cross_component_tokens, "token")
        .groupBy("doc_id", "n_shingles", "component")
        .agg(
            F.max_by("largest", "members").alias("near"),
            F.collect_list(
                F.struct("token", F.expr("component != largest AS is_outside"))
            ).alias("held"),
        )
        .withColumn("home", F.xxhash64("near", F.col("component") == F.col("near")))
    )
    tiled = _assign_tiles(materialize_compacted(candidate_docs)).withColumn(
        "tile", F.xxhash64("home", "tile")
    )
    tile_tokens = materialize_compacted(
        tiled.select("tile", F.inline("held"))
        .groupBy("token", "tile")
        .agg(F.bool_or("is_outside").alias("is_outside"))
    )
    tile_pairs = (
        tile_tokens.filter("is_outside")
        .select("token", F.col("tile").alias("visitor"))
        .join(tile_tokens, "token")
        .select(
            F.least("tile", "visitor").alias("one"),
            F.greatest("tile", "visitor").alias("other"),
        )
        .distinct()
    )
    tile_groups = tile_pairs.select(
        F.xxhash64("one", "other").alias("meeting"),
        F.explode(F.array_distinct(F.array("one", "other"))).alias("tile"),
    )
    return tile_groups.join(tiled, "tile").select("meeting", "doc_id", "component")


@dataclass(frozen=True)
class _JaccardThreshold:
    """Candidate filtering and verification for a Jaccard threshold of ``numerator / denominator``."""

    numerator: int
    denominator: int

    def profiles(self, batch: pa.RecordBatch) -> Columns:
        """Compute each document's maximum match size, shared tokens and prefixes.

        Shingles unique to a document sort first in every ordering, so they count towards each prefix's length.
        """
        rows = []
        for size, packed_tokens in zip(
            batch["n_shingles"].to_pylist(), batch["tokens"].to_pylist()
        ):
            tokens = np.unique(np.frombuffer(packed_tokens, "<i8"))
            min_overlap = -(-size * self.numerator // self.denominator)
            prefix_length = max(len(tokens) - min_overlap + 1, 0)
            sort_keys, prefixes = tokens.view(np.uint64), []
            for _ in _PREFIX_COLUMNS:
                prefixes.append(tokens[np.argsort(sort_keys)[:prefix_length]])
                sort_keys = mix64(sort_keys)
            max_match_size = (
                len(tokens) * (self.numerator + self.denominator) // self.numerator
                - size
            )
            rows.append((max_match_size, tokens, *prefixes))
        return batch["doc_id"], batch["n_shingles"], *zip(*rows)

    def links(self, group: pa.RecordBatch) -> Columns:
        """Return the edges of a spanning forest over the components with matching documents in this group."""
        components = group["component"].to_numpy()
        sizes = group["n_shingles"].to_numpy()
        passes_length_filter = (
            self.denominator * sizes[:, None] >= self.numerator * sizes
        )
        is_candidate = (
            (components[:, None] != components)
            & passes_length_filter
            & passes_length_filter.T
        )
        for prefix in _PREFIX_COLUMNS:
            is_candidate &= _intersection_sizes(group[prefix]) > 0

        candidate_idx = np.flatnonzero(is_candidate.any(axis=1))
        components = components[candidate_idx]
        sizes = sizes[candidate_idx]
        overlaps = _intersection_sizes(group["tokens"].take(candidate_idx))
        is_similar = self.denominator * overlaps >= self.numerator * (
            sizes[:, None] + sizes - overlaps
        )
        adjacency = is_candidate[np.ix_(candidate_idx, candidate_idx)] & is_similar | (
            components[:, None] == components
        )
        roots = components[_label_components(adjacency)]
        return np.unique(np.stack([components, roots])[:, components != roots], axis=1)


def _intersection_sizes(sets: pa.Array) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose, in chunks."""
    tokens, set_idx = flatten_list_array(sets)
    unique_tokens, columns = np.unique(tokens, return_inverse=True)
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    chunk_size = 1 + _CELLS_PER_PRODUCT // (1 + len(sets))
    for start in range(0, len(unique_tokens), chunk_size):
        width = min(chunk_size, len(unique_tokens) - start)
        in_chunk = (columns >= start) & (columns < start + width)
        incidence = np.zeros((len(sets), width), np.float32)
        incidence[set_idx[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with its component's smallest index. ``adjacency`` must be symmetric with a true diagonal."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, len(labels)).min(
            axis=1, initial=len(labels)
        )
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
