from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from kerbline.catalog import get_reference_sql
from kerbline.llm.jaccard_join import cluster_near_duplicates, drop_near_duplicates
from kerbline.llm.queries import near_copy_components
from kerbline.llm.tasks import SHARD_BYTES
from tests.llm.corpus import (
    LARGE_SCALE_CONF,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_sample_tables_dir,
    settings,
)


def brute_force_jaccard_groups(
    rows: list[tuple], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        shingle_sets[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    candidates = {
        doc_id: shingles
        for doc_id, shingles in shingle_sets.items()
        if doc_id is not None and shingles
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in combinations(candidates, 2):
        if 100 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= threshold_percent * len(shingle_sets[left] | shingle_sets[right]):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(groups[doc_id]),
            min(
                other_id
                for other_id in groups[doc_id]
                if shingle_sets[other_id] == shingle_sets[doc_id]
            ),
        )
        for doc_id, _ in rows
    ]


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate star- and chain-shaped near-duplicate clusters with similarities above and below the thresholds."""
    rng = Random(seed)
    shared_suffix, texts = generate_text(rng, 25), []
    for cluster_size in (70, 20, 6, 3, 2, 2, 1, 1):
        cluster = [f"{generate_text(rng, rng.randint(10, 90))} {shared_suffix}".split()]
        for _ in range(cluster_size - 1):
            words = list(rng.choice([cluster[0], cluster[-1]]))
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randint(0, 2)] = rng.choices(
                    ["the", "of"], k=rng.randint(0, 1)
                )
            cluster.append(words)
        texts += map(" ".join, cluster)
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("words", "percent", "conf"),
    [
        (4, 85, {}),
        (5, 80, {SHARD_BYTES.key: 30_000}),
        (4, 85, {**LARGE_SCALE_CONF, SHARD_BYTES.key: 300}),
    ],
)
def test_clusters_match_brute_force(spark, words, percent, conf):
    rows = generate_near_duplicates(seed=words + len(conf))
    expected = brute_force_jaccard_groups(rows, words, percent)
    assert (
        15 < len({row[2] for row in expected}) < len({row[3] for row in expected}) - 15
    )
    with settings(spark, conf):
        assert_rows_equal(
            cluster_near_duplicates(documents(spark, rows), words, percent / 100),
            expected,
        )


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    def make_numeric_text(start: int, num_shingles: int) -> str:
        return " ".join(map(str, range(start, start + num_shingles + 3)))

    rows = [
        (3, make_numeric_text(0, 17)),
        (2, make_numeric_text(0, 20)),
        (1, make_numeric_text(0, 23)),
        (4, make_numeric_text(100, 16)),
        (5, make_numeric_text(100, 19)),
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), words=4, threshold=0.85
    )
    assert_rows_equal(
        clusters_df.drop("class_id"),
        [(1, 23, 1), (2, 20, 1), (3, 17, 1), (4, 16, 4), (5, 19, 5)],
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = " ".join(map(str, range(200_000)))
    short_texts = [
        "a b",
        "A\tB\n",
        "b a",
        "a b c",
        "É",
        "é",
        "a a a a",
        "a a a a a a a",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *short_texts,
        long_text,
        long_text[: len(long_text) // 2],
        long_text[100_000:],
    ]
    rows = [
        *enumerate(texts),
        (None, "a b"),
        (99, "p q r"),
        (99, "p q r"),
        (2**63 - 1, "P Q R"),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    assert_rows_equal(
        cluster_near_duplicates(docs, 4, 0.85), brute_force_jaccard_groups(rows, 4, 85)
    )


def test_keeps_one_document_per_cluster(spark):
    text = generate_text(Random(2), 100)
    rows = [
        (5, text),
        (4, f"{text} more"),
        (6, text),
        (7, "other"),
        (8, None),
        (9, None),
        (None, text),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [(4,), (7,), (8,), (9,), (None,)]
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark):
    tables_dir = get_sample_tables_dir("sf0.01")
    assert_matches_sql(
        near_copy_components(spark, tables_dir).toArrow(),
        get_reference_sql(near_copy_components),
        tables_dir,
    )
