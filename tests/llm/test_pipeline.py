from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kerbline.llm.tables import DOCUMENTS, LABELS
from kerbline.storage import stored
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def write_tables(spark, tables_dir, docs: list[tuple], labels: list[tuple]) -> str:
    documents(spark, docs).write.parquet(DOCUMENTS.path_in(tables_dir))
    create_df(spark, labels, LABELS.schema).write.parquet(LABELS.path_in(tables_dir))
    return str(tables_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    clean = {doc_id: generate_text(rng, 150) for doc_id in range(60)}
    # Synthetic, deliberately corrupted text.
    corrupted = {
        doc_id: generate_text(rng, 150).upper().replace(" ", "!! ")
        for doc_id in range(100, 140)
    }
    passage = " ".join(clean[3].split()[20:80])
    unique_prefix = f"{generate_text(rng, 120)}|"
    duplicates = {
        200: clean[1],
        201: f"{clean[2]} and more",
        202: unique_prefix + passage,
    }
    texts = {**clean, **corrupted, **duplicates}
    labels = [(doc_id, int(doc_id not in corrupted), 0) for doc_id in texts]
    rows = [
        (doc_id, text, "en", "rare" if doc_id < 4 else "web")
        for doc_id, text in texts.items()
    ]
    tables_dir = write_tables(spark, tmp_path, rows, labels)

    results = [DOCUMENTS.load(spark, tables_dir)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], tables_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    filtered, deduplicated, trimmed, mixed = (
        collect_sorted_rows(result.select("doc_id", "text")) for result in results[1:-1]
    )

    assert {*clean, *duplicates} <= dict(filtered).keys() and len(
        dict(filtered).keys() & corrupted
    ) <= 10
    assert deduplicated == [row for row in filtered if row[0] not in (200, 201)]
    assert dict(trimmed) == {**dict(deduplicated), 202: unique_prefix}
    assert set(mixed) < set(trimmed) and len(mixed) > len(set(mixed))
    assert_rows_equal(results[-1].select("doc_id"), [(doc_id,) for doc_id, _ in mixed])
    assert_rows_equal(
        corpus_pipeline.run(spark, tables_dir), collect_sorted_rows(results[-1])
    )


@pytest.mark.parametrize(
    ("stage", "lost"),
    [
        (corpus_pipeline.keep_good_documents, {0, 1, 2}),
        (corpus_pipeline.drop_near_copies, set()),
        (corpus_pipeline.cut_repeated_passages, set()),
    ],
)
def test_filtering_stages_handle_edge_case_rows(spark, tmp_path, stage, lost):
    rows = make_edge_case_rows()
    tables_dir = write_tables(spark, tmp_path, [], [])
    actual_df = stage(
        spark, add_conflicting_columns(documents(spark, rows)), tables_dir
    )
    assert_rows_equal(
        actual_df,
        collect_sorted_rows(
            documents(spark, [row for row in rows if row[0] not in lost])
        ),
    )


def test_mixing_and_packing_handle_edge_case_rows(spark):
    rows = [(*row[:2], None, None) for row in make_edge_case_rows()]
    docs = documents(spark, rows)
    mixed_df = corpus_pipeline.mix_sources(spark, add_conflicting_columns(docs), "")
    assert set() < set(collect_sorted_rows(mixed_df)) <= set(collect_sorted_rows(docs))
    packed_df = corpus_pipeline.pack_sequences(spark, add_conflicting_columns(docs), "")
    assert_rows_equal(
        packed_df.filter(F.col("piece") == 0).select("doc_id"),
        [row[:1] for row in rows],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )


def make_edge_case_rows() -> list[tuple]:
    long_text = " ".join(map(str, range(200_000)))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id", None, None),
        (20, "twice"),
        (20, "twice"),
        (21, long_text),
    ]
