"""Tests for quality filtering with tokenizer fertility rules and importance resampling."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from kerbline.llm.fertility import evaluate_fertility
from kerbline.llm.importance import (
    BUCKETS,
    resample,
    select_by_quality,
    drop_low_quality,
)
from kerbline.llm.queries import fertility_verdicts, quality_selection
from kerbline.llm.tables import DOCUMENTS, LABELS
from kerbline.llm.text_statistics import STATISTIC_COLUMNS
from kerbline.llm.vocabulary import load_vocabulary, vocabulary_path
from tests.llm.corpus import (
    LARGE_SCALE_CONF,
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    get_sample_tables_dir,
    settings,
)

BASE_COLUMNS = ["doc_id", *STATISTIC_COLUMNS, "base_failed"]


@pytest.fixture
def pieces() -> list[str]:
    return [vocabulary_path("piece_bpe_32k.model")]


def compute_expected_stats(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * num_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


def test_base_statistics_handle_edge_case_rows(spark, pieces):
    def make_numeric_text(count: int) -> str:
        return " ".join(map(str, range(count)))

    boundary_texts = [
        make_numeric_text(19),
        make_numeric_text(20),
        "a " * 9 + make_numeric_text(21),
        "a " * 9 + make_numeric_text(20),
        "a " * 8 + make_numeric_text(12),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "<a>|#\n \n \n<a>|#\n<a>|# \n<a>|#",
        f"{make_numeric_text(300_000)} {make_numeric_text(9)}",
    ]
    rows = [
        *enumerate(texts),
        (None, make_numeric_text(30)),
        (99, make_numeric_text(25)),
        (99, make_numeric_text(25)),
    ]
    evaluated_df = evaluate_fertility(
        add_conflicting_columns(documents(spark, rows)), pieces
    )
    assert_rows_equal(
        evaluated_df.select(BASE_COLUMNS),
        [compute_expected_stats(*row) for row in rows],
    )
    assert evaluated_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()
    assert_rows_equal(
        evaluated_df.filter("doc_id < 2").select("n_tokens", "token_entropy", "script"),
        [(0, None, "none")] * 2,
    )


def test_token_metrics_match_reference_tokenizer(spark, pieces):
    texts = [generate_text(Random(1), 70) + " ꙮ𓀀", "short short text"]
    expected = []
    for doc_id, (text, token_ids) in enumerate(
        zip(texts, load_vocabulary(pieces[0]).encode_each(texts))
    ):
        windows = [
            token_ids[: start + 64][-64:] for start in range(0, len(token_ids), 64)
        ]
        entropies = [
            -sum(
                n / len(window) * math.log2(n / len(window))
                for n in Counter(window).values()
            )
            for window in windows
        ]
        num_fallbacks = 7 * (doc_id == 0)
        expected.append(
            (
                doc_id,
                len(text) / len(token_ids),
                num_fallbacks / len(token_ids),
                float(np.mean(entropies)),
            )
        )
    evaluated_df = evaluate_fertility(documents(spark, enumerate(texts)), pieces)
    assert_rows_equal(
        evaluated_df.select(
            "doc_id", "chars_per_token", "fallback_share", "token_entropy"
        ),
        expected,
    )


@pytest.mark.parametrize("conf", [{}, LARGE_SCALE_CONF])
def test_thresholds_are_per_language_with_script_fallback(spark, pieces, conf):
    rng = Random(2)
    to_greek = str.maketrans("abcdefghijklmnopqrstuvwé", "αβγδεζηθικλμνξοπρστυφχψω")
    rows = [(doc_id, generate_text(rng, 200), "en") for doc_id in range(40)]
    rows += [
        (doc_id, generate_text(rng, 200).translate(to_greek), "el")
        for doc_id in range(40, 80)
    ]
    rows += [
        (80, generate_text(rng, 200), None),
        (81, generate_text(rng, 200).translate(to_greek), "en"),
    ]
    # Synthetic, deliberately corrupted text.
    rows += [
        (90, " ".join(generate_text(rng, 200).upper().replace(" ", "!")), "en"),
        (
            91,
            " ".join(f"{word} | -" for word in generate_text(rng, 200).split()),
            "rare",
        ),
    ]
    with settings(spark, conf):
        evaluated_df = evaluate_fertility(documents(spark, rows), pieces)
        assert_rows_equal(
            evaluated_df.filter("NOT kept").select("doc_id", "base_failed"),
            [(90, False), (91, False)],
        )


def test_fertility_rules_agree_with_sample_labels(spark):
    evaluated = fertility_verdicts(spark, get_sample_tables_dir("sf0.01")).toArrow()
    texts = read_sample_rows("documents", "doc_id", "text", scale="sf0.01")
    assert_rows_equal(
        evaluated.select(BASE_COLUMNS), [compute_expected_stats(*row) for row in texts]
    )
    kept_by_id = {
        row["doc_id"]: row["kept"]
        for row in evaluated.to_pylist()
        if not row["base_failed"]
    }
    labels = read_sample_rows("labels", "doc_id", "quality", scale="sf0.01")
    low_quality_kept, high_quality_kept = (
        [
            kept_by_id[doc_id]
            for doc_id, label in labels
            if label == target and doc_id in kept_by_id
        ]
        for target in (0, 1)
    )
    assert np.mean(high_quality_kept) > 0.98 and np.mean(low_quality_kept) < 0.15


def test_resampling_classifies_held_out_documents_by_quality(spark):
    tables_dir = get_sample_tables_dir("sf0.01")
    train_labels = LABELS.load(spark, tables_dir).filter("doc_id % 2 = 0")
    kept_by_id = dict(
        collect_sorted_rows(
            select_by_quality(DOCUMENTS.load(spark, tables_dir), train_labels).select(
                "doc_id", "kept"
            )
        )
    )
    held_out = [
        row
        for row in read_sample_rows("labels", "doc_id", "quality", scale="sf0.01")
        if row[0] % 2
    ]
    assert (
        np.mean([kept_by_id[doc_id] for doc_id, quality in held_out if quality]) > 0.98
    )
    assert (
        np.mean([kept_by_id[doc_id] == quality for doc_id, quality in held_out]) > 0.92
    )


def test_keeps_high_quality_documents_when_labels_overrepresent_low_quality(spark):
    tables_dir = get_sample_tables_dir("sf0.01")
    train_labels = LABELS.load(spark, tables_dir).filter(
        "quality = 0 OR doc_id % 3 = 0"
    )
    kept_by_id = dict(
        collect_sorted_rows(
            select_by_quality(DOCUMENTS.load(spark, tables_dir), train_labels).select(
                "doc_id", "kept"
            )
        )
    )
    labels = read_sample_rows("labels", "doc_id", "quality", scale="sf0.01")
    assert (
        np.mean(
            [kept_by_id[doc_id] for doc_id, quality in labels if quality and doc_id % 3]
        )
        > 0.98
    )
    assert (
        np.mean([kept_by_id[doc_id] for doc_id, quality in labels if not quality])
        < 0.05
    )


def test_selects_top_documents_by_noisy_score(spark):
    ranked = collect_sorted_rows(
        quality_selection(spark, get_sample_tables_dir("sf0.001")).select(
            "rank", "score", "kept"
        )
    )
    ranks, scores, kept_flags = map(list, zip(*ranked))
    assert ranks == list(range(1, 201)) and 150 < sum(kept_flags) < 200
    assert scores == sorted(scores, reverse=True) and kept_flags == sorted(
        kept_flags, reverse=True
    )


@pytest.mark.parametrize("share", [None, 0.4, 0.0])
def test_drop_low_quality_matches_selection_without_shuffle(spark, share):
    docs, labels = (
        table.load(spark, get_sample_tables_dir("sf0.001"))
        for table in (DOCUMENTS, LABELS)
    )
    selected_df = select_by_quality(docs, labels, share, seed=3).filter("kept")
    filtered_df = drop_low_quality(docs, labels, share, seed=3)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_rows_equal(
            filtered_df,
            collect_sorted_rows(docs.join(selected_df, "doc_id", "left_semi")),
        )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") <= 1


def test_keeps_all_duplicate_rows_at_sampling_cutoff(spark):
    docs = documents(spark, [(7, "the same")] * 3 + [(None, None)])
    filtered_df = drop_low_quality(
        docs, create_df(spark, [], LABELS.schema), share=0.25
    )
    assert_rows_equal(filtered_df.select("doc_id"), [(7,)] * 3)


def test_small_sample_is_proportional_to_importance_weights(spark):
    # One word yields one n-gram and two words yield three, so the longer texts have four times the weight.
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'a', 'a b') AS text"
    )
    with settings(
        spark,
        {key: value for key, value in LARGE_SCALE_CONF.items() if "arrow" not in key},
    ):
        sampled_rows = (
            resample(docs, np.full(BUCKETS, math.log(2)), share=0.025)
            .filter("kept")
            .collect()
        )
    assert len(sampled_rows) == 1000
    assert sum(row.doc_id % 2 for row in sampled_rows) == pytest.approx(800, abs=45)


def test_selection_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, "twice"),
        (20, "twice"),
        (21, generate_text(Random(1), 400_000)),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    labels = create_df(
        spark, [(21, 1, None), (3, None, 1), (None, 0, 0), (404, 0, 0)], LABELS.schema
    )
    selected_df = select_by_quality(docs, add_conflicting_columns(labels))
    assert_rows_equal(
        selected_df.select("doc_id", "kept"),
        [(doc_id, bool(split_words(text))) for doc_id, text in rows],
    )
    filtered_df = drop_low_quality(docs, labels.limit(0))
    assert filtered_df.columns == docs.columns and filtered_df.count() == len(rows) - 3


def test_empty_input_returns_no_rows(spark, pieces):
    docs = documents(spark, [])
    assert evaluate_fertility(docs, pieces).count() == 0
    assert select_by_quality(docs, create_df(spark, [], LABELS.schema)).count() == 0
