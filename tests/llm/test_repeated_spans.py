from __future__ import annotations

import hashlib
import os
import re
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from kerbline.llm.queries import repeated_span_removal
from kerbline.llm.repeated_spans import remove_repeated_spans, deduplicate_substrings
from kerbline.llm.suffix_arrays import longest_previous_factors, suffix_array
from tests.llm.corpus import (
    LARGE_SCALE_CONF,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_sample_tables_dir, settings


def brute_force_remove_spans(rows: list[tuple], width: int) -> list[tuple]:
    """Return each row's ID, removed ranges and remaining bytes, using a set of substrings from earlier documents."""
    seen = set()
    results = [
        (None, (), (text or "").encode()) for doc_id, text in rows if doc_id is None
    ]
    rows_with_id = sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    )
    for (doc_id, data), duplicates in groupby(rows_with_id):
        substrings = [data[i : i + width] for i in range(len(data) - width + 1)]
        removal_mask = bytearray(len(data))
        for i, substring in enumerate(substrings):
            if substring in seen:
                removal_mask[i : i + width] = b"\1" * width
        ranges = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        results += [
            (
                doc_id,
                ranges,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
            for _ in duplicates
        ]
        seen.update(substrings)
    return results


def cut(docs, width: int = 50) -> list[tuple]:
    rows = remove_repeated_spans(docs, width).collect()
    return sorted(
        ((row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept)) for row in rows),
        key=repr,
    )


def generate_overlapping_texts(seed: int, count: int) -> list[tuple]:
    """Generate texts from a few shared passages, a line common to most documents, and periodic strings."""
    rng = Random(seed)
    passages = [generate_text(rng, 40) for _ in range(5)] + [
        "ab" * 90,
        "\0" * 120,
        "é" * 70,
    ]

    def generate_fragment() -> str:
        passage = rng.choice(passages)
        start = rng.randrange(40)
        excerpt = passage[start : start + rng.randint(20, 160)]
        return rng.choice(
            [
                excerpt,
                excerpt,
                generate_text(rng, 4),
                "a line that many of the documents share",
            ]
        )

    return [
        (doc_id, "".join(generate_fragment() for _ in range(6)))
        for doc_id in rng.sample(range(-999, 999), count)
    ]


@examples(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("\0ab", min_size=1, max_size=6), st.integers(0, 4)),
        max_size=25,
    )
)
def test_longest_previous_factors_match_brute_force(suffixes):
    data = np.frombuffer("".join(text for text, _ in suffixes).encode(), np.uint8)
    lengths = np.array([len(text) for text, _ in suffixes], np.int64)
    positions = np.array([position for _, position in suffixes])
    expected = [
        max(
            (
                len(os.path.commonprefix([text, other]))
                for other, other_pos in suffixes
                if other_pos < position
            ),
            default=0,
        )
        for text, position in suffixes
    ]
    starts = np.cumsum(lengths) - lengths
    assert (
        longest_previous_factors(data, starts, lengths, positions).tolist() == expected
    )


@examples(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=30), st.integers(1, 7))
def test_suffix_array_is_sorted_and_equal_prefixes_share_an_interval(symbols, depth):
    order, intervals = suffix_array(np.array(symbols, np.uint64), depth)
    prefixes = [tuple(symbols[i : i + depth]) for i in range(len(symbols))]
    assert [prefixes[i] for i in order] == sorted(prefixes)
    assert intervals.tolist() == [
        1 + sorted(set(prefixes)).index(prefix) for prefix in prefixes
    ]


def test_keeps_first_occurrence_and_ignores_matches_under_50_bytes(spark):
    passage = "".join(f"{number:02}" for number in range(25))
    rows = [
        (7, f"<{passage}>"),
        (3, passage * 2),
        (9, passage[:49]),
        (10, passage[49:] + "!" + passage),
    ]
    assert cut(documents(spark, rows)) == [
        (10, ((2, 52),), b"4!"),
        (3, (), passage.encode() * 2),
        (7, ((1, 51),), b"<>"),
        (9, (), passage[:49].encode()),
    ]


@pytest.mark.parametrize(
    ("width", "conf"),
    [(50, {}), (50, LARGE_SCALE_CONF), (20, LARGE_SCALE_CONF), (3, {})],
)
def test_removed_spans_match_brute_force(spark, width, conf):
    rows = generate_overlapping_texts(width, 70)
    with settings(spark, conf):
        assert cut(documents(spark, rows), width) == sorted(
            brute_force_remove_spans(rows, width), key=repr
        )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    text = generate_text(Random(1), 30)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, text),
        (50, text),
        (50, text),
        (2**63 - 1, text),
        (2**63 - 1, text),
    ]
    assert cut(add_conflicting_columns(documents(spark, rows))) == sorted(
        brute_force_remove_spans(rows, 50), key=repr
    )


def test_very_long_texts_are_searched_without_truncation(spark):
    long_text = " ".join(map(str, range(700_000)))
    rows = [
        (1, long_text),
        (2, f"#{long_text[-60:]}#"),
        (3, long_text),
        (4, "z" * 300_000),
        (5, "z" * 50),
    ]
    assert [removed for _, removed, _ in cut(documents(spark, rows))] == [
        (),
        ((1, 61),),
        ((0, len(long_text)),),
        (),
        ((0, 50),),
    ]


def test_deduplication_preserves_schema_and_utf8_boundaries(spark):
    passage = "".join(f"{number:02}" for number in range(30))
    rows = [
        (1, f"é{passage}é"),
        (2, f"a©{passage}èb"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    deduplicated_df = deduplicate_substrings(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "n_chars", "cut"),
        [
            (1, rows[0][1], 62, "extra"),
            (2, "ab", 2, "extra"),
            (4, None, None, "extra"),
            (5, "", None, "extra"),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        cut(documents(spark, [])) == []
        and deduplicate_substrings(documents(spark, [])).count() == 0
    )


def test_query_matches_brute_force_on_sample_data(spark):
    expected = []
    for doc_id, ranges, remaining in brute_force_remove_spans(
        read_sample_rows("documents", "doc_id", "text"), 50
    ):
        num_removed = sum(end - start for start, end in ranges)
        expected.append(
            (
                doc_id,
                len(remaining) + num_removed,
                num_removed,
                len(ranges),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert_rows_equal(
        repeated_span_removal(spark, get_sample_tables_dir("sf0.001")), expected
    )
