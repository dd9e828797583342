"""Tests for tokenization, sequence packing and token files."""

from __future__ import annotations

import mmap
import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, pre_tokenizers

from kerbline.llm import elias_fano
from kerbline.llm.bin_search import best_fit_decreasing, improve_by_local_search
from kerbline.llm.packing import pack_documents, assemble_sequences
from kerbline.llm.queries import packed_pieces, token_file_contents
from kerbline.llm.texts import TextBatch
from kerbline.llm.token_files import TokenShard, read_token_files, write_token_files
from kerbline.llm.vocabulary import load_vocabulary, vocabulary_path
from tests.llm.corpus import (
    LARGE_SCALE_CONF,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    get_sample_tables_dir,
    settings,
)

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"

FRAGMENTS = [
    *"  \n\n\t\r.,!#'<1é日😀\u00a0\u2003\u3000\u0301\x85\x1c",
    "the",
    "Word",
    "'s",
    "<|endoftext|>",
]


def compute_expected_token_ids(
    vocabulary_name: str, texts: list[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def token_ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def compute_expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    pieces = []
    for (doc_id, _), ids in zip(
        rows, compute_expected_token_ids(BYTE_LEVEL, [text for _, text in rows], 0)
    ):
        ends = sorted(range(len(ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    token_ids_to_bytes(ids[start:end]),
                )
            )
    return pieces


def get_sequence_lengths(pieces) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        pieces.select(["sequence_id", "offset", "length"])
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL, PIECES])
@examples(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_chunked_encoding_matches_whole_text_encoding(name, texts):
    vocabulary = load_vocabulary(vocabulary_path(name))
    ids, offsets = vocabulary.encode(TextBatch.of(pa.array(texts)))
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == vocabulary.encode_each(texts)


def test_unchunkable_tokenizer_falls_back_to_whole_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_LEVEL))
    text = "one, two.\nthree"
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "spaced.json"))
    ids, _ = load_vocabulary(str(tmp_path / "spaced.json")).encode(
        TextBatch.of(pa.array([text]))
    )
    assert ids.tolist() == tokenizer.encode(text).ids


def test_local_search_eliminates_bin_left_by_best_fit():
    sizes = [44, 44, 32, 32, 24, 24]
    initial_bins = best_fit_decreasing(sizes, 100)
    assert [bin_.fill for bin_ in initial_bins] == [88, 88, 24]
    assert [
        bin_.fill for bin_ in improve_by_local_search(initial_bins, sizes, 100)
    ] == [100, 100]


def test_local_search_removes_most_excess_bins_for_medium_items():
    sizes = Random(1).choices(range(300, 900), k=3000)
    initial_bins = best_fit_decreasing(sizes, 2048)
    lower_bound = sum(sizes) / 2048
    excess_bins = len(initial_bins) - lower_bound
    assert (
        excess_bins > 10
        and len(improve_by_local_search(initial_bins, sizes, 2048)) - lower_bound
        < excess_bins / 2
    )


@examples(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_local_search_preserves_items_and_never_decreases_squared_fill(sizes):
    initial_bins = best_fit_decreasing(sizes, 30)
    initial_squared_fill = sum(bin_.fill**2 for bin_ in initial_bins)
    bins = improve_by_local_search(initial_bins, sizes, 30)
    assert sorted(item for bin_ in bins for item in bin_.items) == list(
        range(len(sizes))
    )
    assert all(
        0 < bin_.fill == sum(sizes[item] for item in bin_.items) <= 30 for bin_ in bins
    )
    assert sum(bin_.fill**2 for bin_ in bins) >= initial_squared_fill


@pytest.mark.parametrize("conf", [{}, LARGE_SCALE_CONF])
def test_packing_handles_edge_case_long_and_duplicate_rows(spark, conf):
    boundary_rows = [
        (20, "a" + " a" * 14),
        (21, "a" + " a" * 15),
        (22, "a" + " a" * 30),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *boundary_rows,
        (None, "no id"),
        (30, "twice"),
        (30, "twice"),
        (31, generate_text(Random(1), 900)),
    ]
    with settings(spark, conf):
        docs_df = add_conflicting_columns(documents(spark, rows))
        pieces = pack_documents(
            docs_df, vocabulary_path(BYTE_LEVEL), end_id=0, capacity=16
        ).toArrow()
    assert_rows_equal(
        pieces.drop_columns(["sequence_id", "offset"]),
        compute_expected_pieces(rows, 16),
    )
    assert max(get_sequence_lengths(pieces)) == 16


def test_packing_balances_pools_across_tasks_despite_duplicate_rows(spark):
    rng = Random(2)
    rows = [(doc_id, generate_text(rng, 10)) for doc_id in range(400)] + [
        (None, generate_text(rng, 10))
    ] * 200
    with settings(spark, LARGE_SCALE_CONF):
        packed_df = pack_documents(
            documents(spark, rows), vocabulary_path(BYTE_LEVEL), end_id=0, capacity=128
        )
        pieces = packed_df.selectExpr("*", "spark_partition_id() AS task").toArrow()
    assert_rows_equal(
        pieces.drop_columns(["sequence_id", "offset", "task"]),
        compute_expected_pieces(rows, 128),
    )
    assert max(get_sequence_lengths(pieces)) == 128
    rows_per_task = np.bincount(pieces["task"])
    pool_ids = np.unique(pieces["sequence_id"].to_numpy() >> 32)
    assert (
        len(pool_ids) >= 4 * len(rows_per_task)
        and rows_per_task.max() < 1.1 * rows_per_task.min()
    )


def test_assemble_sequences_concatenates_pieces_in_order(spark):
    rows = [(2, "second text"), (1, "first")]
    pieces_df = pack_documents(
        documents(spark, rows), vocabulary_path(BYTE_LEVEL), end_id=0
    )
    first_ids, second_ids = compute_expected_token_ids(
        BYTE_LEVEL, ["first", "second text"], 0
    )
    assert_rows_equal(
        assemble_sequences(pieces_df),
        [(0, token_ids_to_bytes(first_ids + second_ids), [1, 2], [0, len(first_ids)])],
    )


def test_sample_data_packs_into_minimum_number_of_sequences(spark):
    pieces = packed_pieces(spark, get_sample_tables_dir("sf0.001")).toArrow()
    expected = compute_expected_pieces(
        read_sample_rows("documents", "doc_id", "text"), 2048
    )
    assert_rows_equal(
        pieces.drop_columns(["sequence_id", "offset"]),
        [(*row[:4], zlib.crc32(row[4])) for row in expected],
    )
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) == 2048 and len(lengths) == -(-sum(lengths) // 2048)


@examples(deadline=None, database=None)
@given(
    st.lists(st.one_of(st.integers(0, 9), st.integers(0, 2**64 - 1)), max_size=20),
    st.integers(1, 200),
)
def test_elias_fano_supports_random_access(base_values, repeats):
    values = sorted(base_values * repeats)
    encoded = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.uint64)))
    indices = Random(1).sample(range(len(values)), len(values))
    assert encoded.take(indices).tolist() == [values[index] for index in indices]
    with pytest.raises(IndexError):
        encoded.take([len(values)])


def test_elias_fano_size_is_near_theoretical_minimum():
    boundaries = np.cumsum(np.random.default_rng(1).integers(1, 2000, 50_000))
    assert (
        8 * len(elias_fano.encode(boundaries)) / len(boundaries) < np.log2(1000) + 2.3
    )


@pytest.mark.parametrize(
    ("shard_tokens", "conf"), [(1 << 24, {}), (20, LARGE_SCALE_CONF)]
)
def test_token_files_round_trip_edge_case_long_and_duplicate_rows(
    spark, tmp_path, shard_tokens, conf
):
    rng = Random(4)
    typical_rows = [(doc_id, generate_text(rng, 12)) for doc_id in range(100, 900, 7)]
    rows = [
        (None, "no id"),
        (-(2**63), "least"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "twice"),
        (50, "twice"),
        *typical_rows,
    ]
    rows += [(1000, generate_text(rng, 60_000)), (2**63 - 1, "greatest")]
    docs_df = add_conflicting_columns(documents(spark, rng.sample(rows, len(rows))))
    with settings(spark, conf):
        write_token_files(
            docs_df, str(tmp_path), vocabulary_path(WORD_LEVEL), 2, shard_tokens
        )
        actual = read_token_files(spark, str(tmp_path)).toArrow()
    encoded = compute_expected_token_ids(WORD_LEVEL, [text for _, text in rows], 2)
    starts = np.cumsum([0, *map(len, encoded)]).tolist()
    assert_rows_equal(
        actual,
        [
            (row[0], start, len(ids), token_ids_to_bytes(ids))
            for row, start, ids in zip(rows, starts, encoded)
        ],
    )
    assert (len(list(tmp_path.glob("shards/part-*"))) > 10) == bool(conf)


def test_sort_partition_count_scales_with_corpus_size(spark, tmp_path):
    docs_df = spark.range(400).selectExpr(
        "id AS doc_id", "repeat('word ', 250) AS text"
    )
    with settings(spark, {**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": 1}):
        write_token_files(docs_df, str(tmp_path), vocabulary_path(WORD_LEVEL), end_id=2)
    assert len(list(tmp_path.glob("shards/part-*"))) == 6


def test_shard_is_readable_via_mmap_and_never_overwritten(spark, tmp_path):
    docs_df = documents(spark, [(8, "second one"), (3, "first")])
    write_token_files(
        docs_df, str(tmp_path), vocabulary_path(WORD_LEVEL), end_id=70_000
    )
    (shard_path,) = tmp_path.glob("shards/part-*")
    with shard_path.open("rb") as stream:
        shard = TokenShard(mmap.mmap(stream.fileno(), 0, access=mmap.ACCESS_READ))
    assert shard.doc_ids().to_pylist() == [3, 8]
    assert [shard[0].tolist(), shard[1].tolist()] == compute_expected_token_ids(
        WORD_LEVEL, ["first", "second one"], 70_000
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, str(tmp_path), vocabulary_path(WORD_LEVEL), end_id=2)
    with pytest.raises(ValueError, match="not a token shard"):
        TokenShard(bytes(100))


def test_sample_data_round_trips_through_token_files(spark):
    rows = sorted(read_sample_rows("documents", "doc_id", "text"))
    encoded = compute_expected_token_ids(WORD_LEVEL, [text for _, text in rows], 2)
    starts = np.cumsum([0, *map(len, encoded)]).tolist()
    assert_rows_equal(
        token_file_contents(spark, get_sample_tables_dir("sf0.001")),
        [
            (row[0], start, len(ids), zlib.crc32(token_ids_to_bytes(ids)))
            for row, start, ids in zip(rows, starts, encoded)
        ],
    )


def test_empty_input_produces_no_pieces_and_empty_corpus(spark, tmp_path):
    docs_df = documents(spark, [])
    assert pack_documents(docs_df, vocabulary_path(BYTE_LEVEL), 0).count() == 0
    write_token_files(docs_df, str(tmp_path), vocabulary_path(WORD_LEVEL), 2)
    assert read_token_files(spark, str(tmp_path)).count() == 0
