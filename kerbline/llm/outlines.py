"""Represent parsed pages as flat arrays for compact storage and fast deserialization."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from kerbline.llm.arrays import to_list_array, lengths_to_offsets
from kerbline.llm.html_blocks import Block, Page, parse_page

PACKED_OUTLINES_SCHEMA = (
    "hosts binary, blocks binary, landmarks binary, vocabulary binary, words binary"
)

_PROSE_TAGS = ("p", "h1", "h2", "h3")

# ``first`` and ``stop`` give the page-relative block range of the nearest enclosing article candidate.
_BLOCK_DTYPE = np.dtype(
    [(name, "<i4") for name in ("page", "words", "first", "stop")]
    + [("slot", "<u4")]
    + [(name, bool) for name in ("is_title", "is_prose", "is_link", "is_furniture")]
)


class Landmark(NamedTuple):
    """A landmark's block range and slot. Sibling landmarks on a page share the same ``parent`` id."""

    first: int
    stop: int
    slot: int
    parent: int


@dataclass(frozen=True, eq=False)
class Outlines:
    """Per-page host hashes and landmarks, plus all pages' blocks and their dictionary-encoded words."""

    hosts: np.ndarray
    blocks: np.ndarray
    landmarks: list[list[Landmark]]
    vocabulary: pa.Array
    words: np.ndarray

    @classmethod
    def parse(cls, hosts: np.ndarray, html_pages: list[bytes | None]) -> Outlines:
        blocks, landmarks, texts = [], [], []
        for page_index, html in enumerate(html_pages):
            page = parse_page((html or b"").decode(errors="replace"))
            blocks += (_block_to_record(page_index, block) for block in page.blocks)
            texts += (block.text.encode() for block in page.blocks)
            landmarks.append(_landmarks(page))
        return cls(
            hosts,
            np.array(blocks, _BLOCK_DTYPE),
            landmarks,
            *_dictionary_encode(_split_words(b" ".join(texts))),
        )

    @classmethod
    def unpack(cls, row: dict) -> Outlines:
        return cls(
            _byte_unshuffle(decompress_zstd(row["hosts"]), np.dtype(np.int64)),
            _byte_unshuffle(decompress_zstd(row["blocks"]), _BLOCK_DTYPE),
            [
                [*map(Landmark._make, page)]
                for page in json.loads(decompress_zstd(row["landmarks"]))
            ],
            _front_decode(row["vocabulary"]),
            _byte_unshuffle(decompress_zstd(row["words"]), np.dtype(np.int32)),
        )

    def pack(self) -> list[bytes]:
        """Serialize to the fields of ``PACKED_OUTLINES_SCHEMA``."""
        structure = (
            _byte_shuffle(self.hosts),
            _byte_shuffle(self.blocks),
            json.dumps(self.landmarks).encode(),
        )
        return [
            *map(compressed, structure),
            _front_encode(self.vocabulary),
            compressed(_byte_shuffle(self.words)),
        ]

    def texts(self, keep_mask: np.ndarray) -> pa.Array:
        """Return the text of each page's selected blocks, joined by two newlines."""
        block_texts = _join_segments(
            self.vocabulary.take(self.words), self.blocks["words"], " "
        ).filter(keep_mask)
        return _join_segments(
            block_texts,
            np.bincount(self.blocks["page"][keep_mask], minlength=len(self.hosts)),
            "\n\n",
        )


def compressed(plain: bytes) -> bytes:
    return pa.Codec("zstd", 3).compress(plain, asbytes=True)


def decompress_zstd(data: bytes) -> bytes:
    return pa.CompressedInputStream(pa.BufferReader(data), "zstd").read()


def _byte_shuffle(values: np.ndarray) -> bytes:
    """Group bytes by position (all first bytes, then all second bytes, etc.) to improve compression."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.copy().tobytes()


def _byte_unshuffle(data: bytes, dtype: np.dtype) -> np.ndarray:
    byte_planes = np.frombuffer(data, np.uint8).reshape(dtype.itemsize, -1)
    return np.column_stack(list(byte_planes)).view(dtype).ravel()


def _front_encode(words: pa.Array) -> bytes:
    """Front-code the words as a Parquet column, omitting the prefix each shares with the previous word."""
    sink = pa.BufferOutputStream()
    table = pa.table({"word": words})
    encoding = {"use_dictionary": False, "column_encoding": "DELTA_BYTE_ARRAY"}
    pq.write_table(
        table,
        sink,
        compression="zstd",
        compression_level=3,
        write_statistics=False,
        **encoding,
    )
    return sink.getvalue().to_pybytes()


def _front_decode(data: bytes) -> pa.Array:
    return (
        pq.ParquetFile(pa.BufferReader(data))
        .read(use_threads=False)["word"]
        .combine_chunks()
    )


def _dictionary_encode(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary and each word's index in it.

    The vocabulary is sorted by descending frequency, then lexicographically, to improve compression.
    """
    encoded = words.dictionary_encode()
    indices = encoded.indices.to_numpy()
    word_counts = pa.table({"count": np.bincount(indices), "word": encoded.dictionary})
    order = pc.sort_indices(
        word_counts, [("count", "descending"), ("word", "ascending")]
    ).to_numpy()
    return encoded.dictionary.take(order), np.argsort(order).astype(np.int32)[indices]


def _block_to_record(page_index: int, block: Block) -> tuple:
    element = block.element
    container = (
        element if element.stop - element.first > 1 else element.parent or element
    )
    flags = (
        element.tag == "h1",
        element.tag in _PROSE_TAGS,
        block.is_link,
        block.is_furniture,
    )
    return (
        page_index,
        block.text.count(" ") + 1,
        container.first,
        container.stop,
        element.slot,
        *flags,
    )


def _landmarks(page: Page) -> list[Landmark]:
    parent_ids = {lm.parent: i for i, lm in enumerate(page.landmarks)}
    return [
        Landmark(lm.first, lm.stop, lm.slot, parent_ids[lm.parent])
        for lm in page.landmarks
    ]


def _split_words(text: bytes) -> pa.Array:
    """Split on spaces. This is lossless because words in a block are separated by single spaces."""
    return pc.split_pattern(pa.array([text or None], pa.string()), " ").flatten()


def _join_segments(strings: pa.Array, lengths: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(
        to_list_array(strings, lengths_to_offsets(lengths)), separator
    )
