"""Encode batches of texts with a public tokenizer, asking it about each distinct word only once.

Tokenizers split a text into words before they merge anything, so a text can be cut at some places
without changing its ids. Most of the resulting chunks have been seen before.
"""

from __future__ import annotations

import os
import string
from abc import ABC, abstractmethod
from functools import cache, cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kerbline.llm.arrays import to_binary_array, lengths_to_offsets
from kerbline.llm.texts import TextBatch

# Wherever token ids are stored as bytes in a column, they have this type.
TOKEN_ID_DTYPE = np.dtype("<u4")

# What a worker process remembers of one vocabulary's chunks.
_MAX_CACHE_BYTES = 32 << 20
_CHUNKS_PER_CALL = 256

# "Plain" bytes surely begin neither white space of any script nor a special token.
_UNSURE, _SPACE, _NEWLINE, _PLAIN, _LETTER, _MARK = range(6)
_CLASS_BY_BYTE = {
    **dict.fromkeys(
        [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)], _PLAIN
    ),
    **dict.fromkeys(string.ascii_letters.encode(), _LETTER),
    **dict.fromkeys(b".,;:!?#*$%&", _MARK),
    ord("<"): _UNSURE,
    ord(" "): _SPACE,
    ord("\n"): _NEWLINE,
}
_BYTE_CLASSES = bytes(_CLASS_BY_BYTE.get(byte, _UNSURE) for byte in range(256))

# Has every kind of cut. A tokenizer that encodes it differently in chunks gets whole texts.
_PROBE_TEXT = "One of the words,  two; it's 3.5% of U.S. e.g. naïve!!\nNew line\n\n tab\tend? a#b 日本 "


def vocabulary_path(name: str) -> str:
    """The file of this name in the folder ``TOKENIZER_DIR``. Executors must see it at that path."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def load_vocabulary(path: str) -> CachingTokenizer:
    """A ``tokenizers`` file, or a SentencePiece file if it ends in ``.model``; once per process."""
    return (
        _SentencePieceBackend(path)
        if path.endswith(".model")
        else _HuggingFaceBackend(path)
    )


class CachingTokenizer(ABC):
    """A tokenizer that adds no special tokens, with a bounded memory of the chunks it has encoded."""

    def __init__(self) -> None:
        self._chunks = self._ids = pa.array([], pa.binary())
        self._cuts_texts = True
        in_chunks, _ = self.encode(TextBatch.of(pa.array([_PROBE_TEXT])))
        self._cuts_texts = [in_chunks.tolist()] == self.encode_each([_PROBE_TEXT])

    @abstractmethod
    def encode_each(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text, straight from the tokenizer."""

    @property
    @abstractmethod
    def fallback_flags(self) -> np.ndarray:
        """For each id, whether it stands for a part of a character that the vocabulary lacks."""

    def encode(
        self, texts: TextBatch, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id`` if there is one, and their offsets."""
        cuts = (
            _find_safe_split_points(texts)
            if self._cuts_texts
            else np.unique(texts.offsets)
        )
        chunks = to_binary_array(texts.data, cuts).dictionary_encode()
        encoded = TextBatch.of(
            self._ids_of(chunks.dictionary.cast(pa.binary())).take(chunks.indices)
        )
        ids = encoded.data.view(TOKEN_ID_DTYPE)
        offsets = (
            encoded.offsets[np.searchsorted(cuts, texts.offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ids_of(self, distinct: pa.Array) -> pa.Array:
        places = pc.index_in(self._chunks, distinct).fill_null(-1).to_numpy()
        known = np.flatnonzero(places >= 0)
        rows = np.full(len(distinct), -1)
        rows[places[known]] = known
        new = distinct.filter(rows < 0)
        rows[rows < 0] = len(self._chunks) + np.arange(len(new))

        calls = (
            new.slice(first, _CHUNKS_PER_CALL)
            for first in range(0, len(new), _CHUNKS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_new, calls)])
        self._chunks = pa.concat_arrays([self._chunks, new])
        wanted = self._ids.take(rows)
        if self._chunks.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._chunks, self._ids = distinct, wanted
        pa.default_memory_pool().release_unused()
        return wanted.cast(pa.large_binary())

    def _encode_new(self, chunks: pa.Array) -> pa.Array:
        raw = chunks.to_numpy(zero_copy_only=False)
        encoded = self.encode_each([chunk.decode(errors="replace") for chunk in raw])
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE, lengths.sum())
        return to_binary_array(ids, lengths_to_offsets(lengths)).cast(pa.binary())


class _HuggingFaceBackend(CachingTokenizer):
    def __init__(self, path: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        super().__init__()

    def encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            found.ids
            for found in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    @cached_property
    def fallback_flags(self) -> np.ndarray:
        alone = self._tokenizer.decode_batch(
            [[token] for token in range(self._tokenizer.get_vocab_size())]
        )
        return np.array(["\N{REPLACEMENT CHARACTER}" in text for text in alone])


class _SentencePieceBackend(CachingTokenizer):
    """Encodes a text as it would follow a newline, so that no space is put in front of it."""

    def __init__(self, path: str):
        self._model = SentencePieceProcessor(model_file=path)
        self._lead = len(self._model.encode("\n"))
        super().__init__()

    def encode_each(self, texts: list[str]) -> list[list[int]]:
        encoded = self._model.encode([f"\n{text}" for text in texts], num_threads=1)
        return [ids[self._lead :] for ids in encoded]

    @cached_property
    def fallback_flags(self) -> np.ndarray:
        beyond_ascii = [f"<0x{byte:02X}>" for byte in range(0x80, 0x100)]
        flags = np.zeros(self._model.get_piece_size(), bool)
        flags[list(map(self._model.piece_to_id, beyond_ascii))] = True
        return flags


def _find_safe_split_points(texts: TextBatch) -> np.ndarray:
    """Cut before a lone space, between a word and its marks, and after a lone newline."""
    kinds = np.pad(texts.translated(_BYTE_CLASSES), 2)
    second_last = kinds[:-3]
    last = kinds[1:-2]
    this = kinds[2:-1]
    following = kinds[3:]
    is_cut = (last != _SPACE) & (this == _SPACE) & (following >= _PLAIN)
    is_cut[texts.offsets - 1] = False
    is_cut |= (last == _LETTER) & (this == _MARK)
    is_cut |= (second_last >= _PLAIN) & (last == _NEWLINE) & (this >= _PLAIN)
    is_cut[texts.offsets] = True
    return np.flatnonzero(is_cut)
