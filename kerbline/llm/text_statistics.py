"""Word, symbol and repetition statistics shared by all quality rules."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.llm.arrays import (
    GOLDEN_RATIO_64,
    count_by_segment,
    max_over_covering_windows,
    lengths_to_parent_indices,
)
from kerbline.llm.texts import WHITE_SPACE, ByteSpans, TextBatch, ngram_hashes

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_BEGINS_WORD_CHARACTER = bytes(
    byte not in WHITE_SPACE and byte & 0xC0 != 0x80 for byte in range(256)
)
_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
_IS_IN_LINE = bytes(byte != ord("\n") for byte in range(256))


def compute_text_statistics(texts: TextBatch) -> list[np.ndarray]:
    """Compute the ``STATISTIC_COLUMNS`` for each text, splitting words on ASCII whitespace.

    In order, these count words, code points within words, ``SYMBOLS``, non-blank lines that
    duplicate an earlier line, and words covered by an 8-gram that occurs more than once in the text.
    """
    words = texts.words()
    return [
        words.counts,
        count_by_segment(
            texts.translated(_BEGINS_WORD_CHARACTER).view(bool), texts.offsets
        ),
        count_by_segment(texts.translated(_IS_SYMBOL).view(bool), texts.offsets),
        _count_duplicate_lines(texts, words),
        _count_repeated_words(texts, words),
    ]


def fails_base_rules() -> Column:
    """Return a predicate on the ``STATISTIC_COLUMNS`` that flags texts that are too short or repetitive."""
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _count_duplicate_lines(texts: TextBatch, words: ByteSpans) -> np.ndarray:
    lines = texts.runs(_IS_IN_LINE)
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    text_indices = lines.owners[has_word]
    _, first_indices = np.unique(
        _salt_by_text(texts.hashes(lines)[has_word], text_indices), return_index=True
    )
    return np.bincount(np.delete(text_indices, first_indices), minlength=len(texts))


def _count_repeated_words(texts: TextBatch, words: ByteSpans) -> np.ndarray:
    hashes, ngram_starts = ngram_hashes(
        texts.hashes(words), words.counts, REPEAT_WINDOW
    )
    text_indices = lengths_to_parent_indices(
        np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    )
    _, inverse, counts = np.unique(
        _salt_by_text(hashes, text_indices), return_inverse=True, return_counts=True
    )
    is_repeat_start = np.zeros(len(words.starts), bool)
    is_repeat_start[ngram_starts] = counts[inverse] > 1
    return count_by_segment(
        max_over_covering_windows(is_repeat_start, REPEAT_WINDOW), words.offsets
    )


def _salt_by_text(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    return hashes + text_indices.view(np.uint64) * GOLDEN_RATIO_64
