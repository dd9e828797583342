"""Filter out documents whose tokenisation under public vocabularies is an outlier for their language.

Three metrics are computed, each pooled over the vocabularies:

* ``chars_per_token`` is low for all-caps text, symbols and noise, and high for padding.
* ``fallback_share``, the fraction of tokens that are partial characters, is high for broken encodings.
* ``token_entropy`` is low for lists and repetition. It is the mean entropy in bits over 64-token
  windows covering the text, so it doesn't grow with document length.

Typical values vary by language and script, so the bounds are estimated from the corpus itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import (
    count_by_segment,
    lengths_to_parent_indices,
    concat_ranges,
)
from kerbline.llm.tasks import Columns, map_batches
from kerbline.llm.text_statistics import (
    STATISTIC_COLUMNS,
    fails_base_rules,
    compute_text_statistics,
)
from kerbline.llm.texts import TextBatch, is_continuation
from kerbline.llm.vocabulary import load_vocabulary
from kerbline.storage import materialize_lookup_table, stored

ENTROPY_WINDOW = 64

# UTF-8 lead bytes of the letters in each script.
_LEAD_BYTES = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "greek": range(0xCE, 0xD0),
    "cyrillic": range(0xD0, 0xD4),
    "hebrew": [0xD7],
    "arabic": range(0xD8, 0xDC),
    "brahmic": [0xE0],
    "cjk": range(0xE3, 0xEA),
    "hangul": range(0xEA, 0xEE),
    "other": [0xD4, 0xD5, 0xD6, *range(0xDC, 0xE0), 0xE1],
}
SCRIPTS = ("none", *_LEAD_BYTES)
_SCRIPT_OF_LEAD = {
    byte: SCRIPTS.index(script)
    for script, leads in _LEAD_BYTES.items()
    for byte in leads
}
_SCRIPT_OF_BYTE = bytes(_SCRIPT_OF_LEAD.get(byte, 0) for byte in range(256))


@dataclass(frozen=True)
class QualityMetric:
    """A metric with fallback bounds, ``low`` and ``high``, for groups too small to estimate their own.

    Estimated bounds extend at least ``least_reach`` from the median, however low the variance is.
    """

    name: str
    least_reach: float
    low: float
    high: float


QUALITY_METRICS = (
    QualityMetric("chars_per_token", least_reach=0.15, low=0.3, high=10.0),
    QualityMetric("fallback_share", least_reach=0.05, low=0.0, high=0.9),
    QualityMetric("token_entropy", least_reach=0.15, low=2.0, high=6.0),
)

_METRICS_SCHEMA = ", ".join(
    [
        "doc_id bigint, lang string, script string",
        *(f"{name} bigint" for name in (*STATISTIC_COLUMNS, "n_tokens")),
        *(f"{metric.name} double" for metric in QUALITY_METRICS),
    ]
)


def evaluate_fertility(
    docs: DataFrame,
    vocabularies: Sequence[str],
    iqr_multiplier: float = 3.0,
    min_docs: int = 30,
) -> DataFrame:
    """Compute each document's metrics using the ``vocabularies`` files and flag whether to keep it.

    Returns ``doc_id``, the counts from :mod:`kerbline.llm.text_statistics`, ``base_failed`` (too short or
    too repetitive), ``kept``, the rejection ``reason``, ``script``, ``n_tokens`` and the metrics.

    A metric's bounds are its median plus or minus ``iqr_multiplier`` times its interquartile range,
    over all documents with the same ``lang`` and script that pass the base rules. Bounds are widened
    for documents shorter than the group median, whose metrics vary more. Groups with fewer than
    ``min_docs`` documents fall back to the script-level bounds, then to those in ``QUALITY_METRICS``.

    A null or empty text has zero counts and null metrics, and fails the base rules. A null ``lang``
    uses the script-level bounds. Bounds are inclusive. Every row is counted and evaluated, including
    duplicates and rows with a null id. Texts are never truncated, other columns are ignored, and
    empty input returns no rows.
    """
    if not vocabularies:
        raise ValueError("at least one vocabulary is needed")
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "string(lang) AS lang", "string(text) AS text"
    )
    metrics_df = stored(
        map_batches(
            texts,
            partial(_compute_metrics, vocabularies=list(vocabularies)),
            _METRICS_SCHEMA,
        )
    )
    metrics_df = metrics_df.withColumn("base_failed", fails_base_rules())

    with_stats = metrics_df
    valid_df = metrics_df.filter("NOT base_failed")
    for name, keys in (("of_language", ["lang", "script"]), ("of_script", ["script"])):
        stats = (
            valid_df.groupBy(*keys)
            .agg(_metric_quartiles().alias(name))
            .filter(F.col(name)["docs"] >= min_docs)
        )
        with_stats = with_stats.join(materialize_lookup_table(stats), keys, "left")
    with_stats = with_stats.withColumn("norms", F.coalesce("of_language", "of_script"))

    violations = (
        F.when(~_is_within_bounds(metric, iqr_multiplier), metric.name)
        for metric in QUALITY_METRICS
    )
    reason = F.coalesce(F.when(F.col("base_failed"), "base_rules"), *violations)
    return with_stats.select(
        *(
            "doc_id",
            *STATISTIC_COLUMNS,
            "base_failed",
            F.isnull(reason).alias("kept"),
            reason.alias("reason"),
        ),
        *("script", "n_tokens", *(metric.name for metric in QUALITY_METRICS)),
    )


def _metric_quartiles() -> Column:
    """Aggregate exact quartiles, rounding values first to bound the aggregation state for any group size."""
    quartiles = (
        F.percentile(F.round(metric.name, 3), [0.25, 0.5, 0.75]).alias(metric.name)
        for metric in QUALITY_METRICS
    )
    median_tokens = F.exp(F.median(F.round(F.log("n_tokens"), 1)))
    return F.struct(
        F.count("*").alias("docs"), median_tokens.alias("n_tokens"), *quartiles
    )


def _is_within_bounds(metric: QualityMetric, iqr_multiplier: float) -> Column:
    value = F.col(metric.name)
    quartiles = F.col("norms")[metric.name]
    length_factor = F.sqrt(
        F.greatest(F.lit(1.0), F.try_divide("norms.n_tokens", "n_tokens"))
    )
    tolerance = F.greatest(
        iqr_multiplier * (quartiles[2] - quartiles[0]) * length_factor,
        F.lit(metric.least_reach),
    )
    in_fallback_bounds = value.between(metric.low, metric.high)
    return F.coalesce(
        F.abs(value - quartiles[1]) <= tolerance, in_fallback_bounds, F.lit(False)
    )


def _compute_metrics(batch: pa.RecordBatch, vocabularies: list[str]) -> Columns:
    texts = TextBatch.of(batch["text"])
    token_counts, fallback_counts, entropy = np.zeros((3, len(texts)))
    for vocabulary in map(load_vocabulary, vocabularies):
        token_ids, offsets = vocabulary.encode(texts)
        token_counts += np.diff(offsets) / len(vocabularies)
        fallback_counts += count_by_segment(
            vocabulary.fallback_flags[token_ids], offsets
        ) / len(vocabularies)
        entropy += _window_entropy(token_ids, offsets) / len(vocabularies)

    char_counts = np.diff(texts.offsets) - count_by_segment(
        is_continuation(texts.data), texts.offsets
    )
    divisor = np.where(token_counts > 0, token_counts, 1)
    metric_values = char_counts / divisor, fallback_counts / divisor, entropy
    metrics = [pa.array(values, mask=token_counts == 0) for values in metric_values]
    counts = *compute_text_statistics(texts), np.ceil(token_counts)
    return batch["doc_id"], batch["lang"], _detect_scripts(texts), *counts, *metrics


def _window_entropy(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's mean window entropy. The last window overlaps the previous one to stay full size."""
    token_counts = np.diff(offsets)
    n_windows = -(-token_counts // ENTROPY_WINDOW)
    doc_idx = lengths_to_parent_indices(n_windows)
    lengths = np.minimum(token_counts, ENTROPY_WINDOW)[doc_idx]
    starts = np.minimum(
        offsets[doc_idx] + ENTROPY_WINDOW * concat_ranges(0, n_windows),
        offsets[doc_idx + 1] - lengths,
    )
    windows = sliding_window_view(
        np.pad(token_ids, (0, ENTROPY_WINDOW)), ENTROPY_WINDOW
    )[starts]
    # Pad short texts with unique ids, which contribute nothing to the sum below.
    row, column = np.nonzero(np.arange(ENTROPY_WINDOW) >= lengths[:, None])
    windows[row, column] = np.iinfo(token_ids.dtype).max - column
    windows.sort(axis=1)

    is_run_start = np.ones(windows.shape, bool)
    np.not_equal(windows[:, 1:], windows[:, :-1], out=is_run_start[:, 1:])
    run_starts = np.flatnonzero(is_run_start)
    run_lengths = np.diff(run_starts, append=windows.size)
    run_starts = run_starts[run_lengths > 1]
    run_lengths = run_lengths[run_lengths > 1]
    log_sums = np.bincount(
        run_starts // ENTROPY_WINDOW, run_lengths * np.log2(run_lengths), len(windows)
    )
    return np.bincount(
        doc_idx, np.log2(lengths) - log_sums / lengths, len(token_counts)
    ) / np.maximum(n_windows, 1)


def _detect_scripts(texts: TextBatch) -> pa.Array:
    """Return the most frequent script among each text's letters."""
    byte_scripts = texts.translated(_SCRIPT_OF_BYTE)
    letter_counts = np.zeros((len(SCRIPTS), len(texts)), np.int64)
    for script in range(1, len(SCRIPTS)):
        letter_counts[script] = count_by_segment(byte_scripts == script, texts.offsets)
    return pa.array(SCRIPTS).take(letter_counts.argmax(axis=0))
