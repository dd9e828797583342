"""Select documents that resemble a high-quality target set, by importance resampling (Xie et al., 2023).

Two generative models, bags of hashed unigrams and bigrams, are fitted: one on target text and one on
the whole raw corpus. A document's importance weight is the ratio of its probabilities under them.
Adding Gumbel noise to the log weights and taking the top k gives a weighted sample without replacement.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import GOLDEN_RATIO_64, mix64
from kerbline.llm.tasks import Columns, apply_struct_udf, map_batches, map_partitions
from kerbline.llm.texts import WHITE_SPACE, TextBatch
from kerbline.operators.ordered import SlicedKeyOrder
from kerbline.storage import materialize_lookup_table, stored, materialize_compacted

# Unigrams and bigrams are each hashed into their own 2**_BUCKET_BITS buckets.
_BUCKET_BITS = 15
BUCKETS = 2 << _BUCKET_BITS

# Per-bucket pseudocount that smooths the target model towards the raw distribution.
_PRIOR_COUNT = 30

# Log weights of longer documents are normalised to this many n-grams, so length alone can't dominate.
PASSAGE_NGRAMS = 1024

# Tokens are runs of letters and digits, or of punctuation. Case is preserved to detect all-caps text.
_BYTE_CLASSES = bytes(
    0 if byte in WHITE_SPACE else 1 + (chr(byte) in string.punctuation)
    for byte in range(256)
)

# Default maximum number of documents used to fit the target model.
MAX_TARGETS = 200_000

# The target model overrates its training documents, so one in this many positive examples is held out.
_FOLDS = 4

# Lower the tuned score threshold by this margin to avoid dropping good unlabelled documents.
_THRESHOLD_MARGIN = 5

_LOG_WEIGHT_SCHEMA = "doc_id bigint, log_weight double"


def compute_log_ratios(docs: DataFrame, targets: DataFrame) -> np.ndarray:
    """Return each bucket's log probability ratio between the target documents and all ``docs``.

    ``targets`` holds document ids. The target model is smoothed towards the raw model, so buckets
    with few observations have little effect, and all log ratios are zero if there are no targets.
    """
    target_flags = materialize_lookup_table(
        targets.select("doc_id").distinct().withColumn("is_target", F.lit(True))
    )
    flagged_texts = (
        _select_texts(docs)
        .join(target_flags, "doc_id", "left")
        .select("text", "is_target")
    )
    totals = (
        map_partitions(
            flagged_texts, _count_buckets, "bucket int, raw bigint, target bigint"
        )
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    buckets = totals["bucket"].to_numpy()
    raw_counts, target_counts = (
        np.bincount(buckets, totals[name].to_numpy(), BUCKETS)
        for name in ("raw", "target")
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + BUCKETS)
    target_probs = (
        raw_probs
        * (target_counts + _PRIOR_COUNT)
        / (raw_probs * target_counts.sum() + _PRIOR_COUNT)
    )
    return np.log(target_probs / target_probs.sum() / raw_probs)


def resample(
    docs: DataFrame, ratios: np.ndarray, share: float, seed: int = 0
) -> DataFrame:
    """Sample a fraction ``share`` of the documents, rounded up, using ``ratios`` from :func:`compute_log_ratios`.

    Returns for each row ``doc_id``, ``log_weight``, ``score`` (the log weight plus Gumbel noise hashed
    from ``seed`` and the id), ``rank`` by descending score, and ``kept`` (whether it was sampled).
    """
    return _flag_top_fraction(_score_documents(docs, ratios, seed), share)


def select_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    share: float | None = None,
    max_targets: int = MAX_TARGETS,
    seed: int = 0,
) -> DataFrame:
    """Run :func:`resample` with the documents whose ``quality`` in ``labels`` is 1 as the target set.

    The target model is fitted on three quarters of those, selected by hash and capped at ``max_targets``.
    By default, ``share`` is the fraction above a cutoff just below the score that best separates
    positive from negative labels, so the labels needn't be a representative sample of the corpus.

    A text that is null or has no words has a null weight, ranks last and is never kept. Ties are
    broken by id, nulls first; duplicate rows get consecutive ranks. A null ``quality`` counts as
    unlabelled, and without labels every document with words is kept. Texts are never truncated, other
    columns are ignored, and empty input returns no rows.
    """
    _, ranked = _fit_and_resample(docs, labels, share, max_targets, seed)
    return ranked


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    share: float | None = None,
    max_targets: int = MAX_TARGETS,
    seed: int = 0,
) -> DataFrame:
    """Return the documents that :func:`select_by_quality` keeps, with all their columns.

    To avoid shuffling text, each document is rescored in its partition and compared with the last kept
    row. Duplicate rows are therefore kept or dropped together, even if the cutoff falls between them.
    """
    ratios, ranked = _fit_and_resample(docs, labels, share, max_targets, seed)
    cutoff_row = ranked.filter("kept").orderBy(F.desc("rank")).first()
    if cutoff_row is None:
        return docs.limit(0)
    doc_id = F.col("doc_id").cast("bigint")
    text = F.col("text").cast("string")
    compute_weights = partial(_compute_log_weights, ratios=ratios)
    weights = apply_struct_udf(
        docs.sparkSession, compute_weights, _LOG_WEIGHT_SCHEMA, doc_id=doc_id, text=text
    )
    sort_key = _rank_key(weights["log_weight"] + _gumbel_noise(doc_id, seed), doc_id)
    return docs.filter(
        sort_key
        <= _rank_key(F.lit(cutoff_row.score), F.lit(cutoff_row.doc_id).cast("bigint"))
    )


def _fit_and_resample(
    docs: DataFrame, labels: DataFrame, share: float | None, max_targets: int, seed: int
) -> tuple[np.ndarray, DataFrame]:
    binary_labels = labels.select(
        "doc_id", (F.col("quality") == 1).alias("is_good")
    ).dropna()
    positives = binary_labels.filter("is_good").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    id_hash = F.xxhash64(F.lit(seed), "doc_id")
    ratios = compute_log_ratios(
        docs,
        positives.filter(id_hash % _FOLDS != 0).orderBy(id_hash).limit(max_targets),
    )
    scored = _score_documents(docs, ratios, seed)
    return ratios, _flag_top_fraction(
        scored, _tune_keep_fraction(scored, binary_labels) if share is None else share
    )


def _score_documents(docs: DataFrame, ratios: np.ndarray, seed: int) -> DataFrame:
    weights = map_batches(
        _select_texts(docs),
        partial(_compute_log_weights, ratios=ratios),
        _LOG_WEIGHT_SCHEMA,
    )
    return stored(
        weights.withColumn(
            "score", F.col("log_weight") + _gumbel_noise(F.col("doc_id"), seed)
        )
    )


def _tune_keep_fraction(scored: DataFrame, binary_labels: DataFrame) -> float:
    """Return the fraction scoring above the integer threshold that minimises label errors, less a margin.

    Only held-out positives score like unlabelled documents, so false negatives are weighted by ``_FOLDS``.
    ``PASSAGE_NGRAMS`` bounds the log weights, so at most tens of thousands of score bins are collected.
    """
    costs_by_score = (
        scored.join(binary_labels, "doc_id")
        .dropna()
        .groupBy(F.ceil("score"))
        .agg(F.sum(F.when(F.col("is_good"), _FOLDS).otherwise(-1)))
    )
    thresholds, cost_deltas = zip((-math.inf, 0), *sorted(costs_by_score.collect()))
    is_above_threshold = (
        F.col("score") > thresholds[np.cumsum(cost_deltas).argmin()] - _THRESHOLD_MARGIN
    )
    return (
        scored.agg(F.try_divide(F.count_if(is_above_threshold), F.count("*"))).first()[
            0
        ]
        or 0.0
    )


def _flag_top_fraction(scored: DataFrame, share: float) -> DataFrame:
    if not 0 <= share <= 1:
        raise ValueError("share must be from 0 to 1")
    row_count = scored.count()
    scored = scored.withColumn("lateness", _descending_score_key(F.col("score")))
    ranked = SlicedKeyOrder.fit(scored, [], ["lateness", "doc_id"], row_count).numbered(
        scored, "rank"
    )
    is_kept = (F.col("rank") <= math.ceil(round(share * row_count, 6))) & F.isnotnull(
        "score"
    )
    return ranked.select("doc_id", "log_weight", "score", "rank", is_kept.alias("kept"))


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def _rank_key(score: Column, doc_id: Column) -> Column:
    """Return a sort key that matches rank order: descending score, then ascending id."""
    return F.struct(
        _descending_score_key(score).alias("lateness"), doc_id.alias("doc_id")
    )


def _descending_score_key(score: Column) -> Column:
    return F.coalesce(-score, F.lit(math.inf))


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 12) + 0.5) / float(
        1 << 52
    )
    return -F.log(-F.log(uniform))


def _bucket_ngrams(text_column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and document index of every unigram and bigram in a batch."""
    texts = TextBatch.of(text_column)
    tokens = texts.runs(_BYTE_CLASSES)
    unigrams = texts.hashes(tokens)
    doc_idx = tokens.owners
    # All repeated-token bigrams share one bucket, so repetition is detected regardless of the word.
    bigrams = np.where(
        unigrams[:-1] == unigrams[1:],
        0,
        mix64(unigrams[:-1] * GOLDEN_RATIO_64 + unigrams[1:]),
    )
    is_same_doc = doc_idx[:-1] == doc_idx[1:]
    buckets = (
        np.concatenate([unigrams, bigrams[is_same_doc]]) >> np.uint64(64 - _BUCKET_BITS)
    ).view(np.int64)
    buckets[len(unigrams) :] += BUCKETS // 2
    return buckets, np.concatenate([doc_idx, doc_idx[1:][is_same_doc]])


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    raw_counts, target_counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        buckets, doc_idx = _bucket_ngrams(batch["text"])
        is_target = batch["is_target"].is_valid().to_numpy(zero_copy_only=False)
        raw_counts += np.bincount(buckets, minlength=BUCKETS)
        target_counts += np.bincount(buckets[is_target[doc_idx]], minlength=BUCKETS)
    nonempty_buckets = np.flatnonzero(raw_counts)
    yield nonempty_buckets, raw_counts[nonempty_buckets], target_counts[
        nonempty_buckets
    ]


def _compute_log_weights(batch: pa.RecordBatch, ratios: np.ndarray) -> Columns:
    buckets, doc_idx = _bucket_ngrams(batch["text"])
    ngram_counts = np.bincount(doc_idx, minlength=len(batch))
    log_weights = np.bincount(doc_idx, ratios[buckets], len(batch)) / np.maximum(
        ngram_counts / PASSAGE_NGRAMS, 1
    )
    return batch["doc_id"], pa.array(log_weights, mask=ngram_counts == 0)
