"""Mix sources to target weights by Poisson resampling, using only built-in DataFrame functions."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.frames import broadcast_if_small, create_literal_df
from kerbline.settings import get_shuffle_partitions
from kerbline.storage import stored

_PARTITION_BYTES = 256 << 20


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the ``size``, target ``share`` and required sampling ``rate`` for each ``source``.

    Size is the number of text bytes plus one per document. The target output size is ``epochs`` times
    the input size. Shares are proportional to ``weights``, and unlisted sources get zero. Without
    weights, shares are proportional to ``size ** (1 / temperature)``, which upsamples small sources.
    """
    if not (temperature > 0 and 0 <= epochs < math.inf):
        raise ValueError(
            "temperature must be above 0, and epochs finite and at least 0"
        )
    if not all(0 <= weight < math.inf for weight in (weights or {}).values()):
        raise ValueError("weights must be finite and at least 0")
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1)
    sources = stored(
        docs.groupBy(F.col("source").cast("string")).agg(size.alias("size"))
    )
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weights_df = create_literal_df(
            docs.sparkSession, list(weights.items()), "name string, weight double"
        )
        join_condition = F.col("source").eqNullSafe(F.col("name"))
        sources = sources.join(weights_df, join_condition, "left").fillna(
            {"weight": 0.0}
        )

    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * epochs * (total_size or 0) / F.col("size")
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def replicate(
    docs: DataFrame, rates: DataFrame, seed: int = 0, copy: str | None = "copy"
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times and shuffle the copies globally.

    The mean is the source's ``rate`` from :func:`compute_sampling_rates`. Counts are drawn by inverse
    transform sampling on a hash of ``seed`` and ``doc_id``. The order is also hash-based, so neither
    depends on partitioning or task retries. Documents are never grouped by source. Copies retain all
    columns and are numbered from 0 in the column named by ``copy``, overwriting it if it exists.

    A null source is treated as a regular source, and null text as empty. Rows with a null id are hashed
    by their text. Duplicate rows each produce the same copies. Text is never truncated, and empty
    input returns no rows.
    """
    cdfs = stored(_build_poisson_cdfs(rates))
    num_entries, mixed_bytes = cdfs.agg(
        F.sum(F.size("cdf")), F.sum("mixed_bytes")
    ).first()
    num_partitions = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil((mixed_bytes or 0) / _PARTITION_BYTES),
    )

    doc_hash = F.xxhash64(
        F.lit(seed), "row.doc_id", F.when(F.isnull("row.doc_id"), F.col("row.text"))
    )
    join_condition = F.col("row.source").cast("string").eqNullSafe(F.col("source"))
    num_copies = F.col("least") + F.size(
        F.filter("cdf", lambda cum_prob: cum_prob <= F.col("draw"))
    )
    copies = (
        docs.select(F.struct("*").alias("row"))
        .withColumns({"identity": doc_hash, "draw": _hash_to_unit_interval(doc_hash)})
        .join(broadcast_if_small(cdfs, num_entries or 0), join_condition)
        .select(
            "row",
            "identity",
            F.posexplode(F.array_repeat(F.lit(0), num_copies)).alias(
                "number", "filler"
            ),
        )
        .select("row", "number", F.xxhash64("identity", "number").alias("place"))
    )
    # The sort keys are uniform, so equal-width range partitions are balanced without sampling.
    sort_key = _hash_to_unit_interval(F.col("place"))
    shuffled = copies.repartitionById(
        num_partitions, F.floor(sort_key * num_partitions).cast("int")
    ).sortWithinPartitions(sort_key)
    row = (
        F.col("row") if copy is None else F.col("row").withField(copy, F.col("number"))
    )
    return shuffled.select(row.alias("row")).select("row.*")


def _hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to a double in [0, 1)."""
    return F.shiftrightunsigned(hash_col, 11) / float(1 << 53)


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build a truncated Poisson ``cdf`` for each source, starting at the count ``least``.

    The omitted tails have a probability below the resolution of the uniform draw. Terms are computed in
    log space relative to the first term, since ``exp(-rate)`` underflows to 0 at a rate of 1000.
    """
    rate, count = F.col("rate"), F.col("count")
    half_width = 9 * F.sqrt(rate) + 20
    running_window = Window.partitionBy("source").orderBy("count")
    log_ratio = F.when(count > F.col("least"), F.log(rate / count)).otherwise(0.0)
    return (
        rates.filter(rate > 0)
        .withColumn(
            "least", F.greatest(F.floor(rate - half_width), F.lit(0)).cast("int")
        )
        .withColumn(
            "count",
            F.explode(F.sequence("least", F.ceil(rate + half_width).cast("int"))),
        )
        .withColumn("term", F.exp(F.sum(log_ratio).over(running_window)))
        .withColumn(
            "cdf",
            F.sum("term").over(running_window)
            / F.sum("term").over(Window.partitionBy("source")),
        )
        .groupBy("source", "least")
        .agg(
            F.array_sort(F.collect_list("cdf")).alias("cdf"),
            F.max(rate * F.col("size")).alias("mixed_bytes"),
        )
    )
