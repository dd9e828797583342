"""A Bloom filter cascade: exact membership tests within a known universe, as a column expression.

The first filter holds the member keys. The second holds the first filter's false positives from the
universe, the third the members that pass the second, and so on until a filter has no false positives
(Larisch et al., 2017). A key is a member if it passes an odd number of filters before being rejected.

The filters are built by aggregation and embedded in the query plan as literals. Their size grows
linearly with the number of members, but only logarithmically with the size of the universe.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.storage import stored

# Keeps a cascade below 8 MB for a universe of up to 10**15 keys.
MAX_KEYS = 1_000_000

# Each probe halves the false positive rate. One probe would minimize size but need 4x as many levels.
_LATER_LEVEL_PROBES = 4


@dataclass(frozen=True)
class BloomFilter:
    words: tuple[int, ...]
    probes: int
    seed: int

    @classmethod
    def of(
        cls, keys_df: DataFrame, num_keys: int, probes: int, seed: int
    ) -> BloomFilter:
        """Build a filter for ``num_keys`` values of ``key``, with false positive rate ``2 ** -probes``."""
        num_words = max(1, math.ceil(num_keys * probes / math.log(2) / 64))
        bit = _bit_index(F.col("key"), F.col("probe"), seed, num_words)
        words_df = (
            keys_df.select(
                "key", F.explode(F.sequence(F.lit(1), F.lit(probes))).alias("probe")
            )
            .groupBy(F.shiftright(bit, 6))
            .agg(
                F.bit_or(
                    F.call_function("shiftleft", F.lit(1).cast("bigint"), bit % 64)
                )
            )
        )
        words = dict(words_df.collect())
        return cls(
            tuple(words.get(index, 0) for index in range(num_words)), probes, seed
        )

    def passes(self, key: Column) -> Column:
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast(
            "array<bigint>"
        )

        def is_bit_set(probe: Column) -> Column:
            bit = _bit_index(key, probe, self.seed, len(self.words))
            return F.bit_get(F.get(words, F.shiftright(bit, 6)), bit % 64) == 1

        return F.forall(F.sequence(F.lit(1), F.lit(self.probes)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    filters: tuple[BloomFilter, ...]

    @classmethod
    def of(
        cls, members_df: DataFrame, universe_df: DataFrame, universe_size: int
    ) -> BloomCascade:
        """Encode the ``key`` values of ``members_df``. Lookups are exact for keys in either DataFrame.

        ``universe_size`` only tunes the first filter. The universe is scanned once, and only the keys
        that pass that filter are shuffled.
        """
        count = members_df.count()
        if count > MAX_KEYS:
            raise ValueError(
                f"a cascade holds up to {MAX_KEYS} keys, not {count}; split the list"
            )
        if not count:
            return cls(())
        probes = max(1, round(math.log2(1 + universe_size / count)))
        filters = [BloomFilter.of(members_df, count, probes, seed=0)]
        key = F.col("key")
        positives_df = universe_df.filter(filters[0].passes(key)).select(
            key, F.lit(False).alias("is_listed")
        )
        candidates_df = stored(
            positives_df.union(members_df.select(key, F.lit(True)))
            .groupBy("key")
            .agg(F.bool_or("is_listed").alias("is_listed"))
        )
        while True:
            false_positives_df = candidates_df.filter(
                F.col("is_listed") == (len(filters) % 2 == 0)
            )
            if not (count := false_positives_df.count()):
                return cls(tuple(filters))
            filters.append(
                BloomFilter.of(
                    false_positives_df, count, _LATER_LEVEL_PROBES, seed=len(filters)
                )
            )
            candidates_df = candidates_df.filter(filters[-1].passes(key))

    def contains(self, key: Column) -> Column:
        """Check if the key is a member. The result may be wrong for keys outside the universe."""
        is_member = F.lit(len(self.filters) % 2 == 1)
        for level, bloom_filter in reversed(list(enumerate(self.filters))):
            is_member = F.when(bloom_filter.passes(key), is_member).otherwise(
                level % 2 == 1
            )
        return is_member


def _bit_index(key: Column, probe: Column, seed: int, words: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), probe, key), F.lit(64 * words)).cast("int")
