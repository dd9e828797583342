"""Skew-resistant running totals, row numbers and previous/next values per key.

A regular window sorts all rows of a key in one task. This module uses a bounded sample to detect
hot keys and splits each into slices of consecutive rows. Each slice is windowed separately, then
combined with the other slices' aggregates from a table with one row per slice. Other keys are not
split, so data without skew needs a single shuffle, like a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbline.operators.search import MICROSECOND_TIMESTAMP_OPTIONS, RangeBoundaries
from kerbline.settings import SLICE_ROWS, get_shuffle_partitions

SLICE_COLUMN = "_slice"

# Cap the size of the sample and of the broadcast per-slice table, regardless of input size.
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 16

# Slices are hash-partitioned, so several small slices balance the load better than one large one.
SLICES_PER_PARTITION = 4


@dataclass(frozen=True, eq=False)
class WindowAggregate:
    """An associative aggregate over consecutive rows. Nulls are ignored."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    needs_order: bool = False


def total(value: Column | str) -> WindowAggregate:
    return WindowAggregate(
        value, F.sum, lambda local, carry: F.coalesce(carry + local, local, carry)
    )


def max_aggregate(value: Column | str) -> WindowAggregate:
    return WindowAggregate(value, F.max, F.greatest)


def min_aggregate(value: Column | str) -> WindowAggregate:
    return WindowAggregate(value, F.min, F.least)


def nearest_non_null(value: Column | str) -> WindowAggregate:
    """Return an aggregate for the previous non-null value, or the next one when looking ahead."""
    return WindowAggregate(
        value, lambda column: F.last(column, True), F.coalesce, needs_order=True
    )


@dataclass(frozen=True)
class WindowFrame:
    """A frame of all preceding or all following rows of a key, optionally with the current row."""

    looks_ahead: bool
    includes_row: bool

    def window(
        self, keys: Sequence[Column | str], order_by: Sequence[str]
    ) -> WindowSpec:
        # Reverse the sort to look ahead, since Spark computes only a growing frame in linear time.
        direction = F.desc if self.looks_ahead else F.asc
        return (
            Window.partitionBy(*keys)
            .orderBy(*map(direction, order_by))
            .rowsBetween(Window.unboundedPreceding, 0 if self.includes_row else -1)
        )


RUNNING = WindowFrame(looks_ahead=False, includes_row=True)
BEFORE = WindowFrame(looks_ahead=False, includes_row=False)
FOLLOWING_ROWS = WindowFrame(looks_ahead=True, includes_row=False)


@dataclass(frozen=True, eq=False)
class SlicedKeyOrder:
    """An ascending ordering within each key, with the boundaries that split hot keys into slices.

    The boundaries only affect load balancing. Results are exact for any input, so an ordering can
    be fitted on a similar but cheaper DataFrame, such as the table before deduplication. Rows that
    tie on all order columns share a slice. Without keys, the ordering is global.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    place: Column
    cuts: RangeBoundaries | None
    is_busy: Column | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
    ) -> SlicedKeyOrder:
        """Sample ``df`` to detect hot keys. Pass ``row_count`` if it is known, to avoid a count job."""
        # Use SQL text so that thousands of hot keys need one expression instead of thousands.
        key_hash = "xxhash64({})".format(", ".join(f"`{key}`" for key in keys) or "0")
        sort_key = F.struct(F.expr(key_hash).alias("_key"), *order_by)
        split_points = _sample_slice_boundaries(
            df, sort_key, df.count() if row_count is None else row_count
        )
        if not split_points:
            return cls(tuple(keys), tuple(order_by), sort_key, None, None)
        boundaries = RangeBoundaries(
            [point for _, point in split_points], df.select(sort_key).schema[0].dataType
        )
        hot_key_hashes = ", ".join(sorted({f"{key}L" for key, _ in split_points}))
        is_hot_key = F.expr(f"{key_hash} IN ({hot_key_hashes})")
        return cls(
            tuple(keys),
            tuple(order_by),
            F.when(is_hot_key, sort_key),
            boundaries,
            is_hot_key,
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice number, which is non-decreasing in each key's sort order."""
        if self.cuts is not None:
            return self.cuts.locate(df, self.place, SLICE_COLUMN)
        # With no keys or boundaries, the row count showed that the whole table fits in one task.
        # A computed 0, unlike a literal, avoids Spark's warning about an unpartitioned window.
        return df.withColumn(
            SLICE_COLUMN,
            F.lit(0) if self.keys else F.pmod(F.hash(*self.order), F.lit(1)),
        )

    def running(self, df: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add one column per aggregate, over the key's rows up to and including the current row."""
        return self.scan(
            df, **{name: (agg, RUNNING) for name, agg in aggregates.items()}
        )

    def before(self, df: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add one column per aggregate, over the key's preceding rows."""
        return self.scan(
            df, **{name: (agg, BEFORE) for name, agg in aggregates.items()}
        )

    def after(self, df: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add one column per aggregate, over the key's following rows."""
        return self.scan(
            df, **{name: (agg, FOLLOWING_ROWS) for name, agg in aggregates.items()}
        )

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each key, as a bigint."""
        return self.running(df, **{output_col: total(F.lit(1))})

    def scan(
        self, df: DataFrame, **columns: tuple[WindowAggregate, WindowFrame]
    ) -> DataFrame:
        """Add aggregates over different window frames, sharing a single shuffle."""
        local_aggs = {
            name: agg.aggregate(agg.value).over(
                frame.window([*self.keys, SLICE_COLUMN], self.order)
            )
            for name, (agg, frame) in columns.items()
        }
        windowed_df = self.sliced(df).withColumns(local_aggs)
        if self.is_busy is None:
            return windowed_df.drop(SLICE_COLUMN)

        # Join on a struct so that null keys compare equal, as they do in window partitions.
        join_key = F.struct(*self.keys, SLICE_COLUMN).alias("_group")
        carry_df = self._other_slices(self.sliced(df.filter(self.is_busy)), columns)
        joined_df = windowed_df.select("*", join_key).join(
            F.broadcast(carry_df.select(join_key, "_far")), "_group", "left"
        )
        combined_aggs = {
            name: agg.combine(F.col(name), F.col("_far")[name])
            for name, (agg, _) in columns.items()
        }
        return joined_df.withColumns(combined_aggs).drop(SLICE_COLUMN, "_group", "_far")

    def _other_slices(
        self,
        hot_key_df: DataFrame,
        columns: dict[str, tuple[WindowAggregate, WindowFrame]],
    ) -> DataFrame:
        """Compute each hot-key slice's carry: the aggregates over its preceding or following slices.

        The result has at most two rows per boundary.
        """

        def aggregate_slice(agg: WindowAggregate, frame: WindowFrame) -> Column:
            if not agg.needs_order:
                return agg.aggregate(agg.value)
            sort_key = F.when(F.isnotnull(agg.value), F.struct(*self.order))
            return (F.min_by if frame.looks_ahead else F.max_by)(agg.value, sort_key)

        def build_carry_window(frame: WindowFrame) -> WindowSpec:
            # Without keys, the few slices form one partition; a dummy key avoids a needless warning.
            partition_cols = self.keys or [F.col(SLICE_COLUMN) >= 0]
            return WindowFrame(frame.looks_ahead, includes_row=False).window(
                partition_cols, [SLICE_COLUMN]
            )

        per_slice_df = hot_key_df.groupBy(*self.keys, SLICE_COLUMN).agg(
            *(
                aggregate_slice(agg, frame).alias(name)
                for name, (agg, frame) in columns.items()
            )
        )
        carry_cols = (
            agg.aggregate(name).over(build_carry_window(frame)).alias(name)
            for name, (agg, frame) in columns.items()
        )
        return per_slice_df.withColumn("_far", F.struct(*carry_cols))


def _sample_slice_boundaries(
    df: DataFrame, sort_key: Column, row_count: int
) -> list[tuple[int, str]]:
    """Return sorted ``(key hash, sort key as JSON)`` pairs, one per full slice of a key's rows."""
    spark = df.sparkSession
    num_slices = min(
        row_count // SLICE_ROWS.of(spark),
        SLICES_PER_PARTITION * get_shuffle_partitions(spark),
        MAX_SLICES,
    )
    if num_slices < 2:
        return []
    sample_size = num_slices * SAMPLES_PER_SLICE
    stride = SAMPLES_PER_SLICE if sample_size < row_count else row_count // num_slices
    sample = (
        df.sample(min(1.0, sample_size / row_count), seed=0)
        .select(sort_key.alias("place"))
        .orderBy("place")
        .limit(4 * sample_size)
        .select("place._key", F.to_json("place", MICROSECOND_TIMESTAMP_OPTIONS))
        .collect()
    )
    samples_by_key = groupby(sample, key=lambda row: row[0])
    return [
        tuple(boundary)
        for _, key_rows in samples_by_key
        for boundary in list(key_rows)[stride - 1 :: stride]
    ]
