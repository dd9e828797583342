"""Binary search over a short sorted list embedded in the query plan as literals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

# JSON options that preserve microsecond precision in timestamps.
MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class RangeBoundaries:
    """Sorted range boundaries of any orderable type, given as JSON strings.

    The search is unrolled into one projection per level of a binary tree, so it stays in generated
    code and its size grows only logarithmically with the number of boundaries.
    """

    def __init__(self, values: Sequence[str], value_type: DataType):
        depth = max(len(values), 1).bit_length()
        self._names = [f"_level_{level}" for level in range(depth)]
        self._levels = []
        node_index = F.lit(0)
        for level, name in enumerate(self._names):
            stride = 1 << (depth - level - 1)
            pivots_json = f"[{','.join(values[stride - 1 :: 2 * stride])}]"
            pivots = F.from_json(
                F.lit(pivots_json), ArrayType(value_type), MICROSECOND_TIMESTAMP_OPTIONS
            )
            goes_right = F.when(
                F.get(pivots, node_index) < F.col("_sought"), 1
            ).otherwise(0)
            self._levels.append((2 * node_index + goes_right).alias(name))
            node_index = F.col(name)

    def locate(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the number of boundaries less than ``value``, which is non-decreasing in ``value``."""
        search_df = df.select("*", value.alias("_sought"), *self._levels)
        return search_df.select(*df.columns, F.col(self._names[-1]).alias(output_col))
