"""As-of join: match each row to the version of its key in effect at the row's timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.ordered import SlicedKeyOrder, nearest_non_null


def asof_join(
    df: DataFrame,
    versions_df: DataFrame,
    key_col: str,
    time_col: str,
    row_id_col: str,
    version_id_col: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add ``version``: the latest row of ``versions_df`` for the same key, at or before each row's time.

    Ties are broken by the greatest ``version_id_col``, and versions with a null time sort first.
    ``version`` is a struct, null if there is no match or the key is null. Both sides are unioned
    into one timeline and sorted once, which avoids a many-to-many join. ``row_id_col`` allows a
    skewed group of rows with the same key and time to be split into slices.
    """

    def to_timeline(
        side_df: DataFrame, is_row: bool, id_col: str, payload_col: str
    ) -> DataFrame:
        return side_df.select(
            F.col(key_col).alias("_key"),
            F.col(time_col).alias("_time"),
            F.lit(is_row).alias("_is_row"),
            F.col(id_col).alias("_id"),
            F.struct(*side_df.columns).alias(payload_col),
        )

    timeline_df = to_timeline(df, True, row_id_col, "_row").unionByName(
        to_timeline(
            versions_df.filter(F.col(key_col).isNotNull()),
            False,
            version_id_col,
            "_version",
        ),
        allowMissingColumns=True,
    )
    order = SlicedKeyOrder.fit(
        timeline_df, ["_key"], ["_time", "_is_row", "_id"], row_count
    )
    filled_df = order.running(timeline_df, version=nearest_non_null("_version"))
    return filled_df.filter("_is_row").select("_row.*", "version")
