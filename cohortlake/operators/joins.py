"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate that has one row per key, using null-safe key equality.

    This replaces a window over the keys, which would send a hot key to a single task. Adaptive
    query execution splits skewed partitions only when both join inputs come directly from a
    shuffle, which an aggregate joined on its grouping keys does not. Wrapping the keys in a struct
    forces that shuffle.
    """
    key_struct = struct(*join_keys)
    keyed_agg_df = agg_df.withColumn("_key", key_struct).drop(*join_keys)
    return (
        df.withColumn("_key", key_struct).join(keyed_agg_df, "_key", how).drop("_key")
    )
