"""Assign global row numbers in sort order without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    shiftright,
)

from cohortlake.sources.metadata import metadata_frame
from cohortlake.sources.scratch import materialize

# `monotonically_increasing_id` stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], folder: str | None = None
) -> DataFrame:
    """Add a consecutive, zero-based `number` column, ordered by `order_by`.

    Range partitions are sorted and numbered in parallel, materialized under `folder`, and offset
    by the row counts of the preceding partitions. Only those counts, one per shuffle partition,
    are collected and broadcast. Ties are broken by input order, so even duplicate rows can be
    spread across partitions.

    The input must come from a materialized table that has the same row order on every read.
    """
    with_ids = df.withColumn("number", monotonically_increasing_id())
    sorted_df = with_ids.repartitionByRange(*order_by, "number").sortWithinPartitions(
        *order_by, "number"
    )
    materialized = materialize(
        sorted_df.withColumn("number", monotonically_increasing_id()), folder
    )
    materialized = materialized.withColumn(
        "range", shiftright("number", _ROW_OFFSET_BITS)
    )

    partition_sizes = dict(sorted(materialized.groupBy("range").count().collect()))
    starts = zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    offsets = [
        (partition, start - (partition << _ROW_OFFSET_BITS))
        for partition, start in starts
    ]
    offsets_df = metadata_frame(df.sparkSession, offsets, "range bigint, shift bigint")
    with_offsets = materialized.join(broadcast(offsets_df), "range")
    return with_offsets.select(
        *df.columns, (col("number") + col("shift")).alias("number")
    )
