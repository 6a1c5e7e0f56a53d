"""Stream deduplication that handles skew from heavily duplicated keys."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep one row per key. For a stream, it comes from the first micro-batch with that key."""
    return deduplicate_within_batches(df, key_cols).dropDuplicates(list(key_cols))


def deduplicate_within_batches(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch, without a shuffle.

    Streaming `dropDuplicates` has no map-side step and would send a key's duplicates to one task.
    """
    columns = list(key_cols)

    # Nested so that it is pickled by value and executors do not need to import this package.
    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(columns)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = keys.group_by(columns, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].to_numpy())

    return df.mapInArrow(keep_first_per_key, df.schema)
