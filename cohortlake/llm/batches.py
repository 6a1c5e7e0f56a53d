"""Apply vectorized functions to text in Arrow batches of roughly equal byte size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BATCH_BYTES = 2 << 20


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def passthrough_columns(
    keep: Iterable[str], result_names: Iterable[str]
) -> list[Column]:
    """Return the columns in `keep`, excluding any whose name collides with a result column."""
    reserved = set(result_names)
    return [
        col(f"`{name.replace('`', '``')}`")
        for name in keep
        if name.lower() not in reserved
    ]


def balanced_ranges(
    sizes: Sequence[int], batch_bytes: int
) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges that exceed `batch_bytes` by at most one item."""
    ends = np.cumsum(sizes, dtype=np.int64)
    if len(ends):
        targets = np.linspace(0, ends[-1], ends[-1] // batch_bytes + 2)[1:-1]
        yield from pairwise(
            sorted({0, *np.searchsorted(ends, targets).tolist(), len(ends)})
        )


def map_texts(
    rows: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    keep: Sequence[str] = (),
    text: str = "text",
    arguments: Sequence[Column | str] = (),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `compute` to text batches; return the `keep` columns followed by those in `schema`.

    `compute` receives a binary array of UTF-8 texts and one array for each of `arguments`. It must
    return one value per text in each column, or any number of rows without passthrough columns.
    """
    result_schema = StructType.fromDDL(schema)
    passthrough = passthrough_columns(keep, result_schema.names)
    output_schema = StructType(
        rows.select(*passthrough).schema.fields + result_schema.fields
    )
    names = output_schema.names
    types = [to_arrow_type(field.dataType) for field in result_schema]
    inputs = [*passthrough, to_utf8_bytes(text), *arguments]
    text_index = len(passthrough)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch.column(text_index)).to_numpy()
            for start, end in balanced_ranges(sizes, batch_bytes):
                columns = batch[start:end].columns
                result_arrays = map(pa.array, compute(*columns[text_index:]), types)
                yield pa.record_batch([*columns[:text_index], *result_arrays], names)

    input_df = rows.select(*inputs).toDF(*(f"_{i}" for i in range(len(inputs))))
    return input_df.mapInArrow(process_batches, output_schema)


def to_list_array(
    parent_indices: np.ndarray, values: pa.Array | np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group values into `num_lists` lists. Values must already be sorted by parent index."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range ids and element indices."""
    lengths = ends - starts
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return range_ids, np.arange(len(range_ids)) + (ends - np.cumsum(lengths))[range_ids]


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package with its code, deserialized once per Python worker."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
