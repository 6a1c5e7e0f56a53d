"""Find near-duplicate 64-bit fingerprints with pivot distance tables (Micó, Oncina and Vidal, 1994).

A table stores each fingerprint's Hamming distances to fixed pivots. By the triangle inequality, the
difference between two rows in any column is a lower bound on their distance, so most pairs are
pruned using the table alone and only the remaining candidates are compared exactly.

Each table is searched by one task and must be small. Larger tables are split without losing pairs:
the bits that vary across rows are assigned round-robin to `max_distance + 1` masks, and two close
fingerprints must agree under at least one mask. Each row is replicated to one subtable per mask.
"""

import random
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    bit_and,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sequence,
    size,
    transform,
    xxhash64,
)

from cohortlake.llm.batches import balanced_ranges
from cohortlake.sources.scratch import materialize

TABLE_ROWS = 1024
PIVOTS = np.frombuffer(random.Random(0).randbytes(8 * 32), np.uint64)
_ROWS_PER_SEARCH = 1 << 16


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    folder: str,
    table_rows: int = TABLE_ROWS,
) -> DataFrame:
    """Return `(left, right)` edges between the distinct values in the `fingerprint` column.

    The edges form the same connected components as all pairs within `max_distance` bits would,
    but each table emits at most one edge per row. Split tables are materialized under `folder`.
    """
    # Any larger table has at least one varying bit per mask, which ensures splitting terminates.
    table_rows = max(table_rows, 2**max_distance)
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    # All rows start in one table because no bits have been used for splitting yet.
    initial_table = col("fingerprint").bitwiseAND(0).alias("table")
    rows = fingerprints.select(initial_table, "fingerprint")
    small_tables = []
    while True:
        table_stats = rows.groupBy("table").agg(count("*").alias("rows"), varying_bits)
        oversized = table_stats.where(col("rows") > table_rows)
        oversized = materialize(
            oversized.select("table", _parts(max_distance + 1).alias("parts")), folder
        )
        if oversized.isEmpty():
            break
        with_masks = materialize(rows.join(oversized, "table", "left"), folder)
        small_tables.append(with_masks.where(col("parts").isNull()).drop("parts"))
        masked_bits = col("fingerprint").bitwiseAND(col("part"))
        rows = with_masks.withColumn("part", explode("parts")).select(
            xxhash64("table", "part", masked_bits).alias("table"), "fingerprint"
        )

    tables = reduce(DataFrame.union, small_tables, rows).groupBy("table")
    members = tables.agg(collect_list("fingerprint").alias("members")).select("members")
    search = partial(_search_batches, max_distance)
    return members.where(size("members") > 1).mapInArrow(
        search, "left bigint, right bigint"
    )


def _parts(num_masks: int) -> Column:
    """Distribute the set bits of the `varying` column round-robin across `num_masks` masks."""
    bits = expr("transform(sequence(0, 63), place -> varying & shiftleft(1L, place))")

    def build_mask(mask_index: Column) -> Column:
        mask_bits = F.filter(
            array_remove(bits, 0), lambda _, i: i % num_masks == mask_index
        )
        return aggregate(
            mask_bits, lit(0).cast("bigint"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(num_masks - 1)), build_mask)


def _search_batches(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch.column(0)
        for start, end in balanced_ranges(
            members.value_lengths().to_numpy(), _ROWS_PER_SEARCH
        ):
            tables = members[start:end]
            fingerprints = tables.flatten().to_numpy()
            table_ids = tables.value_parent_indices().to_numpy()
            roots = np.arange(len(fingerprints))
            for pairs in find_close_pairs(
                fingerprints.view(np.uint64), table_ids, max_distance
            ):
                roots = _union_components(roots, pairs)
            is_non_root = roots != np.arange(len(fingerprints))
            yield pa.record_batch(
                {
                    "left": fingerprints[is_non_root],
                    "right": fingerprints[roots[is_non_root]],
                }
            )


def find_close_pairs(
    fingerprints: np.ndarray, table_ids: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield `(2, n)` index arrays of row pairs in the same table and within `max_distance` bits.

    Tables are sorted by distance to the first pivot, so each row is compared only with the nearby
    rows that follow it.
    """
    distances = np.bitwise_count(fingerprints[:, None] ^ PIVOTS).view(np.int8)
    sort_keys = table_ids.astype(np.int64) * 256 + distances[:, 0]
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    distances = distances[order]
    fingerprints = fingerprints[order]

    rows, offset = np.arange(len(order)), 0
    while len(rows):
        offset += 1
        rows = rows[rows + offset < len(order)]
        rows = rows[sort_keys[rows + offset] - sort_keys[rows] <= max_distance]
        lower_bounds = np.abs(distances[rows] - distances[rows + offset]).max(axis=1)
        candidates = rows[lower_bounds <= max_distance]
        exact_distances = np.bitwise_count(
            fingerprints[candidates] ^ fingerprints[candidates + offset]
        )
        matches = candidates[exact_distances <= max_distance]
        yield order[np.array([matches, matches + offset])]


def _union_components(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge the connected components of paired rows. A component's root is its lowest row index."""
    while (pairs := roots[pairs[:, roots[pairs[0]] != roots[pairs[1]]]]).size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
    return roots
