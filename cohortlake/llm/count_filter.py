"""Approximate counts in a log-frequency Bloom filter (Talbot and Osborne, ACL 2007).

Each count is quantised to a level on a logarithmic scale, and its key is inserted once per level up
to that one. A lookup probes successive levels until the first miss. A stored level is therefore
never underestimated, and the probability of overestimating it falls by about 99% per level.

Keys are unsigned 64-bit hashes. The high 32 bits select a block, and the low 32 bits are the key's
code (fingerprint) within it. Counts are aggregated per block, and each block has its own filter,
sized for its entries.

The filter is never collected to the driver. Each batch of texts shuffles its keys to the filter as
one packed message per shard, where a shard is a range of consecutive blocks. Shards widen as the
filter grows; with one message per block, per-message overhead would dominate on a large corpus.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, floor, sort_array, struct

from cohortlake.llm.batches import BATCH_BYTES, balanced_ranges, map_texts
from cohortlake.llm.words import scramble
from cohortlake.session import temporary_settings
from cohortlake.sources.scratch import materialize

# At this block size, one key in 10,000 has a code collision: far below the false positive rate.
BLOCK_KEYS = 400_000
BITS_PER_ENTRY = 12
# Each entry sets five bits in a single 64-bit cell, so a probe needs only one memory read. Six hash
# bits index a one-bit mask, and twelve index a two-bit mask.
_ONE_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_TWO_BIT_MASKS = np.bitwise_or.outer(_ONE_BIT_MASKS, _ONE_BIT_MASKS).ravel()
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_MAX_LEVEL = 127
# Shards per filter, unless there are fewer blocks or a shard would be too large for one task.
TARGET_SHARD_COUNT = 128
# Bounds the memory of a counting task, which holds eight bytes per key in its shard.
_MAX_SHARD_BLOCKS = 32
# Shards are probed in this many passes, so only one pass's requests are on disk at a time.
_SHARD_TURNS = 3
# Keys per chunk, chosen so that the working set fits in the CPU cache.
_CACHED_KEYS = 1 << 14
# Spark overshoots this Arrow batch size by one row; the batch should still fit in two text batches.
_ARROW_BATCH_BYTES = 2 * BATCH_BYTES - (32 << 10)
# A message encodes each key as a one-byte block index within the shard and a four-byte code.
_MESSAGE_SCHEMA = "shard bigint, blocks binary, codes binary"


@dataclass(frozen=True)
class LogScale:
    """Logarithmic quantiser. Level `q` starts at count `base ** (q - 1)`; level 0 means unseen."""

    base: float = 2.0

    def levels(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._lowest()[:_MAX_LEVEL], counts, side="right")

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Return the geometric midpoint of each level's count range."""
        lower_bounds = self._lowest()
        return np.append(
            0,
            np.sqrt(
                lower_bounds[:-1] * np.maximum(lower_bounds[1:] - 1, lower_bounds[:-1])
            ),
        )[levels]

    def _lowest(self) -> np.ndarray:
        return np.ceil(float(self.base) ** np.arange(_MAX_LEVEL + 1))


@dataclass(frozen=True)
class CountFilter:
    """A materialized filter, stored as a `(block, cells)` table that omits empty blocks."""

    blocks: DataFrame
    block_count: int
    scale: LogScale


def build_filter(
    documents: DataFrame,
    extract_keys: Callable[[pa.Array], np.ndarray],
    total_keys: int,
    scale: LogScale,
    folder: str | None = None,
) -> CountFilter:
    """Build a count filter over the roughly `total_keys` keys `extract_keys` finds in the texts.

    Each batch emits one packed row of partial counts per shard, so a hot key costs one entry per
    batch. The number of blocks scales with the input while the block size stays constant.
    """
    block_count = max(1, math.ceil(total_keys / BLOCK_KEYS))
    width = _blocks_per_shard(block_count)

    def count_keys(texts: pa.Array) -> tuple:
        addresses = _key_addresses(extract_keys(texts), block_count)
        addresses.sort()
        distinct, bounds = _find_runs(addresses)
        return _build_messages(distinct, width, np.diff(bounds.astype(np.uint32)))

    by_shard = map_texts(
        documents, count_keys, f"{_MESSAGE_SCHEMA}, counts binary"
    ).groupBy("shard")
    blocks = by_shard.applyInArrow(
        _make_shard_builder(scale, width), "block bigint, cells binary"
    )
    return CountFilter(
        materialize_and_release_shuffle(blocks, folder), block_count, scale
    )


def materialize_and_release_shuffle(rows: DataFrame, folder: str | None) -> DataFrame:
    """Materialize `rows` and clean up their shuffle files, which can be larger than the corpus.

    Packed rows are large, so Arrow batches sent to Python are limited to a few megabytes.
    """
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.execution.arrow.maxBytesPerBatch": str(_ARROW_BATCH_BYTES),
    }
    with temporary_settings(rows.sparkSession, settings):
        return materialize(rows, folder)


def cache_sized_slices(key_count: int) -> Iterator[slice]:
    """Split `key_count` keys into chunks that keep chained array operations in the CPU cache."""
    return (
        slice(start, start + _CACHED_KEYS)
        for start in range(0, key_count, _CACHED_KEYS)
    )


class LoadedFilter:
    """In-memory blocks of a single shard or an entire filter."""

    def __init__(self, blocks: pa.Table, block_count: int):
        cell_buffers = blocks["cells"].to_pylist()
        # Empty blocks all point to a zeroed sentinel cell at index 0.
        self.cells = np.frombuffer(b"".join([bytes(8), *cell_buffers]), np.uint64)
        self.firsts = np.zeros(block_count, np.uint64)
        self.sizes = np.ones(block_count, np.uint64)
        block_ids = blocks["block"].to_numpy()
        sizes = [len(buffer) // 8 for buffer in cell_buffers]
        self.firsts[block_ids], self.sizes[block_ids] = (
            np.cumsum([1, *sizes])[:-1],
            sizes,
        )

    def levels(self, keys: np.ndarray) -> np.ndarray:
        return self.probe(_key_addresses(keys, len(self.sizes)))

    def probe(self, addresses: np.ndarray) -> np.ndarray:
        """Return the level at each address.

        Addresses are deduplicated first, as hot keys have both the most lookups and the most levels.
        """
        return _lookup_deduplicated(self._probe_distinct, addresses)

    def _probe_distinct(self, addresses: np.ndarray) -> np.ndarray:
        levels = np.zeros(len(addresses), np.int8)
        active_indices = np.arange(len(addresses))
        for level in range(1, _MAX_LEVEL + 1):
            hits = np.flatnonzero(self._holds(addresses, level))
            if not len(hits):
                break
            active_indices = active_indices[hits]
            addresses = addresses[hits]
            levels[active_indices] = level
        return levels

    def _holds(self, addresses: np.ndarray, level: int) -> np.ndarray:
        is_member = np.empty(len(addresses), bool)
        for chunk in cache_sized_slices(len(addresses)):
            blocks = (addresses[chunk] >> 32).view(np.int64)
            hashes = _entry_hashes(addresses[chunk] & _LOW_32_BITS_MASK, level)
            cell_indices = self.firsts[blocks] + _entry_cells(
                hashes, self.sizes[blocks]
            )
            masks = _entry_bits(hashes)
            is_member[chunk] = self.cells[cell_indices.view(np.int64)] & masks == masks
        return is_member


def probe_sharded_filter(
    bundles: DataFrame,
    extract_keys: Callable[[pa.Scalar], np.ndarray],
    counts: CountFilter,
    shard_bytes: int,
    folder: str | None = None,
) -> DataFrame:
    """Add probe results to `(row, bundle)` rows as an `answers` column for `decode_probe_levels`.

    A bundle represents a batch of texts, and `row` is its unique ID. Each bundle sends one packed
    row of distinct keys per shard and receives one byte per key, so hot keys do not cause skew.
    Every block and every request is shuffled once. A shard holds at most about `shard_bytes` of
    the filter, but always at least one block.
    """
    block_count = counts.block_count
    max_width = max(1, 8 * shard_bytes // (BLOCK_KEYS * BITS_PER_ENTRY))
    width = min(_blocks_per_shard(block_count), max_width)
    blocks_per_pass = width * math.ceil(block_count / (width * _SHARD_TURNS))

    def build_requests(
        first_block: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        low = np.uint64(first_block << 32)
        high = np.uint64(first_block + blocks_per_pass << 32)
        for batch in batches:
            for row_id, bundle in zip(*batch.columns, strict=True):
                addresses = _key_addresses(extract_keys(bundle).ravel(), block_count)
                pass_addresses = addresses.compress(
                    (addresses >= low) & (addresses < high)
                )
                if len(pass_addresses):
                    pass_addresses.sort()
                    messages = _build_messages(
                        pass_addresses.compress(_run_start_mask(pass_addresses)), width
                    )
                    row_ids = pa.repeat(row_id, len(messages[0]))
                    yield pa.record_batch(
                        [row_ids, *messages], ["row", "shard", "blocks", "codes"]
                    )

    def run_pass(first_block: int) -> DataFrame:
        inputs = bundles.select("row", "bundle")
        block = col("block")
        requests = inputs.mapInArrow(
            partial(build_requests, first_block), f"row bigint, {_MESSAGE_SCHEMA}"
        )
        pass_blocks = counts.blocks.where(
            block.between(first_block, first_block + blocks_per_pass - 1)
        )
        pass_blocks = pass_blocks.withColumns(
            {"shard": floor(block / width), "block": block % width}
        )
        partitioned = requests.unionByName(
            pass_blocks, allowMissingColumns=True
        ).repartition("shard")
        ordered = partitioned.sortWithinPartitions("shard", col("cells").isNull())
        schema = "row bigint, shard bigint, levels binary"
        return materialize_and_release_shuffle(
            ordered.mapInArrow(partial(_probe_sorted, width), schema), folder
        )

    responses = reduce(
        DataFrame.union, map(run_pass, range(0, block_count, blocks_per_pass))
    )
    shard_levels = sort_array(collect_list(struct("shard", "levels"))).levels
    return bundles.join(
        responses.groupBy("row").agg(shard_levels.alias("answers")).hint("merge"), "row"
    )


def decode_probe_levels(
    keys: np.ndarray, answers: pa.ListScalar, block_count: int
) -> np.ndarray:
    """Decode a bundle's `answers` into one level per key, matching `LoadedFilter.levels`."""
    distinct_levels = np.frombuffer(b"".join(answers.as_py()), np.int8)
    return _lookup_deduplicated(
        lambda _: distinct_levels, _key_addresses(keys.ravel(), block_count)
    ).reshape(keys.shape)


def _lookup_deduplicated(
    lookup_levels: Callable[[np.ndarray], np.ndarray], addresses: np.ndarray
) -> np.ndarray:
    """Return the level at each address, calling `lookup_levels` on the sorted distinct addresses."""
    order, addresses = _sort_with_indices(addresses)
    is_run_start = _run_start_mask(addresses)
    distinct_levels = lookup_levels(addresses.compress(is_run_start))
    levels = np.empty(len(order), np.int8)
    last_run_id = -1
    for chunk in cache_sized_slices(len(order)):
        run_ids = last_run_id + np.cumsum(is_run_start[chunk])
        levels[order[chunk]], last_run_id = distinct_levels[run_ids], run_ids[-1]
    return levels


def _sort_with_indices(addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the addresses in ascending order, and the sorted addresses.

    Packing each index into its value's low bits and sorting is several times faster than `argsort`.
    """
    index_bits = len(addresses).bit_length()
    overflow_bits = max(0, int(addresses.max(initial=0)).bit_length() + index_bits - 64)
    packed = np.arange(len(addresses), dtype=np.uint64)
    for chunk in cache_sized_slices(len(packed)):
        packed[chunk] |= addresses[chunk] >> overflow_bits << index_bits
    packed.sort()
    order = packed.view(np.int64) & (1 << index_bits) - 1
    if not overflow_bits:
        return order, np.right_shift(packed, index_bits, out=packed)
    # The truncated bits only break ties among a few neighbours, so a stable sort needs just one pass.
    order = order[np.argsort(addresses[order], kind="stable")]
    return order, addresses[order]


def _key_addresses(keys: np.ndarray, block_count: int) -> np.ndarray:
    """Map each key to an address: its block and code packed into one integer that sorts by block."""
    addresses = np.empty_like(keys)
    modulus = np.uint64(block_count << 32)
    for chunk in cache_sized_slices(len(keys)):
        # NumPy uses SIMD for division by a scalar, but not for modulo.
        np.subtract(keys[chunk], keys[chunk] // modulus * modulus, out=addresses[chunk])
    return addresses


def _blocks_per_shard(block_count: int) -> int:
    """Return the number of blocks per shard."""
    return min(math.ceil(block_count / TARGET_SHARD_COUNT), _MAX_SHARD_BLOCKS)


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value of each run of equal values, and the run boundaries."""
    bounds = np.flatnonzero(np.append(_run_start_mask(values), True))
    return values[bounds[:-1]], bounds


def _build_messages(
    addresses: np.ndarray, width: int, *extra_columns: np.ndarray
) -> tuple:
    """Pack sorted addresses into `_MESSAGE_SCHEMA` columns, and pack `extra_columns` the same way."""
    blocks, bounds = _find_runs((addresses >> 32).view(np.int64))
    shards, shard_bounds = _find_runs(blocks // width)
    local_blocks = np.repeat((blocks % width).astype(np.uint8), np.diff(bounds))
    columns = (local_blocks, addresses.astype(np.uint32), *extra_columns)
    return shards, *(_pack_array(column, bounds[shard_bounds]) for column in columns)


def _unpack_array(packed: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), kind)


def _pack_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack `values` into an Arrow binary array with one element per pair of consecutive bounds."""
    offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _entry_hashes(codes: np.ndarray, level: int) -> np.ndarray:
    """Return the entry hash for each code at the given level."""
    return scramble(codes | np.uint64(level << 32))


def _entry_cells(hashes: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Return each entry's cell index within its block. The index is non-decreasing in the hash."""
    return (hashes >> 32) * sizes >> 32


def _entry_bits(hashes: np.ndarray) -> np.ndarray:
    """Return each entry's bitmask within its cell."""
    signed = hashes.view(np.int64)
    # Masking already keeps every index in range, and clipping is cheaper than bounds checking.
    masks = _TWO_BIT_MASKS.take(signed & 4095, mode="clip")
    masks |= _TWO_BIT_MASKS.take(signed >> 12 & 4095, mode="clip")
    masks |= _ONE_BIT_MASKS.take(signed >> 24 & 63, mode="clip")
    return masks


def _make_shard_builder(scale: LogScale, width: int) -> Callable:
    def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_block: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            first_block = batch["shard"][0].as_py() * width
            blocks = _unpack_array(batch["blocks"], np.uint8)
            codes, counts = (
                _unpack_array(batch[name], np.uint32) for name in ("codes", "counts")
            )
            order = np.argsort(blocks, kind="stable")
            packed_counts = (codes.astype(np.uint64) << 32 | counts)[order]
            block_ids, bounds = _find_runs(blocks[order])
            for block, partial_counts in zip(
                block_ids.tolist(), np.split(packed_counts, bounds[1:-1]), strict=True
            ):
                counts_by_block.setdefault(first_block + block, []).append(
                    partial_counts
                )
        for block, chunks in counts_by_block.items():
            cells = _build_block_cells(np.sort(np.concatenate(chunks)), scale)
            yield pa.record_batch({"block": [block], "cells": [cells.tobytes()]})

    return build_shard


def _build_block_cells(packed_counts: np.ndarray, scale: LogScale) -> np.ndarray:
    """Build one block's filter from sorted `code << 32 | partial_count` values."""
    codes, bounds = _find_runs(packed_counts >> 32)
    running_totals = np.cumsum(packed_counts & _LOW_32_BITS_MASK).view(np.int64)[
        bounds[1:] - 1
    ]
    max_levels = scale.levels(np.diff(running_totals, prepend=0))
    entries = []
    for level in range(1, max_levels.max() + 1):
        entries += (
            _entry_hashes(codes[chunk], level)
            for chunk in cache_sized_slices(len(codes))
        )
        remaining = np.flatnonzero(max_levels > level)
        codes, max_levels = codes[remaining], max_levels[remaining]
    hashes = np.concatenate(entries)
    # Sorting by hash groups the entries by cell.
    hashes.sort()
    cells = np.zeros(math.ceil(len(hashes) * BITS_PER_ENTRY / 64), np.uint64)
    for chunk in cache_sized_slices(len(hashes)):
        cell_indices, bounds = _find_runs(
            _entry_cells(hashes[chunk], len(cells)).view(np.int64)
        )
        cells[cell_indices] |= np.bitwise_or.reduceat(
            _entry_bits(hashes[chunk]), bounds[:-1]
        )
    return cells


def _probe_sorted(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Process each shard's probe requests. Rows must be sorted by shard, with any block rows first."""
    for _, shard_batches in groupby(
        _split_by_shard(batches), lambda rows: rows["shard"][0].as_py()
    ):
        block_batches, shard_filter = [], None
        for rows in shard_batches:
            block_row_count = rows["codes"].null_count
            if shard_filter is None:
                block_batches.append(rows[:block_row_count])
            if len(requests := rows[block_row_count:]):
                shard_filter = shard_filter or LoadedFilter(
                    pa.Table.from_batches(block_batches), width
                )
                yield from _probe_shard(requests, shard_filter)


def _split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, bounds = _find_runs(batch["shard"].to_numpy())
        yield from (batch[start:end] for start, end in pairwise(bounds))


def _probe_shard(
    requests: pa.RecordBatch, shard: LoadedFilter
) -> Iterator[pa.RecordBatch]:
    key_counts = pc.binary_length(requests["blocks"]).to_numpy()
    for start, end in balanced_ranges(4 * key_counts, BATCH_BYTES):
        batch = requests[start:end]
        addresses = np.left_shift(
            _unpack_array(batch["blocks"], np.uint8), 32, dtype=np.uint64
        )
        addresses |= _unpack_array(batch["codes"], np.uint32)
        packed_levels = _pack_array(
            shard.probe(addresses), np.append(0, np.cumsum(key_counts[start:end]))
        )
        yield pa.record_batch(
            {"row": batch["row"], "shard": batch["shard"], "levels": packed_levels}
        )
