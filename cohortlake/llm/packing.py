"""Pack tokenized documents into as few training sequences as possible.

Documents are split only if they exceed the sequence length, so the model sees the rest intact
(Ding et al., "Fewer Truncations Improve Language Modeling", 2024).
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    struct,
    xxhash64,
)

from cohortlake.llm.batches import expand_ranges, passthrough_columns, map_texts, share
from cohortlake.llm.numbering import with_global_row_number
from cohortlake.llm.packing_plan import Configuration, plan_sequences
from cohortlake.llm.tokenizing import Tokenizer
from cohortlake.sources.metadata import collect_metadata, metadata_frame
from cohortlake.sources.scratch import materialize, working_folder

SEQUENCE_TOKENS = 2048
# Plans with more entries than this use a shuffle join instead of a broadcast join.
BROADCAST_ENTRIES = 1_000_000

_PIECE_TYPE = "struct<piece: int, start: bigint, length: bigint, ids: binary>"
_PLAN_SCHEMA = """
    length bigint, first_number bigint, end_number bigint, copies bigint,
    first_sequence bigint, first_offset bigint
"""


def tokenize_and_split_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split into pieces of at most `capacity` tokens.

    Each output row has a zero-based `piece` index, its `start` offset in the document, its
    `length`, and its token `ids` as little-endian uint32. A null or empty text yields only `eos_id`.
    """
    tokenizer = share(documents.sparkSession, Tokenizer(tokenizer_path))

    def tokenize_and_split(texts: pa.Array) -> tuple:
        ids, bounds = tokenizer.value.ids(texts)
        ids = np.insert(ids, bounds[1:], eos_id).astype("<u4", copy=False)
        bounds = bounds + np.arange(len(bounds))
        piece_counts = -(-np.diff(bounds) // capacity)
        text_indices, piece_indices = expand_ranges(
            np.zeros_like(piece_counts), piece_counts
        )
        offsets = np.append(bounds[text_indices] + piece_indices * capacity, len(ids))
        buffers = [
            None,
            pa.py_buffer((4 * offsets).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        columns = {
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(offsets),
            "ids": pa.Array.from_buffers(pa.binary(), len(piece_indices), buffers),
        }
        pieces = pa.record_batch(columns).to_struct_array()
        return (
            pa.ListArray.from_arrays(np.append(0, np.cumsum(piece_counts)), pieces),
        )

    passthrough = struct(
        *passthrough_columns(keep, ["piece", "start", "length", "ids"])
    ).alias("carried")
    tokenized = map_texts(
        documents.select(passthrough, "text"),
        tokenize_and_split,
        f"pieces array<{_PIECE_TYPE}>",
        ["carried"],
    )
    return tokenized.select("carried.*", inline("pieces"))


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, folder: str | None = None
) -> DataFrame:
    """Assign each piece a `sequence_id` and a token `offset` within that sequence.

    The plan is built from the `length` histogram, which has at most `capacity` rows. Pieces are
    then numbered in length order, and the plan maps each row number to a slot. Pieces of equal
    length are ordered by row hash, which interleaves the sources; duplicate rows get adjacent
    slots. Sequence ids are consecutive and zero-based.

    Raises an error if a length is null or outside the range 1 to `capacity`.
    """
    spark = pieces.sparkSession
    piece = struct(*passthrough_columns(pieces.columns, ["sequence_id", "offset"]))
    keyed = pieces.select("length", xxhash64(piece).alias("mix"), piece.alias("piece"))
    with working_folder(spark, "packing") as work_dir:
        materialized = materialize(keyed, work_dir)
        counts = materialized.groupBy(coalesce("length", lit(0))).count()
        histogram = dict(collect_metadata(counts, "different lengths", capacity))
        entries = list(_plan_entries(plan_sequences(histogram, capacity), histogram))
        numbered = with_global_row_number(materialized, ["length", "mix"], folder)

    plan = metadata_frame(spark, entries, _PLAN_SCHEMA)
    plan = broadcast(plan) if len(entries) <= BROADCAST_ENTRIES else plan
    assigned = numbered.join(plan, "length").where(
        "number >= first_number AND number < end_number"
    )
    return assigned.selectExpr(
        "piece.*",
        "first_sequence + (number - first_number) div copies AS sequence_id",
        "first_offset + (number - first_number) % copies * length AS offset",
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with concatenated `ids` and piece `lengths` in order."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    columns = {"ids": ids, "lengths": col("pieces.length")}
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .withColumns(columns)
        .drop("pieces")
    )


def _plan_entries(
    plan: Mapping[Configuration, int], histogram: Mapping[int, int]
) -> Iterator[tuple[int, ...]]:
    """Yield the range of row numbers assigned to each length in each configuration."""
    lengths = sorted(histogram)
    next_number = dict(
        zip(lengths, accumulate((histogram[size] for size in lengths), initial=0))
    )
    sequence_id = 0
    for configuration, count in sorted(plan.items()):
        offset = 0
        for length, copies in configuration:
            first_number = next_number[length]
            next_number[length] += count * copies
            yield length, first_number, next_number[length], copies, sequence_id, offset
            offset += length * copies
        sequence_id += count
