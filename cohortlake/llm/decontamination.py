"""Detect and remove benchmark contamination in training documents.

A window is an n-gram of `width` words from a benchmark item, or the whole item if it is shorter.
Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. Windows
are broadcast as a hash set, and every hash match is verified word by word to rule out collisions.

Null and empty texts have no words, so such items match nothing and such documents are clean.
Items with the same `item_id` are treated as one. An item with a null ID still produces matches but
is not reported in `item_ids`.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    when,
    xxhash64,
)

from cohortlake.llm.batches import to_list_array, expand_ranges, map_texts, share
from cohortlake.llm.words import (
    ALPHANUMERIC_WORD,
    WordBatch,
    extend_hashes,
    lower_ascii,
    scramble,
    split_words,
    find_true_runs,
    extract_words,
)
from cohortlake.sources.scratch import materialize

WINDOW_WORDS = 10
# Bytes of benchmark text per broadcast. The resulting hash set is about six times this size.
BLOCK_BYTES = 32 << 20
_WINDOWS_PER_PASSAGE = 256

_SPANS_TYPE = "array<struct<first_word: bigint, last_word: bigint>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    keep: Sequence[str] = ("doc_id",),
    with_clean_text: bool = False,
    block_bytes: int = BLOCK_BYTES,
    folder: str | None = None,
) -> DataFrame:
    """Return each document's `n_words`, contaminated word `spans` and matching `item_ids`.

    Spans are zero-based, inclusive word ranges that are never adjacent or overlapping. If
    `with_clean_text` is set, a `clean_text` column holds the text with these spans removed.

    Documents are scanned once, without a shuffle. A benchmark larger than `block_bytes` is split
    into blocks, which requires one scan per block plus a single join but gives the same result.
    """
    *earlier_blocks, last_block = _build_passage_blocks(benchmark, width, block_bytes)
    item_ids_type = f"array<{benchmark.schema['item_id'].dataType.simpleString()}>"
    schema = f"n_words bigint, spans {_SPANS_TYPE}, item_ids {item_ids_type}"

    def scan_block(
        df: DataFrame,
        block: DataFrame,
        keep_cols: Sequence[str],
        *match_cols,
        remove_spans=False,
    ):
        broadcast_index = share(df.sparkSession, _WindowIndex(block.toArrow(), width))
        return map_texts(
            df,
            lambda texts, *earlier_matches: _scan(
                broadcast_index.value, texts, remove_spans, *earlier_matches
            ),
            schema + ", clean_text string" * remove_spans,
            keep_cols,
            arguments=match_cols,
        )

    if not earlier_blocks:
        return scan_block(documents, last_block, keep, remove_spans=with_clean_text)

    keyed = documents.select("text", sha2("text", 256).alias("digest"))
    matches = reduce(
        DataFrame.union,
        (scan_block(keyed, block, ["digest"]) for block in earlier_blocks),
    )
    # Duplicate texts have identical matches, so each group collects at most one value per block.
    aggregations = [
        flatten(collect_set(name)).alias(name) for name in ("spans", "item_ids")
    ]
    merged = matches.where(size("spans") > 0).groupBy("digest").agg(*aggregations)
    merged = materialize(merged.select(struct("*").alias("_earlier_hits")), folder)
    joined = documents.join(
        merged, sha2("text", 256) == merged._earlier_hits.digest, "left"
    )
    match_cols = (merged._earlier_hits.spans, merged._earlier_hits.item_ids)
    return scan_block(
        joined, last_block, keep, *match_cols, remove_spans=with_clean_text
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return the uncontaminated rows unchanged. `options` are passed to `find_contamination`."""
    aliased = _alias_non_text_columns(documents)
    scanned = find_contamination(aliased, benchmark, keep=aliased.columns, **options)
    return (
        scanned.where(size("spans") == 0)
        .select(aliased.columns)
        .toDF(*documents.columns)
    )


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Remove contaminated spans from `text`, preserving all rows, other columns and null texts."""
    aliased = _alias_non_text_columns(documents)
    scanned = find_contamination(
        aliased, benchmark, keep=aliased.columns, with_clean_text=True, **options
    )
    cleaned = scanned.withColumn(
        "text", when(col("text").isNotNull(), col("clean_text"))
    )
    return cleaned.select(aliased.columns).toDF(*documents.columns)


def _alias_non_text_columns(documents: DataFrame) -> DataFrame:
    indexed_columns = enumerate(documents.columns)
    return documents.toDF(
        *(name if name == "text" else f"_{i}" for i, name in indexed_columns)
    )


def _build_passage_blocks(
    benchmark: DataFrame, width: int, block_bytes: int
) -> list[DataFrame]:
    """Hash-partition normalised items into blocks, splitting long ones into overlapping passages."""
    words = extract_words(lower_ascii("text"), ALPHANUMERIC_WORD)
    items = benchmark.select("item_id", words.alias("words")).where(size("words") > 0)
    last_start = greatest(size("words") - width + 1, lit(1))
    starts = explode(sequence(lit(1), last_start, lit(_WINDOWS_PER_PASSAGE)))
    text = concat_ws(" ", F.slice("words", "start", _WINDOWS_PER_PASSAGE + width - 1))
    passages = (
        items.withColumn("start", starts)
        .select("item_id", text.alias("text"))
        .distinct()
    )

    total_bytes = passages.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    block_count = math.ceil(total_bytes / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(block_count))
    return [passages.where(block_id == i) for i in range(block_count)]


def _window_hashes(
    word_ids: np.ndarray, widths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `(width, hashes)` for each width, with one hash per window start position."""
    hashes = word_hashes = scramble(word_ids.astype(np.uint64))
    for width in range(1, max(widths, default=0) + 1):
        if width in widths:
            yield width, hashes
        hashes = extend_hashes(hashes[:-1], word_hashes[width:])


def _windows_equal(left, left_starts, right, right_starts, width: int) -> np.ndarray:
    return np.all(
        [left[left_starts + k] == right[right_starts + k] for k in range(width)], axis=0
    )


class _FixedWidthWindowIndex:
    """Inverted index from the distinct windows of one width to their items, sorted by hash."""

    def __init__(self, width: int, word_ids, starts, hashes, items):
        order = np.argsort(hashes)
        starts, hashes = starts[order], hashes[order]
        is_duplicate = _windows_equal(
            word_ids, starts[1:], word_ids, starts[:-1], width
        )
        run_starts = np.flatnonzero(np.append(True, ~is_duplicate))
        self.width, self.numbers = width, word_ids
        self.hashes = hashes[run_starts]
        self.starts = starts[run_starts].astype(np.int32)
        self.items = items[order]
        self.item_bounds = np.append(run_starts, len(order)).astype(np.int32)
        self.shift = 64 - (8 * len(run_starts)).bit_length()
        self.taken = np.zeros(1 << (64 - self.shift), bool)
        self.taken[self.hashes >> self.shift] = True

    def find(
        self, word_ids: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position in `word_ids` and the window ID of each match."""
        positions = np.flatnonzero(self.taken[hashes >> self.shift])
        bounds = (
            np.searchsorted(self.hashes, hashes[positions], side)
            for side in ("left", "right")
        )
        parent_indices, window_ids = expand_ranges(*bounds)
        positions = positions[parent_indices]
        verified = _windows_equal(
            word_ids, positions, self.numbers, self.starts[window_ids], self.width
        )
        return positions[verified], window_ids[verified]

    def items_of(self, text_indices: np.ndarray, window_ids: np.ndarray) -> np.ndarray:
        """Return a two-row array of text indices and item indices for the matched windows."""
        text_indices, window_ids = np.unique([text_indices, window_ids], axis=1)
        parent_indices, entries = expand_ranges(
            self.item_bounds[window_ids], self.item_bounds[window_ids + 1]
        )
        return np.array([text_indices[parent_indices], self.items[entries]])


class _WindowIndex:
    """Index of the windows in a block of passages. Word IDs start at 1; 0 is out of vocabulary."""

    def __init__(self, passages: pa.Table, width: int):
        words = split_words(
            passages["text"].cast(pa.binary()).combine_chunks(), ALPHANUMERIC_WORD
        )
        self.item_ids = passages["item_id"].combine_chunks()
        self.word_numbers = {
            word: code + 1 for code, word in enumerate(words.vocabulary)
        }
        self.by_width = {}
        word_ids = words.codes + 1
        widths = np.minimum(words.counts, width)
        for window_width, hashes in _window_hashes(
            word_ids, np.unique(widths).tolist()
        ):
            items = np.flatnonzero(widths == window_width).astype(np.int32)
            parent_indices, starts = expand_ranges(
                words.bounds[items], words.bounds[items + 1] - window_width + 1
            )
            index = _FixedWidthWindowIndex(
                window_width, word_ids, starts, hashes[starts], items[parent_indices]
            )
            self.by_width[window_width] = index

    def search(self, words: WordBatch) -> tuple[np.ndarray, pa.Table]:
        """Return a per-word match mask and a `(text, item_id)` table for the matched windows."""
        word_ids = words.look_up(self.word_numbers)
        match_mask = np.zeros(len(word_ids), bool)
        pairs = [np.zeros((2, 0), np.int64)]
        for width, hashes in _window_hashes(word_ids, list(self.by_width)):
            positions, window_ids = self.by_width[width].find(word_ids, hashes)
            text_indices = words.text_of(positions)
            in_bounds = positions + width <= words.bounds[text_indices + 1]
            match_mask[positions[in_bounds, None] + np.arange(width)] = True
            pairs.append(
                self.by_width[width].items_of(
                    text_indices[in_bounds], window_ids[in_bounds]
                )
            )
        text_indices, items = np.hstack(pairs)
        return match_mask, pa.table(
            {"text": text_indices, "item_id": self.item_ids.take(items)}
        )


def _scan(
    index: _WindowIndex,
    texts: pa.Array,
    remove_spans: bool,
    earlier_spans: pa.ListArray | None = None,
    earlier_items: pa.ListArray | None = None,
) -> list:
    words = split_words(texts, ALPHANUMERIC_WORD)
    match_mask, items = index.search(words)
    if earlier_spans is not None:
        word_offsets = words.bounds[earlier_spans.value_parent_indices().to_numpy()]
        first_words, last_words = (
            bound.to_numpy() + word_offsets
            for bound in earlier_spans.flatten().flatten()
        )
        match_mask[expand_ranges(first_words, last_words + 1)[1]] = True
        columns = [earlier_items.value_parent_indices(), earlier_items.flatten()]
        items = pa.concat_tables([items, pa.table(columns, schema=items.schema)])

    first_words, ends = find_true_runs(match_mask, words.bounds)
    text_indices = words.text_of(first_words)
    last_words = ends - 1
    word_offsets = words.bounds[text_indices]
    spans = pa.StructArray.from_arrays(
        [first_words - word_offsets, last_words - word_offsets],
        ["first_word", "last_word"],
    )

    items = (
        items.drop_null().group_by(["text", "item_id"], use_threads=False).aggregate([])
    )
    items = items.sort_by([("text", "ascending"), ("item_id", "ascending")])
    item_ids = to_list_array(
        items["text"].to_numpy(), items["item_id"].combine_chunks(), len(texts)
    )
    clean_columns = (
        [_remove_spans(texts, words, text_indices, first_words, last_words)]
        if remove_spans
        else []
    )
    return [
        words.counts,
        to_list_array(text_indices, spans, len(texts)),
        item_ids,
        *clean_columns,
    ]


def _remove_spans(
    texts: pa.Array, words: WordBatch, text_indices, first_words, last_words
) -> list[str]:
    bounds_by_text = [[0] for _ in texts]
    starts = words.starts[first_words]
    ends = words.ends[last_words]
    for i, start, end in zip(text_indices, starts, ends, strict=True):
        bounds_by_text[i] += [start - words.offsets[i], end - words.offsets[i]]
    return [
        b"".join(text[a:b] for a, b in zip(bounds[::2], [*bounds[1::2], None])).decode(
            errors="replace"
        )
        for text, bounds in zip(texts.to_pylist(), bounds_by_text, strict=True)
    ]
