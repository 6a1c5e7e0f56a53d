"""Group near-duplicate documents by their SimHash fingerprints (Charikar, STOC 2002)."""

from collections.abc import Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, coalesce, col, concat_ws, struct, xxhash64

from cohortlake.llm.batches import passthrough_columns, map_texts
from cohortlake.llm.pivot_tables import TABLE_ROWS, find_near_duplicate_edges
from cohortlake.operators.components import connected_components
from cohortlake.operators.joins import join_aggregate
from cohortlake.sources.scratch import materialize, working_folder

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def fingerprints(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute the 64-bit SimHash `fingerprint` of each `text`.

    A bit is set if it is set in the XXH64 hash of over half of the shingles, counting duplicates.
    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than
    a shingle is treated as a single shingle; a null or blank text gets fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> tuple:
        packed = b"".join(
            _compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
        )
        return (np.frombuffer(packed, np.int64),)

    return map_texts(documents, fingerprint_batch, "fingerprint bigint", keep)


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[k:] for k in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    keep: Sequence[str] = ("doc_id",),
    table_rows: int = TABLE_ROWS,
    folder: str | None = None,
) -> DataFrame:
    """Return each document's `fingerprint` and `component_id`, the smallest `doc_id` in its group.

    Groups are connected components, with an edge between fingerprints whose Hamming distance is at
    most `max_distance`. Fingerprints are deduplicated before the search, so any number of exact
    duplicates costs only one row. Texts without words form a single group. Rows with a null
    `doc_id` are linked as usual but never supply the `component_id`, which is null for a group
    containing only such rows.
    """
    keep_columns = dict.fromkeys(["doc_id", *keep])
    fingerprint_df = materialize(
        fingerprints(documents, shingle_words, list(keep_columns)), folder
    )
    component_ids = _min_per_component(
        fingerprint_df, "doc_id", max_distance, table_rows, folder
    )
    output_columns = ("fingerprint", "component_id")
    df = fingerprint_df.select(
        struct(*passthrough_columns(keep, output_columns)).alias("kept"), "fingerprint"
    )
    joined = df.join(component_ids, "fingerprint")
    return joined.select("kept.*", "fingerprint", col("minimum").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    folder: str | None = None,
) -> DataFrame:
    """Return exactly one unchanged row per group found by `find_near_duplicate_groups`.

    The row with the smallest `doc_id` is kept. Null IDs sort last, and ties are broken by a hash
    of the text.
    """
    # Grouping and joining on the same scalar column lets both reuse one shuffle of the texts.
    join_key = concat_ws(":", xxhash64("text"), "doc_id").alias("key")
    sort_key = struct(
        col("doc_id").isNull().alias("unnamed"), "doc_id", join_key
    ).alias("doc_id")
    ranked = documents.select(sort_key, "text")
    groups = find_near_duplicate_groups(
        ranked, shingle_words, max_distance, folder=folder
    )
    canonical_keys = (
        groups.where(col("doc_id") == col("component_id"))
        .select("doc_id.key")
        .distinct()
    )
    keyed = documents.select(join_key, struct("*").alias("document"))
    deduplicated = keyed.groupBy("key").agg(any_value("document").alias("document"))
    return deduplicated.join(canonical_keys, "key", "left_semi").select("document.*")


def _min_per_component(
    fingerprint_df: DataFrame,
    column: str,
    max_distance: int,
    table_rows: int,
    folder: str | None,
) -> DataFrame:
    """Return each distinct `fingerprint` with the `minimum` of `column` over its component."""
    with working_folder(fingerprint_df.sparkSession, "near-duplicates") as work_dir:
        nodes = materialize(
            fingerprint_df.groupBy("fingerprint").agg(F.min(column).alias("own")),
            work_dir,
        )
        edges = find_near_duplicate_edges(nodes, max_distance, work_dir, table_rows)
        components = connected_components(edges, work_dir).withColumnRenamed(
            "node", "fingerprint"
        )
        labeled_nodes = nodes.join(components, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        )
        component_minima = labeled_nodes.groupBy("component").agg(
            F.min("own").alias("minimum")
        )
        joined = join_aggregate(labeled_nodes, component_minima, ["component"])
        return materialize(joined.select("fingerprint", "minimum"), folder)
