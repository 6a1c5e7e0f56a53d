import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from cohortlake.llm.pivot_tables import find_close_pairs, find_near_duplicate_edges
from cohortlake.llm.queries import simhash_groups
from cohortlake.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from cohortlake.llm.words import WHITESPACE_DELIMITED_WORD
from cohortlake.session import temporary_settings
from cohortlake.sources.metadata import metadata_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, collect_multiset, get_plan, read_rows


def fingerprint(text):
    tokens = words(text, WHITESPACE_DELIMITED_WORD)
    shingles = (
        [" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    return {
        (i, j)
        for j, right in enumerate(fingerprints)
        for i, left in enumerate(fingerprints[:j])
        if (left ^ right).bit_count() <= max_distance
    }


def label_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for i, j in unmerged_edges:
            labels[i] = labels[j] = min(labels[i], labels[j])
    return labels


def generate_fingerprints():
    """Generate fingerprint chains (1-4 bit flips per step) and a dense cluster (about a third of the total)."""
    rng, fingerprints = random.Random(0), set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(10):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(value)
    for _ in range(220):
        fingerprints.add(
            sum(1 << bit for bit in rng.sample(range(3, 64, 5), rng.randint(1, 7)))
        )
    return sorted(fingerprints)


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_pivot_pruning_preserves_all_close_pairs(distance):
    fingerprints = generate_fingerprints()
    batches = find_close_pairs(
        np.array(fingerprints, np.uint64), np.zeros(len(fingerprints)), distance
    )
    pairs = [tuple(sorted(pair)) for batch in batches for pair in batch.T.tolist()]
    assert sorted(pairs) == sorted(find_near_duplicate_pairs(fingerprints, distance))


def test_splitting_tables_preserves_connected_components(spark, tmp_path):
    fingerprints = generate_fingerprints()
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = metadata_frame(
        spark, zip(signed_fingerprints), "fingerprint bigint"
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, 3, str(tmp_path), table_rows=16
    ).collect()
    index_pairs = [
        (signed_fingerprints.index(left), signed_fingerprints.index(right))
        for left, right in edges
    ]
    expected = label_connected_components(
        len(fingerprints), find_near_duplicate_pairs(fingerprints, 3)
    )
    assert label_connected_components(len(fingerprints), index_pairs) == expected
    assert len(list(tmp_path.iterdir())) >= 5


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates(spark):
    original = generate_text(7, 900)
    texts = [
        *EDGE_CASE_TEXTS,
        original.upper(),
        *(f"{original} {generate_text(n, n)}" for n in range(40)),
    ]
    fingerprints = list(map(fingerprint, texts))
    labels = label_connected_components(
        len(texts), find_near_duplicate_pairs(fingerprints, 3)
    )
    docs_df = with_conflicting_columns(
        documents(spark, texts), "fingerprint", "component_id", "minimum"
    )
    actual = find_near_duplicate_groups(docs_df.union(docs_df)).collect()
    assert Counter(
        (i, value % 2**64, label) for i, value, label in actual
    ) == Counter(list(zip(range(len(texts)), fingerprints, labels)) * 2)
    assert len(set(labels)) < len(set(fingerprints)) and labels[:3] == [0, 0, 0]


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c, d = (generate_text(seed, 200) for seed in "abcd")
    input_rows = [
        (5, a),
        (3, a),
        (3, a),
        (None, a),
        (None, b),
        (None, b),
        (5, c),
        (8, None),
        (7, ""),
    ]
    input_rows += [(i, d) for i in range(100, 400)]
    docs_df = with_conflicting_columns(
        metadata_frame(spark, input_rows, "doc_id bigint, text string"), "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_above_scan = get_plan(deduplicated_df).partition("Scan")[0]
    assert plan_above_scan.count("Exchange") == 1
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        [(3, a), (None, b), (5, c), (7, ""), (100, d)]
    )


def test_groups_match_brute_force_on_full_corpus(spark, small_dir):
    rows = sorted(read_rows(small_dir, "documents"), key=lambda row: row["doc_id"])
    fingerprints = [fingerprint(row["text"]) for row in rows]
    labels = label_connected_components(
        len(rows), find_near_duplicate_pairs(fingerprints, 3)
    )
    expected = [
        (row["doc_id"], f"{value:016x}", rows[label]["doc_id"])
        for row, value, label in zip(rows, fingerprints, labels)
    ]
    assert_rows(simhash_groups(spark, small_dir), expected)
