import math
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlake.llm import packing_plan
from cohortlake.llm.packing import (
    assemble_sequences,
    tokenize_and_split_documents,
    assign_pieces_to_sequences,
)
from cohortlake.llm.packing_plan import solve_lp_relaxation, plan_sequences
from cohortlake.llm.queries import PACKING_TOKENIZER, packed_pieces
from cohortlake.llm.tokenizing import resolve_tokenizer_path
from cohortlake.sources.metadata import metadata_frame
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.llm.test_token_counts import whole_text_encoder
from tests.support import read_rows


def expected_chunks(doc_id, text, capacity):
    token_ids = [*whole_text_encoder(PACKING_TOKENIZER)(text or ""), 0]
    for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
        chunk = token_ids[start : start + capacity]
        yield doc_id, piece_index, start, len(chunk), struct.pack(
            f"<{len(chunk)}I", *chunk
        )


def count_sequences(pieces, capacity):
    """Return the sequence count, asserting that each sequence is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 9) | st.integers(1, 10**12)))
def test_plan_covers_length_histogram_exactly(histogram):
    planned_counts = Counter()
    for configuration, count in plan_sequences(histogram, 24).items():
        assert (
            count > 0
            and 0 < sum(length * copies for length, copies in configuration) <= 24
        )
        planned_counts.update(
            {length: copies * count for length, copies in configuration}
        )
    assert planned_counts == histogram


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12000}
    assert sum(plan_sequences(histogram, 100).values()) == 9000


def test_additional_covers_improve_initial_greedy_plan(monkeypatch):
    # Packing (48, 26, 26) fills a sequence, but uses up the length-26 pieces needed for (36, 36, 26).
    histogram = {48: 1000, 36: 4000, 26: 2000}
    assert sum(plan_sequences(histogram, 100).values()) == 2500
    monkeypatch.setattr(packing_plan, "MAX_COVERS", 1)
    assert sum(plan_sequences(histogram, 100).values()) > 2600


def test_lp_relaxation_is_close_to_lower_bound():
    rng = random.Random(0)
    lengths = [rng.randint(34, 170) for _ in range(50_000)]
    lp_solution = solve_lp_relaxation(Counter(lengths), 256)
    assert (
        sum(lengths) / 256 - 1e-3
        <= sum(lp_solution.values())
        < 1.002 * sum(lengths) / 256
    )
    assert (
        sum(plan_sequences(Counter(lengths), 256).values())
        < sum(lp_solution.values()) + 10
    )


def test_packing_round_trips_all_documents(spark):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "length", "ids", "offset", "pieces"
    )
    pieces_df = tokenize_and_split_documents(
        docs_df.union(docs_df), resolve_tokenizer_path(PACKING_TOKENIZER), 13
    )
    packed_df = assign_pieces_to_sequences(pieces_df, 13)
    count_sequences(pieces := packed_df.collect(), 13)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (
            *row[:4],
            bytes(sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length]),
        )
        for row in pieces
    )
    expected = [
        chunk
        for i, text in enumerate(EDGE_CASE_TEXTS)
        for chunk in expected_chunks(i, text, 13)
    ]
    assert actual == Counter(expected * 2)
    assert all(4 * sum(row.lengths) == len(row.ids) for row in sequences.values())


def test_packing_preserves_columns_with_conflicting_names(spark):
    pieces_df = with_conflicting_columns(
        metadata_frame(spark, [(3,), (5,)] * 4, "length int"), "offset", "copies"
    )
    packed_rows = assign_pieces_to_sequences(pieces_df, 8).collect()
    assert count_sequences(packed_rows, 8) == 4
    assert {(row.number, row.copies, row.piece) for row in packed_rows} == {
        ("unrelated",) * 3
    }


@pytest.mark.parametrize("length", [None, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        assign_pieces_to_sequences(
            metadata_frame(spark, [(length,)], "length bigint"), 8
        )


def test_corpus_packs_within_one_sequence_of_lower_bound(spark, small_dir):
    packed_rows = packed_pieces(spark, small_dir).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for row in read_rows(small_dir, "documents")
        for chunk in expected_chunks(row["doc_id"], row["text"], 2048)
    ]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert (
        count_sequences(packed_rows, 2048)
        <= math.ceil(sum(row.length for row in packed_rows) / 2048) + 1
    )
