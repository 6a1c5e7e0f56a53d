import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlake.llm.licenses import PHRASES, scan_licenses, load_standard_templates
from cohortlake.llm.queries import license_labels
from cohortlake.llm.suffix_automaton import SuffixAutomaton
from cohortlake.llm.words import ALPHANUMERIC_WORD
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support import get_plan, read_rows

TOKENS = st.lists(st.integers(1, 3), max_size=12)


def notice(label):
    return max(
        (
            text
            for template_label, text in load_standard_templates()
            if template_label == label
        ),
        key=len,
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TOKENS, max_size=4), st.lists(st.integers(0, 3), max_size=20))
def test_matching_statistics_equal_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences)

    def find_end_positions(pattern):
        return [
            (sequence_id, end)
            for sequence_id, sequence in enumerate(sequences)
            for end in range(len(pattern), len(sequence) + 1)
            if pattern and sequence[end - len(pattern) : end] == pattern
        ]

    assert len(automaton.moves) <= 1 + 2 * sum(map(len, sequences))
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        assert length == max(
            (n for n in range(end + 1) if find_end_positions(text[end - n : end])),
            default=0,
        )
        assert sorted(automaton.ends[state]) == find_end_positions(
            text[end - length : end]
        )


def test_each_template_matches_only_its_own_label(spark):
    templates = load_standard_templates()
    texts = [
        f"{generate_text(1, 50)} {text} {generate_text(2, 50)}" for _, text in templates
    ]
    results = collect_by_id(
        scan_licenses(
            with_conflicting_columns(documents(spark, texts), "spans", "score")
        )
    )
    for i, (label, text) in enumerate(templates):
        last_word_index = 49 + len(words(text, ALPHANUMERIC_WORD))
        assert (results[i].spans, results[i].score) == (
            [(label, 50, last_word_index, 1.0)],
            1.0,
        )


def test_matches_are_chained_across_edits_but_not_reordering_or_large_gaps(spark):
    tokens = words(notice("mit"), ALPHANUMERIC_WORD)
    segments = [
        " ".join(tokens[start:end]) for start, end in ((0, 24), (24, 48), (48, None))
    ]
    edited_text = " ".join(
        [*tokens[:14], "the", "gadget", "kit", *tokens[16:40], *tokens[42:]]
    )
    texts = [
        edited_text,
        " ".join(reversed(segments)),
        f" {generate_text(3, 40)} ".join(segments),
        f"{edited_text} " * 2,
    ]
    results = collect_by_id(scan_licenses(documents(spark, texts)))
    assert results[0].spans == [
        ("mit", 0, len(tokens) - 2, pytest.approx(1 - 4 / len(tokens)))
    ]
    assert all(results[i].spans == [] and 0.3 < results[i].score < 0.5 for i in (1, 2))
    assert [span.first_word for span in results[3].spans] == [0, len(tokens) - 1]


def test_supports_custom_templates_and_overlapping_phrases(spark):
    df = documents(spark, ["ha ha ha, for Internal use ONLY"])
    matches_df = scan_licenses(
        df, [("own", "for internal use only")], {"ha ha": "x", "use": "y"}
    )
    assert matches_df.first()[1:] == (
        7,
        [("x", 0), ("x", 1), ("y", 5)],
        [("own", 3, 6, 1.0)],
        1.0,
    )
    with pytest.raises(ValueError, match="a word each"):
        scan_licenses(df, [("empty", "...")])


def test_baseline_phrase_positions_equal_brute_force(spark, medium_dir, tmp_path):
    license_mentions = [
        "cc",
        "by",
        "CC_BY cc by-SA; MIT\nlicense",
        "GNU general public licenses",
        "écc by",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *license_mentions,
        f"{EDGE_CASE_TEXTS[-1]} {notice('gpl')} {notice('bsd')}",
    ]
    edge_case_dir = write_corpus(
        tmp_path, documents=[*enumerate(texts), (None, "Apache License")]
    )
    for data_dir in (medium_dir, edge_case_dir):
        labels_df = license_labels(spark, data_dir)
        results = collect_by_id(labels_df)
        for row in read_rows(data_dir, "documents"):
            tokens, result = (
                words(row["text"], ALPHANUMERIC_WORD),
                results[row["doc_id"]],
            )
            labels_by_position = {
                i: label
                for phrase, label in zip(map(str.split, PHRASES), PHRASES.values())
                for i, word in enumerate(tokens)
                if word == phrase[0] and tokens[i : i + len(phrase)] == phrase
            }
            position_bounds = min(labels_by_position, default=None), max(
                labels_by_position, default=None
            )
            baseline_labels = sorted(set(labels_by_position.values()))
            assert result[1:6] == (
                len(tokens),
                len(labels_by_position),
                *position_bounds,
                ",".join(baseline_labels),
            )
            assert (
                set(baseline_labels) <= set(result.labels.split(","))
                and 0 <= result.score <= 1
            )
        assert "Exchange" not in get_plan(labels_df)
    assert results[len(texts) - 1].labels == "bsd,gpl" and results[0].score == 0
