import random
import re
from collections import Counter

import numpy as np
import pytest

from cohortlake.llm.corpus import SCHEMAS
from cohortlake.llm.quality import drop_low_quality, evaluate_quality
from cohortlake.llm.queries import quality_verdicts
from cohortlake.llm.robust_fit import chi_square_quantile, fit_groups
from cohortlake.llm.words import WHITESPACE_DELIMITED_WORD
from cohortlake.sources.metadata import metadata_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, get_plan, read_rows

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(text):
    text = text or ""
    words = re.findall(WHITESPACE_DELIMITED_WORD, text)
    lines = [
        line for line in text.split("\n") if re.search(WHITESPACE_DELIMITED_WORD, line)
    ]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 20 or n_repeat_words * 10 > len(words) * 3
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    ]


def make_tabular_text(seed):
    return generate_text(seed, 120).replace(" ", " | ")


def test_metrics_match_brute_force_and_small_input_uses_only_base_rules(spark):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "a\n\n \n \na\na \n#<b>\n#<b>\r\n", "w " * 8, "w " * 9]
    texts += [" ".join(rng.choices("ab", k=rng.randint(6, 60))) for _ in range(25)]
    texts += [
        f"{generate_text(1, 15)} {generate_text(2, n_filler_words)} {generate_text(1, 15)}"
        for n_filler_words in (69, 70)
    ]
    results = collect_by_id(
        evaluate_quality(
            with_conflicting_columns(
                documents(spark, texts), *BASE_COLUMNS, "center", "fit"
            )
        )
    )
    for i, text in enumerate(texts):
        assert [
            results[i][column] for column in BASE_COLUMNS
        ] == compute_expected_metrics(text)
    assert all(
        row.distance is None and row.kept != row.base_failed for row in results.values()
    )


def test_fit_is_robust_when_one_third_of_points_are_outliers(spark, tmp_path):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 270.0], [270.0, 225.0]])
    inliers = rng.multivariate_normal([50, -20], covariance, 4000)
    groups = {
        "clean": inliers,
        "mixed": np.vstack([inliers, rng.normal([-60, 90], 5, (2000, 2))]),
        "constant": np.full((40, 2), 7.0),
        "small": inliers[:9],
    }
    rows = [
        (name, point) for name, points in groups.items() for point in points.tolist()
    ]
    points_df = metadata_frame(spark, rows, "group string, x array<double>")
    fits = collect_by_id(
        fit_groups(points_df, 2, str(tmp_path), min_points=10), "group"
    )

    assert set(fits) == {"clean", "mixed", "constant"}
    assert fits["constant"].precision == pytest.approx([1, 0, 0, 1], abs=1e-6)
    assert np.linalg.inv(np.reshape(fits["clean"].precision, (2, 2))) == pytest.approx(
        covariance, rel=0.15
    )
    assert fits["mixed"].center == pytest.approx([50, -20], abs=1.5)
    fitted_covariance = np.linalg.inv(np.reshape(fits["mixed"].precision, (2, 2)))
    assert fitted_covariance / fitted_covariance[0, 0] == pytest.approx(
        covariance / covariance[0, 0], rel=0.1
    )


def test_chi_square_quantiles_match_reference_values():
    quantiles = [chi_square_quantile(0.95, 1), chi_square_quantile(0.975, 6)]
    assert quantiles == pytest.approx([3.8415, 14.4494], abs=1e-4)


def test_outliers_are_detected_per_source(spark):
    good_docs = [(generate_text(n, 40 + 9 * n), "en", "web") for n in range(90)]
    good_docs += [
        (generate_text("long", 20_000), "en", "web"),
        (generate_text("few", 90), "en", "small"),
    ]
    good_docs += [(generate_text("unknown", 90), None, None)] * 2
    good_docs += [(make_tabular_text(n), "en", "tables") for n in range(35)]
    # Synthetic low-quality documents. The duplicates outnumber all other documents in their source.
    repetitive_text = " ".join(
        word for word in generate_text(3, 40).split() for _ in range(6)
    )
    bad_docs = [(make_tabular_text("copied"), "en", "web")] * 200
    bad_docs += [
        (generate_text(1, 99).upper(), "en", "web"),
        (repetitive_text, "en", "small"),
        (repetitive_text, "xx", None),
    ]
    bad_docs += [
        (generate_text("stray", 99), "en", "tables"),
        (None, "en", "web"),
        ("short", None, "web"),
    ]
    input_rows = [
        (i if i % 7 else None, *row, None) for i, row in enumerate(good_docs + bad_docs)
    ]
    docs_df = with_conflicting_columns(
        metadata_frame(spark, input_rows * 2, SCHEMAS["documents"]), "distance"
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_multiset(filtered_df.select(docs_df.columns[:5])) == Counter(
        input_rows[: len(good_docs)] * 2
    )


def test_verdicts_agree_with_held_out_labels(spark, medium_dir):
    verdicts_df = quality_verdicts(spark, medium_dir)
    assert "NestedLoop" not in get_plan(verdicts_df)
    results = collect_by_id(verdicts_df)
    for row in read_rows(medium_dir, "documents"):
        assert [
            results[row["doc_id"]][column] for column in BASE_COLUMNS
        ] == compute_expected_metrics(row["text"])
    predictions_by_label = {0: [], 1: []}
    for label in read_rows(medium_dir, "labels"):
        if not results[label["doc_id"]].base_failed:
            predictions_by_label[label["quality"]].append(results[label["doc_id"]].kept)
    assert (
        np.mean(predictions_by_label[1]) > 0.99
        and np.mean(predictions_by_label[0]) < 0.05
    )
