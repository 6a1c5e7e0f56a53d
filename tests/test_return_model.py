"""Tests for the member return model: label correctness, holdout performance and data leakage."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from cohortlake.reports.return_model import member_return_model
from tests.support import assert_rows, make_member, read_rows

YEAR = timedelta(days=365)


def expected_labels(data_dir):
    join_times = defaultdict(set)
    for row in read_rows(data_dir, "members"):
        if row["member_id"] is not None and row["joined"]:
            join_times[row["member_id"]].add(row["joined"])
    for member_id, times in join_times.items():
        first_joined = min(times)
        if first_joined.year < 2022:
            returned = any(first_joined < time <= first_joined + YEAR for time in times)
            yield member_id, first_joined, (
                "train" if first_joined.year < 2020 else "test"
            ), returned


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_labels_match_reference_and_scores_are_probabilities(spark, data_dir):
    scored = member_return_model(spark, data_dir)
    assert_rows(scored.drop("score"), list(expected_labels(data_dir)))
    assert all(0 <= row.score <= 1 for row in scored.collect())


def test_return_window_is_exactly_365_days_for_any_start_date(spark, tables):
    epsilon = timedelta(microseconds=1)
    starts = [datetime(2019, 1, 1, 2, 30) + timedelta(days=day) for day in range(500)]
    gaps = (0 * epsilon, epsilon, YEAR, YEAR + epsilon)
    pairs = [(start, start + gap) for start in starts for gap in gaps]
    rows = [
        make_member(i, "A", None, joined=time)
        for i, pair in enumerate(pairs)
        for time in pair
    ]
    data_dir = tables(members=rows)
    assert_rows(
        member_return_model(spark, data_dir).drop("score"),
        list(expected_labels(data_dir)),
    )


def test_model_outperforms_hour_of_day_baseline_on_holdout(spark, medium_dir):
    scored = member_return_model(spark, medium_dir).toArrow().to_pandas()
    scored["hour"] = scored.first_joined.dt.hour
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    baseline = test.hour.map(train.groupby("hour").returned.mean()).fillna(0)

    assert compute_roc_auc(test.score, test.returned) > compute_roc_auc(
        baseline, test.returned
    )
    assert train.score.mean() == pytest.approx(train.returned.mean(), abs=0.02)


def test_holdout_outcomes_do_not_leak_into_scores(spark, small_dir, tables):
    before = member_return_model(spark, small_dir).collect()
    returns = [
        make_member(
            row.member_id,
            "A",
            None,
            joined=row.first_joined + timedelta(hours=1),
            bio="new",
        )
        for row in before
        if row.split == "test"
    ]
    members = read_rows(small_dir, "members")
    groups = read_rows(small_dir, "interest_groups")
    after = member_return_model(
        spark, tables(members=members + returns, interest_groups=groups)
    )

    expected_scores = {
        row.member_id: pytest.approx(row.score, abs=1e-6) for row in before
    }
    assert dict(after.select("member_id", "score").collect()) == expected_scores
