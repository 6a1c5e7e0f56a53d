"""Tests for trend reports with custom rows and place columns, against hand-computed results."""

import pytest

from cohortlake.reports.segments import count_cohorts_by_level
from cohortlake.reports.trends import (
    compute_growth_series,
    retention,
    get_top_places,
    forecast_linear_trend,
)
from tests.support import assert_rows, make_df, make_member


@pytest.fixture
def members(spark):
    join_events = [
        (1, "A", 2018),
        (1, "B", 2020),
        (2, "B", 2020),
        (3, "A", 2020),
        (None, "A", 2010),
    ]
    null_state_row = make_member(1, "C", 2019, state=None)
    return make_df(
        spark,
        "members",
        [
            *(make_member(*event) for event in join_events),
            null_state_row,
            null_state_row,
        ],
    )


def test_growth_series_fills_missing_years_through_global_max_year(members):
    state_x_rows = [
        ("x", 2018, 1, 1, None),
        ("x", 2019, 0, 1, -1.0),
        ("x", 2020, 2, 3, None),
    ]
    null_state_rows = [(None, 2019, 1, 1, None), (None, 2020, 0, 1, -1.0)]
    assert_rows(
        compute_growth_series(members, ["state"]), state_x_rows + null_state_rows
    )


def test_retention_includes_joins_in_other_cities_of_same_place(members):
    assert_rows(
        retention(members, ["state"]).where("anio = 2018"),
        [("x", 2018, 0, 1, 1, 1.0), ("x", 2018, 2, 1, 1, 1.0)],
    )


def test_share_denominator_includes_places_outside_top_n(members):
    assert_rows(
        get_top_places(members, ["city"], 1).where("anio = 2020"),
        [(2020, 1, "B", 2, 2 / 3)],
    )


def test_forecast_treats_missing_years_as_zero(members):
    forecast_df = forecast_linear_trend(members, ["state"], range(2018, 2021))
    assert_rows(forecast_df, [("x", 3, 0.5, 2.0), (None, 1, 0.0, 0.3)])
    with pytest.raises(ValueError, match="two consecutive years"):
        forecast_linear_trend(members, ["state"], range(2020, 2021))


def test_counts_each_member_once_per_aggregation_level(members):
    overall = [("all", None, 2018, 1), ("all", None, 2020, 2)]
    by_state = [
        ("state", "x", 2018, 1),
        ("state", "x", 2020, 2),
        ("state", None, 2019, 1),
    ]
    non_null_id_df = members.where("member_id IS NOT NULL")
    assert_rows(count_cohorts_by_level(non_null_id_df, ["state"]), overall + by_state)
