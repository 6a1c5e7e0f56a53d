"""Tests that approximate aggregates stay within their stated error bounds."""

from collections import defaultdict

import pytest

from cohortlake.plans.member_sketches import (
    approx_cumulative_members,
    members_so_far,
    write_sketches,
)
from cohortlake.reports.estimates import (
    QUANTILES,
    approx_active_members,
    approx_first_join_quantiles,
)
from tests.support import make_df, make_member, read_rows, run_sql, to_tuples


def approx_counts(exact_counts):
    return {
        key: pytest.approx(count, rel=0.05, abs=2)
        for key, count in exact_counts.items()
    }


def read_dated_memberships(data_dir):
    rows = read_rows(data_dir, "members")
    return [row for row in rows if row["member_id"] is not None and row["joined"]]


def test_active_members(spark, data_dir):
    sql = "SELECT city, year(joined), count(*), count(DISTINCT member_id) FROM members GROUP BY ALL"
    exact = {row[:3]: row[3] for row in to_tuples(run_sql(data_dir, sql))}
    estimates = {
        row[:3]: row[3] for row in approx_active_members(spark, data_dir).collect()
    }

    assert estimates == approx_counts(exact)
    assert all((estimates[key] == 0) == (exact[key] == 0) for key in exact)


def test_cumulative_members(spark, data_dir):
    joins_by_scope = defaultdict(set)
    for row in read_dated_memberships(data_dir):
        for scope in (("all", None), ("country", row["country"])):
            joins_by_scope[scope].add((row["joined"].year, row["member_id"]))
    exact = {
        (*scope, cutoff_year): len(
            {member_id for year, member_id in joins if year <= cutoff_year}
        )
        for scope, joins in joins_by_scope.items()
        for cutoff_year in {year for year, _ in joins}
    }
    estimates = {
        row[:3]: row[3] for row in approx_cumulative_members(spark, data_dir).collect()
    }
    assert estimates == approx_counts(exact)


def test_sketches_have_bounded_size_and_merge_across_deliveries(spark, tmp_path):
    for delivery_no, first_id in ((1, 0), (2, 200_000), (2, 200_000)):
        member = make_member(None, "A", 2019 + delivery_no, delivery_no=delivery_no)
        template_df = make_df(spark, "members", [member])
        member_id_expr = (
            f"explode(sequence({first_id}L, {first_id + 299_999}L)) AS member_id"
        )
        write_sketches(
            template_df.drop("member_id").selectExpr("*", member_id_expr), str(tmp_path)
        )

    sizes = [len(row.sketch) for row in spark.read.parquet(str(tmp_path)).collect()]
    assert len(sizes) == 2 and max(sizes) < 17_000
    overall_df = members_so_far(spark, str(tmp_path)).where("scope = 'all'")
    estimates = dict(overall_df.select("anio", "members_so_far").collect())
    assert estimates == approx_counts({2020: 300_000, 2021: 500_000})


def assert_valid_quantiles(spark, data_dir):
    first_joins_by_city = defaultdict(dict)
    for row in sorted(read_dated_memberships(data_dir), key=lambda row: row["joined"]):
        first_joins_by_city[row["city"]].setdefault(row["member_id"], row["joined"])
    estimates = approx_first_join_quantiles(spark, data_dir).collect()

    assert len(estimates) == len(first_joins_by_city)
    for row in estimates:
        timestamps = first_joins_by_city[row.city].values()
        assert row.member_count == len(timestamps) and row.p10 <= row.p50 <= row.p90
        for name, quantile in QUANTILES.items():
            assert row[name] in timestamps
            assert sum(ts <= row[name] for ts in timestamps) >= (quantile - 0.01) * len(
                timestamps
            )
            assert sum(ts < row[name] for ts in timestamps) <= (quantile + 0.01) * len(
                timestamps
            )


def test_first_join_quantiles(spark, data_dir):
    assert_valid_quantiles(spark, data_dir)


def test_first_join_quantiles_of_larger_cities(spark, medium_dir):
    assert_valid_quantiles(spark, medium_dir)
