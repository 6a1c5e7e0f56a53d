"""Tests for connected components and city PageRank against in-memory reference implementations."""

from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cohortlake.operators.components import connected_components
from cohortlake.reports.communities import member_communities
from cohortlake.reports.moves import city_attraction_rank
from cohortlake.session import temporary_settings
from tests.support import assert_rows, make_member, read_rows


def read_non_null_rows(data_dir, *columns):
    rows = read_rows(data_dir, "members")
    return [row for row in rows if all(row[column] is not None for column in columns)]


def expected_communities(data_dir):
    rows = read_non_null_rows(data_dir, "member_id", "group_id")
    while rows:
        groups, component_rows = {rows[0]["group_id"]}, []
        while True:
            members = {row["member_id"] for row in rows if row["group_id"] in groups}
            reachable_rows = [row for row in rows if row["member_id"] in members]
            if len(reachable_rows) == len(component_rows):
                break
            groups, component_rows = {
                row["group_id"] for row in reachable_rows
            }, reachable_rows
        founded = min(
            (row["joined"] for row in component_rows if row["joined"]), default=None
        )
        yield from (
            (group, min(groups), len(groups), len(members), founded) for group in groups
        )
        rows = [row for row in rows if row["group_id"] not in groups]


def expected_scores(data_dir):
    cities_by_member = defaultdict(dict)
    rows = read_non_null_rows(data_dir, "member_id", "city", "joined")
    for row in sorted(rows, key=lambda row: (row["joined"], row["city"])):
        cities_by_member[row["member_id"]].setdefault(row["city"])
    edges = [edge for path in cities_by_member.values() for edge in pairwise(path)]
    out_degree = Counter(source for source, _ in edges)
    in_degree = Counter(target for _, target in edges)

    cities = {row["city"] for row in rows}
    scores = {city: 1 / len(cities) for city in cities}
    for _ in range(20):
        dangling_mass = sum(scores[city] for city in cities if not out_degree[city])
        contributions = {city: dangling_mass / len(cities) for city in cities}
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            city: 0.15 / len(cities) + 0.85 * contributions[city] for city in cities
        }
    return [(city, in_degree[city], out_degree[city], scores[city]) for city in cities]


def test_communities_match_reference_flood_fill(spark, data_dir):
    assert_rows(
        member_communities(spark, data_dir), list(expected_communities(data_dir))
    )


def test_groups_connect_transitively_without_member_and_group_id_collisions(
    spark, tables
):
    chain_rows = [
        make_member(100 + i, "A", 2020, group_id=10 + i + j)
        for i in range(12)
        for j in (0, 1)
    ]
    isolated_rows = [
        make_member(1, "A", None, group_id=2),
        make_member(2, "A", 2019, group_id=1),
    ]
    null_member_rows = [
        make_member(None, "A", 2000, group_id=group) for group in (1, 2, 3)
    ]
    expected = [(group, 10, 13, 12) for group in range(10, 23)] + [
        (1, 1, 1, 1),
        (2, 2, 1, 1),
    ]
    actual_df = member_communities(
        spark, tables(members=chain_rows + isolated_rows + null_member_rows)
    )
    assert_rows(actual_df.drop("founded"), expected)


@pytest.mark.parametrize("edges_per_block", [1, 64, 10_000])
def test_long_chain_converges_in_few_iterations(spark, tmp_path, edges_per_block):
    edges_df = (
        spark.range(2000).where("id <> 999").selectExpr("id AS left", "id + 1 AS right")
    )
    arrow_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_block)}
    with temporary_settings(spark, arrow_conf):
        labels_df = connected_components(edges_df, str(tmp_path), batches_per_block=1)

    component_stats_df = labels_df.groupBy("component").agg(
        F.min("node"), F.max("node"), count("*")
    )
    assert_rows(
        component_stats_df.drop("component"), [(0, 999, 1000), (1000, 2000, 1001)]
    )
    assert len(list(tmp_path.iterdir())) < 60


def test_city_scores_match_reference_pagerank(spark, data_dir):
    assert_rows(city_attraction_rank(spark, data_dir), expected_scores(data_dir))


@pytest.mark.parametrize("second_member", [1, 2])
def test_dangling_city_scores_are_redistributed(spark, tables, second_member):
    members = [
        make_member(1, "A", 2019),
        make_member(second_member, "B", 2020),
        make_member(3, "C", 2020),
    ]
    data_dir = tables(members=members)
    assert_rows(city_attraction_rank(spark, data_dir), expected_scores(data_dir))
