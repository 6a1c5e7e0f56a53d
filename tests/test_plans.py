"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import datetime

import pytest

from cohortlake.operators.repeats import deduplicate_within_batches
from cohortlake.plans.silver import BY_PLACE, stacked_counts, compute_table_counts
from cohortlake.queries import get_query_registry
from cohortlake.reports.communities import group_links
from cohortlake.session import temporary_settings
from cohortlake.sources.tables import read_table
from tests.support import get_final_plan, make_member, get_plan, write_tables

QUERIES = get_query_registry()
REPORTS = [name for name, query in QUERIES.items() if ".reports." in query.__module__]

# Simulate large inputs: disable broadcast joins and treat a few kilobytes as a large partition.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    """Write tables where one member, group, run and table name each have a third of the rows."""

    def skew_key(i, remainder=0):
        return 0 if i % 3 == remainder else i

    ids, now = range(6000), datetime(2023, 1, 1)
    attempt = {"execution_date": now, "task_id": "publish_serving", "try_number": 1}
    attempt |= {"outcome": "success", "response_json": '{"status": false}'}
    file_metadata = {"size_bytes": 1, "modified_at": now}
    return write_tables(
        tmp_path_factory.mktemp("skewed"),
        members=[
            make_member(skew_key(i, 1), "A", 2020, group_id=skew_key(i), delivery_no=i)
            for i in ids
        ],
        interest_groups=[
            {"group_id": i, "category": "pets", "topics": ["cats"]} for i in ids
        ],
        task_runs=[
            {"attempt_id": i, "dag_id": f"d{skew_key(i)}", **attempt} for i in ids
        ],
        stored_files=[
            {"file_path": f"raw/s/{skew_key(i)}.{i}.csv", **file_metadata} for i in ids
        ],
    )


def test_scan_uses_filter_pushdown_and_column_pruning(spark, small_dir):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_plan(
            compute_table_counts(read_table(spark, small_dir, "members"), BY_PLACE)
        )
    filters, read_schema = re.search(
        r"PushedFilters: (.*) ReadSchema: (.*)", plan
    ).groups()

    assert (
        "Not(EqualTo(state,ca))" in filters
        and "Not(EqualTo(city,Chicago Park))" in filters
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "member_id",
        "city",
        "state",
        "country",
        "joined",
    ]


@pytest.mark.parametrize("job", [stacked_counts, group_links])
def test_branches_share_one_scan_of_members(spark, small_dir, job):
    assert (
        get_final_plan(job(read_table(spark, small_dir, "members"))).count("FileScan")
        == 1
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_row_wise_python_udfs(spark, small_dir, name):
    plan = get_plan(QUERIES[name](spark, small_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@pytest.mark.parametrize(
    ("name", "step"),
    [
        ("top_cities_per_year", "WindowGroupLimit .* Partial"),
        ("preview_first_joins", "TakeOrderedAndProject"),
    ],
)
def test_top_n_limit_is_applied_per_partition(spark, small_dir, name, step):
    assert re.search(step, get_plan(QUERIES[name](spark, small_dir)))


@pytest.mark.parametrize(
    "name",
    [
        "cohorts_by_category",
        "cohorts_by_topic",
        "membership_integrity_checks",
        "silent_failures",
        "table_names_from_files",
    ],
)
def test_hot_key_triggers_skew_join_optimization(spark, skewed_dir, name):
    with temporary_settings(spark, LARGE_INPUT_CONF):
        assert "skew=true" in get_final_plan(QUERIES[name](spark, skewed_dir))


def test_group_links_uses_skew_join_for_hot_member(spark, skewed_dir):
    with temporary_settings(spark, LARGE_INPUT_CONF):
        assert "skew=true" in get_final_plan(
            group_links(read_table(spark, skewed_dir, "members"))
        )


def test_deduplicates_within_batches_without_shuffle(spark):
    df = spark.range(0, 9000, numPartitions=3).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key"
    )
    deduplicated = deduplicate_within_batches(df, ["key"])

    assert "Exchange" not in get_plan(deduplicated)
    assert deduplicated.where("key IS NULL").count() == 3
    assert deduplicated.where("key IS NOT NULL").distinct().count() == 6000
