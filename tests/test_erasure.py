"""Tests for erasing member records from stored tables."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from cohortlake.cli import main
from cohortlake.plans import erasure
from cohortlake.plans.bronze import (
    catalog_table_name,
    overwrite_bronze_table,
    quarantine_folder,
    archive_bronze_table,
)
from cohortlake.plans.erasure import erase_members
from cohortlake.plans.first_join_store import FirstJoinStore
from cohortlake.plans.layout import DatasetLayout
from cohortlake.plans.memberships import MembershipStore
from cohortlake.plans.refresh import MEMBERS_TABLE, refresh_dataset, build_table_steps
from cohortlake.plans.serving import SERVING_TABLES, read_serving_tables
from cohortlake.plans.steps import RetryPolicy, Run, run_steps
from cohortlake.sources import storage
from cohortlake.sources.metadata import metadata_frame
from cohortlake.sources.row_removal import delete_rows_by_key
from cohortlake.sources.source_files import read_source
from tests.support import (
    assert_rows,
    collect_multiset,
    list_data_files,
    make_df,
    make_member,
    make_source_tables,
)

NO_RETRY = RetryPolicy(retries=0)
RETAINED_ROWS = [make_member(2, "A", 2020, group_id=7)] * 2 + [
    make_member(None, "A", 2020, bio="")
]
ERASED_ROWS = [make_member(1, "A", 2020, group_id=7), make_member(1, "B", 2021)]


def people(spark, *member_ids):
    return metadata_frame(spark, zip(member_ids), "member_id bigint")


def assert_serving_counts(spark, layout, *expected_rows):
    serving_df = read_serving_tables(spark, layout.silver).drop("country", "state")
    assert_rows(
        serving_df,
        [(table.name, *row) for table in SERVING_TABLES for row in expected_rows],
    )


@pytest.fixture
def layout(spark, tmp_path):
    layout = DatasetLayout(str(tmp_path / "lake"), "erasing/people")
    steps = build_table_steps(
        make_df(spark, "members", RETAINED_ROWS + ERASED_ROWS).coalesce(2), layout
    )
    run_steps(spark, Run(layout), steps, NO_RETRY).raise_failure()
    return layout


@pytest.fixture
def numbers(spark, tmp_path):
    """Write IDs 0-39 to four Parquet files and return the folder, whose name needs escaping."""
    folder = str(tmp_path / "odd 100%25 [n]")
    spark.range(0, 40, 1, 4).write.parquet(folder)
    return folder


def read(spark, folder):
    return spark.read.parquet(storage.literal_path(folder))


def test_rewrites_only_files_with_matching_keys(spark, numbers):
    mtimes_before = list_data_files(numbers)
    deleted_ids = [5, 5, *range(30, 40), 99, None]
    assert (
        delete_rows_by_key(
            numbers, col("id"), people(spark, *deleted_ids), files_per_job=1
        )
        == 2
    )
    mtimes_after = list_data_files(numbers)
    assert [mtimes_after[path] == mtime for path, mtime in mtimes_before.items()] == [
        False,
        True,
        True,
        False,
    ]
    assert_rows(read(spark, numbers), [(n,) for n in range(40) if n not in deleted_ids])


def test_rewrites_each_file_in_a_separate_task(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "numbers")
    original_move = storage.move
    task_ids = set()
    spark.range(0, 120, 1, 12).write.parquet(folder)

    def spy_move(spark, path, target):
        task_ids.add(path.rpartition("/")[2].split("-")[1])
        original_move(spark, path, target)

    monkeypatch.setattr(storage, "move", spy_move)
    assert (
        delete_rows_by_key(folder, col("id"), people(spark, *range(0, 120, 10)))
        == len(task_ids)
        == 12
    )
    remaining_ids = [
        sorted(pq.read_table(path)["id"].to_pylist())
        for path in list_data_files(folder)
    ]
    assert remaining_ids == [
        list(range(first_id + 1, first_id + 10)) for first_id in range(0, 120, 10)
    ]


def test_interrupted_delete_loses_no_data_and_completes_on_retry(
    spark, numbers, monkeypatch
):
    original_replace_file = storage.replace_file
    keys_df = people(spark, 1, 11, 21)

    def fail_after_first_file(spark, path, new_version):
        if "part-00000" not in path:
            raise OSError("stopped")
        original_replace_file(spark, path, new_version)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(storage, "replace_file", fail_after_first_file)
        delete_rows_by_key(numbers, col("id"), keys_df)
    assert_rows(read(spark, numbers), [(n,) for n in range(40) if n != 1])

    delete_rows_by_key(numbers, col("id"), keys_df)
    assert_rows(read(spark, numbers), [(n,) for n in range(40) if n not in (1, 11, 21)])
    assert (
        sum(
            entry.name.endswith("parquet")
            for entry in storage.list_folder(spark, numbers)
        )
        == 4
    )


def test_erased_member_is_removed_from_all_data_files(spark, layout, tmp_path):
    members_df = make_df(spark, "members", RETAINED_ROWS + ERASED_ROWS)
    store_paths = [f"{tmp_path}/a", f"{tmp_path}/b"]
    first_joins = FirstJoinStore(spark, store_paths[0])
    memberships = MembershipStore(spark, store_paths[1])
    first_joins.load_members(members_df)
    first_joins.load_members(members_df)
    memberships.apply_deliveries(members_df)
    archive_bronze_table(spark, layout.bronze, MEMBERS_TABLE)
    overwrite_bronze_table(members_df, layout.bronze, MEMBERS_TABLE)
    expected_rows = [
        collect_multiset(store.read().where("member_id = 2"))
        for store in (first_joins, memberships)
    ]

    erase_members(people(spark, 1, 1, None), layout, store_paths)
    bronze_df = spark.table(catalog_table_name(layout.bronze, MEMBERS_TABLE))
    assert collect_multiset(bronze_df) == collect_multiset(
        make_df(spark, "members", RETAINED_ROWS)
    )
    assert [
        collect_multiset(store.read()) for store in (first_joins, memberships)
    ] == expected_rows
    assert_rows(
        spark.read.parquet(memberships.quarantine_location).select("bio"), [("",)]
    )
    assert_serving_counts(spark, layout, ("A", 2020, 1))
    files = list_data_files(tmp_path)
    rows = (row for path in files for row in pq.ParquetFile(path).read().to_pylist())
    assert all(row.get("member_id") != 1 for row in rows)

    assert erase_members(people(spark, 1), layout, store_paths) == 0
    assert list_data_files(tmp_path) == files


def test_retry_recomputes_counts_when_erasure_fails_after_bronze(
    spark, layout, tmp_path, monkeypatch
):
    def raise_os_error(*_, **__):
        raise OSError("stopped")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(erasure, "counting_steps", raise_os_error)
        erase_members(people(spark, 1), layout)
    assert_serving_counts(spark, layout, ("A", 2020, 2), ("B", 2021, 1))

    people(spark, 1).write.parquet(f"{tmp_path}/ids")
    main(
        f"erase --people {tmp_path}/ids --dataset {layout.dataset} --root {layout.root}".split()
    )
    assert_serving_counts(spark, layout, ("A", 2020, 1))


def test_erasure_updates_release_and_next_refresh_supersedes_it(
    spark, tables, tmp_path
):
    template = (
        '{"member_id": %d, "city": "A", "state": "x", "joined": "2020-01-01 00:00:00"}'
    )
    # The last two lines are deliberately truncated so that they are quarantined.
    lines = [template % 1, template % 12, (template % 1)[:20], (template % 12)[:20]]
    data_dir = tables(
        **make_source_tables(("e/f", "members.json", "json", None, lines))
    )
    source = read_source(spark, data_dir)
    layout = DatasetLayout(str(tmp_path), "e/f")
    refresh_dataset(
        source, "e/f", layout.root, datetime(2023, 1, 1), NO_RETRY
    ).raise_failure()

    erase_members(people(spark, 1), layout)
    assert_serving_counts(spark, layout, ("A", 2020, 1))
    assert_rows(
        spark.read.parquet(quarantine_folder(layout.bronze, MEMBERS_TABLE)),
        [(lines[3],)],
    )

    refresh_dataset(
        source, "e/f", layout.root, datetime(2023, 1, 2), NO_RETRY
    ).raise_failure()
    assert_serving_counts(spark, layout, ("A", 2020, 2))


def test_missing_store_raises_file_not_found(spark, layout, tmp_path):
    with pytest.raises(FileNotFoundError):
        erase_members(people(spark, 1), layout, [f"{tmp_path}/misspelled"])
