"""Tests for the operations reports against a lake's own run log and file inventory."""

from datetime import datetime
from pathlib import Path

import pytest

from cohortlake.plans.inventory import listed_files, logged_attempts, write_inventory
from cohortlake.plans.layout import DatasetLayout
from cohortlake.plans.refresh import TASK_IDS_BY_STEP, refresh_dataset
from cohortlake.plans.releases import refresh_release, write_release
from cohortlake.plans.silver import SILVER_TABLES
from cohortlake.plans.steps import RetryPolicy, Run
from cohortlake.reports.bucket import (
    count_files_by_write,
    stale_silver_tables,
    table_names_from_files,
)
from cohortlake.reports.refresh_gaps import serving_refresh_gaps
from cohortlake.reports.run_log import (
    failure_alerts,
    run_summaries,
    task_status_records,
)
from cohortlake.sources.metadata import metadata_frame
from cohortlake.sources.source_files import read_source
from tests.support import (
    assert_rows,
    make_df,
    make_member,
    make_source_tables,
    write_tables,
)

SLOTS = [datetime(2022, 3, 13, 2, minute) for minute in (0, 15, 30)]


@pytest.fixture(scope="module")
def inventory(spark, tmp_path_factory):
    """Return the inventory directory after three runs, the second with an empty members file."""
    base_dir = tmp_path_factory.mktemp("inventory")
    valid = ("member_id,city", ["1,A"])
    empty = (None, [])
    for slot, content in zip(SLOTS, (valid, empty, valid), strict=True):
        files = make_source_tables(("o/n", "members.csv", "csv", *content))
        source = read_source(
            spark, write_tables(base_dir / f"source-{slot.minute}", **files)
        )
        refresh_dataset(
            source, "o/n", str(base_dir / "a lake"), slot, RetryPolicy(1, 0), True
        )
    write_inventory(spark, f"{base_dir}/a lake/", str(base_dir / "tables"))
    return str(base_dir / "tables")


def test_run_reports_show_failed_run(spark, inventory):
    runs = run_summaries(spark, inventory, list(TASK_IDS_BY_STEP.values()))
    expected = [
        (4, 0, None, "success"),
        (3, 1, "load_bronze", "failed"),
        (4, 0, None, "success"),
    ]
    assert_rows(
        runs.select("execution_date", "attempts", "retries", "resume_task", "result"),
        [(slot, *result) for slot, result in zip(SLOTS, expected, strict=True)],
    )
    assert_rows(
        serving_refresh_gaps(spark, inventory),
        [("refresh_o_n", SLOTS[0], SLOTS[2], 1, 1)],
    )
    (alert,) = failure_alerts(spark, inventory).collect()
    assert alert.task_id == "load_bronze" and alert.alert_text.endswith(
        "000000/log|*Logs*>"
    )

    errors = (
        task_status_records(spark, inventory)
        .where("NOT status")
        .select("message", "job_id")
    )
    message = "NoMembersError: the members file of o/n is missing or empty"
    assert_rows(errors, [(message, spark.sparkContext.applicationId)] * 2)


def test_bucket_audits_report_landed_file_and_fresh_silver_tables(spark, inventory):
    raw = table_names_from_files(spark, inventory).select(
        "file_path", "bronze_path", "verdict"
    )
    status_row = ("raw/o_n/_status.json", "bronze/o_n/_status", "ok")
    assert_rows(raw, [("raw/o_n/members.csv", "bronze/o_n/members", "ok"), status_row])
    silver = stale_silver_tables(spark, inventory).select("table_name", "freshness")
    assert_rows(silver, [(table.name, "fresh") for table in SILVER_TABLES])


def test_empty_hidden_and_superseded_files_are_listed(spark, tmp_path):
    layout = DatasetLayout(str(tmp_path), "o/n")
    members = make_df(spark, "members", [make_member(1, "A", 2020)])
    for slot in SLOTS[:2]:
        refresh_release(members, Run(layout, slot))
    write_release(members, Run(layout, SLOTS[2]))
    Path(layout.raw).mkdir(parents=True)
    for name in ("empty.csv", "_x.csv", ".keep"):
        Path(layout.raw, name).touch()

    listing = listed_files(spark, str(tmp_path))
    assert listing.where("file_path LIKE 'raw/o_n/%' AND size_bytes = 0").count() == 3
    audit = count_files_by_write(listing).first()
    assert audit.current_write == 2
    assert audit.current_files == audit.superseded_files == audit.untracked_files > 0


def test_large_listing_is_fully_loaded_in_batches(spark, tmp_path, monkeypatch):
    sizes = {f"bronze/s/t/part-{size}": size for size in range(4)} | {
        "silver/s/_t/.keep": 1
    }
    raw_part_sizes = {f"raw/s/file=a.csv/part-{number}": 2 for number in range(6)}
    for path, size in (sizes | raw_part_sizes).items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(bytes(size))
    batches = []

    def metadata_frame_spy(session, rows, schema):
        batches.append(list(rows))
        return metadata_frame(session, batches[-1], schema)

    monkeypatch.setattr("cohortlake.plans.inventory.metadata_frame", metadata_frame_spy)
    monkeypatch.setattr("cohortlake.plans.inventory.BATCH_FILES", 4, raising=False)
    listing = listed_files(spark, str(tmp_path)).select("file_path", "size_bytes")
    assert_rows(listing, [*sizes.items(), ("raw/s/a.csv", 12)])
    assert list(map(len, batches)) == [4, 4, 3]


@pytest.mark.parametrize("read", [logged_attempts, listed_files])
def test_new_lake_is_empty_and_missing_root_raises(spark, tmp_path, read):
    assert read(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        read(spark, str(tmp_path / "absent"))
