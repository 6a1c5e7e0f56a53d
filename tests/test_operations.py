"""Tests for overlapping runs and folder messages, using small synthetic logs and file listings."""

from datetime import datetime, timedelta

from cohortlake.functions.messages import FILE_SEPARATOR, FILES_LOADED
from cohortlake.reports.bucket import build_raw_folder_message_parts
from cohortlake.reports.run_timings import find_overlapping_runs
from tests.support import assert_rows, make_df


def at(minutes):
    """Return the timestamp `minutes` after 2023-01-01 23:45, or None if `minutes` is None."""
    return (
        None
        if minutes is None
        else datetime(2023, 1, 1, 23, 45) + timedelta(minutes=minutes)
    )


def attempt(dag_id, start, end, outcome="success", task_id="load_bronze", try_number=1):
    times = {"execution_date": at(start), "started_at": at(start), "ended_at": at(end)}
    return dict(
        times, dag_id=dag_id, outcome=outcome, task_id=task_id, try_number=try_number
    )


def test_detects_overlaps_of_hung_and_unfinished_runs_across_midnight(spark):
    attempts = [
        attempt("hung", 0, 2, task_id="land_files"),
        attempt("hung", 0, None, "running"),
        attempt("hung", 15, 20),
        attempt("slow", 0, 18),
        attempt("slow", 15, None, "running"),
        attempt("retried", 0, None, "running"),
        attempt("retried", 0, 15, try_number=2),
        attempt("retried", 15, 20),
        attempt("unlogged end", 0, None),
        attempt("unlogged end", 15, 20),
    ]
    expected = [
        ("hung", at(15), at(15), at(20), None, None, True),
        ("slow", at(15), at(15), None, at(18), 180.0, False),
    ]
    assert_rows(
        find_overlapping_runs(make_df(spark, "task_runs", attempts * 2)), expected
    )


def test_message_parts_list_every_path_once(spark):
    paths = [f"raw/large/{i}.csv" for i in range(500)] + ["raw/small/a.csv"]
    listing = make_df(spark, "stored_files", [{"file_path": path} for path in paths])
    parts = build_raw_folder_message_parts(listing, paths_per_part=100).collect()

    part_paths = [
        part.message.removeprefix(FILES_LOADED).split(FILE_SEPARATOR) for part in parts
    ]
    assert (
        sorted(sum(part_paths, [])) == sorted(paths) and max(map(len, part_paths)) < 150
    )
    expected = [("raw/large", number, 5) for number in range(1, 6)] + [
        ("raw/small", 1, 1)
    ]
    assert sorted(part[:3] for part in parts) == expected
