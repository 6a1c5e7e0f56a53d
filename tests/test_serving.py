"""Tests that serving tables read exactly the current data files with their declared schemas."""

import shutil
import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from cohortlake.plans.layout import DatasetLayout
from cohortlake.plans.releases import (
    publish_release,
    read_release,
    refresh_release,
    list_committed_releases,
    write_release,
)
from cohortlake.plans.serving import (
    SERVING_BY_CITY,
    SERVING_TABLES,
    publish_serving,
    read_serving_tables,
)
from cohortlake.plans.serving_check import validate_declared_schemas
from cohortlake.plans.silver import BY_CITY, SILVER_TABLES, compute_table_counts
from cohortlake.plans.steps import Run
from cohortlake.session import run_concurrently, temporary_settings
from cohortlake.sources.metadata import metadata_frame
from tests.support import assert_rows, list_data_files, make_df, make_member


@pytest.fixture
def layout(tmp_path):
    return DatasetLayout(str(tmp_path), tmp_path.name)


def make_cohort(spark, size):
    return make_df(spark, "members", [make_member(i, "A", 2020) for i in range(size)])


def write_silver(members, location):
    for table in SILVER_TABLES:
        table.overwrite(compute_table_counts(members, table), location)


def read_serving_counts(spark, location):
    return [row.member_count for row in read_serving_tables(spark, location).collect()]


def test_serving_tables_match_declared_schemas_and_are_populated(spark, tmp_path):
    write_silver(make_cohort(spark, 2), str(tmp_path))
    publish_serving(spark, str(tmp_path))
    for table in SERVING_TABLES:
        df = spark.table(table.catalog_name(str(tmp_path)))
        assert df.dtypes == list(table.columns.items())
        assert df.first()[table.count_column] == 2


def test_recursive_file_lookup_reads_only_data_files(spark, tmp_path):
    write_silver(make_cohort(spark, 2), str(tmp_path))
    table_dir = tmp_path / BY_CITY.name
    (data_file,) = list_data_files(table_dir)
    (table_dir / "a" / "b").mkdir(parents=True)
    for name in (
        "backup.parquet",
        "PART-1.parquet",
        "part-1.parquet.tmp",
        "a/b/part-1.parquet",
    ):
        shutil.copy(data_file, table_dir / name)

    publish_serving(spark, str(tmp_path))
    assert_rows(
        spark.table(SERVING_BY_CITY.catalog_name(str(tmp_path))), [("A", 2020, 2)] * 2
    )


def test_republishing_serves_latest_write_without_modifying_files(spark, tmp_path):
    for size in (1, 3):
        write_silver(make_cohort(spark, size), str(tmp_path))
        files = list_data_files(tmp_path)
        publish_serving(spark, str(tmp_path))
        publish_serving(spark, str(tmp_path))
        assert read_serving_counts(spark, str(tmp_path)) == [size] * 3
        assert list_data_files(tmp_path) == files


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_int32_count_overflow_raises(spark, tmp_path, ansi):
    BY_CITY.overwrite(
        metadata_frame(spark, [("A", 2020, 2**31)], BY_CITY.schema), str(tmp_path)
    )
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match="32 bits"):
            publish_serving(spark, str(tmp_path), [SERVING_BY_CITY])
            spark.table(SERVING_BY_CITY.catalog_name(str(tmp_path))).collect()


def test_publish_raises_on_missing_table_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=BY_CITY.name):
        publish_serving(spark, str(tmp_path))


def test_schema_validation_reports_every_mismatch(spark, tmp_path):
    df = metadata_frame(spark, [(1, "a"), (2, None)], "n bigint, `a.b` string")
    df.write.parquet(str(tmp_path / "stored"))
    (tmp_path / "hollow").mkdir()
    declared_schemas = {
        "stored": {"n": "int", "a.b": "string", "N": "int"},
        "hollow": {"n": "int"},
        "absent": {"n": "int"},
    }
    assert_rows(
        validate_declared_schemas(spark, str(tmp_path), declared_schemas),
        [
            ("stored", "n", "int", "bigint", "needs_cast", 2),
            ("stored", "a.b", "string", "string", "ok", 1),
            ("stored", "N", "int", None, "missing_column", 0),
            ("hollow", "n", "int", None, "missing_folder", 0),
            ("absent", "n", "int", None, "missing_folder", 0),
        ],
    )


def test_slow_run_is_invisible_before_commit_and_does_not_replace_newer_release(
    spark, layout
):
    first_run, slow_run, next_run = (
        Run(layout, datetime(2023, 1, 1, 0, m)) for m in (0, 15, 30)
    )
    snapshot = read_release(
        spark, layout.silver, refresh_release(make_cohort(spark, 1), first_run)
    )

    uncommitted = write_release(make_cohort(spark, 2), slow_run)
    assert read_serving_counts(spark, layout.silver) == [1, 1, 1]
    latest = refresh_release(make_cohort(spark, 3), next_run)
    assert read_serving_counts(spark, layout.silver) == [3, 3, 3]
    assert publish_release(spark, layout.silver, uncommitted) == latest
    assert read_serving_counts(spark, layout.silver) == [3, 3, 3]
    assert [row.member_count for row in snapshot.collect()] == [1, 1, 1]


def test_initial_releases_can_be_published_concurrently(spark, layout):
    runs = {day: Run(layout, datetime(2023, 1, day)) for day in (2, 4, 1, 3)}
    staged = [write_release(make_cohort(spark, day), run) for day, run in runs.items()]
    run_concurrently(
        spark, lambda release: publish_release(spark, layout.silver, release), staged
    )
    assert read_serving_counts(spark, layout.silver) == [4, 4, 4]


def test_query_spanning_two_releases_is_retried(spark, layout, monkeypatch):
    refresh_release(make_cohort(spark, 1), Run(layout, datetime(2023, 1, 1)))
    stale = read_serving_tables(spark, layout.silver, SERVING_TABLES[:1])
    refresh_release(make_cohort(spark, 2), Run(layout, datetime(2023, 1, 2)))
    mixed = [stale.union(read_serving_tables(spark, layout.silver, SERVING_TABLES[1:]))]
    original_sql = spark.sql
    monkeypatch.setattr(
        spark, "sql", lambda query: mixed.pop() if mixed else original_sql(query)
    )
    assert read_serving_counts(spark, layout.silver) == [2, 2, 2]


def test_reader_sees_consistent_snapshots_during_concurrent_runs(spark, layout):
    refresh_release(make_cohort(spark, 1), Run(layout, datetime(2023, 1, 1)))
    finished = threading.Event()

    def poll_counts():
        snapshots = []
        while not finished.is_set():
            snapshots.append(read_serving_counts(spark, layout.silver))
        return snapshots

    def refresh(day):
        return refresh_release(
            make_cohort(spark, day), Run(layout, datetime(2023, 1, day))
        )

    with ThreadPoolExecutor(4) as pool:
        reader = pool.submit(poll_counts)
        try:
            list(pool.map(refresh, [3, 2, 5, 4, 7, 6]))
        finally:
            finished.set()

    assert all(counts == counts[:1] * 3 and counts for counts in reader.result())
    assert read_serving_counts(spark, layout.silver) == [7, 7, 7]
    assert len(list_committed_releases(spark, layout.silver)) == 7
