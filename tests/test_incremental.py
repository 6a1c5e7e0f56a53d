"""Tests for incremental refresh, which reloads only changed files."""

from dataclasses import replace
from datetime import datetime
from itertools import count

import pytest

from cohortlake.cli import main
from cohortlake.plans import refresh
from cohortlake.plans.bronze import catalog_table_name, table_folder
from cohortlake.plans.incremental import refresh_incrementally
from cohortlake.plans.layout import DatasetLayout
from cohortlake.plans.manifest import FileState, Manifest
from cohortlake.plans.serving import SERVING_BY_CITY
from cohortlake.plans.steps import RetryPolicy
from cohortlake.sources import catalog, storage
from cohortlake.sources.fingerprints import compute_file_fingerprints
from cohortlake.sources.source_files import read_source
from tests.support import assert_rows, list_data_files, make_source_tables, write_tables

DATASET = "changing/files"


def csv(name, *records, header="n"):
    return DATASET, name, "csv", header, records


def members(*member_ids):
    records = (f"{member_id},A,2020-01-01 00:00:00" for member_id in member_ids)
    return csv("members.csv", *records, header="member_id,city,joined")


@pytest.fixture
def layout(spark, tmp_path):
    layout = DatasetLayout(str(tmp_path / "lake"), DATASET)
    spark.sql(
        f"DROP NAMESPACE IF EXISTS {catalog.get_namespace('bronze', layout.bronze)} CASCADE"
    )
    return layout


@pytest.fixture
def deliver(spark, layout, tmp_path):
    """Provide a function that runs an incremental refresh from files and returns its report."""
    run_ids = count()

    def run_refresh(*files, date=None):
        data_dir = write_tables(
            tmp_path / f"delivery{next(run_ids)}", **make_source_tables(*files)
        )
        source = read_source(spark, data_dir)
        retry = RetryPolicy(retries=0)
        return refresh_incrementally(
            source, layout.root, date, retry, datasets=[DATASET]
        )[DATASET]

    return run_refresh


def fail(*_):
    raise OSError("the storage is full")


def check_table_exists(spark, layout, table):
    """Return whether a bronze table exists in the catalog and in storage, as a pair."""
    in_catalog = spark.catalog.tableExists(catalog_table_name(layout.bronze, table))
    return in_catalog, storage.exists(spark, table_folder(layout.bronze, table))


def read_city_serving_table(spark, layout):
    return spark.table(SERVING_BY_CITY.catalog_name(layout.silver))


def test_fingerprints_match_only_for_identical_bytes(spark, tables):
    numbers = [str(n) for n in range(300)]
    contents = [
        ("h", ["a", "b"]),
        ("h", ["a\nb"]),
        (None, ["h", "a", "b"]),
        ("h", ["b", "a"]),
        ("h", ["a", "b", ""]),
        ("h", ["ab"]),
        (None, []),
        (None, [""]),
        ("", []),
        ("h", numbers),
        ("h", ["\n".join(numbers)]),
        ("h", numbers[150:] + numbers[:150]),
    ]
    files = (
        csv(f"{i}.csv", *rows, header=header)
        for i, (header, rows) in enumerate(contents)
    )
    source = read_source(spark, tables(**make_source_tables(*files)))
    texts = [
        "".join(f"{s}\n" for s in (header, *rows) if s is not None)
        for header, rows in contents
    ]

    fingerprints = list(compute_file_fingerprints(source, tasks=7).values())
    assert list(map(fingerprints.index, fingerprints)) == list(map(texts.index, texts))
    assert list(compute_file_fingerprints(source, tasks=1).values()) == fingerprints


def test_files_with_same_target_table_are_outdated_together():
    state = FileState("1:1", "csv", is_settled=True)
    manifest = Manifest(dict.fromkeys(["a.csv", "b.csv", "c.csv", "d.csv"], state))
    manifest.files["d.csv"] = replace(state, is_settled=False)
    incoming = {
        **manifest.files,
        "A.2.csv": state,
        "c.csv": replace(state, file_format="json"),
    }
    assert manifest.outdated(incoming) == {"a.csv", "A.2.csv", "c.csv", "d.csv"}


def test_loads_only_changed_files_and_drops_tables_of_removed_files(
    spark, layout, deliver
):
    deliver(members(1, 2), csv("order.csv", "1", "2"), csv("gone.csv", "1"))
    unchanged = list_data_files(
        table_folder(layout.bronze, "members")
    ) | list_data_files(layout.silver)

    second_batch = members(1, 2), csv("order.csv", "2", "1"), csv("new.csv", "3")
    assert deliver(*second_batch).changes == {
        "gone.csv": "withdrawn",
        "members.csv": "unchanged",
        "new.csv": "added",
        "order.csv": "changed",
    }
    assert check_table_exists(spark, layout, "gone") == (False, False)
    assert_rows(spark.table(catalog_table_name(layout.bronze, "new")), [(3,)])
    assert_rows(read_city_serving_table(spark, layout), [("A", 2020, 2)])
    stored_files = list_data_files(layout.root)
    assert unchanged.items() <= stored_files.items()
    assert list_data_files(layout.silver).keys() <= unchanged.keys()

    assert set(deliver(*second_batch).changes.values()) == {"unchanged"}
    assert list_data_files(layout.root) == stored_files


def test_table_name_collisions_are_reevaluated_for_unchanged_files(
    spark, layout, deliver
):
    deliver(csv("t.csv", "1"), csv("emptied.csv", "1"))
    deliver(
        csv("t.csv", "1"), csv("T.2.csv", "2"), csv("emptied.csv", " ", header=None)
    )
    assert (
        check_table_exists(spark, layout, "t")
        == check_table_exists(spark, layout, "emptied")
        == (False, False)
    )

    assert deliver(csv("T.2.csv", "2")).changes["T.2.csv"] == "unchanged"
    assert_rows(spark.table(catalog_table_name(layout.bronze, "T")), [(2,)])
    assert deliver().files == {} and check_table_exists(spark, layout, "T") == (
        False,
        False,
    )


def test_table_with_empty_name_is_overwritten_and_dropped_in_isolation(
    spark, layout, deliver
):
    for value in (1, 2):
        deliver(csv(".csv", str(value)), csv("t.csv", "7"))
        assert_rows(spark.table(catalog_table_name(layout.bronze, "")), [(value,)])
    deliver(csv("t.csv", "7"))
    assert check_table_exists(spark, layout, "") == (False, False)
    assert_rows(spark.table(catalog_table_name(layout.bronze, "t")), [(7,)])


@pytest.mark.parametrize(
    "fault", [(catalog, "overwrite_folder"), (refresh, "write_release")]
)
def test_next_run_recovers_from_failed_run(spark, layout, deliver, monkeypatch, fault):
    deliver(members(1))
    with monkeypatch.context() as patched:
        patched.setattr(*fault, fail)
        assert deliver(members(1, 2)).result.failure
    assert_rows(read_city_serving_table(spark, layout), [("A", 2020, 1)])

    deliver(members(1, 2)).result.raise_failure()
    assert_rows(read_city_serving_table(spark, layout), [("A", 2020, 2)])


def test_resumed_run_loads_latest_source_data(spark, layout, deliver, monkeypatch):
    execution_date = datetime(2023, 1, 1)
    with monkeypatch.context() as patched:
        patched.setattr(catalog, "overwrite_folder", fail)
        assert deliver(members(1), date=execution_date).result.failure
    deliver(members(1, 2), date=execution_date).result.raise_failure()
    assert_rows(read_city_serving_table(spark, layout), [("A", 2020, 2)])


def test_missing_members_file_fails_run_and_preserves_counts(spark, layout, deliver):
    # The second line is intentionally truncated.
    lines = [
        '{"member_id": 1, "city": "A", "joined": "2020-01-01 00:00:00"}',
        '{"member_id": 2',
    ]
    first_report = deliver((DATASET, "members.json", "json", None, lines))
    assert first_report.files["members.json"].row_count == 2
    assert isinstance(deliver().result.failure.error, refresh.NoMembersError)
    assert_rows(read_city_serving_table(spark, layout), [("A", 2020, 1)])


def test_update_command_prints_change_status(spark, layout, tables, capsys):
    data_dir = tables(**make_source_tables(csv("t.csv", "1")))
    for change in ("added", "unchanged"):
        main(
            f"update --tables {data_dir} --dataset {DATASET} --root {layout.root}".split()
        )
        assert capsys.readouterr().out == f"t.csv: {change}\n"
