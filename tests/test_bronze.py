"""Tests for loading raw files into bronze. The malformed files are synthetic test data."""

import gzip
import json
from collections import Counter
from datetime import date, datetime

import pytest

from cohortlake.plans.bronze import (
    LoadOutcome,
    catalog_table_name,
    land_and_load,
    load_raw_folder,
    overwrite_bronze_table,
    quarantine_folder,
    raw_to_bronze,
    table_folder,
)
from cohortlake.plans.landing import land_files
from cohortlake.plans.layout import DatasetLayout
from cohortlake.plans.typed_bronze import DECLARED_FILES
from cohortlake.sources.catalog import qualified_name
from cohortlake.sources.source_files import read_source
from tests.awkward_tables import MALFORMED_JSON
from tests.support import assert_rows, collect_multiset, read_rows, make_source_tables


class LakeHarness:
    """Test harness that writes files to a raw folder and loads them into bronze."""

    def __init__(self, spark, root):
        self.spark = spark
        self.raw = root / "raw"
        self.bronze = root / root.name
        self.raw.mkdir()

    def load(self, files, **options):
        for name, content in files.items():
            (self.raw / name).write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
        results = load_raw_folder(
            self.spark, str(self.raw), str(self.bronze), **options
        )
        return {result.file_name: result for result in results}

    def table(self, name):
        catalog_df = self.spark.table(catalog_table_name(str(self.bronze), name))
        parquet_df = self.spark.read.parquet(table_folder(str(self.bronze), name))
        assert (
            catalog_df.dtypes == parquet_df.dtypes
            and catalog_df.count() == parquet_df.count()
        )
        return catalog_df

    def status(self):
        return json.loads((self.bronze / "_status.json").read_text())


@pytest.fixture
def lake(spark, tmp_path):
    return LakeHarness(spark, tmp_path)


def expected_report(data_dir):
    files = read_rows(data_dir, "raw_files")
    records = read_rows(data_dir, "raw_records")
    files_per_table = Counter(
        (file["dataset"], file["file_name"].split(".")[0].lower()) for file in files
    )
    for file in files:
        record_texts = [
            row["record_text"] for row in records if row["file_id"] == file["file_id"]
        ]
        content = "\n".join([file["header_line"] or "", *record_texts])
        line_count = sum(bool(line.strip(" ")) for line in content.split("\n"))
        table_name = file["file_name"].split(".")[0]
        if file["file_format"] not in ("csv", "json"):
            result = "unknown_format", None
        elif files_per_table[file["dataset"], table_name.lower()] > 1:
            result = "name_collision", None
        elif not line_count:
            result = "empty_file", None
        else:
            result = "loaded", line_count - (file["file_format"] == "csv")
        yield file["dataset"], file["file_name"], table_name, *result


def test_load_report_matches_source_line_counts(spark, data_dir):
    assert_rows(
        raw_to_bronze(spark, data_dir).drop("message"), list(expected_report(data_dir))
    )


def test_csv_schema_is_inferred_without_shifting_timestamps(lake):
    lake.load(
        {"t.csv": "n,venue.city,a b,day,at\n1,x,2.5,2020-02-29,2022-03-13 02:30:00\n"}
    )
    df = lake.table("t")
    assert df.columns == ["n", "venue.city", "a b", "day", "at"]
    assert_rows(df, [(1, "x", 2.5, date(2020, 2, 29), datetime(2022, 3, 13, 2, 30))])


def test_every_non_blank_csv_line_is_a_row(lake):
    report = lake.load(
        {
            "ragged.csv": "\n  \na,b\n1\n\n  \n1,2,3\n1,2,3\n",
            "repeated.csv": "a,a,A\n1,2,3\na,a,A\n",
            "header.csv": "a,b\n",
            "broken.csv": 'id,text\n1,"a\nb"\n2,c\n',
            "windows.csv": "\ufeffa,b\r\n1,2\r\n",
        }
    )
    assert_rows(lake.table("ragged"), [(1, None), (1, 2), (1, 2)])
    assert lake.table("repeated").columns == ["a0", "a1", "A2"]
    assert lake.table("windows").dtypes == [("a", "int"), ("b", "int")]
    row_counts = {result.table_name: result.row_count for result in report.values()}
    assert row_counts == {
        "ragged": 3,
        "repeated": 2,
        "header": 0,
        "broken": 3,
        "windows": 1,
    }
    assert lake.status()["status"] is True


def test_every_non_blank_json_line_is_a_row(lake):
    report = lake.load(
        {
            "broken.json": "\n".join(MALFORMED_JSON),
            "keyless.json": "{}\n{}\n",
            "cased.json": '{"city": "a", "geo": {"X": 1, "x": 2}}\n{"City": "b"}\n',
        }
    )
    assert report["broken.json"].row_count == sum(
        bool(line.strip()) for line in MALFORMED_JSON
    )
    assert report["keyless.json"].row_count == 2
    mixed_case_df = lake.table("cased").select("City0", "city1", "geo.X0", "geo.x1")
    assert_rows(mixed_case_df, [(None, "a", 1, 2), ("b", None, None, None)])


def test_splits_lines_only_on_line_feeds_and_accepts_wide_rows(lake):
    wide_line = '4,"a\\"b"' + ",x" * 21_000
    lake.load(
        {
            "odd.csv": f'id,text\n1,"B\rC"\n2,D\rE\n\t\n\r\n3,F\r\n{wide_line}\n',
            "broad.csv": "".join(
                ",".join(map(str, range(i, i + 300))) + "\n" for i in (0, 1)
            ),
            "keys.json": '{"a":1,\r"b":{"c":1,"c":2.5}}\n\t\n{"a":1,"a":2}\n',
        }
    )
    expected = [
        (1, "B\rC"),
        (2, "D\rE"),
        (None, None),
        (None, None),
        (3, "F\r"),
        (4, 'a"b'),
    ]
    assert_rows(lake.table("odd"), expected)
    assert_rows(lake.table("broad"), [tuple(range(1, 301))])
    assert_rows(
        lake.table("keys").select("a", "b.c"), [(1, 2.5), (None, None), (2, None)]
    )


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_declared_files_preserve_embedded_carriage_returns(lake, end):
    lines = [
        '1,"B\rC"',
        "2,D\rE",
        "",
        "  ",
        "\t",
        "3",
        '4,"F"' + ",x" * 21_000,
        "5,",
        "",
    ]
    lake.load(
        {
            "members.csv": end.join(["member_id,city", *lines]),
            "groups.csv": end.join(["group_id,city", '6,"G\r\nH\nI"', *lines]),
        },
        declared=DECLARED_FILES,
    )
    expected = [(1, "B\rC"), (2, "D\rE"), (None, None), (3, None), (4, "F"), (5, None)]
    assert_rows(lake.table("members").select("member_id", "city"), expected)
    assert_rows(
        lake.table("groups").select("group_id", "city"), [*expected, (6, "G\r\nH\nI")]
    )


def test_datasets_that_share_a_folder_load_only_their_own_files(spark, tables):
    source_tables = make_source_tables(
        ("a/b_c", "s.csv", "csv", "a", ["1"]), ("a_b/c", "t.csv", "csv", "a", [])
    )
    expected = [
        ("a/b_c", "s.csv", "s", "loaded", 1),
        ("a_b/c", "t.csv", "t", "loaded", 0),
    ]
    assert_rows(raw_to_bronze(spark, tables(**source_tables)).drop("message"), expected)


def test_reports_hidden_files_and_ignores_marker_files(lake):
    names = ["_x.csv", ".y", "_SUCCESS", "._SUCCESS.crc", "_status.json"]
    report = lake.load(dict.fromkeys(names, "a\n1\n"))
    outcomes = {name: result.outcome for name, result in report.items()}
    assert outcomes == {"_x.csv": LoadOutcome.ERROR, ".y": LoadOutcome.UNKNOWN_FORMAT}
    assert lake.status()["status"] is False


def test_failed_reload_preserves_table_and_empty_reload_overwrites_it(spark, lake):
    lake.load({"t.csv": "id\n1\n"})
    failing_df = spark.range(40).selectExpr("IF(id < 39, id, raise_error('torn')) n")
    with pytest.raises(Exception, match="torn"):
        overwrite_bronze_table(failing_df, str(lake.bronze), "t")
    assert_rows(lake.table("t"), [(1,)])

    lake.load({"t.csv": "name\n"})
    assert lake.table("t").columns == ["name"] and lake.table("t").isEmpty()
    assert not [
        table for table in spark.catalog.listTables() if "cohortlake" in table.name
    ]


def test_rejected_files_write_nothing_and_do_not_block_other_files(lake):
    expected_outcomes = {
        "x.one.csv": LoadOutcome.NAME_COLLISION,
        "X.two.csv": LoadOutcome.NAME_COLLISION,
        "x.xml": LoadOutcome.UNKNOWN_FORMAT,
        "blank.csv": LoadOutcome.EMPTY_FILE,
        "zero.json": LoadOutcome.EMPTY_FILE,
        "damaged.gz": LoadOutcome.ERROR,
        "packed.gz": LoadOutcome.LOADED,
        "A\u00f1o [1].csv": LoadOutcome.LOADED,
    }
    contents = {
        "blank.csv": " \n\n",
        "zero.json": "",
        "packed.gz": gzip.compress(b"a\n1\n"),
    }
    files = {name: contents.get(name, "a\n1\n") for name in expected_outcomes}
    report = lake.load(files, formats={"damaged.gz": "csv", "packed.gz": "csv"})

    assert {
        name: result.outcome for name, result in report.items()
    } == expected_outcomes
    assert len(list(lake.bronze.glob("[!_.]*"))) == 2
    assert_rows(lake.table("A\u00f1o [1]"), [(1,)])
    assert lake.status()["status"] is False and "damaged.gz" in lake.status()["message"]


def test_empty_table_name_does_not_overwrite_bronze_folder(spark, tables):
    source_tables = make_source_tables(
        *(("o/n", name, "csv", "a", ["1"]) for name in (".csv", "t.csv"))
    )
    report_df = raw_to_bronze(spark, tables(**source_tables)).select(
        "table_name", "outcome", "row_count"
    )
    assert_rows(report_df, [("", "loaded", 1), ("t", "loaded", 1)])
    unnamed_df = spark.table(qualified_name("bronze_o_n_scratch", "."))
    assert_rows(unnamed_df, [(1,)])
    assert_rows(spark.table("bronze_o_n_scratch.t"), [(1,)])


def test_query_does_not_modify_live_tables(spark, tables, tmp_path):
    live_source = read_source(
        spark, tables(**make_source_tables(("o/n", "t.csv", "csv", "a", ["1"])))
    )
    land_and_load(live_source, str(tmp_path / "live"))
    raw_to_bronze(
        spark, tables(**make_source_tables(("o/n", "t.csv", "csv", "a", ["2"])))
    )
    assert_rows(spark.table("bronze_o_n.t"), [(1,)])


def test_reload_overwrites_data_and_schema(lake):
    lake.load({"t.csv": "id,mode\nx,open\n"})
    assert_rows(lake.table("t"), [("x", "open")])
    lake.load({"t.csv": "id,rating\n5000000000,4.5\n"})
    assert lake.table("t").dtypes == [("id", "bigint"), ("rating", "double")]
    assert_rows(lake.table("t"), [(5_000_000_000, 4.5)])


def test_validates_paths_before_loading(spark, tmp_path):
    with pytest.raises(ValueError, match="raw folder"):
        load_raw_folder(spark, str(tmp_path), f"{tmp_path}/")
    with pytest.raises(FileNotFoundError):
        load_raw_folder(spark, str(tmp_path / "absent"), str(tmp_path / "bronze"))


def test_declared_csv_preserves_unparseable_values_and_extra_columns(lake):
    content = (
        "joined,City,member_id,city,bio\nsoon,B,1,01,hi\n2020-01-01 00:00:00,,n/a\n"
    )
    report = lake.load(
        {"members.csv": content, "members.old.csv": "a\n"}, declared=DECLARED_FILES
    )

    columns = ("member_id", "group_id", "city", "joined", "City1", "bio", "_unreadable")
    assert [tuple(row) for row in lake.table("members").select(*columns).collect()] == [
        (1, None, "01", None, "B", "hi", {"joined": "soon"}),
        (None, None, None, datetime(2020, 1, 1), None, None, {"member_id": "n/a"}),
    ]
    assert report["members.old.csv"].outcome is LoadOutcome.NAME_COLLISION
    report_entry = json.loads(
        (lake.bronze / "_load_report.json").read_text().splitlines()[0]
    )
    assert +Counter(report_entry["unreadable"]) == {"member_id": 1, "joined": 1}


def test_declared_json_quarantines_malformed_lines_unchanged(spark, lake):
    content = "\n".join(['{"member_id": "1"}', *MALFORMED_JSON])
    lake.load({"members.json": content}, declared=DECLARED_FILES)
    assert_rows(lake.table("members").select("member_id", "city"), [(1, None)])
    quarantined_df = spark.read.parquet(quarantine_folder(str(lake.bronze), "members"))
    assert_rows(quarantined_df, [(line,) for line in MALFORMED_JSON if line.strip()])


def test_load_result_is_independent_of_part_file_count(spark, tables, tmp_path):
    group_records = [f'{i},"line\n\n  \n{i},\\"x\\""' for i in range(60)]
    source_tables = make_source_tables(
        ("o/n", "groups.csv", "csv", "group_id,description", group_records),
        ("o/n", "headerless.csv", "csv", None, ["", "id", *map(str, range(300))]),
    )
    source = read_source(spark, tables(**source_tables))
    results = []
    for num_tasks in (30, 1):
        layout = DatasetLayout(str(tmp_path / str(num_tasks)), "o/n")
        land_files(source, layout.root, num_tasks)
        load_raw_folder(spark, layout.raw, layout.bronze, declared=DECLARED_FILES)
        groups_df = spark.table("bronze_o_n.groups").select("group_id", "description")
        results.append(
            (
                collect_multiset(groups_df),
                collect_multiset(spark.table("bronze_o_n.headerless")),
            )
        )

    assert results[0] == results[1]
    assert results[0][0] == Counter((i, f'line\n\n  \n{i},"x"') for i in range(60))
    assert results[0][1] == Counter(zip(range(300)))
