"""Tests that source files are landed byte for byte, regardless of size or name."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import xxhash64

from cohortlake.plans import landing
from cohortlake.plans.landing import compute_landed_file_stats, land_files
from cohortlake.sources.scratch import materialize
from cohortlake.sources.source_files import Source, SourceFile, read_source
from tests.support import (
    assert_rows,
    track_scanned_rows,
    list_data_files,
    make_source_tables,
)

RECORDS = [f"{i},caf\u00e9" for i in range(300)] + [
    "",
    "",
    '1,"two\nlines"',
    "2,a\r",
] * 2
TEXT = "".join(f"{record}\n" for record in RECORDS).encode()


@pytest.fixture
def land(spark, tables, tmp_path):
    def run_landing(*files, **options):
        source = read_source(spark, tables(**make_source_tables(*files)))
        return land_files(source, str(tmp_path / "lake"), **options)

    return run_landing


def pieces(landed):
    return [path.read_bytes() for path in list_data_files(landed.path)]


def test_small_files_land_as_single_part(land, tmp_path):
    landed = land(
        ("o/n", "a.csv", "csv", "id,name", RECORDS),
        ("o/n", "b.xml", "xml", None, RECORDS),
        ("o/n", "header.csv", "csv", "id", []),
        ("p/n", "empty.csv", "csv", None, []),
    )
    assert [pieces(file) for file in landed] == [
        [b"id,name\n" + TEXT],
        [TEXT],
        [b"id\n"],
        [b""],
    ]
    assert Path(landed[0].path) == tmp_path / "lake" / "raw" / "o_n" / "file=a.csv"


def test_large_file_is_split_into_ordered_parts_with_repeated_header(spark, land):
    landed = land(
        ("o/n", "a.csv", "csv", "id,name", RECORDS),
        ("o/n", "b.json", "json", None, RECORDS),
        ("o/n", "headerless.csv", "csv", None, RECORDS),
        tasks=24,
    )
    csv_parts, json_parts, (first_part, *later_parts) = map(pieces, landed)

    assert len(csv_parts) > 4 and all(
        part.startswith(b"id,name\n") for part in csv_parts
    )
    assert b"".join(part.removeprefix(b"id,name\n") for part in csv_parts) == TEXT
    assert b"".join(json_parts) == TEXT
    first_line = TEXT.splitlines(keepends=True)[0]
    assert all(part.startswith(first_line) for part in later_parts)
    assert (
        first_part + b"".join(part.removeprefix(first_line) for part in later_parts)
        == TEXT
    )

    stats = (TEXT.count(b"\n"), len(TEXT))
    expected = [("o/n", file.file.file_name, "raw/o_n", *stats) for file in landed]
    assert_rows(compute_landed_file_stats(spark, landed), expected)


def test_files_sharing_a_task_keep_headers_regardless_of_name_order(land):
    landed = land(*(("o/n", name, "csv", name, RECORDS) for name in "dbcae"), tasks=12)
    for file in landed:
        header = f"{file.file.file_name}\n".encode()
        assert all(part.startswith(header) for part in pieces(file))
        assert b"".join(part.removeprefix(header) for part in pieces(file)) == TEXT


def test_landing_again_overwrites_only_target_file(land):
    _, other_file = land(
        ("o/n", "a.csv", "csv", "id", RECORDS),
        ("o/n", "b.csv", "csv", "id", ["1"]),
        tasks=8,
    )
    (overwritten_file,) = land(("o/n", "a.csv", "csv", "id", ["2"]))
    assert pieces(overwritten_file) == [b"id\n2\n"]
    assert pieces(other_file) == [b"id\n1\n"]


def test_empty_file_overwrites_previous_copy_regardless_of_name(land):
    name = "".join(map(chr, range(1, 128)))
    (non_empty,) = land(("o/n", name, "json", None, ["{}"]))
    assert pieces(non_empty) == [b"{}\n"]
    (empty,) = land(("o/n", name, "json", None, []))
    assert [path.read_bytes() for path in list_data_files(empty.raw_folder)] == [b""]


def test_leading_blank_parts_have_no_header(spark, land):
    landed = land(
        ("o/n", "a.csv", "csv", None, [*[""] * 40, "id", *["1"] * 40]), tasks=8
    )
    assert b"".join(pieces(landed[0])).startswith(b"\n" * 40 + b"id\n")
    assert_rows(
        compute_landed_file_stats(spark, landed), [("o/n", "a.csv", "raw/o_n", 81, 123)]
    )


def test_byte_order_mark_is_preserved_and_counted(spark, land):
    landed = land(
        ("o/n", "a", "csv", "\ufeffid", ["1"]), ("o/n", "b", "json", None, ["\ufeff{}"])
    )
    stats = compute_landed_file_stats(spark, landed).select(
        "file_name", "data_lines", "data_bytes"
    )
    assert_rows(stats, [("a", 1, 2), ("b", 1, 6)])


def test_special_names_do_not_allow_path_traversal(spark, land, tmp_path):
    names = [
        "..",
        "../up.csv",
        ".keep",
        "_x",
        "*.csv",
        "a:b {1}+%20.csv",
        "a\u00f1o 2021.csv",
    ]
    landed = land(*(("..", name, "csv", None, ["x"]) for name in names))

    assert {Path(file.path).resolve().parents[1] for file in landed} == {
        tmp_path / "lake" / "raw"
    }
    assert_rows(
        compute_landed_file_stats(spark, landed),
        [("..", name, "raw/..", 1, 2) for name in names],
    )


def test_scan_count_of_unordered_records_is_independent_of_dataset_count(
    spark, tables, tmp_path
):
    def count_scanned_rows(num_datasets):
        files = [
            (f"o/{i % num_datasets}", f"{i}.csv", "csv", None, RECORDS)
            for i in range(6)
        ]
        source = read_source(spark, tables(**make_source_tables(*files)))
        shuffled = materialize(source.all_records.orderBy(xxhash64("record_id")))
        records, counter = track_scanned_rows(shuffled)
        landed = land_files(
            replace(source, all_records=records), str(tmp_path / str(num_datasets))
        )
        assert [pieces(file) for file in landed] == [[TEXT]] * 6
        return counter.value

    assert count_scanned_rows(1) == count_scanned_rows(6) <= 3 * 6 * len(RECORDS)


def make_numbered_file(spark, id_expr, header="n"):
    """Build a single-file source of 30 records in three partitions, each with its ID as text."""
    columns = (
        f"{id_expr} AS record_id",
        "7L AS file_id",
        f"string({id_expr}) AS record_text",
    )
    records = spark.range(0, 30, 1, 3).selectExpr(*columns)
    return Source((SourceFile(7, "o/n", "a.csv", "csv", header),), records)


def lines(*values):
    return "".join(f"{value}\n" for value in values).encode()


@pytest.mark.parametrize("header", ["n", None])
def test_sorted_file_lands_without_shuffle_or_sort(
    spark, tmp_path, monkeypatch, header
):
    original_overwrite = landing.overwrite_folders
    plans = []

    def overwrite_spy(df, *args, **kwargs):
        plans.append(spark.sql("EXPLAIN SELECT * FROM {rows}", rows=df).first()[0])
        return original_overwrite(df, *args, **kwargs)

    monkeypatch.setattr(landing, "overwrite_folders", overwrite_spy)
    (landed,) = land_files(make_numbered_file(spark, "id", header), str(tmp_path))
    later_parts = [lines(header or 0, *range(start, start + 10)) for start in (10, 20)]
    assert pieces(landed) == [lines(*filter(None, [header]), *range(10)), *later_parts]
    assert "Range" in plans[0] and "Exchange" not in plans[0] and "Sort" not in plans[0]


@pytest.mark.parametrize("record_id", ["29 - id", "(id + 10) % 30", "id ^ 1"])
def test_out_of_order_records_are_sorted(spark, tmp_path, record_id):
    (landed,) = land_files(make_numbered_file(spark, record_id), str(tmp_path))
    assert pieces(landed) == [lines("n", *range(30))]


def test_order_change_during_landing_raises_and_keeps_previous_copy(
    spark, tmp_path, monkeypatch
):
    (landed,) = land_files(make_numbered_file(spark, "id"), str(tmp_path))
    original_parts = pieces(landed)
    monkeypatch.setattr(landing, "_ordered_firsts", lambda _: {0: 0, 1: 10, 2: 20})
    with pytest.raises(Exception, match="changed their order"):
        land_files(make_numbered_file(spark, "29 - id"), str(tmp_path))
    assert pieces(landed) == original_parts


def test_rejects_files_with_colliding_target_paths(land):
    with pytest.raises(ValueError, match="several source files"):
        land(
            ("a/b_c", "f.csv", "csv", "id", ["1"]),
            ("a_b/c", "f.csv", "csv", "id", ["2"]),
        )


def test_dataset_status_record_lists_landed_files(spark, land, tmp_path):
    files = [("o/n", "b"), ("o/n", "a"), ("p/n", "c")]
    b, a, _ = land(*((*file, "csv", "id", []) for file in files))
    assert json.loads((tmp_path / "lake/raw/o_n/_status.json").read_text()) == {
        "status": True,
        "message": f"Se han cargado Sactisfactoria mente los archivos: {a.path}, \n {b.path}",
        "notebook": "cohortlake.plans.landing",
        "job_id": spark.sparkContext.applicationId,
    }


def test_failure_is_raised_and_recorded(spark, tables, tmp_path):
    data_dir = tables(**make_source_tables(("o/n", "a.csv", "csv", "id", ["1"])))
    # Deliberately corrupted for the test.
    (Path(data_dir) / "raw_records.parquet").write_text("not a Parquet file")

    with pytest.raises(Exception, match="raw_records"):
        land_files(read_source(spark, data_dir), str(tmp_path))
    assert (
        json.loads((tmp_path / "raw/o_n/_status.json").read_text())["status"] is False
    )
