"""Tests for loading all files in a raw folder with a single declared format."""

import gzip
import json
from pathlib import Path

from cohortlake.plans.bronze import catalog_table_name, load_raw_folder_with_format
from cohortlake.plans.landing import land_files
from cohortlake.plans.layout import DatasetLayout
from cohortlake.plans.status import STATUS_FILE
from cohortlake.sources.source_files import read_source
from tests.support import assert_rows, list_data_files, make_source_tables


def status(bronze_dir):
    return json.loads((Path(bronze_dir) / STATUS_FILE).read_text())["status"]


def test_gzipped_part_files_load_as_one_table(spark, tables, tmp_path):
    file_spec = (
        "packed/files",
        "t.json.gz",
        "csv",
        "n,word",
        [f"{n},w{n}" for n in range(90)],
    )
    layout = DatasetLayout(str(tmp_path), "packed/files")
    source = read_source(spark, tables(**make_source_tables(file_spec)))
    land_files(source, layout.root, tasks=3, compression="gzip")
    parts = [gzip.decompress(path.read_bytes()) for path in list_data_files(layout.raw)]
    assert len(parts) == 3 and all(part.startswith(b"n,word\n") for part in parts)

    load_raw_folder_with_format(spark, layout.raw, layout.bronze)
    assert_rows(
        spark.table(catalog_table_name(layout.bronze, "t")),
        [(n, f"w{n}") for n in range(90)],
    )
    assert status(layout.bronze)


def test_extension_is_ignored_and_rejected_files_create_no_table(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    bronze_dir = tmp_path / "declared"
    raw_dir.mkdir()
    for name in ("a.csv", "b.1.txt", "B.2.txt"):
        (raw_dir / name).write_text('{"n": 1}\n')
    (raw_dir / "blank.gz").write_bytes(gzip.compress(b"  \n\n"))

    results = load_raw_folder_with_format(spark, str(raw_dir), str(bronze_dir), "json")
    expected = {
        "a": "loaded",
        "b": "name_collision",
        "B": "name_collision",
        "blank": "empty_file",
    }
    assert {result.table_name: result.outcome for result in results} == expected
    assert_rows(
        spark.table(catalog_table_name(str(bronze_dir), "a")).select("n"), [(1,)]
    )
    assert {path.parent.name for path in list_data_files(bronze_dir)} == {
        "a"
    } and not status(bronze_dir)
