"""Tests that export/import round trips are lossless."""

import itertools
from datetime import datetime

import pytest

from cohortlake.plans.exports import (
    EXPORTERS,
    IMPORTERS,
    csv_bronze_roundtrip,
    json_bronze_roundtrip,
)
from cohortlake.sources.exchange_files import export_csv, import_csv
from cohortlake.sources.metadata import metadata_frame
from cohortlake.sources.tables import read_table
from tests.support import collect_multiset, to_tuples


@pytest.mark.parametrize(
    ("query", "table"),
    [(csv_bronze_roundtrip, "members"), (json_bronze_roundtrip, "interest_groups")],
)
def test_roundtrip_preserves_schema_and_rows(spark, data_dir, query, table):
    original_df = read_table(spark, data_dir, table)
    reloaded_df = query(spark, data_dir)
    assert reloaded_df.dtypes == original_df.dtypes
    expected, actual = (
        sorted(to_tuples(df.toArrow()), key=repr) for df in (original_df, reloaded_df)
    )
    assert actual == expected


@pytest.mark.parametrize("file_format", EXPORTERS)
def test_roundtrip_preserves_special_characters(spark, tmp_path, file_format):
    special_chars = ['"', "\\", ",", "\n", "\r", " ", "\t", "#", "\x00", "\ufeff", "a"]
    texts = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product(special_chars, repeat=n)
    ]
    df = metadata_frame(
        spark, zip([*texts, None], [*texts, None]), "first string, last string"
    )

    EXPORTERS[file_format](df, str(tmp_path))
    assert collect_multiset(
        IMPORTERS[file_format](spark, str(tmp_path), df.schema)
    ) == collect_multiset(df)


@pytest.mark.parametrize("file_format", EXPORTERS)
def test_roundtrip_preserves_extreme_numbers_and_timestamps(
    spark, tmp_path, file_format
):
    values = [
        (-(2**63), float("nan"), datetime.min),
        (2**63 - 1, 5e-324, datetime.max),
        (0, -0.0, datetime(1582, 10, 10)),
    ]
    df = metadata_frame(spark, values, "id bigint, number double, time timestamp_ntz")

    EXPORTERS[file_format](df, str(tmp_path))
    reloaded = to_tuples(
        IMPORTERS[file_format](spark, str(tmp_path), df.schema).toArrow()
    )
    assert sorted(map(repr, reloaded)) == sorted(map(repr, values))


def test_csv_import_fails_on_malformed_record(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text("a,b\n1,x\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        import_csv(spark, str(tmp_path), "a int, b int").collect()


def test_csv_export_rejects_single_column_table(spark, tmp_path):
    with pytest.raises(ValueError, match="one-column"):
        export_csv(spark.range(1), str(tmp_path))
