"""Tests for inferred JSON fields and sampled schemas against a full-scan reference."""

import json
from collections import defaultdict

from cohortlake.plans.quarantine import members_csv_quarantine
from cohortlake.reports.csv_schemas import csv_schema_inference
from cohortlake.reports.json_schemas import json_schema_inference
from cohortlake.reports.raw_profile import raw_record_profile
from cohortlake.reports.sampled_schemas import (
    infer_schemas_from_sample,
    sampled_schema_inference,
)
from cohortlake.sources.metadata import MAX_METADATA_ROWS
from cohortlake.sources.source_files import RawTables, read_raw_tables
from tests.support import (
    assert_rows,
    collect_multiset,
    track_scanned_rows,
    read_rows,
    make_source_tables,
)


def parse_object(text):
    try:
        value = json.loads(text)
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def infer_leaf_type(values):
    types = {type(value) for value in values}
    if types == {int} and all(-(2**63) <= value < 2**63 for value in values):
        return "bigint"
    if types and types <= {int, float}:
        return "double"
    return "boolean" if types == {bool} else "array" if types == {list} else "string"


def iter_leaf_fields(objects, prefix=""):
    fields = defaultdict(list)
    for obj in objects:
        for key, value in obj.items():
            fields[key] += [] if value is None else [value]
    for key, values in fields.items():
        if values and all(isinstance(value, dict) for value in values):
            yield from iter_leaf_fields(values, f"{prefix}{key}.")
        else:
            yield prefix + key, infer_leaf_type(values), len(values)


def expected_fields(data_dir):
    objects_by_file = defaultdict(list)
    for record in read_rows(data_dir, "raw_records"):
        objects_by_file[record["file_id"]].append(parse_object(record["record_text"]))
    return [
        (file["dataset"], file["file_name"], *leaf)
        for file in read_rows(data_dir, "raw_files")
        if file["file_format"] == "json"
        for leaf in iter_leaf_fields(objects_by_file[file["file_id"]])
    ]


def test_json_fields_match_reference_implementation(spark, data_dir):
    assert_rows(json_schema_inference(spark, data_dir), expected_fields(data_dir))


def test_infers_nested_and_mixed_type_json_fields(spark, tables):
    records = [
        '{"a": {"b": {"c": {"d": {"whole": 1, "real": 2.0, "huge": 1e999}}}}, "hollow": {}}',
        '{"a": null, "mixed": {"hidden": 1}, "never": null, "list": [], "": {"": true}}',
        '{"mixed": 1, "list": [{"x": 1}], "wide": 9223372036854775808, "A": 1}',
    ]
    data_dir = tables(
        **make_source_tables(("o/n", "t.json", "json", None, records * 2))
    )
    expected = expected_fields(data_dir)
    assert ("o/n", "t.json", "a.b.c.d.real", "double", 2) in expected
    assert_rows(json_schema_inference(spark, data_dir), expected)


def test_dotted_and_duplicate_keys_produce_one_row_per_path(spark, tables):
    records = ['{"a.b": 1, "a": {"b": "t"}}', '{"a.b": 2, "z": "x", "z": 1}']
    records.append('{"n": ' + "9" * 1200 + "}")
    data_dir = tables(**make_source_tables(("o/n", "t.json", "json", None, records)))
    inferred = json_schema_inference(spark, data_dir).drop("dataset", "file_name")
    assert_rows(
        inferred, [("a.b", "string", 2), ("z", "bigint", 1), ("n", "double", 1)]
    )


def test_infers_csv_types_for_boundary_values(spark, tables):
    cases = {
        "int": [
            "999999999",
            "2147483647",
            "-2147483648",
            "00000000000000000000007",
            "+1",
        ],
        "bigint": ["2147483648", "-2147483649", "9223372036854775807"],
        "double": ["9223372036854775808", "1.", "-.5", "1e5"],
        "date": ["2020-02-29"],
        "timestamp": ["2020-02-29 23:59:59"],
        "boolean": ["tRuE", "FALSE"],
        "string": [
            "falser",
            "yes",
            "NaN",
            " 1",
            "-",
            "1d",
            "2019-02-29",
            "\u0667",
            "\u00e9",
        ],
    }
    header = ",".join(
        f"{dtype}_{i}" for dtype in cases for i in range(len(cases[dtype]))
    )
    record = ",".join(value for values in cases.values() for value in values)
    data_dir = tables(**make_source_tables(("o/n", "t.csv", "csv", header, [record])))
    inferred = csv_schema_inference(spark, data_dir).select("column_name", "data_type")
    assert_rows(
        inferred, [(name, name.partition("_")[0]) for name in header.split(",")]
    )


def test_small_files_are_not_sampled(spark, data_dir):
    exact = csv_schema_inference(spark, data_dir).drop("ordinal")
    exact = exact.union(json_schema_inference(spark, data_dir))
    sampled = sampled_schema_inference(spark, data_dir).where("misfit_share_bound = 0")
    assert collect_multiset(sampled.select(*sampled.columns[:5])) == collect_multiset(
        exact
    )


def test_sample_is_drawn_from_entire_file(spark, tables):
    size = 20_000
    values = [i if i < 0.95 * size else "many" for i in range(size)]
    files = make_source_tables(
        (
            "o/n",
            "t.csv",
            "csv",
            "id,late",
            [f"{i},{value}" for i, value in enumerate(values)],
        ),
        (
            "o/n",
            "t.json",
            "json",
            None,
            [json.dumps({"id": 1, "late": value}) for value in values],
        ),
    )
    inferred = sampled_schema_inference(
        spark, tables(**files), records_per_file=500
    ).collect()

    assert {(row.file_name, row.column_name): row.data_type for row in inferred} == {
        ("t.csv", "id"): "int",
        ("t.csv", "late"): "string",
        ("t.json", "id"): "bigint",
        ("t.json", "late"): "string",
    }
    assert all(
        400 < row.sampled_values < 600 and row.file_records == size for row in inferred
    )
    assert all(
        0 < row.misfit_share_bound < 0.01 for row in inferred if row.column_name == "id"
    )


def test_columns_missing_from_sample_have_nonzero_error_bounds(spark, tables):
    files = make_source_tables(
        ("o/n", "t.csv", "csv", "name,sparse", ["a,"] * 5000 + ["a,7"]),
        ("o/n", "t.json", "json", None, ['{"name": "a"}'] * 5000 + ['{"rare": 7}']),
    )
    source = read_raw_tables(spark, tables(**files))
    records, counter = track_scanned_rows(source.all_records)
    inferred = infer_schemas_from_sample(
        RawTables(source.manifest, records), 50
    ).selectExpr(
        "file_name", "column_name", "misfit_share_bound > 0", "unlisted_share_bound > 0"
    )
    csv_rows = [("t.csv", "name", False, False), ("t.csv", "sparse", True, False)]
    assert_rows(inferred, [*csv_rows, ("t.json", "name", False, True)])
    # One scan counts the records without reading their text; the other draws the sample.
    assert counter.value == 2 * len(files["raw_records"])


def test_handles_manifest_too_large_to_collect(spark, tables):
    files = [("o/n", f"{i}.xml", "xml", None, []) for i in range(MAX_METADATA_ROWS)]
    data_dir = tables(
        **make_source_tables(*files, ("o/n", "members.csv", "csv", "member_id", ["x"]))
    )
    queries = (csv_schema_inference, sampled_schema_inference, members_csv_quarantine)
    assert [query(spark, data_dir).count() for query in queries] == [1, 1, 1]
    assert raw_record_profile(spark, data_dir).count() == MAX_METADATA_ROWS + 1
