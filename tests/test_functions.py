"""Edge-case tests for column expressions. The malformed inputs are synthetic test data."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from cohortlake.functions.clock import (
    format_local_time,
    count_refresh_boundaries,
    seconds_between,
)
from cohortlake.functions.csv_fields import header_names
from cohortlake.functions.json_fields import parse_objects
from cohortlake.functions.paths import before_first_dot, is_data_file, parent
from cohortlake.functions.values import parse_value, spelling_key
from cohortlake.sources.metadata import metadata_frame
from tests.awkward_tables import MALFORMED_JSON


def assert_maps(spark, column_fn, expected):
    input_df = metadata_frame(spark, zip(expected), "text string")
    assert dict(input_df.select("text", column_fn(col("text"))).collect()) == expected


def test_integer_parsing_rejects_partial_matches_and_overflow(spark):
    invalid = dict.fromkeys(
        [" 7", "7\n", "7.0", "1e3", "", "-", "\u0667", "2147483648", None]
    )
    expected = {"007": 7, "+7": 7, "-2147483648": -(2**31), **invalid}
    assert_maps(spark, lambda text: parse_value(text, "int"), expected)


def test_timestamp_parsing_requires_valid_value_and_exact_format(spark):
    invalid = [
        "2019-02-29 00:00:00",
        "2019-01-01 24:00:00",
        "2019-1-1 0:0:0",
        "2019-01-01",
    ]
    invalid += ["2019-01-01 00:00:60", "2019-01-01 00:00:00.5", " 2019-01-01 00:00:00"]
    expected = {
        "2019-03-10 02:30:00": datetime(2019, 3, 10, 2, 30),
        **dict.fromkeys(invalid),
    }
    assert_maps(spark, lambda text: parse_value(text, "timestamp_ntz"), expected)


def test_spelling_key_normalizes_case_whitespace_and_unicode_but_preserves_accents(
    spark,
):
    expected = {
        " CAFE\u0301\t\r\n Town ": "caf\u00e9 town",
        "cafe town": "cafe town",
        "a\u00a0b": "a\u00a0b",
        "\u212b": "\u00e5",
        " \t": None,
        None: None,
    }
    assert_maps(spark, spelling_key, expected)


def test_csv_records_split_at_commas_outside_quotes(spark):
    expected = {
        "": [""],
        ",": ["", ""],
        ' a ,"b,c",""': [" a ", "b,c", ""],
        r'"say \"hi\"","ends in \\",\o/': ['say "hi"', "ends in \\", "\\o/"],
        r'"keeps \n",5"': ["keeps \\n", '5"'],
        'a,"open,to\nthe end': ["a", "open,to\nthe end"],
        '"' + '\\",' * 200_000 + '",z': ['",' * 200_000, "z"],
    }
    assert_maps(spark, header_names, expected)


def test_is_complete_requires_single_valid_json_object(spark):
    valid = ["{}", ' {"a": {"b": [1]}}\r', '{"a": "]"}', '{"a": 1, "a": 2}']
    malformed = [
        "{1: 2}",
        '{"a": 1.}',
        '{"a": -}',
        '{"a": NaN}',
        r'{"a": "\x"}',
        '{"a": "\t"}',
    ]
    malformed += [
        '{"a": 1,}',
        '{"a": {"b": 01}}',
        '{},{"end":""}]}',
        '{"a": "' + '\\"' * 99_999 + "}",
    ]
    input_df = metadata_frame(
        spark, zip([*valid, *malformed, *MALFORMED_JSON, None]), "text string"
    )
    parsed_df, record = parse_objects(input_df, "text")
    assert [row.text for row in parsed_df.where(record.is_complete).collect()] == valid


def test_json_accessors_return_null_for_incompatible_types(spark):
    text = '{"n": 5, "quoted": "5", "real": 5.0, "flag": true, "word": "true", "none": null}'
    parsed_df, record = parse_objects(
        metadata_frame(spark, [(text,)], "text string"), "text"
    )

    def extract_fields(accessor):
        paths = ("n", "quoted", "real", "flag", "none", "N")
        return tuple(parsed_df.select(*map(accessor, paths)).first())

    assert extract_fields(record.integer) == (5, 5, None, None, None, None)
    assert extract_fields(record.number) == (5.0, None, 5.0, None, None, None)
    assert extract_fields(record.string) == (None, "5", None, None, None, None)
    assert extract_fields(record.boolean) == (None, None, None, True, None, None)
    assert extract_fields(record.text) == ("5", "5", "5.0", "true", None, None)


def test_oversized_values_and_duplicate_keys_do_not_affect_other_fields(spark):
    digits, letters = "9" * 1200, "x" * 21_000_000
    siblings = [
        f'"n": {digits}',
        f'"note": "{letters}"',
        '"z": 1, "z": 2',
        '"city": "B"',
    ]
    texts = [
        f'{{{sibling}, "city": "A", "geo": {{{sibling}, "lat": 1.5}}}}'
        for sibling in siblings
    ]
    parsed_df, record = parse_objects(
        metadata_frame(spark, zip(texts), "text string"), "text"
    )
    actual_df = parsed_df.select(
        record.string("city"), record.number("geo.lat"), record.integer("n")
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    assert actual_df.collect() == [("A", 1.5, None)] * len(texts)


def test_json_text_preserves_number_formatting(spark):
    values = [
        "1.50",
        "1e2",
        "-0",
        "12345678901234567890.123",
        r"""{"1":[1.50,"2","'\"3",null]}""",
    ]
    strings = {
        '"1.50"': "1.50",
        '"{\\"a\\": 1}"': '{"a": 1}',
        '"\'\\u00e9"': "'\u00e9",
        '""': "",
    }
    texts = [
        f'{{"a": {value}, "b": {{"c": {value}}}}}' for value in (*values, *strings)
    ]
    parsed_df, record = parse_objects(
        metadata_frame(spark, zip(texts), "text string"), "text"
    )
    actual = parsed_df.select(record.text("a"), record.text("b.c")).collect()
    assert actual == [(value, value) for value in (*values, *strings.values())]


@pytest.mark.parametrize("exact_numbers", [True, False])
def test_string_accessor_returns_only_strings_regardless_of_sibling_fields(
    spark, exact_numbers
):
    strings = {'"A"': "A", '""': "", '" "': " ", '" 7"': " 7"}
    strings |= {r'"\u0022 b"': '" b', r'"\" b"': '" b', r'"\\"': "\\"}
    values = {
        **strings,
        **dict.fromkeys(["7", "1e999", "true", "null", '["A"]', '{"a": "A"}']),
    }
    siblings = ["-0.50", '"b"', r'"\"a\": \"b\""', "9" * 20_000]
    expected = {
        f'{{"a": "first", "b": {sibling}, "a": {value}}}{line_ending}': string
        for value, string in values.items()
        for sibling in siblings
        for line_ending in ("", "\r\n")
    }
    # Deliberately corrupted for the test.
    invalid_values = [
        "01",
        "1.",
        "+1",
        "-",
        "1e",
        "NaN",
        "1 2",
        '"A',
        '"A""B"',
        r'"A\"',
        r'\"A"',
    ]
    malformed = [
        *(f'{{"a": {literal}}}' for literal in invalid_values),
        '{},{"end":""}]}',
        *MALFORMED_JSON,
        None,
    ]
    input_df = metadata_frame(spark, zip([*expected, *malformed]), "text string")
    parsed_df, record = parse_objects(input_df, "text", exact_numbers)
    actual_df = parsed_df.where(record.is_complete).select("text", record.string("a"))
    assert dict(actual_df.collect()) == expected


def test_nested_json_text_preserves_spaces_in_strings_and_adds_none(spark):
    value = '{" k ":[" ","",1.50,"2"],"":{"c":" x"}}'
    input_df = metadata_frame(spark, [(f'{{"a": {value}, "n": " 7"}}',)], "text string")
    parsed_df, record = parse_objects(input_df, "text")
    assert parsed_df.select(record.text("a"), record.integer("n")).first() == (
        value,
        None,
    )


def test_path_parts(spark):
    assert_maps(spark, parent, {"a/b/c": "a/b", "a/": "a", "/a": "", "a": None})
    assert_maps(
        spark, before_first_dot, {"a.b.csv": "a", "README": "README", ".keep": ""}
    )
    non_data_files = dict.fromkeys(
        ["part-1/a.parquet", "t/PART-1.parquet", "t/part-1.parquet.tmp"], False
    )
    assert_maps(spark, is_data_file, {"t/part-1.parquet": True, **non_data_files})


@pytest.mark.parametrize(
    ("utc_time", "shown"),
    [
        (datetime(2023, 1, 4, 0, 45), "Jan-03 19:45:00"),
        (datetime(2022, 3, 13, 7, 30), "Mar-13 02:30:00"),
        (datetime(1992, 9, 1, 12), "Sep-01 08:00:00"),
    ],
)
def test_format_local_time_uses_only_given_time_zone(spark, utc_time, shown):
    input_df = metadata_frame(spark, [(utc_time,)], "time timestamp_ntz")
    assert (
        input_df.select(format_local_time(col("time"), "America/Bogota")).first()[0]
        == shown
    )


@pytest.mark.parametrize(
    ("start", "end", "marks"),
    [
        (datetime(2022, 3, 13, 1), datetime(2022, 3, 13, 1, 15), 0),
        (datetime(2022, 3, 13, 1), datetime(2022, 3, 13, 1, 15, 0, 1), 1),
        (datetime(2022, 3, 13, 1, 59, 59), datetime(2022, 3, 13, 3), 4),
        (datetime(1969, 12, 31, 23, 40), datetime(1970, 1, 1, 0, 1), 2),
    ],
)
def test_time_differences_ignore_daylight_saving(spark, start, end, marks):
    input_df = metadata_frame(spark, [(start, end)], "a timestamp_ntz, b timestamp_ntz")
    endpoints = input_df.a, input_df.b
    seconds, boundary_count = input_df.select(
        seconds_between(*endpoints), count_refresh_boundaries(*endpoints)
    ).first()
    assert (float(seconds), boundary_count) == ((end - start).total_seconds(), marks)
