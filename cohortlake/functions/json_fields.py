"""Typed access to JSON objects in a string column. An invalid value nulls only its own field.

Spark's parsers normalize numbers and, when reading a value as a string, lose whether it was quoted.
To avoid this, every string is prefixed with a tag and every number is quoted before parsing. Each
parsed value is then a *tagged* string whose first character identifies its JSON type: a string's
content follows the tag, numbers and booleans are verbatim, objects and arrays are recursively
tagged JSON, and null stays null.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    create_map,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    map_values,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from cohortlake.functions.values import TYPE_PATTERNS, with_column_evaluated_once

# Reader options that remove the parser's value length and nesting depth limits.
UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)
_STRICT_PARSER_OPTIONS = {
    **UNLIMITED_PARSER_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# JSON ignores whitespace between tokens, so the tag can safely follow closing quotes too.
_STRING_TAG = " "
# Spark's conversion time for an unquoted number is quadratic in its length.
_MAX_BYTES_WITH_BARE_NUMBERS = 10_000
# Possessive quantifiers keep matching linear and avoid stack overflows on very long strings.
_REST_OF_STRING = r'[^"\\]*+(?:\\.?[^"\\]*+)*+"?'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?!\s*+:)"
_JSON_TYPE_BY_PREFIX = {
    _STRING_TAG: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def _tag_values(text: Column, exact_numbers: bool) -> Column:
    # Quotes inside a string must not be tagged. They are always escaped, so only input with
    # escaped quotes needs the regex.
    opening_quotes_tagged = regexp_replace(
        text, f'"({_REST_OF_STRING})', f'"{_STRING_TAG}$1'
    )
    all_quotes_tagged = replace(text, lit('"'), lit(f'"{_STRING_TAG}'))
    tagged = when(text.contains(r"\""), opening_quotes_tagged).otherwise(
        all_quotes_tagged
    )
    next_number_pattern = rf'\G((?:[^"0-9-]++|"{_REST_OF_STRING})*+)({_NUMBER})'
    quoted = regexp_replace(tagged, next_number_pattern, '$1"$2"')
    if exact_numbers:
        return quoted
    return when(octet_length(text) > _MAX_BYTES_WITH_BARE_NUMBERS, quoted).otherwise(
        tagged
    )


def _untag_value(value: Column) -> Column:
    """Return the content of a tagged string, or the JSON text of any other tagged value."""
    tag_pattern = (
        rf'(?s)\A{_STRING_TAG}(.*)|("){_STRING_TAG}({_REST_OF_STRING})|"([^"]*+)"'
    )
    return regexp_replace(value, tag_pattern, "$1$2$3$4")


def json_type(value: Column) -> Column:
    """Return a tagged value's type: 'string', 'number', 'boolean', 'object', 'array' or 'null'."""
    type_map = create_map(
        *(lit(text) for pair in _JSON_TYPE_BY_PREFIX.items() for text in pair)
    )
    return when(value.isNull(), "null").otherwise(
        coalesce(type_map[value.substr(1, 1)], lit("number"))
    )


def object_fields(value: Column) -> Column:
    """Parse a tagged object into a map for `field_entries`. Return null for other types."""
    return from_json(
        when(value.startswith("{"), value),
        "map<string, string>",
        _STRICT_PARSER_OPTIONS,
    )


def field_entries(fields: Column) -> Column:
    """Return an array of (`key`, tagged `value`) structs, keeping the last entry for each key."""
    keys = map_keys(fields)

    def untag_key(entry: Column) -> Column:
        return struct(
            substr(entry.key, lit(2)).alias("key"), entry.value.alias("value")
        )

    def is_last_occurrence(_: Column, index: Column) -> Column:
        return array_position(reverse(keys), keys[index]) == size(keys) - index

    entries = transform(map_entries(fields), untag_key)
    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


@dataclass(frozen=True)
class JsonObject:
    """Accessor for a parsed JSON column. Paths are case-sensitive, dot-separated keys.

    `fields` and all values are null where the input is not exactly one complete JSON object.
    """

    fields: Column

    @property
    def is_complete(self) -> Column:
        return self.fields.isNotNull()

    def has(self, path: str) -> Column:
        """Check whether the path exists and its value is not JSON null."""
        return self._value(path).isNotNull()

    def text(self, path: str) -> Column:
        """Return a JSON string's content, or any other value's JSON text with numbers verbatim."""
        return _untag_value(self._value(path))

    def string(self, path: str) -> Column:
        """Return the content of a JSON string, or null for other types."""
        return get(split(self._value(path), rf"\A{_STRING_TAG}", 2), 1)

    def boolean(self, path: str) -> Column:
        """Return a JSON boolean, or null for other types."""
        return self.typed(path, "boolean")

    def number(self, path: str) -> Column:
        """Return a JSON number as a double, or null for other types."""
        return self.typed(path, "double")

    def integer(self, path: str, data_type: str = "bigint") -> Column:
        """Parse a quoted or unquoted integer. Return null if it does not fit `data_type`."""
        return self.typed(path, data_type)

    def time(self, path: str) -> Column:
        """Parse a 'yyyy-MM-dd HH:mm:ss' timestamp. Return null if it is invalid."""
        return self.typed(path, "timestamp_ntz")

    def typed(self, path: str, data_type: str) -> Column:
        """Parse the value at `path` using the rules for the declared column type."""
        if data_type == "string":
            return self.string(path)
        tag_pattern = "" if data_type in ("double", "boolean") else f"{_STRING_TAG}?"
        pattern = rf"\A{tag_pattern}({TYPE_PATTERNS[data_type]})\z"
        return get(regexp_extract_all(self._value(path), lit(pattern)), 0).try_cast(
            data_type
        )

    def _value(self, path: str) -> Column:
        root_key, *nested_keys = (_STRING_TAG + key for key in path.split("."))
        reverse_pos = array_position(reverse(map_keys(self.fields)), root_key).cast(
            "int"
        )
        value = get(map_values(self.fields), size(self.fields) - reverse_pos)
        for key in nested_keys:
            schema = StructType([StructField(key, StringType())])
            value = from_json(
                when(value.startswith("{"), value), schema, _STRICT_PARSER_OPTIONS
            )[key]
        return value


def _is_enclosed_in_braces(text: Column) -> Column:
    return text.startswith("{") & text.endswith("}")


def parse_objects(
    df: DataFrame, column: str, exact_numbers: bool = True
) -> tuple[DataFrame, JsonObject]:
    """Parse a JSON string column once; return the DataFrame to select from and a field accessor.

    Duplicate keys resolve to the last value. The result is independent of the session config.
    `exact_numbers` stops Spark from normalizing numbers, e.g. 1.50 to 1.5. Callers that do not
    read numbers can disable it to save a pass over the input.
    """
    source = col(column)
    parsed_col = f"_{column}_parsed"
    # Most malformed records fail the brace check, which is far cheaper than a parser error.
    trimmed = btrim(source, lit(" \t\r\n"))
    # Check the untrimmed value first, since trimming is slow and rarely needed.
    has_braces = _is_enclosed_in_braces(source) | _is_enclosed_in_braces(trimmed)
    # The parser ignores content after the first value. Wrapping it in an array forces a read up to
    # the end sentinel, which tagged input cannot imitate because the sentinel's key is untagged.
    wrapped = concat(
        lit('{"list":['), _tag_values(source, exact_numbers), lit(',{"end":""}]}')
    )
    parsed = from_json(
        wrapped,
        "list array<map<string, string>>, broken string",
        _STRICT_PARSER_OPTIONS,
    )
    objects = col(parsed_col)["list"]
    is_single_object = (
        col(parsed_col)["broken"].isNull() & get(objects, 1)["end"].isNotNull()
    )

    df = with_column_evaluated_once(df, parsed_col, when(has_braces, parsed))
    df = with_column_evaluated_once(
        df, parsed_col, when(is_single_object, get(objects, 0))
    )
    return df, JsonObject(col(parsed_col))
