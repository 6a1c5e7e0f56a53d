"""Strict parsers for string values. Invalid or out-of-range values become null."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    char_length,
    col,
    collate,
    explode,
    flatten,
    get,
    java_method,
    left,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_replace,
    sequence,
    substr,
    transform,
    trim,
    when,
    xxhash64,
)

INTEGER = r"[+-]?[0-9]++"
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_OF_DAY = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"

# Required format for each type. Casts alone are more lenient, accepting ' 7', '2020' or 'yes'.
TYPE_PATTERNS = {
    "int": INTEGER,
    "bigint": INTEGER,
    "double": DECIMAL,
    "date": DATE,
    "timestamp_ntz": f"{DATE} {TIME_OF_DAY}",
    "boolean": "(?i:true|false)",
}


def matches_type_pattern(text: Column, data_type: str) -> Column:
    """Check whether the entire string matches the type's pattern; it may still be out of range."""
    return text.rlike(rf"\A{TYPE_PATTERNS[data_type]}\z")


def parse_value(text: Column, data_type: str) -> Column:
    """Parse text as 'string' or one of the types in `TYPE_PATTERNS`."""
    if data_type == "string":
        return text
    return when(matches_type_pattern(text, data_type), text.try_cast(data_type))


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    The optimizer inlines an ordinary column's expression into every filter on it, but does not
    inline generators.
    """
    return df.withColumn(name, explode(array(value)))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this is pushed down to Parquet."""
    return reduce(and_, (col(column).isNotNull() for column in columns))


def is_blank(text: Column) -> Column:
    """Check whether the string is empty or contains only spaces."""
    return ltrim(text) == ""


def lower_case(text: Column) -> Column:
    """Lowercase text using Unicode rules, regardless of the system locale."""
    return lower(collate(text, "UNICODE")).cast("string")


def spelling_key(text: Column) -> Column:
    """Build a match key by normalizing case, whitespace and Unicode form.

    Accents are preserved, and blank strings become null. Spark has no function for NFC
    normalization, so its bundled ICU library is called for non-ASCII values.
    """
    composed = when(
        octet_length(text) > char_length(text),
        java_method(
            lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
        ),
    ).otherwise(text)
    normalized = regexp_replace(lower_case(composed), r"[ \t\r\n]+", " ")
    # `nullif` would compute the key twice.
    return get(array_remove(array(trim(normalized)), ""), 0)


def single_edit_hashes(text: Column) -> Column:
    """Return blocking keys such that any two strings within edit distance 1 share at least one.

    Each key hashes the prefix and suffix around a gap of zero or one characters.
    """

    def hash_with_gap(pos: Column, gap_width: int) -> Column:
        return xxhash64(left(text, pos), substr(text, pos + gap_width + 1))

    positions = sequence(lit(0), char_length(text))
    return flatten(
        transform(
            positions, lambda pos: array(hash_with_gap(pos, 0), hash_with_gap(pos, 1))
        )
    )
