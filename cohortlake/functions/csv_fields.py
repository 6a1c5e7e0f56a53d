"""Split CSV records with an unknown number of fields, which `from_csv` cannot handle."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED_CONTENT = r'(?:[^"\\]++|\\.?)*+'
_FIELD_AFTER_COMMA = rf'(?s),((?:"{_QUOTED_CONTENT}"?)?+[^,]*+)'
_QUOTING = r'\\(["\\])|"'


def split_record(record: Column) -> Column:
    """Split a CSV record into raw fields, preserving empty fields and quotes.

    Fields may be enclosed in double quotes, with backslash as the escape character inside them.
    An unclosed quote extends to the end of the record.
    """
    regex_fields = regexp_extract_all(concat(lit(","), record), lit(_FIELD_AFTER_COMMA))
    return when(record.contains('"'), regex_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Unquote and unescape a field returned by `split_record`."""
    return when(field.startswith('"'), regexp_replace(field, _QUOTING, "$1")).otherwise(
        field
    )


def header_names(header_line: Column) -> Column:
    """Return the column names in a header line, including duplicates."""
    return transform(split_record(header_line), unquote)
