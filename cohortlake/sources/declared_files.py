"""Read a raw CSV or JSON Lines file with a declared schema.

With schema inference, one invalid value makes the whole column a string. Here the value becomes
null instead, and the row's `UNPARSED_VALUES_COLUMN` maps the column name to the raw text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, create_map, get, lit, map_filter, when
from pyspark.sql.types import StringType, StructField, StructType

from cohortlake.functions.csv_fields import split_record, unquote
from cohortlake.functions.json_fields import parse_objects
from cohortlake.functions.values import parse_value, with_column_evaluated_once
from cohortlake.sources.catalog import quoted
from cohortlake.sources.text_files import (
    CSV_OPTIONS,
    CORRUPT_RECORD_COLUMN,
    TextFile,
    strip_carriage_return,
)

UNPARSED_VALUES_COLUMN = "_unreadable"


@dataclass(frozen=True)
class DeclaredFile:
    """The expected schema and read options for a raw file with a known name and format.

    `columns` maps column names to types. `found_at` gives the header name or JSON path of each
    column that has a different name in the file. `multiline` allows line breaks in quoted CSV
    fields; each part file is then read by a single task.

    Malformed JSON lines are quarantined, unless `keeps_malformed` retains them as rows. `is_export`
    marks a JSON file as a full table written by `export_json`: its columns may have any type,
    a type mismatch fails the load, and an empty file is an empty table.
    """

    file_name: str
    file_format: str
    columns: Mapping[str, str]
    found_at: Mapping[str, str] = field(default_factory=dict)
    multiline: bool = False
    keeps_malformed: bool = False
    is_export: bool = False

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in self.columns.items()
        )

    def source_of(self, column: str) -> str:
        return self.found_at.get(column, column)


def parse_declared_csv(
    lines_df: DataFrame, file: TextFile, spec: DeclaredFile
) -> DataFrame:
    """Parse each line into declared columns, extra string columns and `UNPARSED_VALUES_COLUMN`.

    Columns are matched by exact header name. Columns missing from the header are null.
    """
    records_df = with_column_evaluated_once(
        lines_df, "fields", split_record(col("value"))
    )
    fields = [unquote(get("fields", position)) for position in range(len(file.header))]
    return _parse_declared_fields(records_df, fields, file, spec)


def read_multiline_csv(
    file: TextFile, spec: DeclaredFile, max_fields: int
) -> DataFrame:
    """Like `parse_declared_csv`, for the non-blank records of a file with quoted line breaks."""
    names = [f"field_{position}" for position in range(len(file.header))]
    schema = StructType(
        [StructField(name, StringType()) for name in (*names, CORRUPT_RECORD_COLUMN)]
    )
    reader = file.spark.read.options(
        **CSV_OPTIONS, columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN
    )
    records_df = reader.csv(
        file.path, schema, header=True, multiLine=True, maxColumns=max_fields
    )
    fields = list(map(col, names))
    if file.has_crlf:
        fields = [
            when(next_field.isNull(), strip_carriage_return(field)).otherwise(field)
            for field, next_field in zip(fields, [*fields[1:], lit(None)], strict=True)
        ]
    # In multiline mode, Spark parses a blank line as a record with one field.
    blank_pattern = r"\A[ \r\n]*+\z" if file.has_crlf else r"\A[ \n]*+\z"
    text = coalesce(
        CORRUPT_RECORD_COLUMN, col(names[0]) if len(names) == 1 else lit(None)
    )
    non_blank_df = records_df.where(text.isNull() | ~text.rlike(blank_pattern))
    return _parse_declared_fields(non_blank_df, fields, file, spec)


def _parse_declared_fields(
    records_df: DataFrame, fields: Sequence[Column], file: TextFile, spec: DeclaredFile
) -> DataFrame:
    fields = [when(text != "", text) for text in fields]
    fields_df = records_df.select(
        *(text.alias(f"field_{i}") for i, text in enumerate(fields))
    )
    raw_cols = dict.fromkeys(spec.columns, lit(None).cast("string"))
    extra_names = dict(enumerate(file.column_names))
    for column in spec.columns:
        if spec.source_of(column) in file.header:
            position = file.header.index(spec.source_of(column))
            raw_cols[column] = col(f"field_{position}")
            extra_names.pop(position, None)

    reserved = {column.lower() for column in (*spec.columns, UNPARSED_VALUES_COLUMN)}
    extra_cols = [
        col(f"field_{position}").alias(
            f"{name}{position}" if name.lower() in reserved else name
        )
        for position, name in extra_names.items()
    ]
    parsed_cols = {
        name: parse_value(raw_cols[name], dtype) for name, dtype in spec.columns.items()
    }
    cols_to_check = {
        name: raw_cols[name]
        for name, dtype in spec.columns.items()
        if dtype != "string"
    }
    return _select_declared_columns(fields_df, parsed_cols, cols_to_check, extra_cols)


def parse_declared_json(lines_df: DataFrame, spec: DeclaredFile) -> DataFrame:
    """Parse each line into declared columns, `CORRUPT_RECORD_COLUMN` and `UNPARSED_VALUES_COLUMN`.

    `CORRUPT_RECORD_COLUMN` holds the raw line if it is not a complete JSON object, otherwise null.
    """
    lines_df, record = parse_objects(lines_df, "value")
    paths = {name: spec.source_of(name) for name in spec.columns}
    parsed_cols = {
        name: record.typed(paths[name], dtype) for name, dtype in spec.columns.items()
    }
    raw_cols = {name: record.text(paths[name]) for name in spec.columns}
    corrupt_record = when(~record.is_complete, col("value")).alias(
        CORRUPT_RECORD_COLUMN
    )
    return _select_declared_columns(lines_df, parsed_cols, raw_cols, [corrupt_record])


def _select_declared_columns(
    df: DataFrame,
    parsed_cols: Mapping[str, Column],
    raw_cols: Mapping[str, Column],
    extra_cols: Sequence[Column],
) -> DataFrame:
    """Select the parsed and extra columns, plus a map of the raw values that parsed to null."""
    # Use temporary columns so that each value is parsed once rather than again for each check.
    temp_names = {
        name: f"_declared_{position}" for position, name in enumerate(parsed_cols)
    }
    parsed_df = df.withColumns(
        {temp_names[name]: value for name, value in parsed_cols.items()}
    )
    map_args = (
        arg
        for name, text in raw_cols.items()
        for arg in (lit(name), when(col(temp_names[name]).isNull(), text))
    )
    raw_by_column = create_map(*map_args).cast("map<string, string>")
    unparsed = map_filter(raw_by_column, lambda _, text: text.isNotNull())
    declared_cols = (
        col(temp_name).alias(name) for name, temp_name in temp_names.items()
    )
    return parsed_df.select(
        *declared_cols, *extra_cols, unparsed.alias(UNPARSED_VALUES_COLUMN)
    )
