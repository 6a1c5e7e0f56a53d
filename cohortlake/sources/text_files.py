"""Read a raw CSV or JSON Lines file, or a folder of part files, with an inferred schema."""

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    from_csv,
    from_json,
    inline,
    left,
    length,
    lit,
    octet_length,
    regexp_replace,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cohortlake.functions.clock import to_utc_timestamp_ntz
from cohortlake.functions.csv_fields import header_names
from cohortlake.functions.json_fields import UNLIMITED_PARSER_OPTIONS
from cohortlake.functions.values import is_blank
from cohortlake.sources.catalog import quoted

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "lineSep": "\n",
    "timeZone": "UTC",
}
# Spark's CSV parser allocates space for this many fields unless `maxColumns` is set.
DEFAULT_MAX_FIELDS = 20_480
CORRUPT_RECORD_COLUMN = "_corrupt_record"

# Parses each line in the `value` column into exactly one row.
LineParser = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TextFile:
    """A file with at least one non-blank line, the first of which is parsed as a CSV header.

    Lines are delimited by LF. A preceding CR is part of the line ending only if the first line
    ends in CRLF; any other CR is treated as data.
    """

    spark: SparkSession
    path: str
    first_line: str
    header: Sequence[str]
    has_crlf: bool

    def lines(self) -> DataFrame:
        """Return non-blank lines, header included, as `value`, with their file name as `piece`."""
        line = strip_carriage_return(col("value")) if self.has_crlf else col("value")
        non_blank_df = self.spark.read.text(self.path, lineSep="\n").where(
            ~is_blank(line)
        )
        return non_blank_df.select(
            line.alias("value"), col("_metadata.file_name").alias("piece")
        )

    @property
    def column_names(self) -> list[str]:
        return deduplicate_names(
            [name or f"_c{i}" for i, name in enumerate(self.header)]
        )


def strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def inspect_text_file(spark: SparkSession, path: str) -> TextFile | None:
    """Detect a file's header and line ending. Return None if all lines are blank."""
    line = strip_carriage_return(col("value"))
    non_blank_df = spark.read.text(path, lineSep="\n").where(~is_blank(line))
    first_row = non_blank_df.select(
        line, header_names(line), col("value").endswith("\r")
    ).first()
    return TextFile(spark, path, *first_row) if first_row else None


def deduplicate_names(names: Sequence[str]) -> list[str]:
    """Append the position to each duplicate name (case-insensitive) until all are unique."""
    counts = Counter(name.lower() for name in names)
    if len(counts) == len(names):
        return list(names)
    suffixed = (
        name if counts[name.lower()] == 1 else f"{name}{i}"
        for i, name in enumerate(names)
    )
    return deduplicate_names(list(suffixed))


def inferred_csv_parser(file: TextFile) -> LineParser:
    """Build a CSV parser with a schema inferred from all rows.

    Missing fields are null and extra fields are dropped. Timestamps become `timestamp_ntz` in UTC.
    """
    num_fields = len(file.header)
    options = {**CSV_OPTIONS, "maxColumns": str(DEFAULT_MAX_FIELDS + num_fields)}
    record = _drop_extra_fields(col("value"), num_fields)
    inferred = _infer_schema(
        file.lines().select(record), "csv", options, header=True, inferSchema=True
    )
    types = [field.dataType for field in inferred] + [StringType()] * num_fields
    schema = StructType(list(map(StructField, file.column_names, types)))
    ts_cols = [
        field.name for field in schema if isinstance(field.dataType, TimestampType)
    ]

    def parse(lines_df: DataFrame) -> DataFrame:
        df = lines_df.select(inline(array(from_csv(record, schema.toDDL(), options))))
        return df.withColumns(
            {name: to_utc_timestamp_ntz(col(quoted(name))) for name in ts_cols}
        )

    return parse


def _drop_extra_fields(line: Column, num_fields: int) -> Column:
    """Truncate a line to `num_fields` fields if it is long enough to overflow the parser."""
    fields = F.slice(header_names(line), 1, num_fields)
    escaped = transform(fields, lambda value: regexp_replace(value, r'["\\]', r"\\$0"))
    truncated = concat(lit('"'), array_join(escaped, '","'), lit('"'))
    return when(octet_length(line) < DEFAULT_MAX_FIELDS, line).otherwise(truncated)


def inferred_json_parser(file: TextFile) -> LineParser:
    """Build a JSON parser with a schema inferred from all rows.

    Non-object lines are kept in `CORRUPT_RECORD_COLUMN`. Duplicate keys take their last value.
    """
    # Use a case-sensitive session; by default, keys that differ only in case are treated as one.
    session = file.spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    options = {
        **UNLIMITED_PARSER_OPTIONS,
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    }
    inferred = _infer_schema(
        replace(file, spark=session).lines().select("value"), "json", options
    )
    schema = _merge_types([inferred.add(CORRUPT_RECORD_COLUMN, StringType())])
    record = from_json("value", schema, options).cast(_deduplicate_field_names(schema))
    return lambda lines_df: lines_df.select(inline(array(record)))


def _infer_schema(
    df: DataFrame, file_format: str, options: dict, **kwargs: bool
) -> StructType:
    """Infer a schema from a column of lines in the JVM; PySpark would route them via Python."""
    spark = df.sparkSession
    java_dataset = getattr(df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    java_reader = spark.read.options(**options, **kwargs)._jreader
    return DataFrame(getattr(java_reader, file_format)(java_dataset), spark).schema


def _merge_types(types: Sequence[DataType]) -> DataType:
    """Return a common type for `types`, merging struct fields that have the same name."""
    if all(isinstance(dtype, StructType) for dtype in types):
        by_name = defaultdict(list)
        for field in (field for dtype in types for field in dtype):
            by_name[field.name].append(field.dataType)
        return StructType(
            [
                StructField(name, _merge_types(dtypes))
                for name, dtypes in by_name.items()
            ]
        )
    if all(isinstance(dtype, ArrayType) for dtype in types):
        return ArrayType(_merge_types([dtype.elementType for dtype in types]))
    if len(set(types)) == 1:
        return types[0]
    return (
        DoubleType()
        if all(isinstance(dtype, NumericType) for dtype in types)
        else StringType()
    )


def _deduplicate_field_names(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_deduplicate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    types = (_deduplicate_field_names(field.dataType) for field in data_type)
    return StructType(list(map(StructField, deduplicate_names(data_type.names), types)))


SCHEMA_INFERENCE_PARSERS = {"csv": inferred_csv_parser, "json": inferred_json_parser}
