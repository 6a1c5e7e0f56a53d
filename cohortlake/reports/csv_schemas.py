"""Single-pass schema inference across all raw CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    lower,
    octet_length,
    posexplode,
    when,
    zeroifnull,
)

from cohortlake.functions.csv_fields import header_names, split_record, unquote
from cohortlake.functions.values import matches_type_pattern, parse_value
from cohortlake.sources.source_files import RawTables, read_raw_tables

# A value's narrowest type is the first of these that can represent it.
VALUE_TYPES = ("int", "bigint", "double", "date", "timestamp_ntz", "boolean", "string")

# A column's type is the first of these that covers the narrowest types of all its values.
COLUMN_TYPES = {
    "int": ("int",),
    "bigint": ("int", "bigint"),
    "double": ("int", "bigint", "double"),
    "date": ("date",),
    "timestamp": ("date", "timestamp_ntz"),
    "boolean": ("boolean",),
}


def _type_bitmask(*value_types: str) -> int:
    return sum(1 << VALUE_TYPES.index(value_type) for value_type in value_types)


def _narrowest_type_bit(value: Column) -> Column:
    """Return the bit flag for the value's narrowest type.

    Most values are classified by their first character or a single pattern match, avoiding casts.
    """

    def first_parsable_type(*type_names: str) -> Column:
        candidates = (
            when(parse_value(value, name).isNotNull(), _type_bitmask(name))
            for name in type_names
        )
        return coalesce(*candidates, lit(_type_bitmask("string")))

    num_bytes = octet_length(value)
    text_bit = when(num_bytes > len("false"), _type_bitmask("string")).otherwise(
        first_parsable_type("boolean")
    )
    int_bit = when(num_bytes < len(str(2**31)), _type_bitmask("int"))
    return (
        when(F.ascii(value) > ord("9"), text_bit)
        .when(
            matches_type_pattern(value, "int"),
            int_bit.otherwise(first_parsable_type("int", "bigint", "double")),
        )
        .when(matches_type_pattern(value, "double"), _type_bitmask("double"))
        .otherwise(first_parsable_type("timestamp_ntz", "date"))
    )


def _resolve_column_type(type_mask: Column) -> Column:
    candidate_types = (
        when(type_mask.bitwiseAND(~_type_bitmask(*value_types)) == 0, name)
        for name, value_types in COLUMN_TYPES.items()
    )
    return coalesce(*candidate_types, lit("string"))


def _parse_header_columns(source: RawTables) -> DataFrame:
    """Return one row per header column, appending the ordinal to case-insensitive duplicates."""
    names = posexplode(header_names(col("header_line"))).alias("ordinal", "name")
    name_count = count("*").over(Window.partitionBy("file_id", lower("name")))
    column_name = concat_ws("", "name", when(name_count > 1, col("ordinal")))
    return source.manifest.select("*", names).withColumn("column_name", column_name)


def infer_csv_columns(source: RawTables) -> DataFrame:
    """Infer the type and count the non-empty values of each column in CSV files with a header.

    Each value sets one bit for its narrowest type, and the bits are aggregated map-side. Each task
    therefore shuffles one row per column, regardless of file size skew.
    """
    source = source.of_format("csv").with_header()
    fields = posexplode(split_record(col("record_text"))).alias("ordinal", "field")
    values_df = source.records.select("file_id", fields).withColumn(
        "value", unquote(col("field"))
    )
    stats_df = (
        values_df.where(col("value") != "")
        .groupBy("file_id", "ordinal")
        .agg(
            bit_or(_narrowest_type_bit(col("value"))).alias("seen"),
            count("*").alias("n"),
        )
    )
    columns_df = _parse_header_columns(source).join(
        stats_df, ["file_id", "ordinal"], "left"
    )
    return columns_df.select(
        "dataset",
        "file_name",
        "ordinal",
        "column_name",
        _resolve_column_type(col("seen")).alias("data_type"),
        zeroifnull("n").alias("filled_values"),
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of every raw CSV file from all of its records."""
    return infer_csv_columns(read_raw_tables(spark, data_dir))
