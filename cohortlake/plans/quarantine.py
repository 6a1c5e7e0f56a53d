"""Validate CSV records against their header and quarantine the invalid ones."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, get, size, when

from cohortlake.functions.csv_fields import header_names, split_record, unquote
from cohortlake.functions.values import (
    is_blank,
    parse_value,
    with_column_evaluated_once,
)
from cohortlake.plans.typed_bronze import MEMBERS_CSV
from cohortlake.sources.scratch import new_scratch_path
from cohortlake.sources.source_files import RawTables, read_raw_tables

# Columns where an unparseable value would affect the silver counts, in validation order.
VALIDATED_MEMBER_COLUMNS = {
    name: MEMBERS_CSV.columns[name] for name in ("member_id", "joined")
}


def find_invalid_records(
    source: RawTables, column_types: Mapping[str, str]
) -> DataFrame:
    """Return the source's invalid non-blank CSV records, each with its first failure reason.

    The reason is 'too_few_fields' or 'too_many_fields' if the field count differs from the header,
    or 'bad_<column>' if a column in `column_types` is non-empty and cannot be parsed as its type.
    Files without a header are skipped.
    """
    source = source.of_format("csv").with_header()
    header = header_names(col("header_line"))
    positions = (array_position(header, name).cast("int") - 1 for name in column_types)
    files_df = source.manifest.select(
        "file_id",
        "dataset",
        size(header).alias("expected"),
        array(*positions).alias("at"),
    )
    records_df = source.all_records.where(~is_blank(col("record_text"))).join(
        files_df, "file_id"
    )
    parsed_df = with_column_evaluated_once(
        records_df, "fields", split_record(col("record_text"))
    )

    field_count = size("fields")
    reason = when(field_count < col("expected"), "too_few_fields")
    reason = reason.when(field_count > col("expected"), "too_many_fields")
    for i, (name, data_type) in enumerate(column_types.items()):
        text = unquote(get("fields", col("at")[i]))
        reason = reason.when(
            (text != "") & parse_value(text, data_type).isNull(), f"bad_{name}"
        )
    invalid_df = with_column_evaluated_once(parsed_df, "reason", reason).where(
        col("reason").isNotNull()
    )
    return invalid_df.select(
        "record_id",
        "dataset",
        "reason",
        field_count.alias("field_count"),
        "record_text",
    )


def quarantine_members(source: RawTables, location: str) -> DataFrame:
    """Overwrite the quarantine table with all invalid members.csv records and read it back."""
    members_source = source.where(col("file_name") == MEMBERS_CSV.file_name)
    invalid_df = find_invalid_records(members_source, VALIDATED_MEMBER_COLUMNS)
    invalid_df.write.parquet(location, mode="overwrite")
    return invalid_df.sparkSession.read.schema(invalid_df.schema).parquet(location)


def members_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return invalid member records with their original text and failure reason."""
    return quarantine_members(
        read_raw_tables(spark, data_dir), new_scratch_path(spark, "quarantine")
    )
