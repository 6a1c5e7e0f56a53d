"""Profiling of raw records that may not load as exactly one well-formed bronze row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    octet_length,
    size,
    when,
    zeroifnull,
)

from cohortlake.functions.csv_fields import split_record
from cohortlake.functions.values import is_blank
from cohortlake.sources.source_files import RawTables, read_raw_tables


def profile_records(source: RawTables) -> DataFrame:
    """Count each file's records and how many of them a default load would drop, split or pad.

    Blank records are dropped, records containing a line feed are split unless the file is declared
    multiline, and ragged CSV records (field count differs from the header) are padded or truncated.
    """
    text = col("record_text")
    header_width = when(
        col("file_format") == "csv", array_size(split_record(col("header_line")))
    )
    files_df = source.manifest.select(
        "file_id", "dataset", "file_name", header_width.alias("width")
    )
    can_be_ragged = col("width").isNotNull() & ~is_blank(text)
    is_ragged = can_be_ragged & (size(split_record(text)) != col("width"))
    metrics = {
        "records": count("*"),
        "blank_records": count_if(is_blank(text)),
        "multiline_records": count_if(text.contains("\n")),
        "ragged_records": count_if(is_ragged),
        "longest_bytes": F.max(octet_length(text)),
    }
    totals_df = (
        source.all_records.join(files_df, "file_id")
        .groupBy("file_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    metric_cols = (zeroifnull(name).alias(name) for name in metrics)
    return files_df.join(totals_df, "file_id", "left").select(
        "dataset", "file_name", *metric_cols
    )


def raw_record_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, multiline and ragged records in every raw file before it is loaded."""
    return profile_records(read_raw_tables(spark, data_dir))
