"""Sample-based schema inference for very large raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least, lit, when, xxhash64, zeroifnull

from cohortlake.reports.csv_schemas import infer_csv_columns
from cohortlake.reports.json_schemas import infer_json_fields
from cohortlake.sources.scratch import materialize
from cohortlake.sources.source_files import RawTables, read_raw_tables

RECORDS_PER_FILE = 2000

# Probability that the sample misses a kind of record whose true share exceeds the reported bound.
SIGNIFICANCE_LEVEL = 0.05


def infer_schemas_from_sample(
    source: RawTables,
    records_per_file: int = RECORDS_PER_FILE,
    folder: str | None = None,
) -> DataFrame:
    """Infer each CSV and JSON file's schema from about `records_per_file` of its records.

    Records are sampled by a hash of their ID, so the sample is deterministic and covers the whole
    file, not just its head. Smaller files are used in full. The raw text is scanned once and only
    the sample is parsed. It is materialized under `folder`, which must exist while the result is
    in use.

    A sample can miss rare records. `misfit_share_bound` is an upper confidence bound on the share
    of records that need a wider type: 0 if the whole file was used or a sampled value forces
    'string'. `unlisted_share_bound` is the equivalent bound for records containing any given JSON
    field that is missing from the result.
    """
    if records_per_file < 1:
        raise ValueError("a sample needs at least one record per file")
    counts = source.all_records.groupBy("file_id").agg(count("*").alias("file_records"))
    record_counts = materialize(counts, folder)
    sample_fraction = least(records_per_file / col("file_records"), lit(1.0))
    files = source.manifest.join(record_counts, "file_id", "left").withColumn(
        "sampled_share", sample_fraction
    )

    normalized_hash = xxhash64("record_id") / 2.0**64 + 0.5
    sampled_records = source.all_records.join(record_counts, "file_id").where(
        normalized_hash <= sample_fraction
    )
    sample = RawTables(source.manifest, materialize(sampled_records, folder))
    columns = (
        infer_csv_columns(sample)
        .drop("ordinal")
        .union(infer_json_fields(sample, folder))
    )

    upper_bound = when(
        col("sampled_share") < 1, 1 - SIGNIFICANCE_LEVEL ** (1 / records_per_file)
    ).otherwise(0.0)
    requires_string = (col("data_type") == "string") & (col("filled_values") > 0)
    return columns.join(files, ["dataset", "file_name"]).select(
        "dataset",
        "file_name",
        "column_name",
        "data_type",
        col("filled_values").alias("sampled_values"),
        zeroifnull("file_records").alias("file_records"),
        "sampled_share",
        when(requires_string, 0.0).otherwise(upper_bound).alias("misfit_share_bound"),
        when(col("file_format") == "json", upper_bound)
        .otherwise(0.0)
        .alias("unlisted_share_bound"),
    )


def sampled_schema_inference(
    spark: SparkSession,
    data_dir: str,
    records_per_file: int = RECORDS_PER_FILE,
    folder: str | None = None,
) -> DataFrame:
    """Infer every raw file's columns and types from a sample, with confidence bounds."""
    return infer_schemas_from_sample(
        read_raw_tables(spark, data_dir), records_per_file, folder
    )
