"""Audits of a bucket listing with paths `raw/<schema>/<file>` and `<layer>/<schema>/<table>/...`.

The audits only read the listing; they never open or delete files.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    get,
    lit,
    max_by,
    pmod,
    size,
    sort_array,
    split,
    when,
    xxhash64,
    zeroifnull,
)

from cohortlake.functions.aggregates import sum_if
from cohortlake.functions.clock import seconds_between
from cohortlake.functions.messages import FILE_SEPARATOR, FILES_LOADED
from cohortlake.functions.paths import before_first_dot, is_data_file, basename, parent
from cohortlake.functions.values import all_not_null, lower_case
from cohortlake.operators.joins import join_aggregate
from cohortlake.sources.tables import read_table

TABLE_KEY = ("layer", "schema_name", "table_name")


def filter_raw_layer_files(listing_df: DataFrame) -> DataFrame:
    """Return the raw-layer files, with each file's parent path as `folder`."""
    path = col("file_path")
    return listing_df.where(path.startswith("raw/")).withColumn("folder", parent(path))


def filter_table_data_files(listing_df: DataFrame, *layers: str) -> DataFrame:
    """Return the table data files in the given layers, with `TABLE_KEY` and `subfolder` columns."""
    path = col("file_path")
    parts = split(path, "/", len(TABLE_KEY) + 1)
    in_layers = reduce(or_, (path.startswith(f"{layer}/") for layer in layers))
    files_df = listing_df.where(
        in_layers & is_data_file(path) & (size(parts) > len(TABLE_KEY))
    )
    key_cols = {name: get(parts, i) for i, name in enumerate(TABLE_KEY)}
    return files_df.withColumns(
        {**key_cols, "subfolder": parent(get(parts, len(TABLE_KEY)))}
    )


def resolve_bronze_targets(listing_df: DataFrame) -> DataFrame:
    """Resolve each raw file's bronze path, flagging case-insensitive duplicates as 'collision'."""
    file_name = basename(col("file_path"))
    schema_name = basename(col("folder"))
    table_name = before_first_dot(file_name)
    bronze_path = concat_ws("/", lit("bronze"), schema_name, table_name)
    targets_df = filter_raw_layer_files(listing_df).select(
        "file_path",
        file_name.alias("file_name"),
        schema_name.alias("schema_name"),
        table_name.alias("table_name"),
        bronze_path.alias("bronze_path"),
        lower_case(bronze_path).alias("target"),
    )
    counts_df = targets_df.groupBy("target").count()
    verdict = (
        when(col("table_name") == "", "no_name")
        .when(col("count").isNotNull(), "collision")
        .otherwise("ok")
    )
    flagged_df = join_aggregate(
        targets_df, counts_df.where(col("count") > 1), ["target"], "left"
    )
    return flagged_df.withColumn("verdict", verdict).drop("target", "count")


def summarize_raw_folders(listing_df: DataFrame) -> DataFrame:
    """Return each raw folder's file count, total size, latest modification time and status message.

    Only files directly in the folder are included. The message lists them all in one value, so a
    folder's paths must fit in one task's memory. For larger folders, use
    `build_raw_folder_message_parts`.
    """
    files_df = filter_raw_layer_files(listing_df)
    return files_df.groupBy("folder").agg(
        count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("newest_at"),
        _format_paths_message(),
    )


def build_raw_folder_message_parts(
    listing_df: DataFrame, paths_per_part: int = 1000
) -> DataFrame:
    """Build each raw folder's status message in `parts` chunks of about `paths_per_part` paths.

    Paths are hashed to a 1-based `part_no`, so a folder of any size is distributed across tasks.
    """
    files_df = filter_raw_layer_files(listing_df).select("folder", "file_path")
    counts_df = files_df.groupBy("folder").agg(
        ceil(count("*") / paths_per_part).alias("parts")
    )
    part_no = (pmod(xxhash64("file_path"), col("parts")) + 1).alias("part_no")
    by_part = join_aggregate(files_df, counts_df, ["folder"]).groupBy(
        "folder", part_no, "parts"
    )
    return by_part.agg(_format_paths_message())


def _format_paths_message() -> Column:
    paths = array_join(sort_array(collect_list("file_path")), FILE_SEPARATOR)
    return concat(lit(FILES_LOADED), paths).alias("message")


def count_files_by_write(listing_df: DataFrame) -> DataFrame:
    """Count each table's data files as current (latest write), superseded or untracked."""
    files_df = filter_table_data_files(listing_df, "bronze", "silver")
    writes_df = files_df.groupBy(*TABLE_KEY, "write_no").agg(
        count("*").alias("files"), F.sum("size_bytes").alias("bytes")
    )
    is_tracked = all_not_null("write_no")
    current_files = zeroifnull(max_by("files", "write_no"))
    current_bytes = zeroifnull(max_by("bytes", "write_no"))
    return writes_df.groupBy(*TABLE_KEY).agg(
        F.max("write_no").alias("current_write"),
        current_files.alias("current_files"),
        (sum_if(is_tracked, "files") - current_files).alias("superseded_files"),
        sum_if(~is_tracked, "files").alias("untracked_files"),
        (sum_if(is_tracked, "bytes") - current_bytes).alias("superseded_bytes"),
    )


def check_silver_freshness(
    listing_df: DataFrame, source_table: str = "members"
) -> DataFrame:
    """Compare each silver table's latest tracked file with that of its schema's bronze source."""
    tracked_df = listing_df.where(all_not_null("write_no"))
    silver_df = (
        filter_table_data_files(tracked_df, "silver")
        .groupBy("schema_name", "table_name")
        .agg(F.max("modified_at").alias("built_at"))
    )
    bronze_df = (
        filter_table_data_files(tracked_df, "bronze")
        .where(col("table_name") == source_table)
        .groupBy("schema_name")
        .agg(F.max("modified_at").alias("source_at"))
    )
    lag = seconds_between(col("built_at"), col("source_at"))
    return join_aggregate(silver_df, bronze_df, ["schema_name"], "left").withColumns(
        {
            "freshness": when(lag > 0, "stale")
            .when(lag <= 0, "fresh")
            .otherwise("no_source"),
            "behind_seconds": when(lag <= 0, 0).otherwise(floor(lag)).cast("bigint"),
        }
    )


def table_names_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bronze schema, table and path of every raw file, flagging collisions."""
    return resolve_bronze_targets(read_table(spark, data_dir, "stored_files"))


def landing_status_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each raw folder, with a status message that lists all its files."""
    return summarize_raw_folders(read_table(spark, data_dir, "stored_files"))


def serving_file_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the silver files that match a serving table's file pattern, whether current or not."""
    files_df = filter_table_data_files(
        read_table(spark, data_dir, "stored_files"), "silver"
    )
    return files_df.select(
        "file_path", "schema_name", "table_name", "subfolder", "size_bytes"
    )


def superseded_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the superseded files per table folder that a file pattern would still match."""
    return count_files_by_write(read_table(spark, data_dir, "stored_files"))


def stale_silver_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each silver table lags its bronze members table, and by how much."""
    return check_silver_freshness(read_table(spark, data_dir, "stored_files"))
