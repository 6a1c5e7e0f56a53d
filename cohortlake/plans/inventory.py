"""Build the input tables for the operations reports from the lake's run log and file listing."""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    nvl2,
    regexp_replace,
    regexp_substr,
    row_number,
    timestamp_millis,
    when,
    xxhash64,
)

from cohortlake.functions.clock import to_utc_timestamp_ntz
from cohortlake.functions.paths import is_data_file, parent
from cohortlake.plans.landing import FILE_COLUMN
from cohortlake.plans.layout import DATA_LAYERS, RUNS_LAYER
from cohortlake.plans.refresh import TASK_IDS_BY_STEP
from cohortlake.plans.steps import ATTEMPT_FILE
from cohortlake.sources import storage
from cohortlake.sources.metadata import metadata_frame
from cohortlake.sources.scratch import new_scratch_path, scratch_scope
from cohortlake.sources.tables import SCHEMAS, table_path

# Write the listing in batches of this many files to avoid holding all of it in memory.
BATCH_FILES = 20_000


def logged_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Return all refresh attempts logged under a storage root, using the `task_runs` schema."""
    options = {
        "pathGlobFilter": ATTEMPT_FILE.format("*"),
        "recursiveFileLookup": "true",
    }
    reader = spark.read.schema(SCHEMAS["task_runs"]).options(**options)
    folders = (
        storage.join_path(root, layer)
        for layer in _existing_layers(spark, root, RUNS_LAYER)
    )
    attempts_df = reader.json(list(map(storage.literal_path, folders)))
    attempts_with_id_df = attempts_df.withColumn(
        "attempt_id", xxhash64("_metadata.file_name")
    )
    return attempts_with_id_df.replace(TASK_IDS_BY_STEP, subset="task_id")


def listed_files(spark: SparkSession, root: str) -> DataFrame:
    """List the raw, bronze and silver files under a storage root, using the `stored_files` schema.

    No files are opened. Empty and hidden files are included, and the part files of a landed file
    are reported as one file. In the `releases` table, `write_no` numbers the sealed releases in
    order and is null for unsealed ones. All other tables are fully overwritten, so their
    `write_no` is 1.
    """
    entries = (
        (f"{layer}/{path}", size, modified_millis)
        for layer in _existing_layers(spark, root, *DATA_LAYERS)
        for path, size, modified_millis in storage.walk_files(
            spark, storage.join_path(root, layer)
        )
    )
    files_df = _write_file_listing(spark, entries)
    file_path = regexp_replace(
        "path", f"^(raw/[^/]+/){FILE_COLUMN}=([^/]+)/part-[^/]+$", "$1$2"
    )
    listing_df = files_df.groupBy(file_path.alias("file_path")).agg(
        F.sum("size").alias("size_bytes"),
        to_utc_timestamp_ntz(timestamp_millis(F.max("millis"))).alias("modified_at"),
    )

    path = col("file_path")
    sealed_releases_df = listing_df.where(
        path.rlike("^silver/[^/]+/releases/_sealed/[^.]")
    ).select(
        regexp_replace(path, "/_sealed(/[^/]+)$", "$1").alias("release"),
        row_number()
        .over(Window.partitionBy(parent(path)).orderBy(path))
        .alias("release_no"),
    )
    release_path = regexp_substr(path, lit("^silver/[^/]+/releases/[^/]+"))
    versioned_df = listing_df.withColumn("release", release_path).join(
        sealed_releases_df, "release", "left"
    )
    write_no = when(is_data_file(path), nvl2("release", "release_no", lit(1)))
    return versioned_df.select(*listing_df.columns, write_no.alias("write_no"))


def _write_file_listing(
    spark: SparkSession, entries: Iterator[tuple[str, int, int]]
) -> DataFrame:
    """Write the file listing in batches to a table in shared scratch storage and read it back."""
    schema = "path string, size bigint, millis bigint"
    folder = new_scratch_path(spark, "listing")
    storage.make_folder(spark, folder)
    while batch := list(islice(entries, BATCH_FILES)):
        metadata_frame(spark, batch, schema).coalesce(1).write.parquet(
            folder, mode="append"
        )
    return spark.read.schema(schema).parquet(storage.literal_path(folder))


def _existing_layers(spark: SparkSession, root: str, *layers: str) -> list[str]:
    if not storage.exists(spark, root):
        raise FileNotFoundError(f"there is no storage root {root}")
    return [
        layer
        for layer in layers
        if storage.exists(spark, storage.join_path(root, layer))
    ]


def write_inventory(spark: SparkSession, root: str, data_dir: str) -> None:
    """Overwrite `task_runs` and `stored_files` in `data_dir` with the lake's current inventory."""
    with scratch_scope(spark):
        for table_name, read_fn in (
            ("task_runs", logged_attempts),
            ("stored_files", listed_files),
        ):
            read_fn(spark, root).write.parquet(
                table_path(data_dir, table_name), mode="overwrite"
            )
