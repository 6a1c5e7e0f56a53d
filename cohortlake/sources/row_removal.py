"""Delete rows from a Parquet table by rewriting only the files that contain them.

Each affected file is replaced under the same name. An interruption therefore neither loses nor
duplicates other rows, and the deleted rows do not remain in superseded files.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, raise_error, xxhash64

from cohortlake.session import run_concurrently
from cohortlake.sources import storage
from cohortlake.sources.catalog import DATA_FILE_OPTIONS
from cohortlake.sources.metadata import metadata_frame
from cohortlake.sources.scratch import materialize, working_folder

# Maximum files rewritten per job. Limits temporary storage and the work lost to an interruption.
FILES_PER_JOB = 10_000

# A complete replacement is staged next to the original under this prefix, which readers ignore.
_STAGING_PREFIX = "_new-"
_FILE = "_stored_file"
_NUMBER = "_file_number"
_KEY = "_removed_key"


def delete_rows_by_key(
    folder: str, key: Column, keys_df: DataFrame, files_per_job: int = FILES_PER_JOB
) -> int:
    """Delete rows whose `key` is in the single-column `keys_df` from all files under `folder`.

    Returns the number of rewritten files. Null keys never match. Subfolders may differ in their
    non-key columns. Concurrent writers are not supported. If interrupted, call again to resume.
    """
    spark = keys_df.sparkSession
    keys_df = keys_df.toDF(_KEY)
    if not _recover_and_check_for_data(spark, folder):
        return 0
    table_df = spark.read.options(**DATA_FILE_OPTIONS).parquet(
        storage.literal_path(folder)
    )
    rewritten_count = 0
    with working_folder(spark, "removal") as scratch_dir:
        affected_files_df = materialize(
            _find_files_with_keys(table_df, key, keys_df), scratch_dir
        )
        for uris in _iter_file_batches(affected_files_df, files_per_job):
            retained_df = _read_with_file_index(spark, uris).join(
                keys_df, key == col(_KEY), "anti"
            )
            _rewrite_files(retained_df, uris, folder)
            rewritten_count += len(uris)
    return rewritten_count


def _recover_and_check_for_data(spark: SparkSession, folder: str) -> bool:
    """Commit replacements staged by an interrupted call, and return whether data files exist."""
    has_data = False
    for path, _, _ in (
        storage.walk_files(spark, folder) if storage.exists(spark, folder) else ()
    ):
        *parents, name = path.split("/")
        if any(parent.startswith(("_", ".")) for parent in parents):
            continue
        if name.startswith(_STAGING_PREFIX):
            name = name.removeprefix(_STAGING_PREFIX)
            target = storage.join_path(folder, *parents, name)
            storage.replace_file(spark, target, storage.join_path(folder, path))
        has_data |= name.startswith("part-")
    return has_data


def _find_files_with_keys(
    table_df: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Find files with matching keys. The join uses path hashes; collisions only cost a rewrite."""
    path = col("_metadata.file_path")
    file_keys_df = table_df.select(xxhash64(path).alias(_NUMBER), key.alias(_KEY))
    hashes_df = file_keys_df.join(keys_df, _KEY, "semi").select(_NUMBER).distinct()
    files_df = table_df.select(path.alias(_FILE)).distinct()
    return files_df.join(hashes_df, xxhash64(_FILE) == col(_NUMBER)).select(_FILE)


def _iter_file_batches(files_df: DataFrame, batch_size: int) -> Iterator[list[str]]:
    """Yield batches of up to `batch_size` file URIs that share a parent folder."""
    uris = (row[0] for row in files_df.orderBy(_FILE).toLocalIterator())
    for _, folder_uris in groupby(uris, key=lambda uri: uri.rpartition("/")[0]):
        while batch := list(islice(folder_uris, batch_size)):
            yield batch


def _uri_to_literal_path(uri: str) -> str:
    return storage.literal_path(unquote(uri))


def _read_with_file_index(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Read the files and tag each row with the index of its file in `uris`."""
    df = spark.read.parquet(*map(_uri_to_literal_path, uris), mergeSchema=True)
    index_df = broadcast(
        metadata_frame(spark, enumerate(uris), f"{_NUMBER} int, {_FILE} string")
    )
    joined_df = df.withColumn(_FILE, col("_metadata.file_path")).join(
        index_df, _FILE, "left"
    )
    index = coalesce(
        _NUMBER, raise_error("a file was read under another path than listed")
    )
    return joined_df.withColumn(_NUMBER, index).drop(_FILE)


def _rewrite_files(retained_df: DataFrame, uris: Sequence[str], folder: str) -> None:
    """Rewrite each file with its retained rows. Task `n` writes only file `n`, avoiding a sort."""
    spark = retained_df.sparkSession
    with working_folder(spark, "removal", folder) as staging_dir:
        partitioned_df = retained_df.repartitionById(len(uris), col(_NUMBER)).drop(
            _NUMBER
        )
        partitioned_df.write.option("maxRecordsPerFile", 0).parquet(
            staging_dir, mode="append"
        )
        files_by_task = _list_files_by_task(spark, staging_dir)

        def commit_file(index: int) -> None:
            output_path = files_by_task.get(index)
            path = unquote(uris[index])
            if output_path is None:
                empty_output_dir = storage.join_path(staging_dir, f"empty-{index}")
                partitioned_df.limit(0).write.parquet(empty_output_dir)
                (output_path,) = _list_files_by_task(spark, empty_output_dir).values()
            parent, _, name = path.rpartition("/")
            staged_path = storage.join_path(parent, _STAGING_PREFIX + name)
            storage.move(spark, output_path, staged_path)
            storage.replace_file(spark, path, staged_path)

        run_concurrently(spark, commit_file, range(len(uris)))


def _list_files_by_task(spark: SparkSession, folder: str) -> dict[int, str]:
    """Return the data files from a single write, keyed by task index."""
    names = [
        e.name for e in storage.list_folder(spark, folder) if e.name.startswith("part-")
    ]
    files = {int(name.split("-")[1]): storage.join_path(folder, name) for name in names}
    if len(files) < len(names):
        raise RuntimeError(f"a task wrote more than one file to {folder}")
    return files
