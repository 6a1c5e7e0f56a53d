"""Source to raw: land every source file, unchanged, in its dataset's raw folder.

Each file is written to the partition directory `file=<name>` as ordered part files that each start
with the header. All files of all datasets share one range shuffle and one write, so write and
downstream read parallelism scale with file size. When a single file is landed and its records are
verified to be in order, it is written in scan order without a shuffle or sort.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_count,
    regexp_extract,
    spark_partition_id,
    try_subtract,
    when,
    zeroifnull,
)

from cohortlake.functions.values import all_not_null, is_blank
from cohortlake.plans.layout import DatasetLayout, schema_name
from cohortlake.plans.status import format_error, emit_failure, emit_success
from cohortlake.session import run_concurrently
from cohortlake.sources import storage
from cohortlake.sources.catalog import overwrite_folders
from cohortlake.sources.metadata import (
    collect_metadata,
    metadata_frame,
    union_with_schema,
)
from cohortlake.sources.scratch import new_scratch_path
from cohortlake.sources.source_files import Source, SourceFile, read_source

FILE_COLUMN = "file"

# Scheduled runs land their files repeatedly, and uncompressed text is many times larger than bronze.
SCHEDULED_COMPRESSION = "gzip"
# Higher gzip levels are much slower and barely improve the compression ratio.
_TEXT_OPTIONS = {"lineSep": "\n", "zlib.compress.level": "FOUR"}

# Header lines are broadcast, so their combined size is capped.
MAX_HEADER_BYTES = 256 << 20

# Headers have a null record ID, so they sort first within each file.
_LINE_ORDER_COLUMNS = ("file_id", "record_id")

# `monotonically_increasing_id` stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = 2**33 - 1

_FILES_SCHEMA = f"""
    file_id bigint, dataset string, folder string, {FILE_COLUMN} string, header_line string,
    piece_header string, header_record_id bigint
"""


class PieceHeader(NamedTuple):
    """The header line repeated in subsequent part files, and its source record ID, if any."""

    line: str | None = None
    record_id: int | None = None


@dataclass(frozen=True)
class LandedFile:
    """A source file landed in a raw folder."""

    file: SourceFile
    raw_folder: str
    piece_header: PieceHeader

    @property
    def path(self) -> str:
        return storage.partition_path(self.raw_folder, FILE_COLUMN, self.file.file_name)


def land_files(
    source: Source, root: str, tasks: int | None = None, compression: str = "none"
) -> list[LandedFile]:
    """Land the source files under a storage root, overwriting any previous copies.

    A status record is written to each dataset's raw folder, even if landing fails. `tasks` sets
    the number of write tasks; by default Spark derives it from the input size. With a
    `compression` codec such as "gzip", each part file is compressed independently.
    """
    _check_name_collisions(source.files)
    spark = source.spark
    folders = {dataset: DatasetLayout(root, dataset).raw for dataset in source.datasets}
    try:
        headers = _get_part_headers(source)
        landed = [
            LandedFile(file, folders[file.dataset], headers[file])
            for file in source.files
        ]
        if landed:
            _write_files(source, landed, root, tasks, compression)
    except Exception as error:
        for folder in folders.values():
            emit_failure(spark, folder, __name__, format_error(error))
        raise
    for folder in folders.values():
        paths = (item.path for item in landed if item.raw_folder == folder)
        emit_success(spark, folder, __name__, paths)
    return landed


def make_shared_landing_step(source: Source, root: str) -> Callable[[], None]:
    """Return a thread-safe step, shared by scheduled runs, that lands compressed files once."""
    land_once = cache(
        lambda: land_files(source, root, compression=SCHEDULED_COMPRESSION)
    )
    lock = Lock()

    def land() -> None:
        with lock:
            land_once()

    return land


def _check_name_collisions(files: Sequence[SourceFile]) -> None:
    if not all(file.file_name for file in files):
        raise ValueError("every source file needs a name")
    path_counts = Counter(
        f"{schema_name(file.dataset)}/{file.file_name}" for file in files
    )
    duplicate_paths = [path for path, count in path_counts.items() if count > 1]
    if duplicate_paths:
        raise ValueError(
            f"several source files would land at {', '.join(duplicate_paths)}"
        )


def _get_part_headers(source: Source) -> dict[SourceFile, PieceHeader]:
    """Return each file's part header. CSV readers use each part's first non-blank line as one."""

    def has_header(file: SourceFile) -> bool:
        return bool((file.header_line or "").strip(" "))

    headerless_source = source.where(
        lambda file: file.file_format == "csv" and not has_header(file)
    )
    first_line = regexp_extract("record_text", r"(?md)^ *+[^ \n].*", 0)
    first_lines = headerless_source.records.where(first_line != "").groupBy("file_id")
    first_lines = first_lines.agg(min_by(first_line, "record_id"), F.min("record_id"))
    headers = {
        file_id: PieceHeader(*fields)
        for file_id, *fields in collect_metadata(first_lines, "files")
    }
    for file in filter(has_header, source.files):
        headers[file.file_id] = PieceHeader(file.header_line)
    return {file: headers.get(file.file_id, PieceHeader()) for file in source.files}


def _write_files(
    source: Source,
    landed: Sequence[LandedFile],
    root: str,
    tasks: int | None,
    compression: str,
) -> None:
    spark = source.spark
    paths = {item.file.file_id: item.path for item in landed}
    header_lines = (
        (item.file.header_line or "") + (item.piece_header.line or "")
        for item in landed
    )
    if sum(len(line.encode()) for line in header_lines) > MAX_HEADER_BYTES:
        raise ValueError(
            "the header lines are too long to land together; land fewer files at once"
        )
    if (
        len(landed) == 1
        and tasks is None
        and (start_ids := _ordered_firsts(source.records))
    ):
        text = _build_parts_in_scan_order(source.records, landed[0], start_ids)
    else:
        text = _build_sorted_parts(source.records, landed, tasks)
    written_ids = overwrite_folders(
        text, paths, root, "text", compression=compression, **_TEXT_OPTIONS
    )

    def write_empty_file(file_id: int) -> None:
        empty_df = metadata_frame(spark, [], "value string")
        empty_df.write.mode("overwrite").text(paths[file_id], compression)

    run_concurrently(spark, write_empty_file, paths.keys() - written_ids)


def _row_index_in_partition() -> Column:
    return monotonically_increasing_id().bitwiseAND(_POSITION_MASK)


def _ordered_firsts(records: DataFrame) -> dict[int, int]:
    """Return each partition's first record ID, or an empty dict if the ordering check fails.

    IDs must be consecutive within each partition and increasing across partitions. Only the ID
    column is read.
    """
    start_id = try_subtract("record_id", _row_index_in_partition()).alias("first")
    by_partition = records.select(spark_partition_id().alias("part"), start_id).groupBy(
        "part"
    )
    is_consecutive = (F.min("first") == F.max("first")) & (
        F.count("first") == F.count("*")
    )
    summary_df = by_partition.agg(
        F.min("first").alias("first"),
        F.count("*").alias("size"),
        is_consecutive.alias("is_run"),
    )
    partition_stats = sorted(summary_df.collect())
    is_ordered = all(row.is_run for row in partition_stats) and all(
        row.first + row.size <= next_row.first
        for row, next_row in pairwise(partition_stats)
    )
    return {row.part: row.first for row in partition_stats} if is_ordered else {}


def _build_parts_in_scan_order(
    records: DataFrame, landed: LandedFile, start_ids: dict[int, int]
) -> DataFrame:
    """Build one part per partition. The write fails if this scan does not match `start_ids`."""
    indexed_df = records.withColumns(
        {"part": spark_partition_id(), "position": _row_index_in_partition()}
    )
    record_id = col("record_id")
    position = col("position")
    part_header, header_record_id = map(lit, landed.piece_header)
    is_past_header = coalesce(record_id > header_record_id, lit(True))
    header = when(record_id == min(start_ids.values()), lit(landed.file.header_line))
    header = header.when((position == 0) & is_past_header, part_header).cast("string")
    start_id = get(
        lit(
            [start_ids.get(partition_id) for partition_id in range(max(start_ids) + 1)]
        ),
        "part",
    )
    line = when(
        record_id == start_id + position, concat_ws("\n", header, "record_text")
    )
    line = line.otherwise(
        raise_error("the records changed their order while they were landed")
    )
    file_id = lit(landed.file.file_id).cast("bigint")
    return indexed_df.select(line.alias("value"), file_id.alias("file_id"))


def _build_sorted_parts(
    records: DataFrame, landed: Sequence[LandedFile], tasks: int | None
) -> DataFrame:
    """Build one sorted part per file and range partition from records in any order."""
    # `read_source` caps the number of files, and a broadcast join preserves the range partitioning.
    files_df = broadcast(_build_file_metadata_df(records.sparkSession, landed))
    partitioned_df = _range_partition_lines(records, files_df, tasks).join(
        files_df, "file_id"
    )
    sorted_df = partitioned_df.sortWithinPartitions(*_LINE_ORDER_COLUMNS).withColumn(
        "position", _row_index_in_partition()
    )

    # Only the first file in a partition can be a continuation from an earlier partition.
    record_id = col("record_id")
    is_past_header = coalesce(
        record_id > col("header_record_id"), record_id.isNotNull()
    )
    header = when((col("position") == 0) & is_past_header, col("piece_header"))
    return sorted_df.select(
        concat_ws("\n", header, "record_text").alias("value"), "file_id"
    )


def _range_partition_lines(
    records: DataFrame, files_df: DataFrame, tasks: int | None
) -> DataFrame:
    """Union all headers and records and range-partition them by `_LINE_ORDER_COLUMNS`."""
    headers_df = files_df.where(all_not_null("header_line")).select(
        "file_id", lit(None), "header_line"
    )
    lines_df = records.select(*_LINE_ORDER_COLUMNS, "record_text").union(headers_df)
    num_partitions_args = () if tasks is None else (tasks,)
    return lines_df.repartitionByRange(*num_partitions_args, *_LINE_ORDER_COLUMNS)


def _build_file_metadata_df(
    spark: SparkSession, landed: Sequence[LandedFile]
) -> DataFrame:
    def to_row(item: LandedFile) -> tuple:
        file = item.file
        folder = f"raw/{schema_name(item.file.dataset)}"
        names = file.dataset, folder, file.file_name
        return file.file_id, *names, file.header_line, *item.piece_header

    return metadata_frame(spark, map(to_row, landed), _FILES_SCHEMA)


def compute_landed_file_stats(
    spark: SparkSession, landed: Sequence[LandedFile]
) -> DataFrame:
    """Read the landed files back and count line feeds and bytes per file, excluding headers."""
    key_columns = ["dataset", FILE_COLUMN]
    totals_df = (
        _read_landed_lines(spark, landed)
        .groupBy(*key_columns, "piece", "bytes")
        .agg(
            F.count("*").alias("lines"),
            bool_or(~is_blank(col("value"))).alias("has_text"),
        )
        .groupBy(*key_columns)
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("bytes").alias("bytes"),
            (count_if("has_text") - 1).alias("later_pieces"),
        )
    )
    files_df = _build_file_metadata_df(spark, landed).join(
        totals_df, key_columns, "left"
    )
    return files_df.select(
        "dataset",
        col(FILE_COLUMN).alias("file_name"),
        "folder",
        _subtract_headers("lines", _count_line_feeds).alias("data_lines"),
        _subtract_headers("bytes", octet_length).alias("data_bytes"),
    )


def _read_landed_lines(spark: SparkSession, landed: Sequence[LandedFile]) -> DataFrame:
    """Read all landed lines with their dataset, source file, and part file name and size."""
    schema = f"value string, {FILE_COLUMN} string"

    def read_dataset(dataset: str, folder: str) -> DataFrame:
        paths = [
            storage.literal_path(item.path)
            for item in landed
            if item.file.dataset == dataset
        ]
        lines_df = (
            spark.read.schema(schema)
            .option("basePath", folder)
            .text(paths, lineSep="\n")
        )
        part_columns = {
            "piece": col("_metadata.file_name"),
            "bytes": col("_metadata.file_size"),
        }
        return lines_df.withColumns({"dataset": lit(dataset), **part_columns})

    folders = {item.file.dataset: item.raw_folder for item in landed}
    dataset_dfs = map(read_dataset, folders, folders.values())
    return union_with_schema(
        spark, dataset_dfs, f"{schema}, dataset string, piece string, bytes bigint"
    )


def _count_line_feeds(text: str) -> Column:
    return regexp_count(text, lit("\n"))


def _subtract_headers(total_column: str, size_fn: Callable[[str], Column]) -> Column:
    header_size, part_header_size = (
        zeroifnull(size_fn(column) + 1) for column in ("header_line", "piece_header")
    )
    return zeroifnull(
        col(total_column) - header_size - col("later_pieces") * part_header_size
    )


def land_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all source files and return their line and byte counts, one row per file."""
    landed = land_files(read_source(spark, data_dir), new_scratch_path(spark, "lake"))
    return compute_landed_file_stats(spark, landed)
