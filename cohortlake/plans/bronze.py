"""Raw-to-bronze ingestion: one Parquet folder and one catalog table per raw file."""

import json
import logging
import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from enum import Enum
from functools import partial
from pathlib import PurePosixPath

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    lit,
    regexp_count,
    size,
    when,
)

from cohortlake.plans.landing import FILE_COLUMN, land_files
from cohortlake.plans.layout import DatasetLayout
from cohortlake.plans.status import (
    STATUS_FILE,
    format_error,
    emit_failure,
    emit_success,
)
from cohortlake.session import run_concurrently
from cohortlake.sources import catalog, storage
from cohortlake.sources.declared_files import (
    UNPARSED_VALUES_COLUMN,
    DeclaredFile,
    parse_declared_csv,
    parse_declared_json,
    read_multiline_csv,
)
from cohortlake.sources.exchange_files import import_json
from cohortlake.sources.metadata import metadata_frame
from cohortlake.sources.scratch import WORKING_PREFIX, new_scratch_path
from cohortlake.sources.source_files import Source, read_source
from cohortlake.sources.text_files import (
    SCHEMA_INFERENCE_PARSERS,
    CORRUPT_RECORD_COLUMN,
    DEFAULT_MAX_FIELDS,
    LineParser,
    TextFile,
    inspect_text_file,
)

logger = logging.getLogger(__name__)

REPORT_FILE = "_load_report.json"

# Marker, checksum and temporary files that this library and Spark write to a raw folder.
_MARKER_FILE_PATTERN = re.compile(
    rf"{re.escape(STATUS_FILE)}|_SUCCESS|\..+\.crc|{WORKING_PREFIX}.*"
)
# Key for the row count in the write metrics, alongside the per-column parse failure counts.
_ROW_COUNT_KEY = "*"
# Replaces the empty table name of a file such as `.csv`. It cannot collide with another name.
_EMPTY_NAME_PLACEHOLDER = "."

_REPORT_SCHEMA = """
    dataset string, file_name string, table_name string, outcome string, row_count bigint,
    message string
"""


class LoadOutcome(str, Enum):
    """Possible outcomes of loading a raw file, in order of precedence."""

    UNKNOWN_FORMAT = "unknown_format"
    NAME_COLLISION = "name_collision"
    EMPTY_FILE = "empty_file"
    ERROR = "error"
    LOADED = "loaded"


@dataclass(frozen=True)
class RawFile:
    """A single file, or a folder of part files, in a raw folder."""

    name: str
    path: str
    file_format: str
    declared: DeclaredFile | None

    @property
    def table_name(self) -> str:
        return derive_table_name(self.name)


@dataclass(frozen=True)
class LoadResult:
    """The result of loading one file. `unreadable` counts parse failures per declared column."""

    file_name: str
    table_name: str
    outcome: LoadOutcome
    message: str
    row_count: int | None = None
    unreadable: Mapping[str, int] = field(default_factory=dict)


def derive_table_name(file_name: str) -> str:
    return file_name.partition(".")[0]


def table_folder(bronze_location: str, table: str) -> str:
    return storage.child_path(bronze_location, table or _EMPTY_NAME_PLACEHOLDER)


def quarantine_folder(bronze_location: str, table: str) -> str:
    """Return the path of a bronze table's quarantined records."""
    return table_folder(storage.join_path(bronze_location, "_quarantine"), table)


def archive_folder(bronze_location: str, table: str) -> str:
    """Return the path of a bronze table's archive, which has one subfolder per version."""
    return table_folder(storage.join_path(bronze_location, "_retired"), table.lower())


def catalog_table_name(bronze_location: str, table: str) -> str:
    namespace = catalog.get_namespace("bronze", bronze_location)
    return catalog.qualified_name(namespace, table or _EMPTY_NAME_PLACEHOLDER)


def overwrite_bronze_table(
    rows: DataFrame, bronze_location: str, table: str
) -> DataFrame:
    """Overwrite a bronze table's files, schema and catalog entry, and return the new table."""
    spark = rows.sparkSession
    qualified_name = catalog_table_name(bronze_location, table)
    catalog.ensure_namespace(spark, "bronze", bronze_location)
    catalog.overwrite_table(rows, qualified_name, table_folder(bronze_location, table))
    return spark.table(qualified_name)


def archive_bronze_table(spark: SparkSession, bronze_location: str, table: str) -> None:
    """Drop a table from the catalog and move its files to `archive_folder`."""
    spark.sql(f"DROP TABLE IF EXISTS {catalog_table_name(bronze_location, table)}")
    if storage.exists(spark, table_path := table_folder(bronze_location, table)):
        archive_path = storage.join_path(
            archive_folder(bronze_location, table), uuid.uuid4().hex
        )
        storage.move(spark, table_path, archive_path)


def load_raw_folder_with_format(
    spark: SparkSession,
    raw_location: str,
    bronze_location: str,
    file_format: str = "csv",
) -> list[LoadResult]:
    """Run `load_raw_folder` with one format for all files, regardless of their extensions.

    A trailing extension such as `.gz` only determines the compression codec. Gzip is not
    splittable, so each gzipped file or part file is read by a single task.
    """
    return load_raw_folder(
        spark, raw_location, bronze_location, default_format=file_format
    )


def load_raw_folder(
    spark: SparkSession,
    raw_location: str,
    bronze_location: str,
    formats: Mapping[str, str] | None = None,
    declared: Sequence[DeclaredFile] = (),
    default_format: str | None = None,
    only: Collection[str] | None = None,
) -> list[LoadResult]:
    """Load each raw file into a bronze table named after the file, up to its first dot.

    `only` restricts the load to the given file names. A file's format comes from `formats`, then
    `default_format`, then its extension. Its schema is inferred unless it is `declared`. Files
    whose table names collide are rejected, except that a declared file takes precedence over
    undeclared ones. A failed file leaves its existing table intact and does not block other files.
    The load report and a status record are written to `bronze_location`. The status is successful
    only if every file loaded.
    """
    if raw_location.rstrip("/") == bronze_location.rstrip("/"):
        raise ValueError(
            "bronze tables written into the raw folder would replace raw files"
        )
    if not storage.exists(spark, raw_location):
        raise FileNotFoundError(f"there is no raw folder {raw_location}")
    all_files = _list_raw_files(
        spark, raw_location, formats or {}, default_format, declared
    )
    files = [file for file in all_files if only is None or file.name in only]
    all_name_counts = Counter(file.table_name.lower() for file in files)
    declared_name_counts = Counter(
        file.table_name.lower() for file in files if file.declared
    )
    catalog.ensure_namespace(spark, "bronze", bronze_location)

    def try_load_file(file: RawFile) -> LoadResult:
        name_counts = declared_name_counts if file.declared else all_name_counts
        if file.file_format not in SCHEMA_INFERENCE_PARSERS:
            return _build_rejected_result(
                file, LoadOutcome.UNKNOWN_FORMAT, f"no reader for {file.file_format!r}"
            )
        if name_counts[file.table_name.lower()] > 1:
            return _build_rejected_result(
                file, LoadOutcome.NAME_COLLISION, "another file has the same table name"
            )
        try:
            return _load_file(spark, file, bronze_location)
        except Exception as error:
            logger.exception("cannot load %s", file.path)
            return _build_rejected_result(file, LoadOutcome.ERROR, format_error(error))

    results = run_concurrently(spark, try_load_file, files)
    _write_report(spark, results, bronze_location)
    return results


def _list_raw_files(
    spark: SparkSession,
    raw_location: str,
    formats: Mapping[str, str],
    default_format: str | None,
    declared: Sequence[DeclaredFile],
) -> list[RawFile]:
    declarations = {(file.file_name, file.file_format): file for file in declared}
    files = []
    for entry in storage.list_folder(spark, raw_location):
        if _MARKER_FILE_PATTERN.fullmatch(entry.name):
            continue
        name = entry.partition_value(FILE_COLUMN) or entry.name
        path = storage.literal_path(storage.join_path(raw_location, entry.name))
        file_format = formats.get(
            name, default_format or PurePosixPath(name).suffix[1:].lower()
        )
        files.append(
            RawFile(name, path, file_format, declarations.get((name, file_format)))
        )
    return files


def _build_rejected_result(
    file: RawFile, outcome: LoadOutcome, message: str
) -> LoadResult:
    return LoadResult(file.name, file.table_name, outcome, message)


def _load_file(spark: SparkSession, file: RawFile, bronze_location: str) -> LoadResult:
    if PurePosixPath(file.path).name.startswith((".", "_")):
        return _build_rejected_result(
            file, LoadOutcome.ERROR, "Spark cannot read a name that begins with . or _"
        )

    declared = file.declared
    write = partial(_write_with_metrics, file, bronze_location)
    if declared and declared.is_export:
        metrics = write(import_json(spark, file.path, declared.schema))
    elif (text_file := inspect_text_file(spark, file.path)) is None:
        return _build_rejected_result(
            file, LoadOutcome.EMPTY_FILE, "the file has no line that is not blank"
        )
    elif declared is None:
        parse = SCHEMA_INFERENCE_PARSERS[file.file_format](text_file)
        is_csv = file.file_format == "csv"
        metrics = (
            _write_csv_lines(text_file, parse, write)
            if is_csv
            else write(parse(text_file.lines()))
        )
    elif file.file_format == "json" and declared.keeps_malformed:
        metrics = write(parse_declared_json(text_file.lines(), declared))
    elif file.file_format == "json":
        quarantine_path = quarantine_folder(bronze_location, file.table_name)
        metrics = _write_with_quarantine(
            parse_declared_json(text_file.lines(), declared), quarantine_path, write
        )
    elif declared.multiline:
        metrics = _write_multiline_csv(text_file, declared, write)
    else:
        metrics = _write_csv_lines(
            text_file,
            lambda lines: parse_declared_csv(lines, text_file, declared),
            write,
        )

    row_count = metrics.pop(_ROW_COUNT_KEY)
    message = f"{row_count} rows loaded, {metrics.total()} values unreadable"
    return LoadResult(
        file.name,
        file.table_name,
        LoadOutcome.LOADED,
        message,
        row_count,
        dict(metrics),
    )


def _write_with_metrics(
    file: RawFile, bronze_location: str, rows: DataFrame, append: bool = False
) -> Counter:
    """Write a file's bronze table, counting rows and parse failures during the write."""
    tracks_parse_failures = file.declared and not file.declared.is_export
    columns = list(file.declared.columns) if tracks_parse_failures else []
    observation = Observation()
    failure_counts = (count(col(UNPARSED_VALUES_COLUMN)[column]) for column in columns)
    observed_df = rows.observe(
        observation, array(count("*"), *failure_counts).alias("counts")
    )
    if append:
        observed_df.write.insertInto(
            catalog_table_name(bronze_location, file.table_name)
        )
    else:
        overwrite_bronze_table(observed_df, bronze_location, file.table_name)
    return Counter(
        dict(zip([_ROW_COUNT_KEY, *columns], observation.get["counts"], strict=True))
    )


def _write_csv_lines(
    text_file: TextFile, parse: LineParser, write: Callable[..., Counter]
) -> Counter:
    """Write one row per CSV line, skipping one header per part file.

    A scan cannot identify the first line of a part file. All lines equal to the header are
    therefore filtered out and counted, and any beyond one per part file are then appended as data.
    """
    is_header = col("value") == text_file.first_line
    observation = Observation()
    part_count = size(collect_set(when(is_header, col("piece"))))
    lines = text_file.lines().observe(
        observation, (count_if(is_header) - part_count).alias("repeats")
    )
    metrics = write(parse(lines.where(~is_header)))
    if repeat_count := observation.get["repeats"]:
        repeated_headers = text_file.spark.range(repeat_count).select(
            lit(text_file.first_line).alias("value")
        )
        metrics.update(write(parse(repeated_headers), append=True))
    return metrics


def _write_multiline_csv(
    text_file: TextFile, declared: DeclaredFile, write: Callable[..., Counter]
) -> Counter:
    """Write a multiline CSV, retrying with a higher field limit if the default may be too low.

    The new limit is based on the highest comma count of any part file.
    """
    try:
        return write(read_multiline_csv(text_file, declared, DEFAULT_MAX_FIELDS))
    except (Py4JJavaError, PySparkException):
        comma_count = F.sum(regexp_count("value", lit(","))).alias("commas")
        max_commas = (
            text_file.lines()
            .groupBy("piece")
            .agg(comma_count)
            .agg(F.max("commas"))
            .first()[0]
        )
        if max_commas < DEFAULT_MAX_FIELDS:
            raise
        return write(read_multiline_csv(text_file, declared, max_commas + 1))


def _write_with_quarantine(
    parsed_df: DataFrame, quarantine_path: str, write: Callable[..., Counter]
) -> Counter:
    """Write valid records to the table and quarantine malformed lines, parsing only once."""
    corrupt_record = col(CORRUPT_RECORD_COLUMN)
    parsed_df.persist()
    try:
        metrics = write(
            parsed_df.where(corrupt_record.isNull()).drop(CORRUPT_RECORD_COLUMN)
        )
        malformed_df = parsed_df.where(corrupt_record.isNotNull()).select(
            corrupt_record.alias("line")
        )
        malformed_df.write.parquet(quarantine_path, mode="overwrite")
        return metrics
    finally:
        parsed_df.unpersist()


def _write_report(
    spark: SparkSession, results: Sequence[LoadResult], location: str
) -> None:
    report = "".join(json.dumps(asdict(result)) + "\n" for result in results)
    storage.write_text(spark, storage.join_path(location, REPORT_FILE), report)
    failures = [
        f"{r.file_name}: {r.message}"
        for r in results
        if r.outcome is not LoadOutcome.LOADED
    ]
    if failures:
        emit_failure(spark, location, __name__, "; ".join(failures))
    else:
        table_paths = (table_folder(location, result.table_name) for result in results)
        emit_success(spark, location, __name__, table_paths)


def land_and_load(
    source: Source, root: str, declared: Sequence[DeclaredFile] = ()
) -> dict[DatasetLayout, list[LoadResult]]:
    """Land the source files in raw, load them into bronze, and return the results per dataset."""

    def load_dataset(layout: DatasetLayout) -> list[LoadResult]:
        file_formats = source.of_dataset(layout.dataset).formats
        return load_raw_folder(
            source.spark,
            layout.raw,
            layout.bronze,
            file_formats,
            declared,
            only=file_formats,
        )

    land_files(source, root)
    layouts = [DatasetLayout(root, dataset) for dataset in source.datasets]
    return dict(
        zip(layouts, run_concurrently(source.spark, load_dataset, layouts), strict=True)
    )


def raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all source files, load each with an inferred schema, and return a per-file report."""
    results_by_layout = land_and_load(
        read_source(spark, data_dir), new_scratch_path(spark, "lake")
    )
    rows = (
        (
            layout.dataset,
            r.file_name,
            r.table_name,
            r.outcome.value,
            r.row_count,
            r.message,
        )
        for layout, results in results_by_layout.items()
        for r in results
    )
    return metadata_frame(spark, rows, _REPORT_SCHEMA)
