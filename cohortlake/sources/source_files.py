"""Source files delivered as two tables: a file manifest and the raw text records."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortlake.sources.metadata import collect_metadata
from cohortlake.sources.tables import read_table


@dataclass(frozen=True)
class SourceFile:
    """A text file consisting of an optional header line and records in `record_id` order."""

    file_id: int
    dataset: str
    file_name: str
    file_format: str
    header_line: str | None


@dataclass(frozen=True)
class Source:
    """Source files to ingest, with a records table that may also cover other files."""

    files: tuple[SourceFile, ...]
    all_records: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.all_records.sparkSession

    @property
    def datasets(self) -> list[str]:
        return sorted({file.dataset for file in self.files})

    @property
    def formats(self) -> dict[str, str]:
        """File formats keyed by file name. Assumes the source contains a single dataset."""
        return {file.file_name: file.file_format for file in self.files}

    @property
    def records(self) -> DataFrame:
        """The records of these files. Predicate pushdown skips row groups with no matches."""
        return self.all_records.where(
            col("file_id").isin([file.file_id for file in self.files])
        )

    def where(self, predicate: Callable[[SourceFile], bool]) -> "Source":
        return Source(tuple(filter(predicate, self.files)), self.all_records)

    def of_dataset(self, dataset: str) -> "Source":
        if dataset not in self.datasets:
            raise ValueError(f"the source has no dataset {dataset!r}")
        return self.where(lambda file: file.dataset == dataset)

    def of_format(self, file_format: str) -> "Source":
        return self.where(lambda file: file.file_format == file_format)

    def named(self, file_name: str) -> "Source":
        return self.where(lambda file: file.file_name == file_name)


@dataclass(frozen=True)
class RawTables:
    """Source files to query in place. The manifest stays a DataFrame, so it has no size limit."""

    manifest: DataFrame
    all_records: DataFrame

    @property
    def records(self) -> DataFrame:
        return self.all_records.join(self.manifest, "file_id", "semi")

    def where(self, condition: Column) -> "RawTables":
        return RawTables(self.manifest.where(condition), self.all_records)

    def of_format(self, file_format: str) -> "RawTables":
        return self.where(col("file_format") == file_format)

    def with_header(self) -> "RawTables":
        return self.where(col("header_line").isNotNull())


def read_raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables(
        *(read_table(spark, data_dir, name) for name in ("raw_files", "raw_records"))
    )


def read_source(spark: SparkSession, data_dir: str) -> Source:
    """Build a `Source` from the `raw_files` and `raw_records` tables."""
    manifest = collect_metadata(
        read_table(spark, data_dir, "raw_files"), "source files"
    )
    files = tuple(
        SourceFile(*row) for row in sorted(manifest, key=lambda row: row.file_id)
    )
    return Source(files, read_table(spark, data_dir, "raw_records"))
