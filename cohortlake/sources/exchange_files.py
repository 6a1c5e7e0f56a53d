"""Lossless export and import of tables as CSV and JSON Lines files."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import StructType

from cohortlake.functions.json_fields import UNLIMITED_PARSER_OPTIONS
from cohortlake.sources.text_files import CSV_OPTIONS

# A multiline CSV file is read by a single task, so cap the number of records per file.
MAX_RECORDS_PER_CSV_FILE = 500_000

# The default formats truncate to milliseconds. Readers need no format and are faster without one.
_TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
_JSON_OPTIONS = {**UNLIMITED_PARSER_OPTIONS, "lineSep": "\n", "timeZone": "UTC"}
_LOSSLESS_CSV_OPTIONS = {
    **CSV_OPTIONS,
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(rows: DataFrame, folder: str) -> None:
    """Overwrite a folder with CSV files. Nulls are empty fields, and empty strings are quoted."""
    if len(rows.columns) < 2:
        raise ValueError(
            "a null in a one-column CSV file would be a blank line; use JSON instead"
        )
    writer = rows.write.options(**_LOSSLESS_CSV_OPTIONS, **_TIME_FORMATS)
    writer.option("maxRecordsPerFile", MAX_RECORDS_PER_CSV_FILE).csv(
        folder, mode="overwrite"
    )


def import_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read the output of `export_csv`, failing on any record that does not match the schema."""
    # Spark converts every value equal to `nullValue` to null, even if it is quoted. With a random
    # sentinel that matches no data, only unquoted empty fields become null.
    reader = spark.read.options(**_LOSSLESS_CSV_OPTIONS, nullValue=uuid.uuid4().hex)
    return reader.csv(folder, schema, multiLine=True, mode="FAILFAST")


def export_json(rows: DataFrame, folder: str) -> None:
    """Overwrite a folder with JSON Lines files."""
    rows.write.options(**_JSON_OPTIONS, **_TIME_FORMATS).json(folder, mode="overwrite")


def to_json_line() -> Column:
    """Serialize a row to the same JSON line that `export_json` writes."""
    return to_json(struct("*"), {**_JSON_OPTIONS, **_TIME_FORMATS})


def import_json(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the output of `export_json`, failing on any record that does not match the schema."""
    return spark.read.options(**_JSON_OPTIONS).json(folder, schema, mode="FAILFAST")
