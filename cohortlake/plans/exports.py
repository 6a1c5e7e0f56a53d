"""Export tables as CSV or JSON files and load those exports back into bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlake.plans.bronze import overwrite_bronze_table
from cohortlake.plans.layout import create_scratch_layout
from cohortlake.sources.exchange_files import (
    export_csv,
    export_json,
    import_csv,
    import_json,
)
from cohortlake.sources.storage import join_path
from cohortlake.sources.tables import SCHEMAS, read_table

EXPORTERS = {"csv": export_csv, "json": export_json}
IMPORTERS = {"csv": import_csv, "json": import_json}


def load_export(
    spark: SparkSession,
    export_path: str,
    file_format: str,
    schema: StructType | str,
    bronze_location: str,
    table: str,
) -> DataFrame:
    """Overwrite a bronze table with the contents of the exported files and return it."""
    df = IMPORTERS[file_format](spark, export_path, schema)
    return overwrite_bronze_table(df, bronze_location, table)


def _export_and_reload(
    spark: SparkSession, data_dir: str, table: str, file_format: str
) -> DataFrame:
    layout = create_scratch_layout(spark, f"{file_format}/exchange")
    export_path = join_path(layout.raw, f"{table}.{file_format}")
    EXPORTERS[file_format](read_table(spark, data_dir, table), export_path)
    return load_export(
        spark, export_path, file_format, SCHEMAS[table], layout.bronze, table
    )


def csv_bronze_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export members as CSV and return the bronze table loaded from those files."""
    return _export_and_reload(spark, data_dir, "members", "csv")


def json_bronze_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export groups as JSON Lines, including arrays and structs, and reload them into bronze."""
    return _export_and_reload(spark, data_dir, "interest_groups", "json")
