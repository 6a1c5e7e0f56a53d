"""Validate declared serving schemas against the stored silver data before publishing.

An external table with a wrong folder or column name silently returns no rows or null values.
"""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from cohortlake.plans.layout import create_scratch_layout
from cohortlake.plans.serving import SERVING_TABLES
from cohortlake.plans.silver import build_silver
from cohortlake.session import run_concurrently
from cohortlake.sources import storage
from cohortlake.sources.catalog import DATA_FILE_OPTIONS, quoted
from cohortlake.sources.metadata import metadata_frame
from cohortlake.sources.tables import resolve_table_path

_FINDINGS_SCHEMA = """
    serving_table string, column_name string, declared_type string, stored_type string,
    finding string, filled_values bigint
"""


def validate_declared_schemas(
    spark: SparkSession,
    silver_location: str,
    declared_schemas: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Check each table's declared column types against the silver folder of the same name.

    Returns one row per declared column with its non-null count and the first applicable finding:
    'missing_folder' (also used for a folder without data files), 'missing_column', 'needs_cast'
    or 'ok'.
    """

    def validate_table(table: str) -> list[tuple]:
        column_stats = _get_stored_column_stats(
            spark, storage.child_path(silver_location, table)
        )
        return [
            (
                table,
                column,
                declared_type,
                *_check_column_type(column, declared_type, column_stats),
            )
            for column, declared_type in declared_schemas[table].items()
        ]

    findings = run_concurrently(spark, validate_table, declared_schemas)
    return metadata_frame(
        spark, (row for rows in findings for row in rows), _FINDINGS_SCHEMA
    )


def _get_stored_column_stats(
    spark: SparkSession, folder: str
) -> dict[str, tuple[str, int]] | None:
    """Return the type and non-null count of each column in a folder's data files."""
    if not storage.exists(spark, folder):
        return None
    try:
        df = spark.read.options(**DATA_FILE_OPTIONS).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise
    non_null_counts = df.agg(
        *(count(quoted(name)).alias(name) for name in df.columns)
    ).first()
    return {name: (data_type, non_null_counts[name]) for name, data_type in df.dtypes}


def _check_column_type(
    column: str, declared_type: str, column_stats: Mapping[str, tuple[str, int]] | None
) -> tuple[str | None, str, int]:
    if column_stats is None:
        return None, "missing_folder", 0
    if column not in column_stats:
        return None, "missing_column", 0
    stored_type, non_null_count = column_stats[column]
    return (
        stored_type,
        "ok" if stored_type == declared_type else "needs_cast",
        non_null_count,
    )


def serving_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and report name and type mismatches against the serving tables."""
    silver_location = create_scratch_layout(spark, "community").silver
    build_silver(spark, resolve_table_path(spark, data_dir, "members"), silver_location)
    declared_schemas = {table.name: table.columns for table in SERVING_TABLES}
    return validate_declared_schemas(spark, silver_location, declared_schemas)
