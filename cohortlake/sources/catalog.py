"""Manage namespaces and tables in the session catalog.

Paths are made absolute first, since the catalog resolves relative paths against its warehouse.
"""

import hashlib
import re
import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from cohortlake.functions.paths import DATA_FILE_GLOB
from cohortlake.sources.scratch import is_scratch_path, working_folder
from cohortlake.sources.storage import join_path, list_folder, qualified_path

# Reader options that select a table's data files and ignore any other files in its folder.
DATA_FILE_OPTIONS = {"pathGlobFilter": DATA_FILE_GLOB, "recursiveFileLookup": "true"}


def catalog_name(name: str) -> str:
    """Sanitize a name for the catalog. Changed names get a hash suffix to avoid collisions."""
    sanitized = re.sub(r"[^a-z0-9_]", "_", name.lower())
    return (
        sanitized
        if sanitized == name
        else f"{sanitized}_{hashlib.sha256(name.encode()).hexdigest()[:8]}"
    )


def quoted(identifier: str) -> str:
    """Backtick-quote a SQL identifier or a path used as a table name."""
    return "`" + identifier.replace("`", "``") + "`"


def get_namespace(layer: str, location: str) -> str:
    """Return a dataset's namespace, derived from its layer and its folder's basename.

    Scratch folders get a separate namespace, so a trial run never replaces a production table.
    """
    suffix = "_scratch" if is_scratch_path(location) else ""
    return catalog_name(f"{layer}_{location.rstrip('/').rpartition('/')[2]}{suffix}")


def qualified_name(namespace: str, table: str) -> str:
    """Return the namespace-qualified table name. Table names are case-insensitive."""
    return f"{namespace}.{quoted(catalog_name(table.lower()))}"


def ensure_namespace(spark: SparkSession, layer: str, location: str) -> str:
    """Create the namespace for a dataset's folder if it does not exist, and return its name."""
    namespace = get_namespace(layer, location)
    # Use a dedicated location so that dropping the namespace does not delete the tables' files.
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION :location",
        args={"location": qualified_path(spark, join_path(location, "_namespace"))},
    )
    return namespace


def overwrite_folders(
    rows: DataFrame,
    folders: Mapping[int, str],
    parent: str,
    file_format: str,
    **options: str,
) -> set[int]:
    """Overwrite folders under `parent` in a single write and return the IDs of those written.

    The last column of `rows` holds the target folder ID. The folders are registered as partitions
    of a temporary table. With dynamic partition overwrite, Spark stages the new files and replaces
    a folder's contents only once all are complete. Folders that receive no rows are unchanged.
    """
    spark = rows.sparkSession
    staging_table = f"cohortlake_write_{uuid.uuid4().hex}"
    partition_col = rows.columns[-1]
    partition_specs = (
        f"PARTITION ({partition_col} = {folder_id}) LOCATION :at{i}"
        for i, folder_id in enumerate(folders)
    )
    locations = {
        f"at{i}": qualified_path(spark, path) for i, path in enumerate(folders.values())
    }
    previous_listings = {
        folder_id: list_folder(spark, folder) for folder_id, folder in folders.items()
    }
    table_options = {**options, "partitionOverwriteMode": "dynamic"}
    with working_folder(spark, "write", parent) as staging_folder:
        spark.sql(
            f"""
            CREATE TABLE {staging_table} ({rows.schema.toNullable().toDDL()}) USING {file_format}
            OPTIONS ({", ".join(f"{key} {value!r}" for key, value in table_options.items())})
            PARTITIONED BY ({partition_col}) LOCATION :staging
            """,
            args={"staging": qualified_path(spark, staging_folder)},
        )
        try:
            spark.sql(
                f"ALTER TABLE {staging_table} ADD {' '.join(partition_specs)}",
                args=locations,
            )
            rows.write.insertInto(staging_table, overwrite=True)
        finally:
            spark.sql(f"DROP TABLE {staging_table}")
    return {
        folder_id
        for folder_id, folder in folders.items()
        if list_folder(spark, folder) != previous_listings[folder_id]
    }


def overwrite_folder(rows: DataFrame, folder: str) -> None:
    """Overwrite a Parquet folder, preserving the existing data if the write fails."""
    spark = rows.sparkSession
    folder = qualified_path(rows.sparkSession, folder)
    partition_col = f"folder_{uuid.uuid4().hex}"
    # Spark sorts by the partition column unless it is a constant. The observed metric stops the
    # literal from being pushed down into union branches, where Spark would not see it as constant.
    rows_with_partition = rows.observe(partition_col, count("*")).withColumn(
        partition_col, lit(0)
    )
    if not list_folder(spark, folder):
        rows.write.parquet(folder, mode="overwrite")
    elif not overwrite_folders(
        rows_with_partition, {0: folder}, folder.rpartition("/")[0], "parquet"
    ):
        rows.limit(0).write.parquet(folder, mode="overwrite")


def overwrite_table(rows: DataFrame, name: str, folder: str) -> None:
    """Overwrite a Parquet folder and its catalog table, including the schema.

    The table is external, so one write serves reads both by path and by table name. If the write
    fails, both still return the existing data.
    """
    overwrite_folder(rows, folder)
    register_external_table(rows.sparkSession, name, rows.schema, folder)


def register_external_table(
    spark: SparkSession, name: str, schema: StructType | str, folder: str
) -> None:
    """Register an external table that recursively reads the data files under a folder.

    An existing table with the same schema is repointed atomically, so it stays visible to readers.
    """
    table_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    folder = qualified_path(spark, folder)
    if spark.catalog.tableExists(name) and spark.table(name).schema != table_schema:
        spark.sql(f"DROP TABLE IF EXISTS {name}")

    def create_table() -> None:
        spark.catalog.createTable(
            name, folder, "parquet", table_schema, **DATA_FILE_OPTIONS
        )

    if not _create_if_absent(spark, name, create_table):
        spark.sql(f"ALTER TABLE {name} SET LOCATION :folder", args={"folder": folder})
        spark.catalog.refreshTable(name)


def create_or_alter_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a permanent view or alter it in place; CREATE OR REPLACE would drop it first."""
    if not _create_if_absent(
        spark, name, lambda: spark.sql(f"CREATE VIEW {name} AS {query}")
    ):
        spark.sql(f"ALTER VIEW {name} AS {query}")


def _create_if_absent(
    spark: SparkSession, name: str, create: Callable[[], object]
) -> bool:
    """Return whether this call created the table or view. A concurrent run may create it first."""
    if spark.catalog.tableExists(name):
        return False
    try:
        create()
    except AnalysisException as error:
        if error.getCondition() == "TABLE_OR_VIEW_ALREADY_EXISTS":
            return False
        raise
    return True
