"""Silver to serving: expose silver folders as typed catalog views without copying data."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.places import FULL_PLACE
from cohortlake.plans.silver import BY_CITY, BY_CITY_FROM_VIEWS, BY_PLACE, SilverTable
from cohortlake.sources import catalog, storage


@dataclass(frozen=True)
class ServingTable:
    """Consumer-facing name and schema of a silver table."""

    name: str
    silver: SilverTable
    count_column: str

    @property
    def columns(self) -> Mapping[str, str]:
        """Mapping of column names to declared types."""
        place_types = dict.fromkeys(self.silver.place, "string")
        return {**place_types, "anio": "int", self.count_column: "int"}

    def catalog_name(self, silver_location: str) -> str:
        return catalog.qualified_name(
            catalog.get_namespace("silver", silver_location), self.name
        )

    def files_table(self, namespace: str) -> str:
        """Return the name of the external table over the silver folder that backs the view."""
        return catalog.qualified_name(namespace, f"{self.name}_files")

    def projection(self, source_count_column: str) -> str:
        """Build the SQL select list for the declared columns.

        A count that overflows 32 bits fails the query; without ANSI mode a plain cast would wrap.
        """
        overflow_error = (
            f"raise_error('a count of {self.name} does not fit into 32 bits')"
        )
        count_expr = f"coalesce(try_cast({source_count_column} AS INT), {overflow_error}) AS {self.count_column}"
        return ", ".join((*self.silver.place, "anio", count_expr))


# Consumer-facing tables. Each maps explicitly to its silver table and column, so a name mismatch
# between layers cannot silently produce an empty table or column.
SERVING_BY_CITY = ServingTable("members_usuarios_ciudad_aux3", BY_CITY, "count_member")
SERVING_BY_CITY_FROM_VIEWS = ServingTable(
    "members_aux3_filtros", BY_CITY_FROM_VIEWS, "count_member"
)
SERVING_BY_PLACE = ServingTable("usuarios_anuales_por_ciudad", BY_PLACE, "cont_members")
SERVING_TABLES = (SERVING_BY_CITY, SERVING_BY_CITY_FROM_VIEWS, SERVING_BY_PLACE)


def serve_folder(
    spark: SparkSession, table: ServingTable, namespace: str, folder: str
) -> None:
    """Point a serving table at the data files currently in a folder."""
    if not storage.exists(spark, folder):
        raise FileNotFoundError(
            f"cannot serve {table.name}: there is no folder {folder}"
        )
    external_table = table.files_table(namespace)
    catalog.register_external_table(spark, external_table, table.silver.schema, folder)
    query = (
        f"SELECT {table.projection(table.silver.count_column)} FROM {external_table}"
    )
    catalog.create_or_alter_view(
        spark, catalog.qualified_name(namespace, table.name), query
    )


def publish_serving(
    spark: SparkSession,
    silver_location: str,
    tables: Sequence[ServingTable] = SERVING_TABLES,
) -> None:
    """Create or replace the serving tables, in a namespace named after `silver_location`."""
    namespace = catalog.ensure_namespace(spark, "silver", silver_location)
    for table in tables:
        serve_folder(spark, table, namespace, table.silver.folder(silver_location))


def refresh_serving_file_cache(
    spark: SparkSession,
    silver_location: str,
    tables: Sequence[ServingTable] = SERVING_TABLES,
) -> None:
    """Invalidate the cached file listings of existing serving tables after an overwrite."""
    namespace = catalog.get_namespace("silver", silver_location)
    for table in tables:
        if spark.catalog.tableExists(table.files_table(namespace)):
            spark.catalog.refreshTable(table.files_table(namespace))


def read_serving_tables(
    spark: SparkSession,
    silver_location: str,
    tables: Sequence[ServingTable] = SERVING_TABLES,
) -> DataFrame:
    """Union the serving tables, filling missing place columns with null.

    The tables are read by name in a single query. Spark resolves the views one at a time, so the
    query is retried if another release was published during resolution.
    """

    def build_select_sql(table: ServingTable) -> str:
        place_projection = ", ".join(
            name if name in table.columns else f"CAST(NULL AS STRING) AS {name}"
            for name in FULL_PLACE
        )
        return f"""
            SELECT '{table.name}' AS serving_table, {place_projection}, anio,
                {table.count_column} AS member_count
            FROM {table.catalog_name(silver_location)}
        """

    while True:
        union_df = spark.sql("UNION ALL".join(map(build_select_sql, tables)))
        if len(_get_input_releases(union_df)) <= 1:
            return union_df


def _get_input_releases(df: DataFrame) -> set[str]:
    pattern = re.compile(r"/releases/([^/]+-[0-9a-f]{32}[^/]*)/[^/]+$")
    return {match[1] for match in map(pattern.search, df.inputFiles()) if match}


def diff_serving_snapshots(
    table: ServingTable, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Compare two serving table snapshots; a count is null where its snapshot has no row."""
    before_counts_df = before_df.withColumnRenamed(table.count_column, "count_before")
    after_counts_df = after_df.withColumnRenamed(table.count_column, "count_after")
    union_df = before_counts_df.unionByName(after_counts_df, allowMissingColumns=True)
    return union_df.groupBy(*table.silver.place, "anio").agg(
        F.max("count_before").alias("count_before"),
        F.max("count_after").alias("count_after"),
    )
