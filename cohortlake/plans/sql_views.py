"""Expose each step of the yearly city aggregation as a temporary view for SQL users."""

from pyspark.sql import DataFrame, SparkSession

from cohortlake.plans.layout import create_scratch_layout
from cohortlake.plans.silver import BY_CITY_FROM_VIEWS
from cohortlake.sources.catalog import quoted
from cohortlake.sources.tables import resolve_table_path

# View names that analysts use to query the three steps.
FIRST_JOINS_VIEW = "vm_members_aux1_filtros"
CALENDAR_VIEW = "vm_members_aux2_filtros"
YEARLY_COUNTS_VIEW = "vm_members_aux3_filtros"


def create_city_views(spark: SparkSession, members_location: str) -> None:
    """Create or replace the three chained temporary views over the bronze members table."""
    members_table = f"parquet.{quoted(members_location)}"
    count_expr = f"count(member_id) AS {BY_CITY_FROM_VIEWS.count_column}"
    definitions = {
        FIRST_JOINS_VIEW: (
            f"SELECT city, member_id, min(joined) AS joined FROM {members_table} GROUP BY ALL"
        ),
        CALENDAR_VIEW: (
            f"SELECT *, year(joined) AS anio, month(joined) AS mes FROM {FIRST_JOINS_VIEW}"
        ),
        YEARLY_COUNTS_VIEW: f"SELECT city, anio, {count_expr} FROM {CALENDAR_VIEW} GROUP BY ALL",
    }
    for view, definition in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {definition}")


def build_from_views(
    spark: SparkSession, members_location: str, silver_location: str
) -> None:
    """Create the views and overwrite the silver table with the final view's rows."""
    create_city_views(spark, members_location)
    BY_CITY_FROM_VIEWS.overwrite(spark.table(YEARLY_COUNTS_VIEW), silver_location)


def yearly_by_city_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return new member counts per city and year, computed through the SQL views."""
    silver_location = create_scratch_layout(spark, "community").silver
    build_from_views(
        spark, resolve_table_path(spark, data_dir, "members"), silver_location
    )
    return BY_CITY_FROM_VIEWS.read(spark, silver_location)
