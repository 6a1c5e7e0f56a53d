"""Bronze to silver: build the three tables of new member counts per place and year.

Each member is counted once per place, in the year they first joined there. Two tables group by
city name only, are unfiltered, and differ only in the name of the count column. The third groups
by country, state and city and filters out the excluded places.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when

from cohortlake.operators.cohorts import (
    Exclusions,
    cohort_counts,
    count_by_period,
    get_first_seen,
    is_not_excluded,
)
from cohortlake.places import CITY, EXCLUDED_PLACES, FULL_PLACE
from cohortlake.plans.layout import create_scratch_layout
from cohortlake.session import run_concurrently
from cohortlake.sources import catalog, storage
from cohortlake.sources.metadata import union_with_schema
from cohortlake.sources.scratch import Materializer, materialize, working_folder
from cohortlake.sources.tables import resolve_table_path
from cohortlake.sources.text_files import CORRUPT_RECORD_COLUMN


@dataclass(frozen=True)
class SilverTable:
    """Folder name, schema and sort order of a table of yearly counts."""

    name: str
    place: tuple[str, ...]
    count_column: str
    is_sorted: bool = False
    is_filtered: bool = False

    @property
    def columns(self) -> Mapping[str, str]:
        """Mapping of column names to stored types."""
        return {
            **dict.fromkeys(self.place, "string"),
            "anio": "int",
            self.count_column: "bigint",
        }

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def folder(self, silver_location: str) -> str:
        return storage.join_path(silver_location, self.name)

    def read(self, spark: SparkSession, silver_location: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.folder(silver_location))

    def overwrite(self, counts: DataFrame, silver_location: str) -> None:
        """Overwrite the table. Existing rows stay readable until the new data is fully written."""
        output_df = counts.orderBy(*self.place, "anio") if self.is_sorted else counts
        catalog.overwrite_folder(output_df, self.folder(silver_location))


# Consumers depend on these silver folder and count column names.
BY_CITY = SilverTable(
    "members_usuarios_ciudad_aux3", CITY, "count_member", is_sorted=True
)
BY_CITY_FROM_VIEWS = SilverTable("members_aux3_filtros", CITY, "cont_members")
BY_PLACE = SilverTable(
    "vw_usuarios_anuales_por_ciudad",
    FULL_PLACE,
    "cont_members",
    is_sorted=True,
    is_filtered=True,
)
SILVER_TABLES = (BY_CITY, BY_CITY_FROM_VIEWS, BY_PLACE)

UNION_SCHEMA = """
    silver_table string, country string, state string, city string, anio int, member_count bigint
"""


def read_members(spark: SparkSession, location: str) -> DataFrame:
    """Read memberships from a bronze table, excluding corrupt records."""
    df = spark.read.parquet(location)
    return (
        df.where(col(CORRUPT_RECORD_COLUMN).isNull())
        if CORRUPT_RECORD_COLUMN in df.columns
        else df
    )


def compute_table_counts(
    members: DataFrame, table: SilverTable, exclusions: Exclusions = EXCLUDED_PLACES
) -> DataFrame:
    """Compute the counts for one silver table. Its filter is pushed down to the scan."""
    filtered_df = (
        members.where(is_not_excluded(exclusions)) if table.is_filtered else members
    )
    return cohort_counts(filtered_df, table.place, table.count_column)


def stacked_counts(
    members: DataFrame, exclusions: Exclusions = EXCLUDED_PLACES
) -> DataFrame:
    """Compute the union of all silver tables, in `UNION_SCHEMA`, with a single scan of members.

    A member's first join date in a city is the minimum across all places with that city name, so
    both aggregations reuse the place-level shuffle. `exclusions` may only reference place columns.
    """
    first_seen_df = get_first_seen(members, FULL_PLACE)
    city_tables = array(lit(BY_CITY.name), lit(BY_CITY_FROM_VIEWS.name))
    # A plain filter would be pushed down, causing a second scan and preventing shuffle reuse.
    place_tables = when(is_not_excluded(exclusions), array(lit(BY_PLACE.name)))
    city_counts_df = cohort_counts(first_seen_df, CITY, "member_count")
    place_counts_df = count_by_period(first_seen_df, FULL_PLACE, "member_count")
    return place_counts_df.select(
        explode(place_tables).alias("silver_table"), "*"
    ).unionByName(
        city_counts_df.withColumn("silver_table", explode(city_tables)),
        allowMissingColumns=True,
    )


def build_silver(
    spark: SparkSession,
    members_location: str,
    silver_location: str,
    tables: Sequence[SilverTable] = SILVER_TABLES,
    exclusions: Exclusions = EXCLUDED_PLACES,
    store: Materializer | None = None,
) -> None:
    """Overwrite one folder per table under `silver_location`, reading bronze members once.

    Counts shared by multiple tables are materialized for this call only, unless a `store` is
    provided to persist them.
    """
    members = read_members(spark, members_location)
    storage.make_folder(spark, silver_location)
    if len(tables) == 1:
        tables[0].overwrite(
            compute_table_counts(members, tables[0], exclusions), silver_location
        )
        return

    counts = stacked_counts(members, exclusions)
    if store:
        _overwrite_tables(store(counts), silver_location, tables)
    else:
        with working_folder(spark, "silver") as folder:
            _overwrite_tables(materialize(counts, folder), silver_location, tables)


def _overwrite_tables(
    counts: DataFrame, silver_location: str, tables: Sequence[SilverTable]
) -> None:
    def write_table(table: SilverTable) -> None:
        count_col = col("member_count").alias(table.count_column)
        table_df = counts.where(col("silver_table") == table.name)
        table.overwrite(
            table_df.select(*table.place, "anio", count_col), silver_location
        )

    run_concurrently(counts.sparkSession, write_table, tables)


def _build_in_scratch(spark: SparkSession, data_dir: str, *tables: SilverTable) -> str:
    silver_location = create_scratch_layout(spark, "community").silver
    build_silver(
        spark, resolve_table_path(spark, data_dir, "members"), silver_location, tables
    )
    return silver_location


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three silver tables in one run and return their stored rows."""
    silver_location = _build_in_scratch(spark, data_dir, *SILVER_TABLES)
    silver_dfs = (
        table.read(spark, silver_location)
        .withColumnRenamed(table.count_column, "member_count")
        .withColumn("silver_table", lit(table.name))
        for table in SILVER_TABLES
    )
    return union_with_schema(spark, silver_dfs, UNION_SCHEMA)


def yearly_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return new member counts per city and year."""
    return BY_CITY.read(spark, _build_in_scratch(spark, data_dir, BY_CITY))


def yearly_by_country_state_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return new member counts per place and year, omitting the excluded places.

    The result is also registered as a temporary view named after the table.
    """
    silver_df = BY_PLACE.read(spark, _build_in_scratch(spark, data_dir, BY_PLACE))
    silver_df.createOrReplaceTempView(BY_PLACE.name)
    return silver_df
