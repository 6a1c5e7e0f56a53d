"""Declare schemas for known raw files and load them into typed bronze tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortlake.plans.bronze import LoadOutcome, catalog_table_name, land_and_load
from cohortlake.sources.declared_files import UNPARSED_VALUES_COLUMN, DeclaredFile
from cohortlake.sources.metadata import union_with_schema
from cohortlake.sources.scratch import new_scratch_path
from cohortlake.sources.source_files import Source, read_source

_MEMBER_COLUMNS = {
    "member_id": "bigint",
    "group_id": "bigint",
    "city": "string",
    "state": "string",
    "country": "string",
    "joined": "timestamp_ntz",
}

MEMBERS_CSV = DeclaredFile("members.csv", "csv", _MEMBER_COLUMNS)
MEMBERS_JSON = DeclaredFile(
    "members.json",
    "json",
    {**_MEMBER_COLUMNS, "lat": "double", "lon": "double"},
    found_at={"lat": "geo.lat", "lon": "geo.lon"},
)
GROUPS_CSV = DeclaredFile(
    "groups.csv",
    "csv",
    {
        "group_id": "bigint",
        "group_name": "string",
        "category": "string",
        "city": "string",
        "created": "timestamp_ntz",
        "description": "string",
    },
    found_at={"category": "category.name"},
    multiline=True,
)
DECLARED_FILES = (MEMBERS_CSV, MEMBERS_JSON, GROUPS_CSV)


def load_declared_file(source: Source, root: str, declared: DeclaredFile) -> DataFrame:
    """Land and load the declared file for every dataset that contains it.

    Returns the union of the written bronze tables: `dataset`, the declared columns and
    `UNPARSED_VALUES_COLUMN`. Empty files are skipped; any other load failure raises an error.
    """
    spark = source.spark
    filtered_source = source.named(declared.file_name).of_format(declared.file_format)
    bronze_dfs = []
    for layout, results in land_and_load(filtered_source, root, [declared]).items():
        result = next(
            result for result in results if result.file_name == declared.file_name
        )
        if result.outcome is LoadOutcome.LOADED:
            bronze_df = spark.table(
                catalog_table_name(layout.bronze, result.table_name)
            )
            bronze_dfs.append(bronze_df.withColumn("dataset", lit(layout.dataset)))
        elif result.outcome is not LoadOutcome.EMPTY_FILE:
            raise RuntimeError(
                f"{result.file_name} of {layout.dataset}: {result.message}"
            )
    schema = f"dataset string, {declared.schema}, {UNPARSED_VALUES_COLUMN} map<string, string>"
    return union_with_schema(spark, bronze_dfs, schema)


def _load_in_scratch(
    spark: SparkSession, data_dir: str, declared: DeclaredFile
) -> DataFrame:
    return load_declared_file(
        read_source(spark, data_dir), new_scratch_path(spark, "lake"), declared
    )


def bronze_members_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each dataset's members.csv as typed rows, regardless of column order."""
    return _load_in_scratch(spark, data_dir, MEMBERS_CSV).drop(UNPARSED_VALUES_COLUMN)


def bronze_members_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dataset's members.json as typed rows; malformed lines go to the quarantine."""
    return _load_in_scratch(spark, data_dir, MEMBERS_JSON).drop(UNPARSED_VALUES_COLUMN)


def bronze_csv_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each dataset's groups.csv as typed rows, preserving line breaks in descriptions."""
    return _load_in_scratch(spark, data_dir, GROUPS_CSV).drop(UNPARSED_VALUES_COLUMN)
