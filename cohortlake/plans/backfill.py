"""Yearly city counts, partitioned by year so that individual years can be backfilled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cohortlake.plans.silver import BY_CITY, compute_table_counts
from cohortlake.sources import storage
from cohortlake.sources.metadata import collect_metadata
from cohortlake.sources.scratch import materialize, working_folder

# Partition by a copy of `anio`: serving tables ignore partition paths, so the files must retain it.
_YEAR_COLUMN = "year"


def write_by_year(members: DataFrame, location: str) -> None:
    """Overwrite the whole table with counts computed from `members`."""
    _write_year_partitions(compute_table_counts(members, BY_CITY), location, "STATIC")


def read_by_year(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(BY_CITY.schema).parquet(location).drop(_YEAR_COLUMN)


def backfill_years(
    members: DataFrame, location: str, start_year: int, end_year: int
) -> None:
    """Recompute an inclusive range of years, leaving all other partitions untouched."""
    spark = members.sparkSession
    if start_year > end_year:
        raise ValueError(f"the range {start_year} to {end_year} holds no year")
    if any(
        entry.name.startswith("part-") for entry in storage.list_folder(spark, location)
    ):
        raise ValueError(
            f"{location} is not stored by year, so a backfill would double its rows"
        )
    # Earlier memberships are needed to identify existing members; later ones have no effect.
    history_df = members.where(F.year("joined") <= end_year)
    backfill_df = compute_table_counts(history_df, BY_CITY).where(
        col("anio") >= start_year
    )

    with working_folder(spark, "backfill") as temp_dir:
        counts = materialize(backfill_df, temp_dir)
        _write_year_partitions(counts, location, "DYNAMIC")
        written_years = {
            row.anio
            for row in collect_metadata(counts.select("anio").distinct(), "years")
        }
        # Dynamic partition overwrite skips years that no longer have rows, so clear them here.
        for year in set(range(start_year, end_year + 1)) - written_years:
            partition_dir = storage.partition_path(location, _YEAR_COLUMN, year)
            if storage.exists(spark, partition_dir):
                counts.limit(0).write.parquet(partition_dir, mode="overwrite")


def _write_year_partitions(
    counts: DataFrame, location: str, overwrite_mode: str
) -> None:
    rebalanced_df = counts.withColumn(_YEAR_COLUMN, col("anio")).hint(
        "rebalance", _YEAR_COLUMN
    )
    writer = rebalanced_df.write.option("partitionOverwriteMode", overwrite_mode)
    writer.parquet(location, mode="overwrite", partitionBy=_YEAR_COLUMN)
