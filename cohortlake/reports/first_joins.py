"""The row-level steps behind the silver counts: exclusions and first joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from cohortlake.operators.cohorts import (
    Exclusions,
    get_first_seen,
    is_not_excluded,
    with_year_month,
)
from cohortlake.places import CITY, EXCLUDED_PLACES, FULL_PLACE
from cohortlake.sources.tables import read_table

PREVIEW_ROWS = 15


def preview_rows(
    df: DataFrame, order_by: Sequence[str], limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `limit` rows in ascending order, nulls first, numbered by `row_no`.

    Each task keeps only its local top N rows, which avoids a global sort.
    """
    row_no = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_no.alias("row_no"), "*")


def members_after_exclusions(
    spark: SparkSession, data_dir: str, exclusions: Exclusions = EXCLUDED_PLACES
) -> DataFrame:
    """Return the memberships whose state and city are non-null and not excluded."""
    filtered_df = read_table(spark, data_dir, "members").where(
        is_not_excluded(exclusions)
    )
    return filtered_df.select(*FULL_PLACE, "member_id", "group_id", "joined")


def first_join_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's first join in each city, with its year and month."""
    return with_year_month(get_first_seen(read_table(spark, data_dir, "members"), CITY))


def first_join_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's first join per country, state and city, the basis of all silver tables."""
    return with_year_month(
        get_first_seen(read_table(spark, data_dir, "members"), FULL_PLACE)
    )


def preview_first_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first joins, ordered by city and member."""
    return preview_rows(first_join_by_city(spark, data_dir), ["city", "member_id"])
