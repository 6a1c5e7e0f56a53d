"""Data quality reports for silver counts: reconciliation, exclusion impact and input checks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    least,
    lit,
    struct,
    trim,
    when,
)

from cohortlake.functions.aggregates import sum_if
from cohortlake.functions.clock import epoch
from cohortlake.functions.values import all_not_null, is_blank
from cohortlake.operators.cohorts import Exclusions
from cohortlake.operators.joins import join_aggregate
from cohortlake.places import EXCLUDED_PLACES, FULL_PLACE
from cohortlake.plans.silver import BY_CITY, BY_PLACE, SilverTable, stacked_counts
from cohortlake.sources.tables import read_table

PROFILED_COLUMNS = ("member_id", "city", "state", "country", "joined")


def reconcile_counts(members_df: DataFrame, exclusions: Exclusions) -> DataFrame:
    """Compare the city-level count with the sum of filtered place-level counts per city and year.

    Exclusions lower the place-level sum; members of same-named cities in several states raise it.
    """
    counts_df = stacked_counts(members_df.where(all_not_null("member_id")), exclusions)

    def sum_members(table: SilverTable) -> Column:
        return sum_if(col("silver_table") == table.name, "member_count")

    totals_df = counts_df.groupBy("city", "anio").agg(
        sum_members(BY_CITY).alias("city_count"),
        sum_members(BY_PLACE).alias("place_count"),
    )
    return totals_df.withColumn("difference", col("place_count") - col("city_count"))


def count_exclusion_outcomes(
    members_df: DataFrame, exclusions: Exclusions
) -> DataFrame:
    """Count rows per country and exclusion outcome.

    Each row gets the first matching outcome: 'excluded_<column>', 'null_<column>' or 'kept'.
    """
    excluded_cases = (
        when(col(column).isin(list(values)), f"excluded_{column}")
        for column, values in exclusions.items()
    )
    null_cases = (when(col(column).isNull(), f"null_{column}") for column in exclusions)
    verdict = coalesce(*excluded_cases, *null_cases, lit("kept")).alias("verdict")
    impact_df = members_df.groupBy("country", verdict).agg(
        count("*").alias("row_count"), count_distinct("member_id").alias("member_count")
    )
    country_total = F.sum("row_count").over(Window.partitionBy("country"))
    return impact_df.withColumn("row_share", col("row_count") / country_total)


def find_ambiguous_city_names(members_df: DataFrame) -> DataFrame:
    """Find city names shared by multiple places.

    Each row has the name's distinct member count, its summed per-place counts and its largest place.
    """
    valid_df = members_df.where(all_not_null("member_id", *FULL_PLACE))
    counts_df = valid_df.groupingSets([list(FULL_PLACE), ["city"]], *FULL_PLACE).agg(
        (grouping("state") == 0).alias("is_place"),
        count_distinct("member_id").alias("members"),
    )
    is_place = col("is_place")
    sort_key = struct((-col("members")).alias("rank"), "country", "state", "members")
    cities_df = counts_df.groupBy("city").agg(
        count_if(is_place).alias("places"),
        sum_if(~is_place, "members").alias("members_merged"),
        sum_if(is_place, "members").alias("members_by_place"),
        F.min(when(is_place, sort_key)).alias("main"),
    )
    main_cols = {
        f"main_{name}": col("main")[name] for name in ("country", "state", "members")
    }
    return cities_df.where(col("places") > 1).withColumns(main_cols).drop("main")


def profile_columns(members_df: DataFrame) -> DataFrame:
    """Compute null, blank, padded, distinct and top-value counts per delivery and column.

    A single scan computes value frequencies for all columns; the profile is aggregated from those.
    """
    grouping_sets = [["delivery_no", column] for column in PROFILED_COLUMNS]
    column_name = coalesce(
        *(when(grouping(name) == 0, name) for name in PROFILED_COLUMNS)
    )
    frequencies_df = members_df.groupingSets(
        grouping_sets, "delivery_no", *PROFILED_COLUMNS
    ).agg(column_name.alias("column_name"), count("*").alias("rows"))
    # Each grouping set populates only one profiled column; the others are null.
    is_not_null = ~least(*(col(column).isNull() for column in PROFILED_COLUMNS))
    text = coalesce(*FULL_PLACE)
    return frequencies_df.groupBy("delivery_no", "column_name").agg(
        F.sum("rows").alias("row_count"),
        sum_if(~is_not_null, "rows").alias("null_count"),
        sum_if(is_blank(text), "rows").alias("blank_count"),
        sum_if(~is_blank(text) & (trim(text) != text), "rows").alias("padded_count"),
        count_if(is_not_null).alias("distinct_count"),
        F.max(when(is_not_null, col("rows")).otherwise(0)).alias("top_count"),
    )


def count_integrity_violations(
    members_df: DataFrame, groups_df: DataFrame
) -> DataFrame:
    """Count violations of each integrity check per delivery. A row may fail multiple checks.

    A too-early `joined` has the most impact, because the earliest join determines the cohort.
    """
    known_groups_df = (
        groups_df.where(all_not_null("group_id"))
        .groupBy("group_id")
        .agg(F.min("created").alias("created"), lit(True).alias("is_known"))
    )
    violations = {
        "unknown_group": all_not_null("group_id") & col("is_known").isNull(),
        "joined_before_group": col("joined") < col("created"),
        "visited_before_joined": col("visited") < col("joined"),
        "joined_at_epoch": col("joined") == epoch(),
    }
    memberships_df = join_aggregate(members_df, known_groups_df, ["group_id"], "left")
    counts = (count_if(condition).alias(name) for name, condition in violations.items())
    return memberships_df.groupBy("delivery_no").agg(
        count("*").alias("row_count"), *counts
    )


def silver_outputs_reconcile(
    spark: SparkSession, data_dir: str, exclusions: Exclusions = EXCLUDED_PLACES
) -> DataFrame:
    """Reconcile the unfiltered city counts with the filtered place counts, by city and year."""
    return reconcile_counts(read_table(spark, data_dir, "members"), exclusions)


def exclusion_impact(
    spark: SparkSession, data_dir: str, exclusions: Exclusions = EXCLUDED_PLACES
) -> DataFrame:
    """Count the rows and members per country that are kept, excluded or dropped due to nulls."""
    return count_exclusion_outcomes(read_table(spark, data_dir, "members"), exclusions)


def ambiguous_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report city names shared across states or countries, which the city-level tables merge."""
    return find_ambiguous_city_names(read_table(spark, data_dir, "members"))


def members_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the five columns that the silver layer depends on, per delivery."""
    return profile_columns(read_table(spark, data_dir, "members"))


def membership_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the memberships per delivery with an unknown group or an implausible timestamp."""
    groups_df = read_table(spark, data_dir, "interest_groups")
    return count_integrity_violations(read_table(spark, data_dir, "members"), groups_df)
