"""New member counts by dimensions other than the raw city name.

The groups table grows with the data, so adaptive query execution decides from its runtime size
whether to broadcast it, and otherwise splits the skewed join partitions of very large groups.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    grouping,
    lit,
    struct,
    year,
)

from cohortlake.functions.values import all_not_null, spelling_key
from cohortlake.operators.cohorts import (
    cohort_counts,
    count_by_period,
    filter_valid_memberships,
    get_first_seen,
)
from cohortlake.operators.joins import join_aggregate
from cohortlake.places import FULL_PLACE
from cohortlake.sources.scratch import materialize
from cohortlake.sources.tables import read_table


def count_cohorts_by_level(members: DataFrame, hierarchy: Sequence[str]) -> DataFrame:
    """Count new members per year at each hierarchy level, labeled by its last column or 'all'.

    A member counts once per place at each level, so counts are not additive across levels.
    The rollup starts from the finest-grained first joins, which are far fewer than the memberships.
    """
    level_names = ["all", *hierarchy]
    grouping_sets = [
        ["member_id", *hierarchy[:depth]] for depth in range(len(level_names))
    ]
    depth = sum(1 - grouping(column) for column in hierarchy)
    first_joins_by_level = (
        get_first_seen(members, hierarchy)
        .groupingSets(grouping_sets, "member_id", *hierarchy)
        .agg(
            lit(level_names)[depth].alias("geo_level"), F.min("joined").alias("joined")
        )
    )
    return count_by_period(
        first_joins_by_level, ["geo_level", *hierarchy], "new_members"
    )


def with_categories(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return one row per membership and group `category`, with null if the group has none."""
    group_categories = groups.select("group_id", "category").where(
        all_not_null("group_id", "category")
    )
    return members.join(group_categories.distinct(), "group_id", "left")


def with_topics(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return one row per membership and group `topic`, dropping memberships with no topic."""
    group_topics = groups.select("group_id", explode("topics").alias("topic"))
    return members.join(
        group_topics.where(all_not_null("group_id", "topic")).distinct(), "group_id"
    )


def attribute_first_joins_to_groups(members: DataFrame) -> DataFrame:
    """Count members' first joins in each city, and the distinct cities, per group and year.

    Ties on join time are broken by the lowest non-null group ID.
    """
    sort_key = struct(
        "joined", col("group_id").isNull().alias("is_unknown"), "group_id"
    )
    first_joins = (
        filter_valid_memberships(members)
        .groupBy("city", "member_id")
        .agg(F.min(sort_key).alias("entry"))
    )
    attributed_joins = first_joins.select(
        "entry.group_id", year("entry.joined").alias("anio"), "city"
    )
    return attributed_joins.groupBy("group_id", "anio").agg(
        count("*").alias("first_joins"), count_distinct("city").alias("cities")
    )


def _read_members_with_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "members").where(all_not_null("member_id"))


def cohorts_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new members per year, overall and by country, state and city."""
    return count_cohorts_by_level(_read_members_with_id(spark, data_dir), FULL_PLACE)


def cohorts_normalized_cities(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count new members per city and year, ignoring the name's case, whitespace and Unicode form.

    Each distinct spelling is normalized once. The lookup table is materialized under `folder`, so
    Spark knows its size when deciding whether to broadcast it.
    """
    members = read_table(spark, data_dir, "members")
    city_keys = (
        members.select("city")
        .distinct()
        .withColumn("city_key", spelling_key(col("city")))
    )
    keyed_members = join_aggregate(members, materialize(city_keys, folder), ["city"])
    return cohort_counts(keyed_members, ["city_key"], "count_member")


def cohorts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new members per country, group category and year."""
    groups = read_table(spark, data_dir, "interest_groups")
    memberships = with_categories(_read_members_with_id(spark, data_dir), groups)
    return cohort_counts(memberships, ["country", "category"], "new_members")


def cohorts_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members per topic by the year they first joined a group with that topic."""
    groups = read_table(spark, data_dir, "interest_groups")
    memberships = with_topics(_read_members_with_id(spark, data_dir), groups)
    return cohort_counts(memberships, ["topic"], "new_members")


def entry_groups_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each first join in a city to its group, and count them per group and year."""
    return attribute_first_joins_to_groups(read_table(spark, data_dir, "members"))
