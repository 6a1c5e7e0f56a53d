"""Communities: connected components of groups linked by shared members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, least

from cohortlake.functions.values import all_not_null
from cohortlake.operators.cohorts import get_first_seen
from cohortlake.operators.components import connected_components
from cohortlake.operators.joins import join_aggregate
from cohortlake.sources.scratch import materialize, working_folder
from cohortlake.sources.tables import read_table


def group_links(members: DataFrame) -> DataFrame:
    """Build edges from each of a member's groups to their minimum group ID, the `home_group`.

    This gives the same connectivity as linking all pairs, with only one edge per membership. Each
    member is counted exactly once, in the `members` column of their home group's self-loop.
    """
    valid_df = members.where(all_not_null("member_id", "group_id"))
    memberships_df = get_first_seen(valid_df, ["group_id"])
    home_groups_df = memberships_df.groupBy("member_id").agg(
        F.min("group_id").alias("home_group"), F.min("joined").alias("first_joined")
    )
    is_home_group = col("group_id") == col("home_group")
    return (
        join_aggregate(memberships_df, home_groups_df, ["member_id"])
        .groupBy("group_id", "home_group")
        .agg(
            count_if(is_home_group).alias("members"),
            # Referencing `joined` on both sides of the join lets Spark reuse the scan and shuffle.
            F.min(least("joined", "first_joined")).alias("founded"),
        )
    )


def find_group_communities(members: DataFrame, folder: str | None = None) -> DataFrame:
    """Return each group's community with its ID (minimum group ID), size and earliest join time.

    The result is materialized under `folder`, which the caller owns.
    """
    with working_folder(members.sparkSession, "communities") as work_dir:
        links_df = materialize(group_links(members), work_dir)
        edges_df = links_df.select("group_id", "home_group").toDF("left", "right")
        labels_df = connected_components(edges_df, work_dir).withColumnRenamed(
            "node", "group_id"
        )

        groups_df = links_df.groupBy("group_id").agg(
            F.sum("members").alias("members"), F.min("founded").alias("founded")
        )
        component = coalesce("component", "group_id")
        labelled_df = groups_df.join(labels_df, "group_id", "left").withColumn(
            "component", component
        )
        labelled_df = materialize(labelled_df, work_dir)
        communities_df = labelled_df.groupBy("component").agg(
            F.min("group_id").alias("community_id"),
            count("*").alias("community_groups"),
            F.sum("members").alias("community_members"),
            F.min("founded").alias("founded"),
        )
        result_df = join_aggregate(
            labelled_df.select("group_id", "component"), communities_df, ["component"]
        )
        return materialize(result_df.drop("component"), folder)


def member_communities(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Find communities of groups linked by shared members, an alternative to city-based cohorts."""
    return find_group_communities(read_table(spark, data_dir, "members"), folder)
