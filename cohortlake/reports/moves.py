"""City-to-city moves, derived from members who count as new in more than one city."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array, avg, col, count, lag, posexplode

from cohortlake.functions.aggregates import sum_if
from cohortlake.functions.clock import seconds_between
from cohortlake.functions.values import all_not_null
from cohortlake.operators.cohorts import get_first_seen
from cohortlake.operators.pagerank import pagerank
from cohortlake.places import CITY
from cohortlake.sources.scratch import materialize, working_folder
from cohortlake.sources.tables import read_table

SECONDS_PER_DAY = 86_400


def arrivals(members_df: DataFrame) -> DataFrame:
    """Return one row per member and city, with the previous city and seconds between first joins.

    Both are null for a member's first city. The window runs over first joins, so each member's
    partition has one row per city regardless of how many memberships they have.
    """
    first_joins_df = get_first_seen(
        members_df.where(all_not_null("member_id", "city", "joined")), CITY
    )
    member_window = Window.partitionBy("member_id").orderBy("joined", "city")
    return first_joins_df.select(
        lag("city").over(member_window).alias("from_city"),
        col("city").alias("to_city"),
        seconds_between(lag("joined").over(member_window), col("joined")).alias(
            "seconds"
        ),
    )


def compute_city_flows(members_df: DataFrame) -> DataFrame:
    """Count members per origin and destination city, with the mean days between first joins."""
    moves_df = arrivals(members_df).where(all_not_null("from_city"))
    mean_days = avg(col("seconds").cast("double")) / SECONDS_PER_DAY
    return moves_df.groupBy("from_city", "to_city").agg(
        count("*").alias("movers"), mean_days.alias("mean_days")
    )


def compute_city_pagerank(
    members_df: DataFrame, iterations: int, damping: float, folder: str | None = None
) -> DataFrame:
    """Return each city's inbound and outbound move counts and its move-weighted PageRank `score`.

    The result is materialized under `folder`, which the caller owns.
    """
    counts_df = arrivals(members_df).groupBy("from_city", "to_city").count()
    with working_folder(members_df.sparkSession, "attraction") as work_dir:
        edges_df = materialize(counts_df.toDF("source", "target", "weight"), work_dir)
        nodes_df = materialize(_count_moves_per_city(edges_df), work_dir)
        scores_df = pagerank(
            nodes_df,
            edges_df.where(all_not_null("source")),
            iterations,
            damping,
            work_dir,
        )
        return materialize(
            nodes_df.join(scores_df, "node").withColumnRenamed("node", "city"), folder
        )


def _count_moves_per_city(edges_df: DataFrame) -> DataFrame:
    """Count moves into and out of each city. An edge with a null source adds a node but no moves."""
    endpoints_df = edges_df.select(
        "*", posexplode(array("source", "target")).alias("end", "node")
    )
    return (
        endpoints_df.where(all_not_null("node"))
        .groupBy("node")
        .agg(
            sum_if((col("end") == 1) & all_not_null("source"), "weight").alias(
                "moves_in"
            ),
            sum_if(col("end") == 0, "weight").alias("moves_out"),
        )
    )


def city_to_city_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flows between consecutive cities for members who count as new in more than one."""
    return compute_city_flows(read_table(spark, data_dir, "members"))


def city_attraction_rank(
    spark: SparkSession,
    data_dir: str,
    iterations: int = 20,
    damping: float = 0.85,
    folder: str | None = None,
) -> DataFrame:
    """Score cities by PageRank, which reflects both direct and indirect inbound moves."""
    return compute_city_pagerank(
        read_table(spark, data_dir, "members"), iterations, damping, folder
    )
