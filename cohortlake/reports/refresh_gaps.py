"""Intervals in which a dataset's serving tables missed a scheduled refresh.

The log may be skewed toward one DAG, so a DAG's runs are never sorted in a single task. They are
partitioned by day, and only each day's boundary intervals (at most three) are merged across days.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lag, lead, when

from cohortlake.functions.clock import count_refresh_boundaries
from cohortlake.functions.values import all_not_null
from cohortlake.reports.run_log import RUN_KEY, has_failed, has_published
from cohortlake.sources.tables import read_table


def _split_daily_intervals(runs_df: DataFrame) -> DataFrame:
    """Split each day into intervals at its published runs. Bounds at the day boundary are null."""
    day_window = Window.partitionBy("dag_id", "day")
    published_at = when(col("is_published"), col("execution_date"))
    return (
        runs_df.withColumn("day", col("execution_date").cast("date"))
        .withColumn(
            "gap_start", F.max(published_at).over(day_window.orderBy("execution_date"))
        )
        .groupBy("dag_id", "day", "gap_start")
        .agg(count_if(~col("is_published")).alias("failed_runs"))
        .withColumn("gap_end", lead("gap_start").over(day_window.orderBy("gap_start")))
        .withColumn(
            "opens_day", lag("gap_start").over(day_window.orderBy("gap_start")).isNull()
        )
    )


def _merge_intervals_across_days(intervals_df: DataFrame) -> DataFrame:
    """Extend each day's last interval to the next published run.

    Interior intervals remain partitioned by day.
    """
    inner_day = when(all_not_null("gap_end") & ~col("opens_day"), col("day"))
    merge_window = Window.partitionBy("dag_id", "inner_day")
    next_start = lead("gap_start").over(merge_window.orderBy("gap_start"))
    return (
        intervals_df.withColumn("inner_day", inner_day)
        .withColumn(
            "gap_start",
            F.max("gap_start").over(merge_window.orderBy("day", "gap_start")),
        )
        .groupBy("dag_id", "inner_day", "gap_start")
        .agg(
            F.max("gap_end").alias("gap_end"), F.sum("failed_runs").alias("failed_runs")
        )
        .withColumn("gap_end", coalesce("gap_end", next_start))
    )


def find_publication_gaps(log_df: DataFrame) -> DataFrame:
    """Return each pair of consecutive published runs with a 15-minute boundary between them."""
    runs_df = (
        log_df.where(has_published() | has_failed())
        .groupBy(*RUN_KEY)
        .agg(bool_or(has_published()).alias("is_published"))
    )
    missed_slots = count_refresh_boundaries(col("gap_start"), col("gap_end"))
    return (
        _merge_intervals_across_days(_split_daily_intervals(runs_df))
        .select(
            "dag_id",
            "gap_start",
            "gap_end",
            missed_slots.alias("missed_slots"),
            "failed_runs",
        )
        .where(col("missed_slots") > 0)
    )


def serving_refresh_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the intervals in which serving tables missed a refresh, with failed run counts."""
    return find_publication_gaps(read_table(spark, data_dir, "task_runs"))
