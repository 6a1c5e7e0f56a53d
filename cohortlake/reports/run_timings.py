"""Task duration statistics and overlapping run detection for refresh DAGs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from cohortlake.functions.clock import seconds_between
from cohortlake.functions.values import all_not_null
from cohortlake.operators.joins import join_aggregate
from cohortlake.reports.run_log import RUN_KEY, deduplicate_attempts, has_failed
from cohortlake.sources.tables import read_table


def compute_task_durations(log: DataFrame) -> DataFrame:
    """Aggregate durations by DAG and task. Attempts with no start or end are counted, not timed."""
    duration_seconds = seconds_between(col("started_at"), col("ended_at"))
    attempts = deduplicate_attempts(log)
    task_stats = attempts.groupBy("dag_id", "task_id").agg(
        count("*").alias("attempts"),
        count_if(col("try_number") > 1).alias("retries"),
        count_if(has_failed()).alias("failures"),
        avg(duration_seconds.cast("double")).alias("mean_seconds"),
        F.max(duration_seconds).cast("double").alias("longest_seconds"),
        F.sum(duration_seconds).cast("double").alias("total_seconds"),
    )
    dag_total_seconds = F.sum("total_seconds").over(Window.partitionBy("dag_id"))
    return task_stats.withColumn(
        "time_share", try_divide("total_seconds", dag_total_seconds)
    )


def find_overlapping_runs(log: DataFrame) -> DataFrame:
    """Return the runs that started while an earlier scheduled run was still in progress.

    A run spans its earliest start to its latest end. It is open, with a null `ended_at`, while any
    task's latest attempt is running with no end time. `busy_until` is the latest known end time of
    the prior runs, if that is after this run's start. `follows_open_run` is true if a prior run had
    started and never ended. A DAG with overlapping runs should not overwrite data in place.
    """
    is_running = col("outcome").eqNullSafe("running") & col("ended_at").isNull()
    time_bounds = F.min("started_at").alias("started_at"), F.max("ended_at").alias(
        "ended_at"
    )
    latest_attempt = F.max(struct("try_number", is_running.alias("is_open")))
    tasks = log.groupBy(*RUN_KEY, "task_id").agg(
        *time_bounds, latest_attempt["is_open"].alias("is_open")
    )
    runs = tasks.groupBy(*RUN_KEY).agg(
        *time_bounds, bool_or("is_open").alias("is_open")
    )

    started_at = col("started_at")
    busy_until = when(col("latest_end") > started_at, col("latest_end"))
    overlap_metrics = _with_prior_run_bounds(
        runs.where(all_not_null("started_at"))
    ).select(
        *RUN_KEY,
        "started_at",
        when(~col("is_open"), col("ended_at")).alias("ended_at"),
        busy_until.alias("busy_until"),
        seconds_between(started_at, busy_until).cast("double").alias("early_seconds"),
        coalesce(col("first_open") <= started_at, lit(False)).alias("follows_open_run"),
    )
    return overlap_metrics.where(all_not_null("busy_until") | col("follows_open_run"))


def _with_prior_run_bounds(runs: DataFrame) -> DataFrame:
    """Add the prior runs' latest end (`latest_end`) and earliest open start (`first_open`).

    The log may be skewed toward one DAG, so both are computed within each day, then across days.
    """

    def get_prior_bounds(order_col: str, *partition_cols: str) -> Column:
        prior_window = Window.partitionBy(*partition_cols).orderBy(order_col)
        prior_window = prior_window.rowsBetween(Window.unboundedPreceding, -1)
        return array(
            F.max("ended_at").over(prior_window), F.min("open_since").over(prior_window)
        )

    dated_runs = runs.withColumn("day", col("execution_date").cast("date"))
    dated_runs = dated_runs.withColumn(
        "open_since", when(col("is_open"), col("started_at"))
    )
    daily_bounds = dated_runs.groupBy("dag_id", "day").agg(
        F.max("ended_at").alias("ended_at"), F.min("open_since").alias("open_since")
    )
    prior_day_bounds = daily_bounds.select(
        "dag_id", "day", get_prior_bounds("day", "dag_id").alias("carried")
    )
    same_day_bounds = dated_runs.withColumn(
        "same_day", get_prior_bounds("execution_date", "dag_id", "day")
    )
    return join_aggregate(
        same_day_bounds, prior_day_bounds, ["dag_id", "day"]
    ).selectExpr(
        "*",
        "greatest(same_day[0], carried[0]) AS latest_end",
        "least(same_day[1], carried[1]) AS first_open",
    )


def task_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempts, retries, failures and share of total runtime per DAG and task."""
    return compute_task_durations(read_table(spark, data_dir, "task_runs"))


def overlapping_runs_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that started while a prior run of the same DAG was still writing."""
    return find_overlapping_runs(read_table(spark, data_dir, "task_runs"))
