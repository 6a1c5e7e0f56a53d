"""Alerts, notifications and summaries from the scheduler's task attempt log.

A run is identified by `dag_id` and `execution_date`. Rows logged repeatedly are exact duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    struct,
    to_json,
    when,
)

from cohortlake.functions.clock import (
    REFRESH_INTERVAL_SECONDS,
    format_local_time,
    seconds_between,
)
from cohortlake.functions.json_fields import parse_objects
from cohortlake.functions.messages import (
    DISPLAY_ZONE,
    NOTICE_CHANNEL,
    SUCCESS_NOTICE,
    alert_text,
)
from cohortlake.functions.values import all_not_null
from cohortlake.operators.joins import join_aggregate
from cohortlake.sources.tables import read_table

RUN_KEY = ("dag_id", "execution_date")

# Tasks of the refresh DAG, in execution order.
TASKS = (
    "create_database",
    "create_schema",
    "create_integration",
    "land_files",
    "load_bronze",
    "build_silver",
    "create_stage",
    "publish_serving",
    "notify",
)


def has_succeeded(task_id: str) -> Column:
    return (col("task_id") == task_id) & (col("outcome") == "success")


def has_published() -> Column:
    return has_succeeded("publish_serving")


def has_failed() -> Column:
    """Return whether an attempt failed with no retries remaining."""
    return col("outcome") == "failed"


def deduplicate_attempts(log: DataFrame) -> DataFrame:
    """Return the distinct attempts, without their link and JSON columns."""
    columns = (
        "attempt_id",
        *RUN_KEY,
        "task_id",
        "try_number",
        "outcome",
        "started_at",
        "ended_at",
    )
    return log.select(*columns).distinct()


def _local_time(zone: str) -> Column:
    return format_local_time(col("execution_date"), zone).alias("local_time")


def render_alerts(log: DataFrame, zone: str) -> DataFrame:
    """Render one alert per failed attempt, with its execution date in `zone` and its log URL."""
    failures = log.where(has_failed())
    attempts = failures.select("attempt_id", *RUN_KEY, "task_id", "log_url").distinct()
    text = alert_text(with_link=True, zone=zone).alias("alert_text")
    return attempts.select("attempt_id", "dag_id", "task_id", _local_time(zone), text)


def render_success_notifications(log: DataFrame, zone: str) -> DataFrame:
    """Render one notification per published run, with its first successful publish's end time."""
    published = log.where(has_published())
    runs = published.groupBy(*RUN_KEY).agg(F.min("ended_at").alias("published_at"))
    return runs.select(
        *RUN_KEY,
        lit(NOTICE_CHANNEL).alias("channel"),
        lit(SUCCESS_NOTICE).alias("message"),
        "published_at",
        _local_time(zone),
    )


def extract_status_records(log: DataFrame) -> DataFrame:
    """Return one record per attempt with a response. `status` is true only for a JSON `true`."""
    attempts_with_response = log.where(all_not_null("response_json"))
    attempts, response = parse_objects(attempts_with_response, "response_json")
    attempts, context = parse_objects(attempts, "context_json")
    records = attempts.select(
        "attempt_id",
        response.boolean("status").eqNullSafe(True).alias("status"),
        response.string("message").alias("message"),
        "notebook",
        context.string("tags.opId").alias("job_id"),
    ).distinct()
    record = struct("status", "message", "notebook", "job_id")
    return records.withColumn(
        "record_json", to_json(record, {"ignoreNullFields": "false"})
    )


def find_silent_failures(log: DataFrame) -> DataFrame:
    """Return successful attempts whose response status is false, with a `published` flag."""
    successful_attempts = log.where(
        (col("outcome") == "success") & all_not_null("response_json")
    )
    attempts, response = parse_objects(successful_attempts, "response_json")
    failures = (
        attempts.where(~response.boolean("status"))
        .select(
            "attempt_id",
            *RUN_KEY,
            "task_id",
            response.string("message").alias("message"),
        )
        .distinct()
    )
    publish_counts = log.where(has_published()).groupBy(*RUN_KEY).count()
    failures_with_counts = join_aggregate(failures, publish_counts, RUN_KEY, "left")
    return failures_with_counts.withColumn("published", col("count").isNotNull()).drop(
        "count"
    )


def summarize_runs(log: DataFrame, tasks: Sequence[str]) -> DataFrame:
    """Summarize each run. It succeeds if all `tasks` do, or resumes at the first that did not."""
    attempts = deduplicate_attempts(log)
    incomplete_tasks = (
        when(count_if(has_succeeded(task_id)) == 0, task_id) for task_id in tasks
    )
    duration = floor(seconds_between(F.min("started_at"), F.max("ended_at"))).cast(
        "bigint"
    )
    runs = attempts.groupBy(*RUN_KEY).agg(
        count("*").alias("attempts"),
        count_if(col("try_number") > 1).alias("retries"),
        count_if(has_failed()).alias("failures"),
        coalesce(*incomplete_tasks).alias("resume_task"),
        duration.alias("duration_seconds"),
    )
    result = (
        when(col("resume_task").isNull(), "success")
        .when(col("failures") > 0, "failed")
        .otherwise("unfinished")
    )
    return runs.select(
        *RUN_KEY,
        "attempts",
        "retries",
        "resume_task",
        result.alias("result"),
        "duration_seconds",
        (col("duration_seconds") > REFRESH_INTERVAL_SECONDS).alias("overran"),
    )


def failure_alerts(
    spark: SparkSession, data_dir: str, zone: str = DISPLAY_ZONE
) -> DataFrame:
    """Return the alert text for every task that failed after exhausting its retries."""
    return render_alerts(read_table(spark, data_dir, "task_runs"), zone)


def success_notices(
    spark: SparkSession, data_dir: str, zone: str = DISPLAY_ZONE
) -> DataFrame:
    """Return the success notification for every run that published its serving tables."""
    return render_success_notifications(read_table(spark, data_dir, "task_runs"), zone)


def task_status_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's response, notebook and job ID, both as columns and as a JSON record."""
    return extract_status_records(read_table(spark, data_dir, "task_runs"))


def silent_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tasks marked successful despite an error response, and whether their run published."""
    return find_silent_failures(read_table(spark, data_dir, "task_runs"))


def run_summaries(
    spark: SparkSession, data_dir: str, tasks: Sequence[str] = TASKS
) -> DataFrame:
    """Return each run's result, whether it overran the refresh interval, and its resume task."""
    return summarize_runs(read_table(spark, data_dir, "task_runs"), tasks)
