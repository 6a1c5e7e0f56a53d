"""An outbox that holds one alert for each failed task of a run."""

from pyspark.sql import DataFrame, SparkSession

from cohortlake.functions.messages import alert_text
from cohortlake.operators.repeats import deduplicate
from cohortlake.reports.run_log import RUN_KEY, has_failed
from cohortlake.sources.scratch import new_scratch_path
from cohortlake.sources.storage import join_path
from cohortlake.streaming.runtime import FileStreamSource, replay_table

ALERT_KEY = (*RUN_KEY, "task_id")


def maintain_alert_outbox(run_log: FileStreamSource, location: str) -> DataFrame:
    """Append an alert in the micro-batch where a failure first appears, and return the outbox.

    Only failures enter the state store, and the file sink commits each batch exactly once.
    """
    outbox_path = join_path(location, "outbox")
    failures_df = run_log.stream().where(has_failed()).select(*ALERT_KEY, "log_url")
    alerts_df = deduplicate(failures_df, ALERT_KEY).select(
        *ALERT_KEY, alert_text(with_link=False).alias("alert_text"), "log_url"
    )
    run_log.run(
        alerts_df.writeStream.format("parquet").option("path", outbox_path), location
    )
    return run_log.spark.read.schema(alerts_df.schema).parquet(outbox_path)


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, partitions: int | None = None
) -> DataFrame:
    """Stream the whole run log and return the alert outbox."""
    run_log = replay_table(
        spark, data_dir, "task_runs", partitions, (*ALERT_KEY, "outcome", "log_url")
    )
    return maintain_alert_outbox(run_log, new_scratch_path(spark, "stream"))
