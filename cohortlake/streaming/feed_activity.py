"""Streaming counts of membership messages per refresh interval and country."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, window

from cohortlake.functions.clock import REFRESH_INTERVAL_SECONDS
from cohortlake.functions.json_fields import parse_objects
from cohortlake.operators.repeats import deduplicate
from cohortlake.sources.merge_table import MergeTable
from cohortlake.sources.scratch import new_scratch_path
from cohortlake.sources.storage import join_path
from cohortlake.streaming.runtime import FileStreamSource, replay_table

BACKDATED_THRESHOLD = timedelta(hours=24)

_SCHEMA = "slot_start timestamp_ntz, country string, messages bigint, backdated bigint"


def count_messages_per_window(feed: DataFrame) -> DataFrame:
    """Count distinct parseable messages, total and backdated, per time window and country."""
    messages, payload = parse_objects(feed, "payload", exact_numbers=False)
    valid_df = messages.where(payload.is_complete).select(
        "message_id",
        window("sent_at", f"{REFRESH_INTERVAL_SECONDS} seconds").start.alias(
            "slot_start"
        ),
        payload.string("country").alias("country"),
        (col("sent_at") - payload.time("joined") > lit(BACKDATED_THRESHOLD)).alias(
            "is_backdated"
        ),
    )
    return (
        deduplicate(valid_df, ["message_id"])
        .groupBy("slot_start", "country")
        .agg(count("*").alias("messages"), count_if("is_backdated").alias("backdated"))
    )


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    """Return the latest totals per window and country, using max as totals never decrease."""
    return totals.groupBy("slot_start", "country").agg(
        F.max("messages").alias("messages"), F.max("backdated").alias("backdated")
    )


def maintain_slot_counts(feed: FileStreamSource, location: str) -> DataFrame:
    """Upsert the window totals updated by each micro-batch, and return all windows.

    There is no watermark: late messages are always counted, and totals are emitted without waiting
    for a window to close.
    """
    table = MergeTable(
        feed.spark, join_path(location, "slots"), _SCHEMA, _get_latest_totals
    )
    writer = count_messages_per_window(feed.stream()).writeStream.outputMode("update")
    feed.run(writer.foreachBatch(lambda batch_df, _: table.merge(batch_df)), location)
    return table.read()


def stream_quarter_hour_joins(
    spark: SparkSession, data_dir: str, partitions: int | None = None
) -> DataFrame:
    """Stream the whole feed and return the counts per 15-minute window and country."""
    feed = replay_table(spark, data_dir, "member_feed", partitions)
    return maintain_slot_counts(feed, new_scratch_path(spark, "stream"))
