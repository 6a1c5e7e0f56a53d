"""Exactly-once ingestion of feed messages into bronze or quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cohortlake.functions.json_fields import parse_objects
from cohortlake.operators.repeats import deduplicate
from cohortlake.sources.scratch import new_scratch_path
from cohortlake.sources.storage import join_path
from cohortlake.streaming.runtime import FileStreamSource, replay_table


def route_messages(feed: DataFrame) -> DataFrame:
    """Parse valid messages into typed columns; quarantine the rest with a reason and raw payload.

    Missing values are allowed; values that are present but cannot be parsed fail validation.
    """
    messages, payload = parse_objects(feed, "payload")
    member_id = payload.integer("member_id")
    joined = payload.time("joined")
    validated_df = messages.withColumns(
        {"member_id": member_id, "joined": joined}
    ).withColumn(
        "reason",
        when(~payload.is_complete, "bad_json")
        .when(col("member_id").isNull() & payload.has("member_id"), "bad_member_id")
        .when(col("joined").isNull() & payload.has("joined"), "bad_joined"),
    )
    is_valid = col("reason").isNull()
    return validated_df.select(
        "message_id",
        "sent_at",
        when(is_valid, "bronze").otherwise("quarantine").alias("destination"),
        "reason",
        when(is_valid, col("member_id")).alias("member_id"),
        when(is_valid, payload.string("city")).alias("city"),
        when(is_valid, col("joined")).alias("joined"),
        when(~is_valid, col("payload")).alias("payload"),
    )


def ingest_feed(feed: FileStreamSource, location: str) -> DataFrame:
    """Deduplicate and append new messages, and return all bronze and quarantine records.

    Both destinations are partitions of one file sink, so a micro-batch commits to them atomically.
    The state store holds only the message IDs.
    """
    output_path = join_path(location, "messages")
    routed_df = deduplicate(route_messages(feed.stream()), ["message_id"])
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy("destination")
        .option("path", output_path)
    )
    feed.run(writer, location)
    return (
        feed.spark.read.schema(routed_df.schema)
        .parquet(output_path)
        .select(*routed_df.columns)
    )


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, partitions: int | None = None
) -> DataFrame:
    """Stream the whole feed and return each message with its destination."""
    feed = replay_table(spark, data_dir, "member_feed", partitions)
    return ingest_feed(feed, new_scratch_path(spark, "stream")).drop("payload")
