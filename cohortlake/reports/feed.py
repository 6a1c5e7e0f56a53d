"""Typed column extraction and schema drift reporting for the semi-structured member feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    from_json,
    map_from_entries,
    to_json,
    transform_values,
)

from cohortlake.functions.json_fields import field_entries, json_type, parse_objects
from cohortlake.operators.joins import join_aggregate
from cohortlake.sources.tables import read_table


def parse_typed_columns(feed_df: DataFrame) -> DataFrame:
    """Parse every feed row into typed columns. An invalid value nulls only its own column."""
    messages_df, payload = parse_objects(feed_df, "payload")
    return messages_df.select(
        "message_id",
        payload.integer("member_id").alias("member_id"),
        *(payload.text(name).alias(name) for name in ("city", "state", "country")),
        payload.time("joined").alias("joined"),
        payload.text("profile.name").alias("member_name"),
        payload.integer("profile.visits", "int").alias("visits"),
    )


def count_daily_field_types(feed_df: DataFrame) -> DataFrame:
    """Count messages per day, top-level key and JSON type.

    Payloads are reduced to their schema before redelivered messages are deduplicated, so no
    payload is shuffled.
    """
    messages_df, payload = parse_objects(feed_df, "payload")
    field_map = map_from_entries(field_entries(payload.fields))
    schema_json = to_json(
        transform_values(field_map, lambda _, value: json_type(value))
    )
    schema_counts_df = (
        messages_df.where(payload.is_complete)
        .select(
            "message_id",
            col("sent_at").cast("date").alias("sent_day"),
            schema_json.alias("shape"),
        )
        .groupBy("sent_day", "shape")
        .agg(count_distinct("message_id").alias("messages"))
    )
    daily_totals_df = schema_counts_df.groupBy("sent_day").agg(
        F.sum("messages").alias("day_total")
    )
    entries = explode(from_json("shape", "map<string, string>")).alias(
        "field_name", "kind"
    )
    field_counts_df = (
        schema_counts_df.select("sent_day", entries, "messages")
        .groupBy("sent_day", "field_name", "kind")
        .agg(F.sum("messages").alias("messages"))
    )
    share = col("messages") / col("day_total")
    return (
        join_aggregate(field_counts_df, daily_totals_df, ["sent_day"])
        .withColumn("share", share)
        .drop("day_total")
    )


def feed_typed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's payload fields by path and cast them to typed columns."""
    return parse_typed_columns(read_table(spark, data_dir, "member_feed"))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types seen each day; a new key or type indicates schema drift."""
    return count_daily_field_types(read_table(spark, data_dir, "member_feed"))
