"""Maintain a table with the latest version of each membership by upserting deliveries in order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from cohortlake.functions.values import all_not_null
from cohortlake.session import run_concurrently
from cohortlake.sources.merge_table import MergeTable
from cohortlake.sources.scratch import new_scratch_path, working_folder
from cohortlake.sources.storage import join_path, list_folder, partition_path
from cohortlake.sources.tables import read_table

MERGE_KEY = ("member_id", "group_id")

# Sort order for deduplicating versions of a membership: descending, nulls last.
PRECEDENCE_COLUMNS = ("delivery_no", "visited", "joined", "member_status", "city")

_VALUE_COLUMNS = ("city", "member_status", "joined", "visited", "delivery_no")
_SCHEMA = """
    member_id bigint, group_id bigint, city string, member_status string, joined timestamp_ntz,
    visited timestamp_ntz, delivery_no int, first_delivery int
"""


def _get_latest_records(versions: DataFrame) -> DataFrame:
    latest_df = versions.groupBy(*MERGE_KEY).agg(
        F.max(struct(*PRECEDENCE_COLUMNS)).alias("winner"),
        F.min("first_delivery").alias("first_delivery"),
    )
    return latest_df.select(
        *MERGE_KEY, *(f"winner.{column}" for column in _VALUE_COLUMNS), "first_delivery"
    )


class MembershipStore:
    """Stores one row per member and group, and quarantines rows where either key is null."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._table = MergeTable(
            spark, join_path(location, "latest"), _SCHEMA, _get_latest_records
        )
        self.quarantine_location = join_path(location, "quarantine")

    def apply_deliveries(self, members_df: DataFrame) -> list[int]:
        """Upsert the deliveries not yet merged, in ascending order, and return their numbers.

        After an interruption, calling this again resumes after the last committed delivery. A new
        delivery with a lower number than that one is rejected. `members_df` is scanned once,
        regardless of how many deliveries it contains.
        """
        pending_df = members_df.where(
            ~col("delivery_no").isin(sorted(self._table.merged_batches()))
        )
        with working_folder(self._spark, "deliveries") as folder:
            flagged_df = pending_df.withColumn("has_key", all_not_null(*MERGE_KEY))
            flagged_df.write.partitionBy("delivery_no", "has_key").parquet(
                folder, mode="append"
            )
            staged_df = self._spark.read.schema(flagged_df.schema).parquet(folder)
            entries = list_folder(self._spark, folder)
            partition_values = (
                entry.partition_value("delivery_no") for entry in entries
            )
            delivery_numbers = sorted(
                int(delivery_no) for delivery_no in partition_values if delivery_no
            )
            run_concurrently(
                self._spark,
                lambda delivery_no: self._stage(staged_df, delivery_no),
                delivery_numbers,
            )
        for delivery_no in delivery_numbers:
            self._table.commit(delivery_no)
        return delivery_numbers

    def read(self) -> DataFrame:
        return self._table.read()

    def _stage(self, deliveries_df: DataFrame, delivery_no: int) -> None:
        delivery_df = deliveries_df.where(col("delivery_no") == delivery_no)
        valid_df = delivery_df.where("has_key").withColumn(
            "first_delivery", col("delivery_no")
        )
        self._table.stage(valid_df, delivery_no)
        invalid_df = delivery_df.where("NOT has_key").drop("delivery_no", "has_key")
        quarantine_path = partition_path(
            self.quarantine_location, "delivery_no", delivery_no
        )
        invalid_df.write.parquet(quarantine_path, mode="overwrite")


def members_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all deliveries to an empty table and return the latest version of each membership."""
    store = MembershipStore(spark, new_scratch_path(spark, "memberships"))
    store.apply_deliveries(read_table(spark, data_dir, "members"))
    return store.read()
