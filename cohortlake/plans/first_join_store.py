"""First-join table per member and city, updated from the member feed between exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, least, lit, when

from cohortlake.functions.json_fields import parse_objects
from cohortlake.sources.merge_table import MergeTable
from cohortlake.sources.scratch import new_scratch_path
from cohortlake.sources.tables import read_table

# Export and feed timestamps are stored in separate columns so that merges are order-independent.
_SCHEMA = """
    city string, member_id bigint, is_exported boolean, exported_joined timestamp_ntz,
    fed_joined timestamp_ntz
"""


def _aggregate_first_joins(rows: DataFrame) -> DataFrame:
    return rows.groupBy("city", "member_id").agg(
        bool_or("is_exported").alias("is_exported"),
        F.min("exported_joined").alias("exported_joined"),
        F.min("fed_joined").alias("fed_joined"),
    )


class FirstJoinStore:
    """Stores the earliest known join timestamp for each city and non-null member ID."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._table = MergeTable(spark, location, _SCHEMA, _aggregate_first_joins)

    def load_members(self, members_df: DataFrame) -> None:
        """Upsert the first joins from a members export."""
        self._merge(members_df, is_exported=True)

    def merge_feed(self, feed_df: DataFrame) -> None:
        """Upsert feed messages. The merge is idempotent and its cost scales with the input size."""
        messages_df, payload = parse_objects(feed_df, "payload")
        joins_df = messages_df.select(
            payload.string("city").alias("city"),
            payload.integer("member_id").alias("member_id"),
            payload.time("joined").alias("joined"),
        )
        self._merge(joins_df, is_exported=False)

    def read(self) -> DataFrame:
        """Return the first joins, with a `change` column showing how the feed affected each row."""
        joined = least("exported_joined", "fed_joined")
        change_type = (
            when(~col("is_exported"), "inserted")
            .when(joined.eqNullSafe(col("exported_joined")), "unchanged")
            .otherwise("moved_earlier")
        )
        return self._table.read().select(
            "city", "member_id", joined.alias("joined"), change_type.alias("change")
        )

    def _merge(self, joins_df: DataFrame, is_exported: bool) -> None:
        from_export = lit(is_exported)
        self._table.merge(
            joins_df.where(col("member_id").isNotNull()).select(
                "city",
                "member_id",
                from_export.alias("is_exported"),
                when(from_export, col("joined")).alias("exported_joined"),
                when(~from_export, col("joined")).alias("fed_joined"),
            )
        )


def first_join_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load first joins from `members`, upsert the member feed, and return the resulting table."""
    store = FirstJoinStore(spark, new_scratch_path(spark, "first-joins"))
    store.load_members(read_table(spark, data_dir, "members"))
    store.merge_feed(read_table(spark, data_dir, "member_feed"))
    return store.read()
