"""Incremental updates to first joins from the member stream, replacing the full recompute.

The stream is stateless. Each micro-batch is reduced to its earliest joins and merged into a
persisted table. Taking a minimum is idempotent, so late data and replays are safe.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortlake.operators.cohorts import get_first_seen, with_year_month
from cohortlake.places import CITY
from cohortlake.sources.merge_table import MergeTable
from cohortlake.sources.scratch import new_scratch_path
from cohortlake.sources.storage import join_path
from cohortlake.streaming.runtime import FileStreamSource, replay_table

_COLUMNS = ("city", "member_id", "joined")


def get_first_join_table(spark: SparkSession, location: str) -> MergeTable:
    """Return the table of earliest joins per city and member for the job at `location`."""
    schema = "city string, member_id bigint, joined timestamp_ntz"
    path = join_path(location, "first_joins")
    return MergeTable(spark, path, schema, lambda df: get_first_seen(df, CITY))


def maintain_first_joins(members: FileStreamSource, location: str) -> DataFrame:
    """Merge new files into the table of first joins per city, and return its rows."""
    table = get_first_join_table(members.spark, location)
    memberships_df = members.stream().select(*_COLUMNS)
    members.run(
        memberships_df.writeStream.foreachBatch(
            lambda batch_df, _: table.merge(batch_df)
        ),
        location,
    )
    return with_year_month(table.read())


def stream_first_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all members and return each member's first join per city."""
    members = replay_table(spark, data_dir, "members", columns=_COLUMNS)
    return maintain_first_joins(members, new_scratch_path(spark, "stream"))
