"""Incremental updates to the serving table of yearly counts per place, from the member stream.

A late-arriving record with an earlier join date can move a member to another year, and chained
streaming aggregations do not support retractions. The stream therefore keeps each member's join
years in keyed state and emits only the members that a micro-batch updates. Their positive and
negative deltas are added to the counts. The cost of a batch is thus proportional to its size:
historical members are neither scanned nor shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    current_timestamp,
    inline,
    least,
    lit,
    size,
    struct,
    when,
)

from cohortlake.operators.cohorts import Exclusions, is_not_excluded
from cohortlake.operators.repeats import deduplicate
from cohortlake.places import EXCLUDED_PLACES, FULL_PLACE
from cohortlake.plans.layout import create_scratch_layout
from cohortlake.plans.serving import SERVING_BY_PLACE, serve_folder
from cohortlake.plans.silver import BY_PLACE
from cohortlake.sources.catalog import ensure_namespace
from cohortlake.sources.merge_table import MergeTable
from cohortlake.sources.storage import exists, join_path
from cohortlake.streaming.runtime import FileStreamSource, replay_table

_KEY = (*FULL_PLACE, "member_id")

# `entries` also counts a place's null member ID, so its year is retained even with a count of 0.
_COUNTS_SCHEMA = f"{BY_PLACE.schema}, entries bigint"


def aggregate_join_years(members: DataFrame) -> DataFrame:
    """Collect distinct join `years` per place and member, each with its first-seen batch time."""
    years_df = members.select(*_KEY, F.year("joined").alias("anio"))
    arrival = struct(current_timestamp().alias("batch_time"), "anio")
    new_years_df = deduplicate(years_df, years_df.columns).withColumn(
        "arrival", arrival
    )
    return new_years_df.groupBy(*_KEY).agg(collect_list("arrival").alias("years"))


def compute_count_deltas(updates_df: DataFrame) -> DataFrame:
    """Return count deltas by place and year for the latest batch of `aggregate_join_years`."""
    latest_batch_time = array_max("years.batch_time")
    previous_years = F.filter("years", lambda year: year.batch_time < latest_batch_time)

    def build_delta(years: Column, entries: Column) -> Column:
        return struct(array_min(years.anio).alias("anio"), entries.alias("entries"))

    increment = build_delta(col("years"), lit(1))
    retraction = build_delta(previous_years, -least(size(previous_years), lit(1)))
    deltas_df = updates_df.select(*_KEY, inline(array(increment, retraction)))
    member_delta = when(col("member_id").isNotNull(), col("entries")).otherwise(0)
    return deltas_df.select(
        *FULL_PLACE, "anio", member_delta.alias(BY_PLACE.count_column), "entries"
    )


def _sum_deltas(changes: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in (BY_PLACE.count_column, "entries"))
    return changes.groupBy(*FULL_PLACE, "anio").agg(*sums)


def _publish_counts(counts_table: MergeTable, location: str) -> None:
    """Point the serving table at a write-once snapshot of the current counts."""
    spark = counts_table.spark
    snapshot_path = join_path(
        location, "counts", f"before_{counts_table.next_batch_no()}"
    )
    if not exists(spark, join_path(snapshot_path, "_SUCCESS")):
        counts_table.read().where(col("entries") > 0).write.parquet(
            snapshot_path, mode="overwrite"
        )
    serve_folder(
        spark,
        SERVING_BY_PLACE,
        ensure_namespace(spark, "silver", location),
        snapshot_path,
    )


def maintain_yearly_counts(
    members: FileStreamSource, location: str, exclusions: Exclusions = EXCLUDED_PLACES
) -> DataFrame:
    """Update the serving table after every micro-batch of new files, and return it.

    The table is registered in the silver namespace derived from `location`.
    """
    counts_table = MergeTable(
        members.spark, join_path(location, "changes"), _COUNTS_SCHEMA, _sum_deltas
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < counts_table.next_batch_no():
            # Already merged before a restart. Evaluate the batch only to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            counts_table.merge(compute_count_deltas(batch_df), batch_id)
        _publish_counts(counts_table, location)

    updates_df = aggregate_join_years(
        members.stream().where(is_not_excluded(exclusions))
    )
    members.run(
        updates_df.writeStream.outputMode("update").foreachBatch(apply_batch), location
    )
    _publish_counts(counts_table, location)
    return members.spark.table(SERVING_BY_PLACE.catalog_name(location))


def stream_yearly_by_place(
    spark: SparkSession, data_dir: str, partitions: int | None = None
) -> DataFrame:
    """Stream all members and return the serving table of counts per place and year."""
    members = replay_table(spark, data_dir, "members", partitions, (*_KEY, "joined"))
    return maintain_yearly_counts(
        members, create_scratch_layout(spark, "live/community").silver
    )
