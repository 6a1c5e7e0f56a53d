"""Member erasure: delete members from a dataset's tables and recompute the affected counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_extract, year, zeroifnull

from cohortlake.plans.bronze import (
    catalog_table_name,
    quarantine_folder,
    archive_folder,
    table_folder,
)
from cohortlake.plans.layout import DatasetLayout, create_scratch_layout
from cohortlake.plans.refresh import MEMBERS_TABLE, counting_steps, build_table_steps
from cohortlake.plans.releases import (
    publish_corrected_release,
    is_served_from_releases,
    list_committed_releases,
)
from cohortlake.plans.serving import SERVING_BY_CITY
from cohortlake.plans.silver import SILVER_TABLES, read_members
from cohortlake.plans.steps import RetryPolicy, Run, run_steps
from cohortlake.sources import storage
from cohortlake.sources.row_removal import delete_rows_by_key
from cohortlake.sources.scratch import materialize, working_folder
from cohortlake.sources.tables import read_table

# Lets the next erasure detect a run that was interrupted before it recomputed the counts.
STATE_FILE = "_erasure"
_STARTED, _FINISHED = "started", "finished"

# Extracts the member id from a possibly truncated JSON line.
_MEMBER_ID_PATTERN = r'"member_id"\s*:\s*"?([+-]?\d+)'


def erase_members(
    people: DataFrame, layout: DatasetLayout, extra_table_paths: Sequence[str] = ()
) -> int:
    """Erase everyone whose `member_id` is in `people`, and return the number of rewritten files.

    Rows are deleted from the bronze members table, its quarantine and archived versions, and
    `extra_table_paths`: other tables with a `member_id`, such as persisted first-seen records,
    including superseded batches. Silver holds only counts, so it is rebuilt and served as before,
    in place or as a release. Erasure is idempotent, and rerunning it completes an interrupted run.

    Run it between refreshes. Raw files and streaming state are not modified. The members must also
    be deleted from the source, or the next refresh will reload them.
    """
    spark = people.sparkSession
    member_id = col("member_id").try_cast("bigint")
    members_path = table_folder(layout.bronze, MEMBERS_TABLE)
    for folder in (members_path, *extra_table_paths):
        if not storage.exists(spark, folder):
            raise FileNotFoundError(f"there is no table {folder} to erase from")
    state_file = storage.join_path(layout.bronze, STATE_FILE)
    was_interrupted = storage.read_text(spark, state_file) not in (None, _FINISHED)
    storage.write_text(spark, state_file, _STARTED)

    with working_folder(spark, "erasure") as folder:
        ids = materialize(people.select(member_id).dropna().distinct(), folder)
        try:
            member_files_rewritten = delete_rows_by_key(members_path, member_id, ids)
        finally:
            if spark.catalog.tableExists(
                table := catalog_table_name(layout.bronze, MEMBERS_TABLE)
            ):
                spark.catalog.refreshTable(table)
        extracted_id = regexp_extract("line", _MEMBER_ID_PATTERN, 1).try_cast("bigint")
        other_files_rewritten = delete_rows_by_key(
            quarantine_folder(layout.bronze, MEMBERS_TABLE), extracted_id, ids
        )
        for table_path in (
            archive_folder(layout.bronze, MEMBERS_TABLE),
            *extra_table_paths,
        ):
            other_files_rewritten += delete_rows_by_key(table_path, member_id, ids)

    if member_files_rewritten or was_interrupted:
        _recompute_silver(spark, layout)
    storage.write_text(spark, state_file, _FINISHED)
    return member_files_rewritten + other_files_rewritten


def _recompute_silver(spark: SparkSession, layout: DatasetLayout) -> None:
    """Recompute silver in place, as a release or both, preserving the current serving mode."""
    silver_location = layout.silver
    in_place_steps = counting_steps(spark, Run(layout), in_place=True)
    has_releases = bool(list_committed_releases(spark, silver_location))
    has_in_place_tables = any(
        storage.exists(spark, table.folder(silver_location)) for table in SILVER_TABLES
    )
    serves_releases = has_releases and (
        not has_in_place_tables or is_served_from_releases(spark, silver_location)
    )
    if has_releases:
        publish_corrected_release(
            read_members(spark, table_folder(layout.bronze, MEMBERS_TABLE)), layout
        )
    if has_in_place_tables or not has_releases:
        in_place_steps["silver"]()
    if not serves_releases:
        in_place_steps["serving"]()


def build_erasure_report(
    before_df: DataFrame, after_df: DataFrame, serving_df: DataFrame
) -> DataFrame:
    """Report erased and remaining bronze rows and the serving count per city and year joined."""
    group_cols = ("city", year("joined").alias("anio"))
    combined_df = (
        before_df.select(*group_cols, lit(1).alias("before"))
        .unionByName(
            after_df.select(*group_cols, lit(1).alias("after")),
            allowMissingColumns=True,
        )
        .unionByName(serving_df, allowMissingColumns=True)
    )
    return combined_df.groupBy("city", "anio").agg(
        (count("before") - count("after")).alias("rows_erased"),
        count("after").alias("rows_left"),
        zeroifnull(F.max("count_member")).alias("count_member"),
    )


def member_erasure(
    spark: SparkSession, data_dir: str, status: str = "blocked"
) -> DataFrame:
    """Build the member tables, erase members with any row matching `status`, and return a report."""
    members = read_table(spark, data_dir, "members")
    layout = create_scratch_layout(spark, "erasure")
    steps = build_table_steps(members, layout)
    run_steps(spark, Run(layout), steps, RetryPolicy(delay_seconds=0)).raise_failure()
    erase_members(members.where(col("member_status") == status), layout)
    remaining_df = spark.table(catalog_table_name(layout.bronze, MEMBERS_TABLE))
    return build_erasure_report(
        members, remaining_df, spark.table(SERVING_BY_CITY.catalog_name(layout.silver))
    )
