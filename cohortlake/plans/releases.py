"""Versioned publishing that supports concurrent refreshes and readers.

Overwriting silver in place briefly leaves readers without files and lets a slow run overwrite
newer counts. Instead, each run writes all tables to its own release folder and then commits it.
The serving views share one catalog table that points to the committed release with the latest
execution date, so they switch together and only to complete data.
"""

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortlake.plans.layout import DatasetLayout
from cohortlake.plans.serving import SERVING_TABLES
from cohortlake.plans.silver import UNION_SCHEMA, stacked_counts
from cohortlake.plans.steps import RUN_LABEL_FORMAT, Run
from cohortlake.sources import catalog, storage

CURRENT_RELEASE_TABLE = "current_release"

# Each row includes its run's execution date so readers can check data freshness.
RELEASE_SCHEMA = f"{UNION_SCHEMA}, execution_date timestamp_ntz"


def get_current_release_table(silver_location: str) -> str:
    """Return the qualified name of the catalog table that points to the served release."""
    namespace = catalog.get_namespace("silver", silver_location)
    return catalog.qualified_name(namespace, CURRENT_RELEASE_TABLE)


def get_release_path(silver_location: str, release: str) -> str:
    return storage.join_path(silver_location, "releases", release)


def _get_commit_markers_path(silver_location: str) -> str:
    return storage.join_path(silver_location, "releases", "_sealed")


def write_release(members_df: DataFrame, run: Run) -> str:
    """Write the run's counts to a new, uncommitted release and return its name."""
    release = f"{run.label}-{uuid.uuid4().hex}"
    execution_date = lit(run.execution_date.isoformat()).cast("timestamp_ntz")
    counts_df = stacked_counts(members_df).withColumn("execution_date", execution_date)
    counts_df.write.parquet(get_release_path(run.layout.silver, release))
    return release


def list_committed_releases(spark: SparkSession, silver_location: str) -> list[str]:
    """List committed releases in execution date order; the last is the current release.

    Committed releases are immutable. Older releases remain available to in-flight queries until
    the bucket's retention rules expire them.
    """
    return [
        marker.name
        for marker in storage.list_folder(
            spark, _get_commit_markers_path(silver_location)
        )
    ]


def read_release(spark: SparkSession, silver_location: str, release: str) -> DataFrame:
    """Read all tables in one release, providing a consistent snapshot across queries."""
    return spark.read.schema(RELEASE_SCHEMA).parquet(
        get_release_path(silver_location, release)
    )


def commit_release(spark: SparkSession, silver_location: str, release: str) -> None:
    """Write the commit marker for a fully written release."""
    storage.write_text(
        spark, storage.join_path(_get_commit_markers_path(silver_location), release)
    )


def publish_release(spark: SparkSession, silver_location: str, release: str) -> str:
    """Commit a release, then serve the latest committed release and return its name."""
    commit_release(spark, silver_location, release)
    return serve_latest_release(spark, silver_location)


def serve_latest_release(spark: SparkSession, silver_location: str) -> str:
    """Switch the serving tables to the latest committed release and return its name."""
    namespace = catalog.ensure_namespace(spark, "silver", silver_location)
    release_table = get_current_release_table(silver_location)

    # Recheck after switching: another run may commit and publish between listing and switching.
    # In the meantime, readers may see an older but still complete release.
    served_release = None
    while served_release != (
        latest_release := list_committed_releases(spark, silver_location)[-1]
    ):
        release_path = get_release_path(silver_location, latest_release)
        catalog.register_external_table(
            spark, release_table, RELEASE_SCHEMA, release_path
        )
        served_release = latest_release

    for table in SERVING_TABLES:
        source_sql = f"{release_table} WHERE silver_table = '{table.silver.name}'"
        query = f"SELECT {table.projection('member_count')} FROM {source_sql}"
        catalog.create_or_alter_view(
            spark, catalog.qualified_name(namespace, table.name), query
        )
    return served_release


def refresh_release(members_df: DataFrame, run: Run) -> str:
    """Write and publish a release from members, and return the name of the release now served."""
    return publish_release(
        members_df.sparkSession, run.layout.silver, write_release(members_df, run)
    )


def publish_corrected_release(members_df: DataFrame, layout: DatasetLayout) -> str:
    """Publish corrected counts that supersede the current release but not any later run."""
    run_label = list_committed_releases(members_df.sparkSession, layout.silver)[
        -1
    ].partition("-")[0]
    execution_date = datetime.strptime(run_label, RUN_LABEL_FORMAT) + timedelta(
        microseconds=1
    )
    return refresh_release(members_df, Run(layout, execution_date))


def is_served_from_releases(spark: SparkSession, silver_location: str) -> bool:
    """Return whether the serving tables read from a release rather than in-place silver folders."""
    view = SERVING_TABLES[0].catalog_name(silver_location)
    if not spark.catalog.tableExists(view):
        return False
    view_ddl = spark.sql(f"SHOW CREATE TABLE {view}").first()[0]
    return get_current_release_table(silver_location) in view_ddl
