"""Scheduled dataset refresh pipeline, from source to serving tables."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortlake.plans.bronze import (
    LoadOutcome,
    load_raw_folder,
    overwrite_bronze_table,
    table_folder,
)
from cohortlake.plans.landing import make_shared_landing_step
from cohortlake.plans.layout import DatasetLayout
from cohortlake.plans.releases import (
    commit_release,
    serve_latest_release,
    write_release,
)
from cohortlake.plans.serving import (
    SERVING_BY_PLACE,
    SERVING_TABLES,
    ServingTable,
    publish_serving,
    refresh_serving_file_cache,
)
from cohortlake.plans.silver import build_silver, read_members
from cohortlake.plans.steps import (
    DEFAULT_RETRY,
    RetryPolicy,
    Run,
    RunResult,
    ScopedStep,
    Steps,
    run_steps,
    utc_now,
)
from cohortlake.plans.typed_bronze import GROUPS_CSV, MEMBERS_CSV, MEMBERS_JSON
from cohortlake.session import run_concurrently
from cohortlake.sources.declared_files import DeclaredFile
from cohortlake.sources.metadata import union_with_schema
from cohortlake.sources.scratch import Materializer, materialize_once, new_scratch_path
from cohortlake.sources.source_files import Source, read_source

MEMBERS_TABLE = "members"

# Maps each step name to its task ID in the run log.
TASK_IDS_BY_STEP = {
    "land": "land_files",
    "bronze": "load_bronze",
    "silver": "build_silver",
    "serving": "publish_serving",
}

_SERVING_SCHEMA = """
    dataset string, country string, state string, city string, anio int, cont_members int
"""


class NoMembersError(RuntimeError):
    """Raised when the members file is missing or empty, so silver cannot be built."""


def build_file_steps(
    source: Source,
    run: Run,
    in_place: bool = False,
    members: DeclaredFile | None = None,
) -> Steps:
    """Build the steps for a refresh that starts from a dataset's source files.

    `members` defaults to members.csv, falling back to members.json if the dataset has none.
    """
    dataset_source = source.of_dataset(run.layout.dataset)
    members = members or (
        MEMBERS_CSV
        if _find_datasets_with_file(dataset_source, MEMBERS_CSV)
        else MEMBERS_JSON
    )
    return {
        "land": make_shared_landing_step(dataset_source, run.layout.root),
        **build_raw_folder_steps(
            source.spark, run, members, dataset_source.formats, in_place
        ),
    }


def build_raw_folder_steps(
    spark: SparkSession,
    run: Run,
    members: DeclaredFile = MEMBERS_CSV,
    formats: Mapping[str, str] | None = None,
    in_place: bool = False,
) -> Steps:
    """Build the refresh steps for files already landed in the dataset's raw folder.

    `formats` maps the delivered files to their formats; if omitted, formats are inferred from file
    extensions. By default the counts are published as a release, which is safe for concurrent
    readers and runs. Set `in_place` to overwrite the silver folders instead.
    """
    layout = run.layout
    return {
        "bronze": lambda: _load_bronze_requiring_members(
            spark, layout, members, formats
        ),
        **counting_steps(spark, run, in_place),
    }


def build_table_steps(
    members: DataFrame,
    layout: DatasetLayout,
    tables: Sequence[ServingTable] = SERVING_TABLES,
) -> Steps:
    """Build the steps for an in-place refresh from a members DataFrame."""
    return {
        "bronze": lambda: overwrite_bronze_table(members, layout.bronze, MEMBERS_TABLE),
        **_build_in_place_steps(members.sparkSession, layout, MEMBERS_TABLE, tables),
    }


def counting_steps(
    spark: SparkSession,
    run: Run,
    in_place: bool = False,
    members_table: str = MEMBERS_TABLE,
) -> Steps:
    """Build the steps that aggregate bronze members into silver and publish the serving tables."""
    if in_place:
        return _build_in_place_steps(spark, run.layout, members_table, SERVING_TABLES)
    return _build_release_steps(spark, run, members_table)


def _build_release_steps(spark: SparkSession, run: Run, members_table: str) -> Steps:
    def build_release() -> None:
        members_df = read_members(spark, table_folder(run.layout.bronze, members_table))
        commit_release(spark, run.layout.silver, write_release(members_df, run))

    return {
        "silver": build_release,
        "serving": lambda: serve_latest_release(spark, run.layout.silver),
    }


def _build_in_place_steps(
    spark: SparkSession,
    layout: DatasetLayout,
    members_table: str,
    tables: Sequence[ServingTable],
) -> Steps:
    members_location = table_folder(layout.bronze, members_table)
    silver_tables = [table.silver for table in tables]

    def rebuild_silver(materializer: Materializer) -> None:
        try:
            build_silver(
                spark,
                members_location,
                layout.silver,
                silver_tables,
                store=materializer,
            )
        finally:
            refresh_serving_file_cache(spark, layout.silver, tables)

    return {
        "silver": ScopedStep(
            lambda: materialize_once(spark, "silver", members_location), rebuild_silver
        ),
        "serving": lambda: publish_serving(spark, layout.silver, tables),
    }


def _find_datasets_with_file(source: Source, declared: DeclaredFile) -> set[str]:
    return set(
        source.named(declared.file_name).of_format(declared.file_format).datasets
    )


def _load_bronze_requiring_members(
    spark: SparkSession,
    layout: DatasetLayout,
    members: DeclaredFile,
    formats: Mapping[str, str] | None,
) -> None:
    """Load all files and raise unless members loaded, to avoid building silver on stale data."""
    declared = [members, GROUPS_CSV]
    results = load_raw_folder(
        spark, layout.raw, layout.bronze, formats, declared, only=formats
    )
    result = next(
        (result for result in results if result.file_name == members.file_name), None
    )
    if result is None or result.outcome is LoadOutcome.EMPTY_FILE:
        raise NoMembersError(
            f"the members file of {layout.dataset} is missing or empty"
        )
    if result.outcome is not LoadOutcome.LOADED:
        raise RuntimeError(f"{result.file_name} of {layout.dataset}: {result.message}")


def refresh_dataset(
    source: Source,
    dataset: str,
    root: str,
    execution_date: datetime | None = None,
    retry: RetryPolicy = DEFAULT_RETRY,
    in_place: bool = False,
    members: DeclaredFile | None = None,
) -> RunResult:
    """Land a dataset under a storage root, load bronze, rebuild silver and publish it.

    Only the members file is required; other load failures are recorded in the load report. To
    resume an interrupted run, pass the same `execution_date`. Unless `in_place` is set, a run never
    replaces counts published by a run with a later execution date. In both modes, a failed write
    leaves the table's previous data intact.
    """
    dataset_source = source.of_dataset(dataset)
    return refresh_datasets(
        dataset_source, root, execution_date, retry, in_place, members
    )[dataset]


def refresh_datasets(
    source: Source,
    root: str,
    execution_date: datetime | None = None,
    retry: RetryPolicy = DEFAULT_RETRY,
    in_place: bool = False,
    members: DeclaredFile | None = None,
) -> dict[str, RunResult]:
    """Refresh every dataset in the source with a shared landing step. See `refresh_dataset`."""
    execution_date, landing_step = (
        execution_date or utc_now(),
        make_shared_landing_step(source, root),
    )

    def run_refresh(dataset: str) -> RunResult:
        run = Run(DatasetLayout(root, dataset), execution_date)
        steps = {
            **build_file_steps(source, run, in_place, members),
            "land": landing_step,
        }
        return run_steps(source.spark, run, steps, retry)

    results = run_concurrently(source.spark, run_refresh, source.datasets)
    return dict(zip(source.datasets, results, strict=True))


def _refresh_in_scratch(source: Source, datasets: set[str]) -> DataFrame:
    """Refresh the datasets in scratch storage and return their served counts per place.

    A dataset with an empty members file contributes no rows.
    """
    spark = source.spark
    root = new_scratch_path(source.spark, "lake")
    filtered_source = source.where(lambda file: file.dataset in datasets)
    results = refresh_datasets(
        filtered_source, root, retry=RetryPolicy(delay_seconds=0), in_place=True
    )
    serving_dfs = []
    for dataset, result in results.items():
        if not (result.failure and isinstance(result.failure.error, NoMembersError)):
            result.raise_failure()
            serving_df = spark.table(
                SERVING_BY_PLACE.catalog_name(DatasetLayout(root, dataset).silver)
            )
            serving_dfs.append(serving_df.withColumn("dataset", lit(dataset)))
    return union_with_schema(spark, serving_dfs, _SERVING_SCHEMA)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every dataset that has a members.csv, and return its served counts per place."""
    source = read_source(spark, data_dir)
    return _refresh_in_scratch(source, _find_datasets_with_file(source, MEMBERS_CSV))


def full_refresh_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every dataset with members.json but no members.csv, and return its served counts."""
    source = read_source(spark, data_dir)
    datasets = _find_datasets_with_file(
        source, MEMBERS_JSON
    ) - _find_datasets_with_file(source, MEMBERS_CSV)
    return _refresh_in_scratch(source, datasets)
