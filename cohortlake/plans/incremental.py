"""Incremental refresh that lands, loads and aggregates only what changed since the last run.

Change detection compares file content fingerprints with the dataset's manifest and ignores
modification times. A dataset supports only one incremental run at a time and must not be loaded
any other way.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import SparkSession

from cohortlake.plans.bronze import (
    LoadResult,
    LoadOutcome,
    load_raw_folder,
    archive_bronze_table,
    derive_table_name,
)
from cohortlake.plans.landing import make_shared_landing_step
from cohortlake.plans.layout import DatasetLayout
from cohortlake.plans.manifest import ChangeType, FileState, Manifest
from cohortlake.plans.refresh import MEMBERS_TABLE, NoMembersError, counting_steps
from cohortlake.plans.steps import (
    DEFAULT_RETRY,
    RetryPolicy,
    Run,
    RunResult,
    run_steps,
    utc_now,
)
from cohortlake.plans.typed_bronze import MEMBERS_CSV, MEMBERS_JSON
from cohortlake.session import run_concurrently
from cohortlake.sources.declared_files import DeclaredFile
from cohortlake.sources.fingerprints import compute_file_fingerprints
from cohortlake.sources.source_files import Source


@dataclass(frozen=True)
class ChangeReport:
    """The run result, detected changes and resulting file states for one dataset."""

    result: RunResult
    changes: Mapping[str, ChangeType]
    files: Mapping[str, FileState]


def refresh_incrementally(
    source: Source,
    root: str,
    execution_date: datetime | None = None,
    retry: RetryPolicy = DEFAULT_RETRY,
    in_place: bool = False,
    datasets: list[str] | None = None,
    log_url: str | None = None,
) -> dict[str, ChangeReport]:
    """Sync the datasets under a storage root with the source and return a report for each.

    New and modified files are landed and loaded, one row per non-blank line. Tables of unchanged
    files are left untouched, and those of removed or rejected files are archived. Silver and
    serving are rebuilt only after a new members load. The next run picks up any unfinished work.

    `datasets` defaults to the source's datasets. Listing a dataset that is missing from the source
    treats all of its files as removed.
    """
    spark, execution_date = source.spark, execution_date or utc_now()
    files_by_dataset = {
        dataset: {} for dataset in (source.datasets if datasets is None else datasets)
    }
    source = source.where(lambda file: file.dataset in files_by_dataset)
    fingerprints = compute_file_fingerprints(source)
    for file in source.files:
        state = FileState(fingerprints[file.file_id], file.file_format)
        files_by_dataset[file.dataset][file.file_name] = state

    updates = {
        dataset: _IncrementalUpdate(
            spark, Run(DatasetLayout(root, dataset), execution_date, log_url), files
        )
        for dataset, files in files_by_dataset.items()
    }
    outdated_source = source.where(
        lambda file: file.file_name in updates[file.dataset].outdated
    )
    landing_step = make_shared_landing_step(outdated_source, root)
    reports = run_concurrently(
        spark,
        lambda update: update.run(landing_step, retry, in_place),
        updates.values(),
    )
    return dict(zip(updates, reports, strict=True))


class _IncrementalUpdate:
    """A single incremental refresh of one dataset."""

    def __init__(
        self, spark: SparkSession, run: Run, delivered_files: Mapping[str, FileState]
    ) -> None:
        self._spark = spark
        self._run = run
        self._layout = run.layout
        self._delivered = delivered_files
        self._manifest = Manifest.read(spark, run.layout)
        self._earlier = dict(self._manifest.files)
        self._changes = self._manifest.changes(delivered_files)
        self.outdated = self._manifest.outdated(delivered_files)
        members_files = [
            name
            for name in delivered_files
            if derive_table_name(name).lower() == MEMBERS_TABLE
        ]
        self._members_file = members_files[0] if len(members_files) == 1 else None

    def run(
        self, landing_step: Callable[[], None], retry: RetryPolicy, in_place: bool
    ) -> ChangeReport:
        members_table = derive_table_name(self._members_file or MEMBERS_TABLE)
        aggregation_steps = counting_steps(
            self._spark, self._run, in_place, members_table
        )

        def load_bronze() -> None:
            # A resumed run skips its landing step, but the source may have changed since then.
            landing_step()
            self._update_bronze()

        def build_silver() -> None:
            if self._unserved_load():
                aggregation_steps["silver"]()

        def publish_to_serving() -> None:
            if pending_load := self._unserved_load():
                aggregation_steps["serving"]()
                self._manifest.served_load = pending_load
                self._manifest.store(self._spark, self._layout)

        steps = {
            "land": landing_step,
            "bronze": load_bronze,
            "silver": build_silver,
            "serving": publish_to_serving,
        }
        result = run_steps(self._spark, self._run, steps, retry)
        return ChangeReport(result, self._changes, self._manifest.files)

    def _update_bronze(self) -> None:
        spark = self._spark
        layout = self._layout
        files = self._manifest.files
        outdated = self._manifest.outdated(self._delivered)
        if not outdated:
            return
        # Persist the pending state first, so the next run retries if this one is interrupted.
        for name in outdated:
            files[name] = replace(
                files.get(name) or self._delivered[name], is_settled=False
            )
        self._manifest.store(spark, layout)

        for name in outdated - self._delivered.keys():
            self._retire(name)
            del files[name]
        formats = {
            name: self._delivered[name].file_format for name in outdated & files.keys()
        }
        results = self._load(formats) if formats else []
        for result in results:
            self._settle(result)
        self._manifest.store(spark, layout)

        for result in results:
            if (
                result.file_name == self._members_file
                and result.outcome is LoadOutcome.ERROR
            ):
                raise RuntimeError(
                    f"{result.file_name} of {layout.dataset}: {result.message}"
                )

    def _load(self, formats: Mapping[str, str]) -> list[LoadResult]:
        declared_files: list[DeclaredFile] = [
            replace(file_spec, file_name=self._members_file, keeps_malformed=True)
            for file_spec in (MEMBERS_CSV, MEMBERS_JSON)
            if self._members_file
        ]
        raw_path = self._layout.raw
        bronze_path = self._layout.bronze
        return load_raw_folder(
            self._spark, raw_path, bronze_path, formats, declared_files, only=formats
        )

    def _settle(self, result: LoadResult) -> None:
        """Record a load result. A failed file keeps its last good table and remains pending."""
        if result.outcome is LoadOutcome.ERROR:
            return
        state = replace(self._delivered[result.file_name], is_settled=True)
        if result.outcome is LoadOutcome.LOADED:
            state = replace(
                state, row_count=result.row_count, loaded_by=self._run.label
            )
        else:
            self._retire(result.file_name)
        self._manifest.files[result.file_name] = state

    def _retire(self, file_name: str) -> None:
        previous_state = self._earlier.get(file_name)
        if previous_state and (
            previous_state.loaded_by or not previous_state.is_settled
        ):
            archive_bronze_table(
                self._spark, self._layout.bronze, derive_table_name(file_name)
            )

    def _unserved_load(self) -> str | None:
        """Return the run label of the members load if it has not reached the serving layer yet."""
        members_state = self._manifest.files.get(self._members_file)
        run_label = members_state.loaded_by if members_state else None
        if run_label is None and self._manifest.served_load:
            raise NoMembersError(
                f"{self._layout.dataset} no longer has a loadable members file"
            )
        return run_label if run_label != self._manifest.served_load else None
