"""Track the load state of a dataset's source files and detect changes between runs."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from enum import Enum

from pyspark.sql import SparkSession

from cohortlake.plans.bronze import derive_table_name
from cohortlake.plans.layout import DatasetLayout
from cohortlake.sources import storage


class ChangeType(str, Enum):
    ADDED = "added"
    WITHDRAWN = "withdrawn"
    CHANGED = "changed"
    UNCHANGED = "unchanged"


@dataclass(frozen=True)
class FileState:
    """A file's load state. `loaded_by` is the label of the run that wrote its table, if any.

    `is_settled` is true once a run has loaded or rejected this version of the file.
    """

    fingerprint: str
    file_format: str
    is_settled: bool = False
    row_count: int | None = None
    loaded_by: str | None = None


@dataclass
class Manifest:
    """A dataset's file states by name, and the run label of the members load being served."""

    files: dict[str, FileState] = field(default_factory=dict)
    served_load: str | None = None

    @classmethod
    def read(cls, spark: SparkSession, layout: DatasetLayout) -> "Manifest":
        text = storage.read_text(spark, _path(layout))
        if text is None:
            return cls()
        data = json.loads(text)
        files = {name: FileState(**state) for name, state in data["files"].items()}
        return cls(files, data["served_load"])

    def store(self, spark: SparkSession, layout: DatasetLayout) -> None:
        temp_path = f"{_path(layout)}.draft"
        storage.write_text(spark, temp_path, json.dumps(asdict(self)) + "\n")
        storage.replace_file(spark, _path(layout), temp_path)

    def changes(
        self, delivered_files: Mapping[str, FileState]
    ) -> dict[str, ChangeType]:
        """Classify each tracked or delivered file by comparing fingerprints with the last run."""

        def classify_change(name: str) -> ChangeType:
            if name not in self.files:
                return ChangeType.ADDED
            if name not in delivered_files:
                return ChangeType.WITHDRAWN
            is_unchanged = (
                self.files[name].fingerprint == delivered_files[name].fingerprint
            )
            return ChangeType.UNCHANGED if is_unchanged else ChangeType.CHANGED

        return {
            name: classify_change(name)
            for name in sorted({*self.files, *delivered_files})
        }

    def outdated(self, delivered_files: Mapping[str, FileState]) -> set[str]:
        """Return the names of the files whose tables need to be loaded or archived.

        Files that map to the same table are returned together, because adding or removing one
        determines whether the others can be loaded.
        """
        changes = self.changes(delivered_files)
        outdated_tables = {
            derive_table_name(name).lower()
            for name, change in changes.items()
            if change is not ChangeType.UNCHANGED
            or not self.files[name].is_settled
            or self.files[name].file_format != delivered_files[name].file_format
        }
        return {
            name
            for name in changes
            if derive_table_name(name).lower() in outdated_tables
        }


def _path(layout: DatasetLayout) -> str:
    """Return the manifest path, named after the dataset because two datasets can share folders."""
    folder = storage.join_path(layout.runs, "_manifests")
    return storage.child_path(folder, f"{layout.dataset}.json")
