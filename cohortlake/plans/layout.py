"""Directory layout of a dataset's layers under a storage root."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from cohortlake.sources.scratch import new_scratch_path
from cohortlake.sources.storage import child_path, join_path

DATA_LAYERS = ("raw", "bronze", "silver")
RUNS_LAYER = "runs"


def schema_name(dataset: str) -> str:
    """Convert a dataset name of the form 'owner/name' to its folder name."""
    return dataset.replace("/", "_")


@dataclass(frozen=True)
class DatasetLayout:
    """The `<root>/<layer>/<schema name>` paths for one dataset."""

    root: str
    dataset: str

    @property
    def raw(self) -> str:
        return self._folder("raw")

    @property
    def bronze(self) -> str:
        return self._folder("bronze")

    @property
    def silver(self) -> str:
        return self._folder("silver")

    @property
    def runs(self) -> str:
        return self._folder(RUNS_LAYER)

    def _folder(self, layer: str) -> str:
        return child_path(join_path(self.root, layer), schema_name(self.dataset))


def create_scratch_layout(spark: SparkSession, dataset: str) -> DatasetLayout:
    """Create a layout under a new, empty root so a job can run without touching live tables."""
    return DatasetLayout(new_scratch_path(spark, "lake"), dataset)
