"""A keyed merge-on-read table on plain Parquet that supports batch upserts."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortlake.sources import storage
from cohortlake.sources.metadata import metadata_frame

# One snapshot per day for a table that receives a batch every 15 minutes.
UPDATES_PER_SNAPSHOT = 96


class _Part(NamedTuple):
    batch_no: int
    is_snapshot: bool

    @property
    def name(self) -> str:
        return f"{'snapshot' if self.is_snapshot else 'updates'}_{self.batch_no}"

    @classmethod
    def named(cls, name: str) -> "_Part":
        kind, _, batch_no = name.partition("_")
        return cls(int(batch_no), kind == "snapshot")


@dataclass(frozen=True)
class MergeTable:
    """A merge-on-read table that uses `combine` to reduce its rows to one per key.

    A merge writes only its own batch, to a new folder that becomes visible once its commit marker
    exists. Its cost is therefore proportional to the batch, and an interruption never loses data.
    Readers combine the folders, which are compacted after `updates_per_snapshot` merges.

    `combine` must return `schema` and give the same result however its input is ordered or batched.
    Unless it is also idempotent (like `min`, unlike `sum`), the caller must supply batch numbers.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    location: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    updates_per_snapshot: int = UPDATES_PER_SNAPSHOT

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        parts = self._live_parts()
        versions_df = self._scan(parts)
        return self.combine(versions_df) if len(parts) > 1 else versions_df

    def versions(self) -> DataFrame:
        """Return the stored rows without combining them, for callers that need only a few keys."""
        return self._scan(self._live_parts())

    def merged_batches(self) -> set[int]:
        return {part.batch_no for part in self._parts()}

    def next_batch_no(self) -> int:
        return max(self.merged_batches(), default=-1) + 1

    def merge(self, updates_df: DataFrame, batch_no: int | None = None) -> None:
        """Upsert rows as batch `batch_no`, which defaults to the next batch number."""
        batch_no = self.next_batch_no() if batch_no is None else batch_no
        self.stage(updates_df, batch_no)
        self.commit(batch_no)

    def stage(self, updates_df: DataFrame, batch_no: int) -> DataFrame:
        """Write a batch without committing it, and return it with one row per key."""
        if any(merged_no >= batch_no for merged_no in self.merged_batches()):
            raise ValueError(
                f"{self.location} already holds batch {batch_no} or a later one"
            )
        part = _Part(batch_no, is_snapshot=False)
        self._write(updates_df, part)
        return self._scan([part])

    def commit(self, batch_no: int) -> None:
        """Make a staged batch visible to readers, and write a new snapshot if one is due."""
        self._mark(_Part(batch_no, is_snapshot=False))
        parts = self._live_parts()
        if len(parts) > self.updates_per_snapshot:
            snapshot = _Part(batch_no, is_snapshot=True)
            self._write(self._scan(parts), snapshot)
            self._mark(snapshot)

    def superseded_folders(self) -> list[str]:
        """List folders that new readers skip. Cleanup is left to the bucket's retention policy."""
        live_parts = self._live_parts()
        return [self._path(part) for part in self._parts() if part < live_parts[0]]

    def _parts(self) -> list[_Part]:
        markers = storage.list_folder(
            self.spark, storage.join_path(self.location, "_committed")
        )
        return sorted(_Part.named(marker.name) for marker in markers)

    def _live_parts(self) -> list[_Part]:
        parts = self._parts()
        start = max((i for i, part in enumerate(parts) if part.is_snapshot), default=0)
        return parts[start:]

    def _path(self, part: _Part) -> str:
        return storage.join_path(self.location, part.name)

    def _scan(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            return metadata_frame(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._path, parts))

    def _write(self, df: DataFrame, part: _Part) -> None:
        self.combine(df).write.parquet(self._path(part), mode="overwrite")

    def _mark(self, part: _Part) -> None:
        storage.write_text(
            self.spark, storage.join_path(self.location, "_committed", part.name)
        )
