"""Working space under the shared folder that `spark.checkpoint.dir` names."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from cohortlake.session import temporary_settings
from cohortlake.sources import storage

WORKING_PREFIX = "_working-"
_SCOPE_KEY = "cohortlake.scratch.scope"

# Writes a DataFrame to storage and returns a DataFrame that reads it back.
Materializer = Callable[[DataFrame], DataFrame]


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch folder shared by all executors.

    Falls back to a temporary folder only in local mode with no checkpoint directory configured.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return spark.conf.get(_SCOPE_KEY, checkpoint_dir)
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="cohortlake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return storage.join_path(
        get_scratch_root(spark), f"scratch-{uuid.uuid4().hex}-{label}"
    )


def is_scratch_path(path: str) -> bool:
    """Return whether a path is within a folder named by `new_scratch_path`."""
    return re.search("/scratch-[0-9a-f]{32}-", path) is not None


@contextmanager
def working_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> Iterator[str]:
    """Create a temporary folder for intermediate tables, and delete it on exit.

    It is created under the scratch root or, if given, under `parent` with a name readers ignore.
    """
    hidden_name = f"{WORKING_PREFIX}{uuid.uuid4().hex}-{label}"
    folder = (
        storage.join_path(parent, hidden_name)
        if parent
        else new_scratch_path(spark, label)
    )
    storage.make_folder(spark, folder)
    try:
        yield folder
    finally:
        fs, hadoop_path = storage.resolve(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Redirect the session's scratch data to one temporary folder, and delete it on exit."""
    with working_folder(spark, "scope") as folder, temporary_settings(
        spark, {_SCOPE_KEY: folder}
    ):
        yield


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `df` as Parquet under `folder` (default: the scratch root) and read it back.

    This truncates the lineage and survives executor loss. It also gives the planner the table's
    actual size, so a later join broadcasts it only if it is small.
    """
    spark = df.sparkSession
    path = storage.join_path(
        folder or get_scratch_root(spark), f"table-{uuid.uuid4().hex}"
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def materialize_once(
    spark: SparkSession, label: str, source: str
) -> Iterator[Materializer]:
    """Yield a caching version of `materialize` for a single query over the folder `source`.

    The result is recomputed only if a file in `source` has changed, and is deleted on exit.
    """
    cache: dict[frozenset, DataFrame] = {}
    with ExitStack() as stack:

        def materialize_cached(df: DataFrame) -> DataFrame:
            cache_key = frozenset(storage.walk_files(spark, source))
            if cache_key not in cache:
                folder = stack.enter_context(working_folder(spark, label))
                cache[cache_key] = materialize(df, folder)
            return cache[cache_key]

        yield materialize_cached
