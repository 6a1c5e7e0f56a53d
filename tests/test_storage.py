"""Tests for scratch storage, path and catalog naming, and metadata row limits."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from cohortlake.session import run_concurrently
from cohortlake.sources.catalog import catalog_name
from cohortlake.sources.metadata import collect_metadata
from cohortlake.sources.scratch import materialize, get_scratch_root, working_folder
from cohortlake.sources.storage import child_path


def test_working_folder_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with working_folder(spark, "test") as scratch_dir:
        assert Path(scratch_dir).parent == Path(spark.conf.get("spark.checkpoint.dir"))
        intermediate_df = materialize(spark.range(5), scratch_dir)
        result_df = materialize(intermediate_df)
    assert not Path(scratch_dir).exists()
    assert result_df.count() == 5


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=sc))


def test_metadata_over_limit_raises_instead_of_truncating(spark):
    assert len(collect_metadata(spark.range(3), "files", limit=3)) == 3
    with pytest.raises(ValueError, match="at most 3 files"):
        collect_metadata(spark.range(4), "files", limit=3)


def test_paths_and_catalog_names_do_not_collide():
    names = ["a_b", "a b", "a-b", "A_b", "a/b", "a%2Fb", ".", ".."]
    assert len({catalog_name(name) for name in names}) == len(names)
    assert len({child_path("root", name) for name in names}) == len(names)
    assert (catalog_name("a_b"), child_path("root/", "a b.csv")) == (
        "a_b",
        "root/a b.csv",
    )


def test_concurrent_jobs_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "tests")
    results = run_concurrently(
        spark, lambda i: (i, sc.getLocalProperty("owner")), range(20)
    )
    assert results == [(i, "tests") for i in range(20)]
