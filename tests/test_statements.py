"""Tests that SQL statement batches stop at the first failure and report the error."""

import pytest

from cohortlake.plans.statements import execute_statements
from cohortlake.sources.metadata import metadata_frame


def run(spark, statements, **settings):
    target_df = metadata_frame(
        spark, [settings.values()], ", ".join(f"{key} string" for key in settings)
    )
    return execute_statements(
        metadata_frame(spark, zip(statements), "value string"), target_df
    )


def test_settings_select_database_and_bind_parameters(spark):
    database_result = run(
        spark, ["CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)"] * 2, name="batches"
    )
    statements = ["CREATE TABLE t USING parquet AS SELECT 1 AS n", "TABLE t"]
    table_result = run(spark, statements, database="batches")

    assert database_result.answer == table_result.answer == "OK"
    assert [s.progress for s in table_result.statements] == [
        "Query #1 complete!",
        "Query #2 complete!",
    ]
    assert spark.table("batches.t").count() == 1
    assert spark.catalog.currentDatabase() == "default"


@pytest.mark.parametrize(
    "broken",
    [
        "SELEKT 1",
        "TABLE no_such_table",
        "SELECT raise_error('on reading') FROM range(3)",
        None,
    ],
)
def test_skips_statements_after_failure(spark, broken):
    result = run(
        spark, ["SELECT 1", broken, "CREATE DATABASE never_made"], database=None
    )

    assert [s.status for s in result.statements] == ["ok", "failed", "skipped"]
    assert [s.error for s in result.statements] == [None, result.answer, None]
    assert result.answer != "OK"
    assert not spark.catalog.databaseExists("never_made")


def test_unknown_database_fails_batch_before_execution(spark):
    result = run(spark, ["CREATE DATABASE never_made", "SELECT 1"], database="absent")
    assert [s.status for s in result.statements] == ["failed", "skipped"]
    assert not spark.catalog.databaseExists("never_made")


@pytest.mark.parametrize("rows", [0, 2])
def test_target_requires_exactly_one_row(spark, rows):
    with pytest.raises(ValueError, match="target"):
        execute_statements(metadata_frame(spark, [], "value string"), spark.range(rows))
