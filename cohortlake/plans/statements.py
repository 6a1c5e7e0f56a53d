"""Execute a batch of catalog SQL statements in order, stopping at the first failure."""

from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortlake.plans.status import format_error
from cohortlake.sources.metadata import collect_metadata

# Response for a successful batch, and the progress message reported after each statement.
BATCH_OK = "OK"
PROGRESS_TEMPLATE = "Query #%d complete!"


class StatementResult(NamedTuple):
    """Result of one statement. `status` is 'ok', 'failed' or, after a failure, 'skipped'."""

    step: int
    status: str
    progress: str | None = None
    error: str | None = None


@dataclass(frozen=True)
class BatchResult:
    statements: tuple[StatementResult, ...]

    @property
    def answer(self) -> str:
        """'OK', or the error that stopped the batch."""
        return next(
            (result.error for result in self.statements if result.error), BATCH_OK
        )


def execute_statements(statements_df: DataFrame, target_df: DataFrame) -> BatchResult:
    """Execute the SQL statements in the `value` column in row order and return their results.

    `target_df` holds a single row of settings. Its `database`, if set, is the current database
    during the batch. Each setting is available as a named parameter, such as `:database`.
    """
    spark = statements_df.sparkSession
    statements = [
        row.value
        for row in collect_metadata(statements_df.select("value"), "statements")
    ]
    target_rows = collect_metadata(target_df, "target", limit=1)
    if not target_rows:
        raise ValueError("the target table has no row")
    settings = target_rows[0].asDict()

    results: list[StatementResult] = []
    original_database = spark.catalog.currentDatabase()
    try:
        for step, statement in enumerate(statements, start=1):
            if results and results[-1].status != "ok":
                results.append(StatementResult(step, "skipped"))
            else:
                results.append(_execute_statement(spark, step, statement, settings))
    finally:
        spark.catalog.setCurrentDatabase(original_database)
    return BatchResult(tuple(results))


def _execute_statement(
    spark: SparkSession, step: int, statement: str, settings: dict[str, Any]
) -> StatementResult:
    try:
        if step == 1 and settings.get("database"):
            spark.catalog.setCurrentDatabase(settings["database"])
        result_df = spark.sql(statement, args=settings)
        if not result_df.isLocal():
            # Commands run eagerly, but queries are lazy: force evaluation to surface errors.
            result_df.write.format("noop").mode("append").save()
    except Exception as error:
        return StatementResult(step, "failed", error=format_error(error))
    return StatementResult(step, "ok", progress=PROGRESS_TEMPLATE % step)
