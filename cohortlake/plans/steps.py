"""Run refresh steps with retries, persisted progress and a final notification."""

import json
import logging
import uuid
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from datetime import datetime, timezone
from enum import Enum
from functools import partial
from time import sleep
from typing import Any

from pyspark.sql import SparkSession

from cohortlake.functions.messages import NOTICE_CHANNEL, SUCCESS_NOTICE, alert_text
from cohortlake.plans.layout import DatasetLayout, schema_name
from cohortlake.plans.status import format_error
from cohortlake.sources import storage
from cohortlake.sources.metadata import metadata_frame

logger = logging.getLogger(__name__)

Steps = Mapping[str, Callable[[], object]]

ATTEMPT_FILE = "attempt-{}.json"
RUN_LABEL_FORMAT = "%Y%m%dT%H%M%S.%f"


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """A single dataset refresh. Rerunning with the same UTC `execution_date` resumes it.

    Alerts link to `log_url`, such as the run's page in a scheduler, or to its log folder if unset.
    """

    layout: DatasetLayout
    execution_date: datetime = field(default_factory=utc_now)
    log_url: str | None = None

    @property
    def dag_id(self) -> str:
        return f"refresh_{schema_name(self.layout.dataset)}"

    @property
    def label(self) -> str:
        """The execution date as a folder name that sorts chronologically."""
        return self.execution_date.strftime(RUN_LABEL_FORMAT)

    @property
    def outbox(self) -> str:
        """The folder containing one JSON file per outgoing notification."""
        return storage.join_path(self.layout.runs, self.label, "outbox")

    @property
    def log(self) -> str:
        """The folder containing one JSON file per step attempt."""
        return storage.join_path(self.layout.runs, self.label, "log")

    def marker(self, step: str) -> str:
        return storage.join_path(self.layout.runs, self.label, "finished", step)


@dataclass(frozen=True)
class ScopedStep:
    """A step whose attempts share the resource yielded by `scope`, so retries can reuse work."""

    scope: Callable[[], AbstractContextManager]
    attempt: Callable[[Any], object]

    def __call__(self) -> object:
        with self.scope() as resource:
            return self.attempt(resource)


@dataclass(frozen=True)
class RetryPolicy:
    retries: int = 2
    delay_seconds: float = 60


DEFAULT_RETRY = RetryPolicy()


class StepStatus(str, Enum):
    DONE = "done"
    SKIPPED = "skipped"
    FAILED = "failed"
    NOT_RUN = "not_run"


@dataclass(frozen=True)
class StepResult:
    step: str
    status: StepStatus
    attempts: int = 0
    error: Exception | None = None


@dataclass(frozen=True)
class RunResult:
    steps: tuple[StepResult, ...]

    @property
    def failure(self) -> StepResult | None:
        """The result of the failed step, or None if the run succeeded."""
        return next(
            (step for step in self.steps if step.status is StepStatus.FAILED), None
        )

    def raise_failure(self) -> None:
        """Raise the failed step's error, if any."""
        if self.failure:
            raise self.failure.error


def run_steps(
    spark: SparkSession, run: Run, steps: Steps, retry: RetryPolicy = DEFAULT_RETRY
) -> RunResult:
    """Run the steps in order, skipping those that this run has already completed.

    Completion is tracked by a marker written after the step returns, never by its output, so each
    step must be able to overwrite partial output from a failed attempt. A step that exhausts its
    retries stops the run and posts one alert; a successful run posts a success notification.
    """
    results: list[StepResult] = []
    for step, action in steps.items():
        if results and results[-1].status in (StepStatus.FAILED, StepStatus.NOT_RUN):
            results.append(StepResult(step, StepStatus.NOT_RUN))
        elif storage.exists(spark, run.marker(step)):
            results.append(StepResult(step, StepStatus.SKIPPED))
        elif isinstance(action, ScopedStep):
            with action.scope() as resource:
                results.append(
                    _run_step(
                        spark, run, step, partial(action.attempt, resource), retry
                    )
                )
        else:
            results.append(_run_step(spark, run, step, action, retry))

    run_result = RunResult(tuple(results))
    if run_result.failure:
        _post_alert(spark, run, run_result.failure)
    else:
        _post_notification(spark, run, "notice", text=SUCCESS_NOTICE)
    return run_result


def _run_step(
    spark: SparkSession,
    run: Run,
    step: str,
    action: Callable[[], object],
    retry: RetryPolicy,
) -> StepResult:
    attempts = 0
    while True:
        attempts, started_at = attempts + 1, utc_now()
        try:
            action()
        except Exception as error:
            logger.warning(
                "attempt %d of %s failed: %s", attempts, step, format_error(error)
            )
            result = StepResult(step, StepStatus.FAILED, attempts, error)
            outcome = "up_for_retry" if attempts <= retry.retries else "failed"
        else:
            storage.write_text(spark, run.marker(step))
            result, outcome = StepResult(step, StepStatus.DONE, attempts), "success"
        _log_attempt(spark, run, result, outcome, started_at)
        if outcome != "up_for_retry":
            return result
        sleep(retry.delay_seconds)


def _log_attempt(
    spark: SparkSession,
    run: Run,
    result: StepResult,
    outcome: str,
    started_at: datetime,
) -> None:
    error_message = format_error(result.error) if result.error else None
    record = {
        "dag_id": run.dag_id,
        "execution_date": run.execution_date.isoformat(),
        "task_id": result.step,
        "try_number": result.attempts,
        "outcome": outcome,
        "started_at": started_at.isoformat(),
        "ended_at": utc_now().isoformat(),
        "log_url": _get_log_url(spark, run),
        "notebook": f"{run.dag_id}/{result.step}",
        "context_json": json.dumps(
            {"tags": {"opId": spark.sparkContext.applicationId}}
        ),
        "response_json": json.dumps(
            {"status": error_message is None, "message": error_message}
        ),
    }
    path = storage.join_path(run.log, ATTEMPT_FILE.format(uuid.uuid4().hex))
    storage.write_text(spark, path, json.dumps(record) + "\n")


def _get_log_url(spark: SparkSession, run: Run) -> str:
    return run.log_url or storage.qualified_path(spark, run.log)


def _post_alert(spark: SparkSession, run: Run, failure: StepResult) -> None:
    attempt_df = metadata_frame(
        spark,
        [(run.dag_id, run.execution_date, failure.step, _get_log_url(spark, run))],
        "dag_id string, execution_date timestamp_ntz, task_id string, log_url string",
    )
    text = attempt_df.select(alert_text(with_link=True)).first()[0]
    _post_notification(
        spark,
        run,
        f"alert-{uuid.uuid4().hex}",
        text=text,
        error=format_error(failure.error),
    )


def _post_notification(spark: SparkSession, run: Run, name: str, **fields: str) -> None:
    message = json.dumps({"channel": NOTICE_CHANNEL, **fields})
    storage.write_text(
        spark, storage.join_path(run.outbox, f"{name}.json"), message + "\n"
    )
    logger.info("%s", message)
