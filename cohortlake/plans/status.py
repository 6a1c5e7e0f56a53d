"""Log a job's outcome as a JSON status record and write it to the job's output folder."""

import json
import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from cohortlake.functions.messages import FILE_SEPARATOR, FILES_LOADED, LOAD_FAILED
from cohortlake.sources import storage

logger = logging.getLogger(__name__)

STATUS_FILE = "_status.json"


@dataclass(frozen=True)
class StatusRecord:
    """Outcome of a job. `notebook` is the job name and `job_id` is the Spark application ID."""

    status: bool
    message: str
    notebook: str
    job_id: str

    def to_json(self) -> str:
        return json.dumps(asdict(self))


def format_error(error: Exception) -> str:
    """Format an error's type and message, without the JVM stack trace that Spark may append."""
    message = str(error).partition("\n\tat ")[0].strip()
    return f"{type(error).__name__}: {message}"


def emit_success(
    spark: SparkSession, folder: str, job_name: str, paths: Iterable[str]
) -> None:
    """Emit a success status listing the paths that the job wrote."""
    _emit_status(
        spark, folder, job_name, True, FILES_LOADED + FILE_SEPARATOR.join(sorted(paths))
    )


def emit_failure(spark: SparkSession, folder: str, job_name: str, reason: str) -> None:
    """Emit a failure status explaining why the job could not write all of its output."""
    _emit_status(spark, folder, job_name, False, LOAD_FAILED + reason)


def _emit_status(
    spark: SparkSession, folder: str, job_name: str, succeeded: bool, message: str
) -> None:
    record = StatusRecord(
        succeeded, message, job_name, spark.sparkContext.applicationId
    )
    storage.write_text(
        spark, storage.join_path(folder, STATUS_FILE), record.to_json() + "\n"
    )
    logger.info("%s", record.to_json())
