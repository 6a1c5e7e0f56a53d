"""Message templates for job notifications and alerts."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, format_string, lit

from cohortlake.functions.clock import format_local_time

# Message text, channel and time zone. Consumers match on these exact values, including the typos.
FILES_LOADED = "Se han cargado Sactisfactoria mente los archivos: "
FILE_SEPARATOR = ", \n "
LOAD_FAILED = "Se ha presetando el siguiente error: \n "
SUCCESS_NOTICE = "Se ha actualizado la db"
NOTICE_CHANNEL = "#monitoring"
ALERT_TEMPLATE = ":x: Task Failed.\n*Task*: %s\n*Dag*: %s\n*Execution Time*: %s"
ALERT_LINK_TEMPLATE = "\n<%s|*Logs*>"
DISPLAY_ZONE = "America/Bogota"


def alert_text(*, with_link: bool, zone: str = DISPLAY_ZONE) -> Column:
    """Format the failure alert for a run-log row: task, DAG, local time and optional log link."""
    local_time = format_local_time(col("execution_date"), zone)
    text = format_string(ALERT_TEMPLATE, "task_id", "dag_id", local_time)
    if not with_link:
        return text
    return concat(
        text, format_string(ALERT_LINK_TEMPLATE, coalesce("log_url", lit("")))
    )
