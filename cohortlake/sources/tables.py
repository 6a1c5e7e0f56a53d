"""Input table schemas and their paths within a data folder."""

from pyspark.sql import DataFrame, SparkSession

from cohortlake.sources.storage import exists, join_path

SCHEMAS = {
    "members": """
        member_id bigint, group_id bigint, member_name string, bio string, city string,
        state string, country string, lat double, lon double, joined timestamp_ntz,
        visited timestamp_ntz, member_status string, delivery_no int
    """,
    "interest_groups": """
        group_id bigint, group_name string, category string, city string, state string,
        country string, join_mode string, rating double, topics array<string>,
        organizer struct<name: string, verified: boolean>, description string,
        created timestamp_ntz
    """,
    "raw_files": """
        file_id bigint, dataset string, file_name string, file_format string, header_line string
    """,
    "raw_records": "record_id bigint, file_id bigint, record_text string",
    "member_feed": "message_id bigint, sent_at timestamp_ntz, payload string",
    "task_runs": """
        attempt_id bigint, dag_id string, execution_date timestamp_ntz, task_id string,
        try_number int, outcome string, started_at timestamp_ntz, ended_at timestamp_ntz,
        log_url string, notebook string, context_json string, response_json string
    """,
    "stored_files": "file_path string, size_bytes bigint, modified_at timestamp_ntz, write_no int",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet file or folder `<name>.parquet`."""
    return join_path(str(data_dir), f"{name}.parquet")


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Locate a table at `table_path`, falling back to its bare name as in the bronze layer."""
    for path in (table_path(data_dir, name), join_path(str(data_dir), name)):
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"{data_dir} holds no table {name}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Missing columns are null."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        resolve_table_path(spark, data_dir, name)
    )
