"""Run the library's jobs and queries. Failed jobs exit with a non-zero code."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from cohortlake.plans.backfill import backfill_years, write_by_year
from cohortlake.plans.bronze import LoadOutcome, load_raw_folder
from cohortlake.plans.erasure import erase_members
from cohortlake.plans.first_join_store import FirstJoinStore
from cohortlake.plans.incremental import refresh_incrementally
from cohortlake.plans.inventory import write_inventory
from cohortlake.plans.landing import land_files
from cohortlake.plans.layout import DatasetLayout
from cohortlake.plans.memberships import MembershipStore
from cohortlake.plans.refresh import build_file_steps, build_raw_folder_steps
from cohortlake.plans.releases import refresh_release
from cohortlake.plans.serving import publish_serving
from cohortlake.plans.serving_check import validate_declared_schemas
from cohortlake.plans.silver import SILVER_TABLES, build_silver
from cohortlake.plans.statements import BATCH_OK, execute_statements
from cohortlake.plans.steps import DEFAULT_RETRY, RetryPolicy, Run, run_steps, utc_now
from cohortlake.plans.typed_bronze import DECLARED_FILES, MEMBERS_CSV, MEMBERS_JSON
from cohortlake.queries import get_query_registry
from cohortlake.session import build_session
from cohortlake.sources.metadata import metadata_frame
from cohortlake.sources.scratch import scratch_scope
from cohortlake.sources.source_files import read_source
from cohortlake.sources.text_files import SCHEMA_INFERENCE_PARSERS
from cohortlake.streaming.alerts import maintain_alert_outbox
from cohortlake.streaming.feed_activity import maintain_slot_counts
from cohortlake.streaming.feed_ingest import ingest_feed
from cohortlake.streaming.live_counts import maintain_yearly_counts
from cohortlake.streaming.live_first_joins import maintain_first_joins
from cohortlake.streaming.runtime import FileStreamSource

# Maps each streaming job name to its function and input table.
STREAMING_JOBS = {
    "ingest-feed": (ingest_feed, "member_feed"),
    "feed-activity": (maintain_slot_counts, "member_feed"),
    "first-joins": (maintain_first_joins, "members"),
    "yearly-counts": (maintain_yearly_counts, "members"),
    "alerts": (maintain_alert_outbox, "task_runs"),
}

MEMBERS_FILES = {file.file_format: file for file in (MEMBERS_CSV, MEMBERS_JSON)}

REQUIRED_OPTIONS = {
    "tables": "folder that holds the input tables, each as <name>.parquet or <name>",
    "dataset": "the dataset, as owner/name",
    "root": "storage root under which the layers lie",
    "raw": "a dataset's raw folder",
    "bronze": "a dataset's bronze folder",
    "silver": "a dataset's silver folder",
    "members": "the bronze members table, a Parquet file or folder",
    "people": "a Parquet file or folder with the column member_id",
    "arrivals": "folder in which Parquet files arrive",
    "location": "folder that holds the job's output",
}


def _run_land(spark: SparkSession, args: Namespace) -> None:
    """Land a dataset's source files in its raw folder."""
    land_files(read_source(spark, args.tables).of_dataset(args.dataset), args.root)


def _run_bronze(spark: SparkSession, args: Namespace) -> None:
    """Load each file in a raw folder into its own bronze table."""
    declared = () if args.infer_all else DECLARED_FILES
    results = load_raw_folder(
        spark, args.raw, args.bronze, declared=declared, default_format=args.format
    )
    for result in results:
        print(f"{result.file_name}: {result.outcome.value}: {result.message}")
    if any(result.outcome is not LoadOutcome.LOADED for result in results):
        raise SystemExit("not every file was loaded")


def _run_silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the three silver tables from the bronze members table."""
    build_silver(spark, args.members, args.silver)


def _run_serve(spark: SparkSession, args: Namespace) -> None:
    """Publish the silver folders as serving tables if they pass schema validation."""
    expected = {table.name: table.columns for table in SILVER_TABLES}
    mismatches = validate_declared_schemas(spark, args.silver, expected).where(
        "finding <> 'ok'"
    )
    if not mismatches.isEmpty():
        mismatches.show(truncate=False)
        raise SystemExit("nothing was published")
    publish_serving(spark, args.silver)


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Run or resume a dataset's pipeline from its source or raw folder to its serving tables."""
    run = Run(DatasetLayout(args.root, args.dataset), args.execution_date, args.log_url)
    if args.tables:
        steps = build_file_steps(read_source(spark, args.tables), run, args.in_place)
    else:
        members_file = MEMBERS_FILES[args.raw_members]
        steps = build_raw_folder_steps(spark, run, members_file, in_place=args.in_place)
    result = run_steps(spark, run, steps, RetryPolicy(args.retries, args.retry_delay))
    for step in result.steps:
        print(f"{step.step}: {step.status.value}")
    if result.failure:
        resume_option = f"--execution-date {args.execution_date.isoformat()}"
        raise SystemExit(
            f"{result.failure.error}\nto resume this run, add {resume_option}"
        )


def _run_update(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh a dataset from source file changes since its last update."""
    reports = refresh_incrementally(
        read_source(spark, args.tables).of_dataset(args.dataset),
        args.root,
        retry=RetryPolicy(args.retries, args.retry_delay),
        in_place=args.in_place,
        log_url=args.log_url,
    )
    for file_name, change in reports[args.dataset].changes.items():
        print(f"{file_name}: {change.value}")
    if failure := reports[args.dataset].result.failure:
        raise SystemExit(f"{failure.step}: {failure.error}")


def _run_erase(spark: SparkSession, args: Namespace) -> None:
    """Erase the given members from a dataset and update its silver and serving tables."""
    layout = DatasetLayout(args.root, args.dataset)
    print(
        f"{erase_members(spark.read.parquet(args.people), layout, args.store)} files rewritten"
    )


def _run_release(spark: SparkSession, args: Namespace) -> None:
    """Refresh the serving tables from members. Safe with concurrent readers and runs."""
    run = Run(DatasetLayout(args.root, args.dataset), args.execution_date)
    print(f"serving release {refresh_release(spark.read.parquet(args.members), run)}")


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill some or all year partitions of the city counts."""
    members = spark.read.parquet(args.members)
    if args.years:
        backfill_years(members, args.location, *args.years)
    else:
        write_by_year(members, args.location)


def _run_upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert new deliveries, keeping the latest version of each membership."""
    store = MembershipStore(spark, args.location)
    print(
        f"applied deliveries: {store.apply_deliveries(spark.read.parquet(args.members))}"
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a members export or feed messages into the per-city first-join store."""
    store = FirstJoinStore(spark, args.location)
    if args.members:
        store.load_members(spark.read.parquet(args.members))
    else:
        store.merge_feed(spark.read.parquet(args.feed))


def _run_inventory(spark: SparkSession, args: Namespace) -> None:
    """Write a lake's run log and file listing as input tables for the operations reports."""
    write_inventory(spark, args.root, args.location)


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL statements in order, stopping at the first failure."""
    statements = metadata_frame(spark, zip(args.statements), "value string")
    batch = execute_statements(
        statements, metadata_frame(spark, [[args.database]], "database string")
    )
    for result in batch.statements:
        print(result.progress or f"Query #{result.step} {result.status}")
    if batch.answer != BATCH_OK:
        raise SystemExit(batch.answer)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on unprocessed files."""
    job, table = STREAMING_JOBS[args.job]
    stream_options = args.files_per_batch, args.interval, args.partitions
    job(FileStreamSource(spark, args.arrivals, table, *stream_options), args.location)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a query and show its first rows or write the full result to Parquet."""
    with scratch_scope(spark):
        result_df = get_query_registry()[args.name](
            spark, args.tables, **args.parameters
        )
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(truncate=60)


def _parse_utc_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cohortlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, *required: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required:
            subparser.add_argument(
                f"--{option}", required=True, help=REQUIRED_OPTIONS[option]
            )
        return subparser

    refresh = add_command("refresh", _run_refresh, "dataset", "root")
    source_group = refresh.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--tables", help="land the files from raw_files and raw_records here"
    )
    source_group.add_argument(
        "--raw-members",
        choices=MEMBERS_FILES,
        help="the format of members in the raw folder",
    )
    for pipeline_parser in (
        refresh,
        add_command("update", _run_update, "tables", "dataset", "root"),
    ):
        pipeline_parser.add_argument(
            "--in-place",
            action="store_true",
            help="overwrite the silver folders; make no release",
        )
        pipeline_parser.add_argument(
            "--log-url", help="the link in a failure alert; default the run's log"
        )
        pipeline_parser.add_argument(
            "--retries", type=int, default=DEFAULT_RETRY.retries
        )
        pipeline_parser.add_argument(
            "--retry-delay",
            type=float,
            default=DEFAULT_RETRY.delay_seconds,
            metavar="SECONDS",
        )
    release = add_command("release", _run_release, "members", "dataset", "root")
    for scheduled_parser in (refresh, release):
        scheduled_parser.add_argument(
            "--execution-date",
            type=_parse_utc_timestamp,
            default=utc_now(),
            help="ISO time; default now",
        )

    add_command("land", _run_land, "tables", "dataset", "root")
    bronze = add_command("bronze", _run_bronze, "raw", "bronze")
    bronze.add_argument(
        "--infer-all", action="store_true", help="ignore the declared schemas"
    )
    bronze.add_argument(
        "--format",
        choices=SCHEMA_INFERENCE_PARSERS,
        help="of every file, whatever its extension",
    )
    add_command("silver", _run_silver, "members", "silver")
    add_command("serve", _run_serve, "silver")
    add_command("upsert", _run_upsert, "members", "location")
    add_command("inventory", _run_inventory, "root", "location")

    add_command("erase", _run_erase, "people", "dataset", "root").add_argument(
        "--store",
        action="append",
        default=[],
        help="folder of another table with a member_id",
    )

    backfill = add_command("backfill", _run_backfill, "members", "location")
    years_group = backfill.add_mutually_exclusive_group(required=True)
    years_group.add_argument("--years", type=int, nargs=2, metavar=("FIRST", "LAST"))
    years_group.add_argument("--all-years", action="store_true")

    merge_group = add_command("merge", _merge, "location").add_mutually_exclusive_group(
        required=True
    )
    merge_group.add_argument("--members", help=REQUIRED_OPTIONS["members"])
    merge_group.add_argument("--feed", help="feed messages, a Parquet file or folder")

    sql = add_command("sql", _run_sql)
    sql.add_argument("statements", nargs="+", metavar="STATEMENT")
    sql.add_argument("--database", help="the database that is current while they run")

    stream = add_command("stream", _stream, "arrivals", "location")
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument(
        "--files-per-batch", type=int, default=FileStreamSource.files_per_batch
    )
    stream.add_argument(
        "--interval", help="keep running, with a batch every '15 minutes' or so"
    )
    stream.add_argument(
        "--partitions", type=int, help="of the state; fixed at the first start"
    )

    query = add_command("query", _run_query, "tables")
    query.add_argument(
        "name",
        choices=get_query_registry(),
        metavar="NAME",
        help="see the list command",
    )
    query.add_argument("--output", help="new folder for the whole result, as Parquet")
    query.add_argument(
        "--parameters",
        type=json.loads,
        default={},
        help="the query's options, as a JSON object",
    )
    subparsers.add_parser("list", help="List the queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_query_registry().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cohortlake").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
