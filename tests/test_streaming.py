"""Tests that streaming jobs match batch results across restarts, replays and late data."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from cohortlake.cli import STREAMING_JOBS
from cohortlake.equivalent_sql import get_equivalent_sql
from cohortlake.reports.run_log import failure_alerts
from cohortlake.session import temporary_settings
from cohortlake.sources.catalog import get_namespace
from cohortlake.streaming.alerts import (
    ALERT_KEY,
    maintain_alert_outbox,
    stream_failure_alerts,
)
from cohortlake.streaming.feed_activity import (
    maintain_slot_counts,
    count_messages_per_window,
    stream_quarter_hour_joins,
)
from cohortlake.streaming.feed_ingest import ingest_feed, stream_bronze_ingest
from cohortlake.streaming.live_counts import (
    compute_count_deltas,
    maintain_yearly_counts,
    stream_yearly_by_place,
    aggregate_join_years,
)
from cohortlake.streaming.live_first_joins import (
    maintain_first_joins,
    stream_first_join,
)
from cohortlake.streaming.runtime import FileStreamSource, replay_table
from tests.support import (
    make_arrow_table,
    assert_rows,
    collect_multiset,
    make_member,
    get_plan,
    read_rows,
    run_sql,
    to_tuples,
)


class StreamHarness:
    """Run a streaming job with its own input and output directories."""

    def __init__(self, spark, root, job, table):
        self.job = job
        self.folder = root / "arrivals"
        self.location = root / root.name
        self.folder.mkdir()
        self.arrivals = FileStreamSource(
            spark, str(self.folder), table, files_per_batch=1, partitions=2
        )

    def arrive(self, rows):
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        staging_path = self.folder / f".{filename}"
        pq.write_table(make_arrow_table(self.arrivals.table, rows), staging_path)
        staging_path.rename(self.folder / filename)
        return self

    def run(self):
        return self.job(self.arrivals, str(self.location))

    def batches(self):
        return len(list((self.location / "checkpoint" / "commits").glob("[0-9]*")))


def expected(query, data_dir):
    return to_tuples(run_sql(data_dir, get_equivalent_sql(query)))


def test_replay_emits_all_rows_across_micro_batches(spark, small_dir, tmp_path):
    source = replay_table(spark, small_dir, "members")
    batch_sizes = []
    writer = source.stream().writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    source.run(writer, str(tmp_path))

    assert len(batch_sizes) == 3 and sum(batch_sizes) == len(
        read_rows(small_dir, "members")
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_job_without_input_files_returns_empty_result(spark, tmp_path, name):
    assert StreamHarness(spark, tmp_path, *STREAMING_JOBS[name]).run().isEmpty()


def test_stored_counts_are_republished_after_namespace_is_dropped(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, maintain_yearly_counts, "members")
    harness.arrive([make_member(1, "A", 2020)]).run()
    spark.sql(
        f"DROP NAMESPACE {get_namespace('silver', str(harness.location))} CASCADE"
    )
    assert_rows(harness.run(), [("us", "x", "A", 2020, 1)])


def test_job_with_trigger_interval_processes_new_files_until_stopped(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, maintain_first_joins, "members")
    harness.arrivals = replace(harness.arrivals, interval="100 milliseconds")
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(harness.run)
        for committed_batches, year in enumerate((2020, 2018)):
            harness.arrive([make_member(1, "A", year)])
            while (
                harness.batches() == committed_batches
                and not future.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
        for query in spark.streams.active:
            query.stop()
    assert_rows(future.result().select("member_id", "anio"), [(1, 2018)])


def test_late_row_reassigns_member_cohort_and_removes_empty_year(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, maintain_yearly_counts, "members")

    def ingest_and_get_counts(*members):
        return dict(
            harness.arrive(members).run().select("anio", "cont_members").collect()
        )

    initial_counts = ingest_and_get_counts(
        make_member(1, "A", 2020),
        make_member(2, "A", None),
        make_member(None, "A", 2021),
    )
    assert initial_counts == {2020: 1, None: 1, 2021: 0}
    assert ingest_and_get_counts(
        make_member(1, "A", 2018), make_member(2, "A", 2018)
    ) == {2018: 2, 2021: 0}
    assert ingest_and_get_counts(
        make_member(1, "A", None), make_member(None, "A", 2018)
    ) == {2018: 2}


def test_incremental_batch_does_not_scan_or_shuffle_existing_members(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, None, "members")
    delta_sizes = []
    plans = []

    def record_batch(changes_df, _):
        delta_sizes.append(compute_count_deltas(changes_df).count())
        plans.append(get_plan(spark.streams.active[0]))

    writer = aggregate_join_years(harness.arrivals.stream()).writeStream.outputMode(
        "update"
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for rows in (
            [make_member(i, "A", 2020) for i in range(500)],
            [make_member(7, "A", 2018)],
        ):
            harness.arrive(rows).arrivals.run(
                writer.foreachBatch(record_batch), str(harness.location)
            )
    assert delta_sizes == [1000, 2]
    assert plans[1].count("FileScan") == 1 and "Join" not in plans[1]


def test_ingests_messages_exactly_once_across_restarts(spark, awkward_dir, tmp_path):
    messages = read_rows(awkward_dir, "member_feed")
    harness = StreamHarness(spark, tmp_path, ingest_feed, "member_feed")
    harness.arrive(messages[100:]).run()
    harness.arrive(messages[:150]).run()
    # Delete the last commit log entry so the batch is replayed, simulating a crash before commit.
    for commit_file in (harness.location / "checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()

    ingested_df = harness.arrive(messages).run()
    assert_rows(
        ingested_df.drop("payload"), expected(stream_bronze_ingest, awkward_dir)
    )
    payloads = {message["message_id"]: message["payload"] for message in messages}
    quarantined_rows = ingested_df.where("destination = 'quarantine'").collect()
    assert quarantined_rows and all(
        row.payload == payloads[row.message_id] for row in quarantined_rows
    )


def test_regexp_replace_is_applied_to_payloads_conditionally(spark, tmp_path):
    plan = get_plan(
        count_messages_per_window(
            StreamHarness(spark, tmp_path, None, "member_feed").arrivals.stream()
        )
    )
    assert plan.count("regexp_replace(") == plan.count("THEN regexp_replace(") > 0


def test_window_counts_ignore_duplicate_and_malformed_messages(spark, tmp_path):
    # Synthetic payloads; the last ones are deliberately malformed.
    payloads = [
        '{"country": "", "joined": "2020-01-01 00:00:00"}',
        '{"country": " us", "n": 1.50}',
    ]
    payloads += [
        '{"country": 7, "joined": " 2020-01-01 00:00:00"}',
        "{}",
        '{"n": 01}',
        "",
        None,
    ]
    sent_at = datetime(2023, 1, 1)
    rows = [
        {"message_id": i, "sent_at": sent_at, "payload": payload}
        for i, payload in enumerate(payloads)
    ]
    harness = StreamHarness(spark, tmp_path, maintain_slot_counts, "member_feed")
    counts_df = harness.arrive(rows * 2).arrive([]).arrive(rows).run()
    assert_rows(
        counts_df, [(sent_at, "", 1, 1), (sent_at, " us", 1, 0), (sent_at, None, 2, 0)]
    )


def test_outbox_contains_one_alert_per_failed_task(spark, data_dir):
    alert_texts = dict(
        failure_alerts(spark, data_dir).select("attempt_id", "alert_text").collect()
    )
    candidate_alerts = {
        (
            *(row[column] for column in ALERT_KEY),
            text.rpartition("\n")[0],
            row["log_url"],
        )
        for row in read_rows(data_dir, "task_runs")
        if (text := alert_texts.get(row["attempt_id"]))
    }
    outbox = to_tuples(stream_failure_alerts(spark, data_dir).toArrow())

    assert set(outbox) <= candidate_alerts
    assert Counter(alert[:3] for alert in outbox) == Counter(
        {alert[:3] for alert in candidate_alerts}
    )


def test_alert_is_appended_immediately_and_not_duplicated(spark, awkward_dir, tmp_path):
    failure = next(
        row for row in read_rows(awkward_dir, "task_runs") if row["outcome"] == "failed"
    )
    harness = StreamHarness(spark, tmp_path, maintain_alert_outbox, "task_runs")

    initial_alerts = collect_multiset(harness.arrive([failure]).run())
    later_runs = [
        failure,
        {**failure, "log_url": "another"},
        {**failure, "outcome": "success"},
    ]
    assert initial_alerts.total() == 1
    assert collect_multiset(harness.arrive(later_runs).run()) == initial_alerts
