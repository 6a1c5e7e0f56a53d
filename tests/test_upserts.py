"""Tests that upsert results are unaffected by duplicates, failures and snapshot compaction."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from cohortlake.plans.first_join_store import FirstJoinStore, first_join_upsert
from cohortlake.plans.memberships import MembershipStore
from cohortlake.sources.merge_table import MergeTable
from cohortlake.sources.metadata import metadata_frame
from cohortlake.sources.tables import read_table
from tests.support import (
    assert_rows,
    collect_multiset,
    track_scanned_rows,
    list_data_files,
    make_df,
    make_member,
    read_rows,
)

SCHEMA = "key int, low int"


def lowest(rows):
    return rows.groupBy("key").agg(F.min("low").alias("low"))


@pytest.fixture
def table(spark, tmp_path):
    return MergeTable(spark, str(tmp_path), SCHEMA, lowest, updates_per_snapshot=2)


def test_snapshot_compaction_preserves_rows(spark, table):
    assert_rows(table.read(), [])
    for batch_id in range(6):
        table.merge(
            metadata_frame(
                spark, [(None, 9 - batch_id), (batch_id, 0), (batch_id, 1)], SCHEMA
            )
        )
        assert_rows(
            table.read(),
            [(None, 9 - batch_id), *((key, 0) for key in range(batch_id + 1))],
        )
    assert table.superseded_folders()
    assert table.versions().count() < 12


def test_small_merge_does_not_rewrite_existing_files(spark, table, tmp_path):
    table.merge(metadata_frame(spark, [(key, key) for key in range(5000)], SCHEMA))
    existing_files = list_data_files(tmp_path)
    table.merge(metadata_frame(spark, [(7, -1)], SCHEMA))

    assert existing_files.items() < list_data_files(tmp_path).items()
    assert table.versions().count() == 5001
    assert_rows(table.read().where("key = 7"), [(7, -1)])


def test_batch_is_visible_only_after_commit(spark, table):
    table.merge(metadata_frame(spark, [(1, 5)], SCHEMA))
    table.stage(metadata_frame(spark, [(1, 0), (2, 0)], SCHEMA), 1)
    assert_rows(table.read(), [(1, 5)])

    table.merge(metadata_frame(spark, [(1, 4)], SCHEMA))
    assert_rows(table.read(), [(1, 4)])
    with pytest.raises(ValueError, match="already holds"):
        table.stage(metadata_frame(spark, [], SCHEMA), 1)


def test_first_joins_are_unaffected_by_feed_order_duplicates_and_failed_merges(
    spark, awkward_dir, tmp_path
):
    messages = read_rows(awkward_dir, "member_feed")
    store = FirstJoinStore(spark, str(tmp_path))
    store.load_members(read_table(spark, awkward_dir, "members"))
    for batch in (messages[200:], messages[:250], messages):
        store.merge_feed(make_df(spark, "member_feed", batch))

    feed_df = read_table(spark, awkward_dir, "member_feed")
    with pytest.raises(Exception, match="stopped"):
        store.merge_feed(
            feed_df.withColumn("payload", raise_error("stopped").cast("string"))
        )
    reopened_store = FirstJoinStore(spark, str(tmp_path))
    assert collect_multiset(reopened_store.read()) == collect_multiset(
        first_join_upsert(spark, awkward_dir)
    )


def test_apply_deliveries_scans_unordered_input_once(spark, tmp_path):
    rows = [
        make_member(i % 10, "A", 2020, group_id=5, delivery_no=i % 7) for i in range(70)
    ]
    members_df, scan_counter = track_scanned_rows(make_df(spark, "members", rows))
    store = MembershipStore(spark, str(tmp_path))
    assert store.apply_deliveries(members_df) == list(
        range(7)
    ) and scan_counter.value == len(rows)
    assert_rows(store.read().select("delivery_no", "first_delivery"), [(6, 0)] * 10)


def test_apply_deliveries_resumes_after_last_commit(spark, tmp_path, monkeypatch):
    rows = [
        make_member(1, "A", 2020, group_id=5, member_status="active", delivery_no=1),
        make_member(None, "A", 2020, group_id=5, delivery_no=1),
        make_member(1, None, 2019, group_id=5, delivery_no=2),
        make_member(2, "B", 2020, group_id=None, delivery_no=2),
        make_member(2, "B", None, group_id=5, delivery_no=3),
    ]
    members_df = make_df(spark, "members", rows)
    original_commit = MergeTable.commit

    def fail_on_second_delivery(table, delivery_no):
        if delivery_no == 2:
            raise OSError("stopped")
        original_commit(table, delivery_no)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(MergeTable, "commit", fail_on_second_delivery)
        MembershipStore(spark, str(tmp_path)).apply_deliveries(members_df)

    store = MembershipStore(spark, str(tmp_path))
    assert_rows(store.read(), [(1, 5, "A", "active", datetime(2020, 1, 1), None, 1, 1)])
    assert store.apply_deliveries(members_df) == [2, 3]
    assert store.apply_deliveries(members_df) == []
    assert_rows(
        store.read(),
        [
            (1, 5, None, None, datetime(2019, 1, 1), None, 2, 1),
            (2, 5, "B", None, None, None, 3, 3),
        ],
    )
    quarantined_df = spark.read.parquet(store.quarantine_location)
    assert_rows(quarantined_df.select("member_id", "delivery_no"), [(None, 1), (2, 2)])
