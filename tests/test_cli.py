"""End-to-end CLI tests, from source files to serving tables."""

import gzip
import inspect
import os
import shutil

import pytest

from cohortlake.cli import main
from cohortlake.plans.backfill import read_by_year
from cohortlake.plans.first_join_store import FirstJoinStore, first_join_upsert
from cohortlake.plans.layout import DATA_LAYERS
from cohortlake.plans.silver import SILVER_TABLES, yearly_by_city
from cohortlake.queries import get_query_registry
from cohortlake.sources.scratch import get_scratch_root
from cohortlake.sources.storage import list_folder
from cohortlake.sources.tables import table_path
from cohortlake.streaming.live_first_joins import get_first_join_table
from tests.support import assert_rows, collect_multiset, make_member, make_source_tables


def run(command):
    main(command.split())


def test_individual_steps_match_full_refresh(spark, small_dir, tmp_path):
    source_args = f"--tables {small_dir} --dataset open/community"
    serving_table = "silver_open_community.usuarios_anuales_por_ciudad"
    run(f"refresh {source_args} --root {tmp_path}/whole")
    refreshed_rows = collect_multiset(spark.table(serving_table))

    raw, bronze, silver = (tmp_path / layer / "open_community" for layer in DATA_LAYERS)
    run(f"land {source_args} --root {tmp_path}")
    run(f"bronze --raw {raw} --bronze {bronze}")
    run(f"silver --members {bronze}/members --silver {silver}")
    run(f"serve --silver {silver}")
    assert all(str(silver) in path for path in spark.table(serving_table).inputFiles())
    assert (
        refreshed_rows
        and collect_multiset(spark.table(serving_table)) == refreshed_rows
    )


@pytest.mark.parametrize("spell", [os.path.abspath, os.path.relpath])
def test_refresh_from_raw_files_feeds_reports(spark, tmp_path, spell):
    raw = tmp_path / "raw" / "plain_files"
    raw.mkdir(parents=True)
    member_lines = [
        f"{i},{city},x,2020-05-01 00:00:00\n" for i, city in enumerate("AAB")
    ]
    (raw / "members.csv").write_text(
        "member_id,city,state,joined\n" + "".join(member_lines)
    )
    run(
        f"refresh --raw-members csv --dataset plain/files --root {spell(tmp_path)} --retries 0"
    )
    serving_df = spark.table("silver_plain_files.members_aux3_filtros")
    assert_rows(serving_df, [("A", 2020, 2), ("B", 2020, 1)])

    bronze = tmp_path / "bronze" / "plain_files"
    output_path = str(tmp_path / "top")
    top_one_args = '--parameters {"places":1}'
    run(
        f"query top_cities_per_year --tables {bronze} --output {output_path} {top_one_args}"
    )
    assert_rows(spark.read.parquet(output_path), [(2020, 1, None, "x", "A", 2, 2 / 3)])

    run(f"inventory --root {spell(tmp_path)} --location {tmp_path}/inventory")
    run(
        f"query success_notices --tables {tmp_path}/inventory --output {tmp_path}/notices"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/notices").first().dag_id
        == "refresh_plain_files"
    )


def test_format_option_applies_to_whole_folder(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "a.txt").write_text("n\n1\n")
    (tmp_path / "raw" / "b.csv.gz").write_bytes(gzip.compress(b"n\n2\n"))
    run(f"bronze --raw {tmp_path}/raw --bronze {tmp_path}/exports --format csv")
    assert_rows(
        spark.sql("TABLE bronze_exports.a UNION TABLE bronze_exports.b"), [(1,), (2,)]
    )


def test_query_leaves_no_tables_in_scratch_root(spark, small_dir, tmp_path):
    entries_before = list_folder(spark, get_scratch_root(spark))
    run(f"query city_spelling_fixes --tables {small_dir} --output {tmp_path}/fixes")
    for query in get_query_registry().values():
        if "folder" in inspect.signature(query).parameters:
            query(spark, small_dir, folder=str(tmp_path / "own"))
    assert list_folder(spark, get_scratch_root(spark)) == entries_before


def test_upsert_applies_each_delivery_once(tables, tmp_path, capsys):
    members_path = table_path(
        tables(members=[make_member(1, "A", 2020, group_id=5)]), "members"
    )
    for expected_deliveries in ("[1]", "[]"):
        run(f"upsert --members {members_path} --location {tmp_path}/latest")
        assert capsys.readouterr().out == f"applied deliveries: {expected_deliveries}\n"


def test_out_of_order_merges_match_first_join_upsert(spark, small_dir, tmp_path):
    run(f"merge --feed {table_path(small_dir, 'member_feed')} --location {tmp_path}")
    run(f"merge --members {table_path(small_dir, 'members')} --location {tmp_path}")
    stored_df = FirstJoinStore(spark, str(tmp_path)).read()
    assert collect_multiset(stored_df) == collect_multiset(
        first_join_upsert(spark, small_dir)
    )


def test_serve_rejects_schema_mismatch(spark, tmp_path, capsys):
    for table in SILVER_TABLES:
        spark.range(1).write.parquet(table.folder(f"{tmp_path}/foreign"))
    with pytest.raises(SystemExit, match="nothing was published"):
        run(f"serve --silver {tmp_path}/foreign")
    assert capsys.readouterr().out.count("missing_column") == 11
    assert not spark.catalog.databaseExists("silver_foreign")


def test_sql_reports_each_statement_and_stops_on_failure(spark, capsys):
    with pytest.raises(SystemExit, match="no_such_table"):
        main(["sql", "SELECT 1", "TABLE no_such_table", "SELECT 2"])
    assert (
        capsys.readouterr().out
        == "Query #1 complete!\nQuery #2 failed\nQuery #3 skipped\n"
    )


def test_failures_exit_with_error_code(spark, tables, tmp_path):
    data_dir = tables(**make_source_tables(("o/n", "notes.xml", "xml", None, ["<a/>"])))
    refresh_command = (
        f"refresh --tables {data_dir} --dataset o/n --root {tmp_path} --retries 0"
    )
    with pytest.raises(SystemExit, match="--execution-date 2023-01-01T05:00:00"):
        run(f"{refresh_command} --execution-date 2023-01-01T00:00-05:00")
    with pytest.raises(SystemExit, match="not every file"):
        run(f"bronze --raw {tmp_path}/raw/o_n --bronze {tmp_path}/bronze/o_n")


def test_release_and_backfill_match_silver_counts(spark, small_dir, tmp_path):
    members_path = table_path(small_dir, "members")
    expected = collect_multiset(yearly_by_city(spark, small_dir))
    run(f"release --members {members_path} --dataset cli/release --root {tmp_path}")
    run(f"backfill --members {members_path} --location {tmp_path}/years --all-years")
    run(
        f"backfill --members {members_path} --location {tmp_path}/years --years 2018 2020"
    )

    assert (
        collect_multiset(spark.table("silver_cli_release.members_aux3_filtros"))
        == expected
    )
    assert collect_multiset(read_by_year(spark, f"{tmp_path}/years")) == expected


def test_stream_output_matches_batch_query(spark, small_dir, tmp_path):
    (tmp_path / "in").mkdir()
    shutil.copyfile(table_path(small_dir, "members"), tmp_path / "in" / "1.parquet")
    run(f"stream first-joins --arrivals {tmp_path}/in --location {tmp_path}/stream")
    run(f"query first_join_by_city --tables {small_dir} --output {tmp_path}/batch")

    batch_df = spark.read.parquet(f"{tmp_path}/batch").drop("anio", "mes")
    assert collect_multiset(
        get_first_join_table(spark, f"{tmp_path}/stream").read()
    ) == collect_multiset(batch_df)


def test_list_prints_every_query_with_description(capsys):
    run("list")
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_query_registry().keys() and all(
        descriptions.values()
    )
