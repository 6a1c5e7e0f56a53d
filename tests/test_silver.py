"""Tests for silver table aggregation rules and storage layout."""

import pyarrow.parquet as pq
import pytest

from cohortlake.operators.cohorts import is_not_excluded
from cohortlake.plans.backfill import backfill_years, read_by_year, write_by_year
from cohortlake.plans.serving import SERVING_BY_CITY, publish_serving
from cohortlake.plans.silver import (
    BY_CITY,
    BY_CITY_FROM_VIEWS,
    SILVER_TABLES,
    build_silver,
    compute_table_counts,
    yearly_by_country_state_city,
)
from cohortlake.plans.sql_views import yearly_by_city_sql
from cohortlake.reports.configured_cohorts import (
    cohorts_from_settings,
    parse_cohort_configs,
)
from cohortlake.sources.tables import read_table, table_path
from tests.support import (
    assert_rows,
    collect_multiset,
    list_data_files,
    make_df,
    make_member,
    to_tuples,
)

MEMBERS = [
    make_member(1, "A", 2015),
    make_member(1, "A", 2016, state="y"),
    make_member(2, "A", 2016, state=None),
    make_member(3, "A", None, state="ca"),
    make_member(None, None, 2017, state="y"),
    make_member(4, "Chicago Park", 2017, state="y"),
]
CITY_COUNTS = [
    (None, 2017, 0),
    ("A", None, 1),
    ("A", 2015, 1),
    ("A", 2016, 1),
    ("Chicago Park", 2017, 1),
]
PLACE_COUNTS = [("us", "x", "A", 2015, 1), ("us", "y", "A", 2016, 1)]


def stored(table_dir):
    return pq.read_table(list(list_data_files(table_dir)))


def test_build_writes_sorted_tables_with_expected_count_columns(
    spark, tables, tmp_path
):
    silver_dir = tmp_path / "new" / "silver"
    build_silver(spark, table_path(tables(members=MEMBERS), "members"), str(silver_dir))

    by_city, from_views, by_place = (
        stored(silver_dir / table.name) for table in SILVER_TABLES
    )
    assert to_tuples(by_city) == CITY_COUNTS
    assert set(to_tuples(from_views)) == set(CITY_COUNTS)
    assert to_tuples(by_place) == PLACE_COUNTS
    count_columns = [
        table.column_names[-1] for table in (by_city, from_views, by_place)
    ]
    assert count_columns == ["count_member", "cont_members", "cont_members"]


def test_overwritten_table_is_sorted(spark, tables, tmp_path):
    cities = [f"city {n * 37 % 101:03}" for n in range(101)]
    members_path = table_path(
        tables(members=[make_member(1, city, 2020) for city in cities]), "members"
    )
    for _ in range(2):
        build_silver(spark, members_path, str(tmp_path / "silver"))
    assert stored(tmp_path / "silver" / BY_CITY.name)["city"].to_pylist() == sorted(
        cities
    )


def test_rebuild_overwrites_tables_and_matches_per_table_counts(
    spark, small_dir, awkward_dir, tmp_path
):
    exclusions = {"state": ["x", ""], "country": ["co"]}
    for data_dir in (small_dir, awkward_dir):
        build_silver(
            spark, table_path(data_dir, "members"), str(tmp_path), exclusions=exclusions
        )

    members_df = read_table(spark, awkward_dir, "members")
    for table in SILVER_TABLES:
        expected_df = compute_table_counts(members_df, table, exclusions)
        assert collect_multiset(table.read(spark, str(tmp_path))) == collect_multiset(
            expected_df
        )


def test_views_remain_queryable_by_name(spark, tables):
    data_dir = tables(members=MEMBERS)
    yearly_by_city_sql(spark, data_dir)
    yearly_by_country_state_city(spark, data_dir)

    assert spark.table("vm_members_aux1_filtros").columns == [
        "city",
        "member_id",
        "joined",
    ]
    assert spark.table("vm_members_aux2_filtros").columns[3:] == ["anio", "mes"]
    assert (
        spark.table("vm_members_aux3_filtros").columns[-1]
        == BY_CITY_FROM_VIEWS.count_column
    )
    assert_rows(spark.sql("SELECT * FROM vm_members_aux3_filtros"), CITY_COUNTS)
    assert_rows(spark.sql("SELECT * FROM vw_usuarios_anuales_por_ciudad"), PLACE_COUNTS)


def test_empty_exclusion_list_still_drops_nulls(spark):
    members_df = make_df(spark, "members", MEMBERS)
    assert members_df.where(is_not_excluded({})).count() == 6
    assert members_df.where(is_not_excluded({"state": []})).count() == 5


def test_computes_custom_cohort_from_config(spark, tables):
    configs = parse_cohort_configs(
        """[{"name": "cities", "table": "members", "place": ["delivery_no", "country", "state"],
             "entity": "city", "time": "joined", "period": "month",
             "exclusions": {"state": ["x"]}}]"""
    )
    counts_df = cohorts_from_settings(spark, tables(members=MEMBERS), configs)
    periods = [("ca", None, None), ("y", 2016, 1), ("y", 2017, 1)]
    assert_rows(counts_df, [("cities", "1", "us", *period, 1) for period in periods])


def test_rejects_config_with_unknown_period():
    config_json = '{"name": "a", "table": "t", "place": [], "entity": "e", "time": "t", "period": "day"}'
    with pytest.raises(ValueError, match="period"):
        parse_cohort_configs(f"[{config_json}]")


def test_backfill_overwrites_only_target_year_partitions(spark, tmp_path):
    location = str(tmp_path)
    initial_rows = [
        make_member(i, "A", year)
        for i, year in enumerate([None, 2017, 2018, 2019, 2021])
    ]
    late_rows = [
        make_member(2, "A", 2016),
        make_member(8, "A", 2019),
        make_member(9, "B", 2020),
        make_member(4, "A", 2020),
    ]
    write_by_year(make_df(spark, "members", initial_rows), location)
    untouched_files = {
        path: mtime
        for path, mtime in list_data_files(tmp_path).items()
        if path.parent.name not in ("year=2018", "year=2019")
    }

    for _ in range(2):
        backfill_years(
            make_df(spark, "members", initial_rows + late_rows), location, 2018, 2020
        )
        unchanged_rows = [("A", None, 1), ("A", 2017, 1), ("A", 2021, 1)]
        backfilled_rows = [("A", 2019, 2), ("A", 2020, 1), ("B", 2020, 1)]
        assert_rows(read_by_year(spark, location), unchanged_rows + backfilled_rows)
        assert (
            len(untouched_files) == 3
            and untouched_files.items() <= list_data_files(tmp_path).items()
        )


def test_serving_table_backfill_requires_year_partitioning(spark, tmp_path):
    silver_dir = str(tmp_path)
    members_df = make_df(spark, "members", MEMBERS)
    updated_df = make_df(spark, "members", [*MEMBERS, make_member(9, "B", 2016)])
    BY_CITY.overwrite(compute_table_counts(members_df, BY_CITY), silver_dir)
    with pytest.raises(ValueError, match="not stored by year"):
        backfill_years(updated_df, BY_CITY.folder(silver_dir), 2016, 2016)

    write_by_year(members_df, BY_CITY.folder(silver_dir))
    backfill_years(updated_df, BY_CITY.folder(silver_dir), 2016, 2016)
    publish_serving(spark, silver_dir, [SERVING_BY_CITY])
    assert_rows(
        spark.table(SERVING_BY_CITY.catalog_name(silver_dir)),
        [*CITY_COUNTS, ("B", 2016, 1)],
    )


def test_backfill_rejects_reversed_year_range(spark, tmp_path):
    with pytest.raises(ValueError, match="no year"):
        backfill_years(make_df(spark, "members", MEMBERS), str(tmp_path), 2020, 2018)
