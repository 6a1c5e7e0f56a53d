"""Test helpers for building input tables and comparing results."""

import math
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlake.equivalent_sql import get_equivalent_sql
from cohortlake.sources.tables import SCHEMAS, table_path


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using the named table's schema. Missing columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), StructType.fromDDL(SCHEMAS[table_name])
    )


def write_tables(folder, **rows):
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        table = make_arrow_table(table_name, rows.get(table_name, ()))
        pq.write_table(table, table_path(folder, table_name), row_group_size=500)
    return str(folder)


def read_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def make_member(member_id, city, year, **overrides):
    """Build a membership row with `joined` set to January 1 of `year`, or null if there is no year."""
    joined_at = datetime(year, 1, 1) if year else None
    location = {"city": city, "state": "x", "country": "us"}
    return {
        "member_id": member_id,
        **location,
        "joined": joined_at,
        "delivery_no": 1,
        **overrides,
    }


def make_source_tables(*files):
    """Build `raw_files` and `raw_records` rows from (dataset, name, format, header, records) tuples."""
    raw_files, raw_records = [], []
    for file_id, (dataset, file_name, file_format, header, records) in enumerate(files):
        raw_files.append(
            {
                "file_id": file_id,
                "dataset": dataset,
                "file_name": file_name,
                "file_format": file_format,
                "header_line": header,
            }
        )
        for text in records:
            record_id = 3 * len(raw_records) - 10
            raw_records.append(
                {"record_id": record_id, "file_id": file_id, "record_text": text}
            )
    return {"raw_files": raw_files, "raw_records": raw_records[::-1]}


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table_name)).create_view(
                table_name
            )
        return pa.table(connection.sql(sql))


def to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_multiset(rows):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(to_tuples(rows.toArrow()))


def assert_rows(actual_df, expected):
    """Assert that a DataFrame matches the expected tuples, ignoring row order and float rounding error."""

    def sort_key(row):
        return [repr(value) for value in row if not isinstance(value, float)], [
            value for value in row if isinstance(value, float) and not math.isnan(value)
        ]

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, nan_ok=True)
            if isinstance(value, float)
            else value
        )

    expected_rows = [
        tuple(map(approx_if_float, row)) for row in sorted(expected, key=sort_key)
    ]
    assert sorted(to_tuples(actual_df.toArrow()), key=sort_key) == expected_rows


def assert_matches_sql(spark, query, data_dir):
    actual_df = query(spark, data_dir)
    expected = run_sql(data_dir, get_equivalent_sql(query))
    schema = to_arrow_schema(actual_df.schema)
    assert (schema.names, schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(actual_df, to_tuples(expected))


def get_plan(rows):
    with redirect_stdout(StringIO()) as output:
        rows.explain()
    return output.getvalue()


def get_final_plan(rows):
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    rows.collect()
    return get_plan(rows).partition("== Initial Plan ==")[0]


def track_scanned_rows(rows):
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    row_counter = rows.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    return rows.mapInArrow(count_rows, rows.schema), row_counter


def list_data_files(folder):
    """Map each data file under `folder` to its modification time, sorted by path."""
    return {
        path: path.stat().st_mtime_ns for path in sorted(Path(folder).rglob("part-*"))
    }
